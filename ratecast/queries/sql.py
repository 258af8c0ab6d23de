"""DuckDB SQL fragments shared by the queries' SQL constants.

This module deliberately imports nothing from the rest of the library: the SQL is an independent reference
implementation of each query, and a bug in a shared constant would go undetected when comparing results.
"""

from __future__ import annotations

from collections.abc import Sequence

VALID_RATING_CONDITION = "rating BETWEEN 0.5 AND 5"
RELEASE_YEAR = (
    r"TRY_CAST(regexp_extract(title, '[\t-\r\x{85}\p{Z}]\(([0-9]{4})\)', 1) AS INTEGER)"
)
RATING_YEAR = """CASE WHEN rated_at BETWEEN -62135596800 AND 253402300799
    THEN year(DATE '1970-01-01' + floor(rated_at / 86400)::INTEGER)::INTEGER END"""

QUARTER_STEPS = [step / 4 for step in range(41)]
HALF_STEPS = [step / 2 for step in range(21)]

FACTOR_KEYS = {
    "movie": "movie_id",
    "user": "user_id",
    "year": "year_released",
    "age": "movie_age",
    "genres": "genres",
}
THREE_FACTORS = ("movie", "user", "year")
FOUR_FACTORS = ("movie", "user", "year", "age")


def with_features(source: str, condition: str = VALID_RATING_CONDITION) -> str:
    """Build a query that filters ``source`` and adds title, genres, release year, rating year and movie age."""
    return f"""
    SELECT *, {RELEASE_YEAR} AS year_released, {RATING_YEAR} AS year_rated, year_rated - year_released AS movie_age
    FROM {source} LEFT JOIN movies USING (movie_id) WHERE {condition}"""


def is_known(train: str = "train") -> str:
    """Build a predicate that checks whether a row's user and movie each occur in ``train``."""
    return f"(user_id IN (SELECT user_id FROM {train}) AND movie_id IN (SELECT movie_id FROM {train}))"


def snapped(expr: str) -> str:
    """Build an expression that replaces ``expr`` with 0 if it is within floating-point tolerance of 0."""
    return f"CASE WHEN abs({expr}) < 1e-9 THEN 0 ELSE {expr} END"


def model(
    factors: Sequence[str],
    penalties: Sequence[float],
    prefix: str = "fit",
    train: str = "train",
) -> str:
    """Build CTEs that fit the model once per penalty.

    Each ``<prefix>_<factor>`` CTE contains ``penalty``, the factor's key, ``effect`` and ``n``.
    """
    ctes = [
        f"{prefix}_mean AS (SELECT avg(rating) AS mu, count(*) AS n FROM {train})",
        f"""{prefix}_left_0 AS (
            SELECT {", ".join(FACTOR_KEYS.values())}, unnest({list(penalties)}::DOUBLE[]) AS penalty,
                   rating - (SELECT mu FROM {prefix}_mean) AS residual
            FROM {train})""",
    ]
    for step, factor in enumerate(factors):
        key = FACTOR_KEYS[factor]
        ctes += [
            f"""{prefix}_{factor} AS (
                SELECT penalty, {key}, sum(residual) / (count(*) + penalty) AS effect, count(*) AS n
                FROM {prefix}_left_{step} GROUP BY penalty, {key})""",
            f"""{prefix}_left_{step + 1} AS (
                SELECT r.* REPLACE (r.residual - e.effect AS residual)
                FROM {prefix}_left_{step} r
                JOIN {prefix}_{factor} e ON e.penalty = r.penalty AND e.{key} IS NOT DISTINCT FROM r.{key})""",
        ]
    return ",\n".join(ctes)


def scored_model(
    factors: Sequence[str],
    penalties: Sequence[float],
    prefix: str = "fit",
    train: str = "train",
    rows: str = "test",
) -> str:
    """Build the :func:`model` CTEs plus ``<prefix>_scored``.

    The added CTE contains ``rows`` once per penalty, with effects, support counts and ``prediction``.
    """
    factor_columns = "".join(
        f"{factor}_row.effect AS {factor}_effect, {factor}_row.n AS {factor}_n, "
        for factor in factors
    )
    effect_terms = "".join(f" + {factor}_effect" for factor in factors)
    joins = "".join(
        f"""
        LEFT JOIN {prefix}_{factor} {factor}_row
        ON {factor}_row.penalty = r.penalty AND {factor}_row.{FACTOR_KEYS[factor]} IS NOT DISTINCT FROM r.{FACTOR_KEYS[factor]}"""
        for factor in factors
    )
    return f"""{model(factors, penalties, prefix, train)},
    {prefix}_scored AS (
        SELECT r.*, {factor_columns}(SELECT mu FROM {prefix}_mean){effect_terms} AS prediction
        FROM (SELECT *, unnest({list(penalties)}::DOUBLE[]) AS penalty FROM {rows}) r{joins})"""


def penalty_curve(
    factors: Sequence[str], penalties: Sequence[float], prefix: str = "fit"
) -> str:
    """Build the :func:`scored_model` CTEs plus ``<prefix>_curve``.

    The added CTE contains ``penalty``, ``n_scored``, ``n_unscored`` and ``rmse``.
    """
    return f"""{scored_model(factors, penalties, prefix)},
    {prefix}_curve AS (
        SELECT penalty, count(prediction) AS n_scored, count(rating) - count(prediction) AS n_unscored, {RMSE} AS rmse
        FROM (SELECT unnest({list(penalties)}::DOUBLE[]) AS penalty) LEFT JOIN {prefix}_scored USING (penalty)
        GROUP BY penalty)"""


def latest(source: str) -> str:
    """Build a query for the latest valid rating of each user-movie pair in ``source``."""
    return f"""
    SELECT user_id, movie_id, rating, rated_at FROM {source} WHERE {VALID_RATING_CONDITION}
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1"""


def histogram(bins: int) -> str:
    """Build a histogram query over column ``x`` of a CTE named ``points``."""
    return f"""
    WITH ranged AS (SELECT x, min(x) OVER () AS low, max(x) OVER () - low AS extent FROM points),
    spaced AS (SELECT x, low, {snapped("extent")} / {bins - 1} AS w FROM ranged),
    binned AS (
        SELECT w, CASE WHEN w = 0 THEN low ELSE w / 2 + w * floor((low - w / 2) / w) END AS origin,
               CASE WHEN w = 0 THEN 0 ELSE greatest(0, ceil((x - origin) / w - 1e-8) - 1) END::INTEGER AS place
        FROM spaced),
    edges AS (SELECT w, origin, unnest(range(max(place) + 1))::INTEGER AS bin FROM binned GROUP BY w, origin)
    SELECT bin, origin + bin * w AS lower_edge, lower_edge + w AS upper_edge,
           (SELECT count(*) FROM binned WHERE place = bin) AS n
    FROM edges"""


def _parse_integer(field: str) -> str:
    return f"CASE WHEN regexp_full_match({field}, ' *[0-9]{{1,18}} *') THEN trim({field}, ' ')::BIGINT END"


RMSE = "sqrt(avg(pow(rating - prediction, 2)))"

TRAIN = f"train AS ({with_features('ratings')})"
TRAIN_AND_TEST = f"""{TRAIN},
    holdout AS ({with_features("holdout_ratings")}),
    test AS (SELECT * FROM holdout WHERE {is_known()})"""
DEVELOPMENT = f"""{TRAIN_AND_TEST},
    development AS (
        SELECT *, false AS restored FROM train UNION ALL SELECT *, true FROM holdout WHERE NOT {is_known()})"""
EVENTS = f"events_once AS ({with_features('(SELECT DISTINCT * FROM rating_feed)')})"
STORED_AND_FEED_RATINGS = "(SELECT * FROM ratings UNION ALL SELECT user_id, movie_id, rating, rated_at FROM rating_feed)"

MODEL_ROWS = """
    SELECT 'mean' AS factor, NULL::BIGINT AS key_value, mu AS effect, n FROM fit_mean
    UNION ALL SELECT 'movie', movie_id, effect, n FROM fit_movie
    UNION ALL SELECT 'user', user_id, effect, n FROM fit_user
    UNION ALL SELECT 'year', year_released, effect, n FROM fit_year"""

PARSED_RATING_LINES = rf"""parsed_rating_lines AS (
    SELECT line_id, file_name, line_text,
           {_parse_integer("fields[1]")} AS user_id,
           {_parse_integer("fields[2]")} AS movie_id,
           CASE WHEN regexp_full_match(fields[3], ' *[0-9]+(\.[0-9]+)? *')
                THEN trim(fields[3], ' ')::DOUBLE END AS rating,
           {_parse_integer("fields[4]")} AS rated_at,
           CASE WHEN trim(coalesce(line_text, ''), ' ') = '' THEN 'blank'
                WHEN len(fields) <> 4 THEN 'field_count'
                WHEN user_id IS NULL THEN 'bad_user'
                WHEN movie_id IS NULL THEN 'bad_movie'
                WHEN rating IS NULL THEN 'bad_rating'
                WHEN NOT {VALID_RATING_CONDITION} THEN 'off_scale'
                WHEN rated_at IS NULL THEN 'bad_time' END AS reason
    FROM (SELECT *, string_split(line_text, '::') AS fields FROM rating_lines))"""

PARSED_MOVIE_LINES = f"""parsed_movie_lines AS (
    SELECT line_id, {_parse_integer("fields[1]")} AS movie_id, coalesce(fields[2], '') AS title,
           coalesce(array_to_string(fields[3:], '::'), '') AS genres
    FROM (SELECT line_id, string_split(coalesce(line_text, ''), '::') AS fields FROM movie_lines)),
    exported_movies AS (
    SELECT movie_id, title, genres FROM parsed_movie_lines WHERE movie_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_id DESC) = 1)"""

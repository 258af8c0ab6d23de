"""Walk-forward backtest of the regularized model, without refitting it for each year.

An effect is a linear combination of components (``parts``) whose multipliers depend only on the year: 1, the global
mean, and the effects of a few *high-churn* movies. The components change only in years when the effect's inputs do.
A key's *history* lists those years with the component values at the end of each.

A rating updates its movie's history in the year it was made. It propagates that movie's components, and every later
change to them, to its user. Movies and users propagate theirs to the release year as aggregates, not per rating.

A popular movie whose ratings span many years because of bad timestamps would propagate a change to all its raters in
each of those years. Such a movie is high-churn (``restless`` in column names): its effect is computed per year like
the mean, and its history has a single step. A year that appears only in bad timestamps therefore costs about as much
as its own ratings.

Ratings that span more than one user block are not joined. Instead, the movies' yearly sums are sent to the blocks,
where changes propagate to users without a shuffle. A history is built only for users who are too large for one block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecast.functions.features import rating_year
from ratecast.functions.metrics import total
from ratecast.operators import blocks
from ratecast.operators.catalogue import select_movie_attributes
from ratecast.operators.effects import (
    DEFAULT_PENALTY,
    MOVIE,
    USER,
    YEAR,
    Factor,
    validate_penalties,
)
from ratecast.operators.joins import HotKeys, LookupTable, attach, materialize_lookup
from ratecast.operators.replay import replay_years
from ratecast.scratch import (
    checkpoint,
    materialize,
    create_small_df,
    persist_with_metrics,
)

# Each high-churn movie adds a column to every aggregation. Any beyond this limit are treated as regular movies.
MAX_RESTLESS_MOVIES = 24
# Memory multiplier: a block holds its movies' histories in addition to its ratings.
BLOCK_WEIGHT = 2

_YEAR = "year_rated"


def backtest_by_year(
    ratings: DataFrame, movies: DataFrame, penalty: float = DEFAULT_PENALTY
) -> DataFrame:
    """Predict each year's ratings from all earlier years. Rows without a known timestamp are excluded."""
    validate_penalties([penalty])
    dated_ratings = ratings.select(
        MOVIE.key, USER.key, "rating", rating_year(F.col("rated_at")).alias(_YEAR)
    )
    dated_ratings = dated_ratings.filter(F.isnotnull(_YEAR))
    sums = dated_ratings.groupBy(MOVIE.key, _YEAR).agg(
        F.count("*").alias("n"), F.sum("rating").alias("stars")
    )
    sums, metrics = persist_with_metrics(checkpoint, sums, n=total("n"))
    high_churn_ids = _find_high_churn_movies(sums, metrics["n"])
    parts = [
        "level",
        "weight",
        *[f"restless_{index}" for index in range(len(high_churn_ids))],
    ]
    # Safe to broadcast: there is at most one row per four-digit year.
    years = F.broadcast(_compute_yearly_multipliers(sums, high_churn_ids, penalty))
    hot_keys = HotKeys(dated_ratings)

    def join_history(rows: DataFrame, histories: LookupTable) -> DataFrame:
        joined = attach(
            rows,
            histories.drop("n"),
            "inner",
            hot_keys.use_counts(histories, metrics["n"]),
        )
        return joined.withColumn(
            "found", F.array_position("years", F.col(_YEAR)).cast("int")
        )

    release_years = select_movie_attributes(movies, YEAR.key)
    movie_steps = _compute_movie_steps(sums, high_churn_ids, parts, penalty).join(
        release_years, MOVIE.key, "left"
    )
    partial_results = []
    ratings_to_join = dated_ratings
    if metrics["n"] > blocks.CELLS_PER_BLOCK and {
        (MOVIE.key, "bigint"),
        (USER.key, "bigint"),
    } <= set(dated_ratings.dtypes):
        yearly_sums = _collect_yearly_sums(sums, high_churn_ids).join(
            release_years, MOVIE.key, "left"
        )
        block_result, ratings_to_join = _backtest_users_in_blocks(
            dated_ratings, yearly_sums, years, metrics["n"], parts, penalty
        )
        partial_results.append(block_result)
    if ratings_to_join is not None:
        partial_results.append(
            _backtest_users_with_joins(
                ratings_to_join, movie_steps, years, join_history, parts, penalty
            )
        )
    deltas_from_users, moments = (
        reduce(DataFrame.unionByName, dfs) for dfs in zip(*partial_results)
    )
    year_deltas = _compute_movie_residual_deltas(movie_steps, parts, penalty).union(
        deltas_from_users
    )
    year_histories = _build_history_lookup(
        _compute_effect_steps(year_deltas, YEAR, parts, penalty), [YEAR.key], parts
    )

    # The release-year effect is constant within each group, so it can be subtracted after aggregation.
    moments = join_history(moments, year_histories).join(years, _YEAR)
    squared_error = F.sum(
        F.col("n")
        * (F.col("spread") + (F.col("mean") - _effect_at_year_start(parts)) ** 2)
    )
    rmse = F.sqrt(F.try_divide(squared_error, F.sum("n")))
    scores = moments.groupBy(_YEAR, "n_train", "n_rows").agg(
        F.sum("n").alias("n_test"), rmse.alias("rmse")
    )
    return scores.select(
        _YEAR,
        "n_train",
        "n_test",
        (F.col("n_rows") - F.col("n_test")).alias("n_cold"),
        "rmse",
    )


def _backtest_users_with_joins(
    dated_ratings: DataFrame,
    movie_steps: DataFrame,
    years: DataFrame,
    join_history: Callable[[DataFrame, LookupTable], DataFrame],
    parts: Sequence[str],
    penalty: float,
) -> tuple[DataFrame, DataFrame]:
    """Return the users' deltas to the release-year sums, and their residual moments before the release-year effect."""
    with_movie_history = join_history(
        dated_ratings,
        _build_history_lookup(
            movie_steps, [MOVIE.key, YEAR.key], parts, F.col("is_change")
        ),
    )
    movie_residual = (
        F.col("rating") - F.col("mu") - _effect_at_year_start(parts)
    ).alias("residual")
    residual = F.col("residual")
    residuals = materialize(
        with_movie_history.join(years, _YEAR).select(
            USER.key, YEAR.key, _YEAR, movie_residual
        )
    )

    rating_terms = {"n": F.lit(1), "level": F.col("rating"), "weight": F.lit(1)}
    user_deltas = _passed_on(
        with_movie_history.withColumn("count", F.lit(1)), USER, parts, rating_terms
    )
    user_histories = _build_history_lookup(
        _compute_effect_steps(user_deltas, USER, parts, penalty), [USER.key], parts
    )
    deltas_from_users = _passed_on(
        join_history(
            residuals.groupBy(USER.key, YEAR.key, _YEAR).count(), user_histories
        ),
        YEAR,
        parts,
        {},
    )

    user_residuals = (
        join_history(residuals, user_histories)
        .join(years, _YEAR)
        .withColumn("residual", residual - _effect_at_year_start(parts))
    )
    moments = (
        F.count(residual).alias("n"),
        F.avg(residual).alias("mean"),
        F.var_pop(residual).alias("spread"),
    )
    return deltas_from_users, user_residuals.groupBy(YEAR.key, _YEAR).agg(*moments)


def _backtest_users_in_blocks(
    dated_ratings: DataFrame,
    yearly_sums: DataFrame,
    years: DataFrame,
    n_ratings: int,
    parts: Sequence[str],
    penalty: float,
) -> tuple[tuple[DataFrame, DataFrame], DataFrame | None]:
    """Return the :func:`_backtest_users_with_joins` tables for users who fit in a block, and any remaining ratings."""
    rating = F.col("rating").cast("double").alias("value")
    year = F.col(_YEAR).cast("smallint").alias(_YEAR)
    replay = partial(
        replay_years,
        dict(years.select(_YEAR, "multipliers").collect()),
        parts,
        float(penalty),
    )
    double_fields = ", ".join(f"{name} double" for name in ("mean", "spread", *parts))
    schema = f"{YEAR.key} {dict(yearly_sums.dtypes)[YEAR.key]}, {_YEAR} int, n bigint, {double_fields}"
    with blocks.UserBlocks(
        dated_ratings.select(USER.key, MOVIE.key, rating, year),
        n_ratings,
        [_YEAR],
        BLOCK_WEIGHT,
    ) as user_blocks:
        results = materialize(user_blocks.visit(yearly_sums, replay, schema))
    deltas_from_users = results.select(YEAR.key, _YEAR, F.lit(0).alias("n"), *parts)
    return (deltas_from_users, results.drop(*parts)), user_blocks.rows_of_split_users(
        dated_ratings
    )


def _collect_yearly_sums(sums: DataFrame, high_churn_ids: Sequence[int]) -> DataFrame:
    """Collect each movie's ``years``, ``n`` and ``stars`` into arrays sorted by year.

    A high-churn movie keeps only its first year, and ``own_part`` holds the index of its dedicated component.
    """
    index_cases = [
        F.when(F.col(MOVIE.key) == movie_id, index)
        for index, movie_id in enumerate(high_churn_ids, start=2)
    ]
    part_index = F.coalesce(*index_cases, F.lit(None).cast("int"))
    entries = F.sort_array(
        F.collect_list(
            F.struct(F.col(_YEAR).cast("smallint").alias("years"), "n", "stars")
        )
    )
    per_movie = (
        sums.repartition(MOVIE.key).groupBy(MOVIE.key).agg(entries.alias("entries"))
    )
    per_movie = per_movie.withColumn(
        "entries",
        F.when(part_index > 0, F.slice("entries", 1, 1)).otherwise(F.col("entries")),
    )
    return per_movie.select(
        MOVIE.key,
        "entries.years",
        "entries.n",
        "entries.stars",
        part_index.alias("own_part"),
    )


def _find_high_churn_movies(sums: DataFrame, n_ratings: int) -> list[int]:
    """Return the ids of the top movies that would each propagate more changes than there are ratings in total."""
    n_later_years = (
        F.row_number().over(Window.partitionBy(MOVIE.key).orderBy(F.desc(_YEAR))) - 1
    )
    change_counts = (
        sums.withColumn("changes", F.col("n") * n_later_years)
        .groupBy(MOVIE.key)
        .agg(F.sum("changes").alias("n"))
    )
    ranked = change_counts.filter(F.col("n") > n_ratings).orderBy(
        F.desc("n"), MOVIE.key
    )
    return [movie_id for movie_id, _ in ranked.take(MAX_RESTLESS_MOVIES)]


def _compute_yearly_multipliers(
    sums: DataFrame, high_churn_ids: Sequence[int], penalty: float
) -> DataFrame:
    """Return each year's ``n_rows``, the ``n_train`` and mean ``mu`` of earlier years, and the ``multipliers``."""
    conditions = [
        F.lit(True),
        *[F.col(MOVIE.key) == movie_id for movie_id in high_churn_ids],
    ]
    totals = [
        total(F.when(condition, F.col(name)))
        for name in ("n", "stars")
        for condition in conditions
    ]
    rows, (counts, rating_sums) = [], np.zeros((2, len(conditions)))
    for year, *year_totals in sorted(sums.groupBy(_YEAR).agg(*totals).collect()):
        mu = rating_sums[0] / max(counts[0], 1)
        effects = (rating_sums[1:] - mu * counts[1:]) / np.maximum(
            counts[1:] + penalty, 1
        )
        rows.append((year, year_totals[0], int(counts[0]), mu, [1, -mu, *effects]))
        counts = counts + year_totals[: len(conditions)]
        rating_sums = rating_sums + year_totals[len(conditions) :]
    schema = f"{_YEAR} int, n_rows bigint, n_train bigint, mu double, multipliers array<double>"
    return create_small_df(sums.sparkSession, rows, schema)


def _compute_movie_steps(
    sums: DataFrame, high_churn_ids: Sequence[int], parts: Sequence[str], penalty: float
) -> DataFrame:
    """Apply :func:`_compute_effect_steps` to the movies.

    A high-churn movie's effect lies entirely in its dedicated component, so only its first step has ``is_change`` set.
    """
    steps = _compute_effect_steps(
        sums.withColumns({"level": F.col("stars"), "weight": F.col("n")}),
        MOVIE,
        parts[:2],
        penalty,
    )
    is_regular = ~F.col(MOVIE.key).isin(list(high_churn_ids))
    values = [F.when(is_regular, F.col(part)).otherwise(0.0) for part in parts[:2]]
    values += [
        (F.col(MOVIE.key) == movie_id).cast("double") for movie_id in high_churn_ids
    ]
    is_first = F.row_number().over(Window.partitionBy(MOVIE.key).orderBy(_YEAR)) == 1
    return steps.withColumns(
        {**dict(zip(parts, values, strict=True)), "is_change": is_regular | is_first}
    )


def _compute_movie_residual_deltas(
    movie_steps: DataFrame, parts: Sequence[str], penalty: float
) -> DataFrame:
    """Return each step's delta to its release year's sums. A movie's residuals sum to its effect times the penalty."""
    movie_window = Window.partitionBy(MOVIE.key).orderBy(_YEAR)
    deltas = [
        (
            (F.col(part) - F.lag(part, default=0.0).over(movie_window)) * float(penalty)
        ).alias(part)
        for part in parts
    ]
    return movie_steps.select(YEAR.key, _YEAR, "n", *deltas)


def _passed_on(
    rows: DataFrame, factor: Factor, parts: Sequence[str], own: dict[str, Column]
) -> DataFrame:
    """Return the yearly deltas that subtract each row's joined history from the sums of its ``factor`` key.

    Each row represents ``count`` ratings. In its rating year, it also adds each value in ``own`` to the named sum.
    """
    step = F.col("step")
    start = F.greatest(F.col("found") - 1, F.lit(0))
    steps = rows.withColumn("step", F.explode(F.sequence(start, F.size("years") - 1)))

    def initial_term(name: str) -> Column:
        return F.when(step == start, own.get(name, 0)).otherwise(0)

    def delta(part: str) -> Column:
        history = F.col(f"{part}_history")
        return initial_term(part) - F.col("count") * (
            history[step] - F.when(step == start, 0.0).otherwise(history[step - 1])
        )

    year = F.greatest(F.col("years")[step], F.col(_YEAR)).alias(_YEAR)
    return steps.select(
        factor.key,
        year,
        initial_term("n").alias("n"),
        *[delta(part).alias(part) for part in parts],
    )


def _compute_effect_steps(
    deltas: DataFrame, factor: Factor, parts: Sequence[str], penalty: float
) -> DataFrame:
    """Return the rating count ``n`` and the year-end component values for each key and year with a change."""
    yearly = deltas.groupBy(factor.key, _YEAR).agg(
        *[F.sum(name).alias(name) for name in ("n", *parts)]
    )
    cumulative_window = Window.partitionBy(factor.key).orderBy(_YEAR)
    regularized_count = F.sum("n").over(cumulative_window) + float(penalty)
    return yearly.withColumns(
        {
            part: F.sum(part).over(cumulative_window) / regularized_count
            for part in parts
        }
    )


def _build_history_lookup(
    steps: DataFrame,
    keys: Sequence[str],
    parts: Sequence[str],
    include_step: Column | bool = True,
) -> LookupTable:
    """Build a lookup of each key's rating count ``n``, its ``years`` and one history array per component.

    The number of years bounds the length of the arrays.
    """
    entries = F.sort_array(
        F.collect_list(F.when(F.lit(include_step), F.struct(_YEAR, *parts)))
    ).alias("entries")
    per_key = steps.groupBy(*keys).agg(F.sum("n").alias("n"), entries)
    history_cols = [F.col(f"entries.{part}").alias(f"{part}_history") for part in parts]
    return materialize_lookup(
        per_key.select(
            *keys, "n", F.col(f"entries.{_YEAR}").alias("years"), *history_cols
        ),
        keys[0],
    )


def _effect_at_year_start(parts: Sequence[str]) -> Column:
    """Evaluate the joined history's effect at the start of the row's year. Null if the key has no earlier rating.

    ``found`` is the year's 1-based position in the history. It is 0 for years after a high-churn movie's only step.
    """
    previous_index = F.when(F.col("found") > 0, F.col("found") - 2).otherwise(0)
    return sum(
        F.get(f"{part}_history", previous_index) * F.col("multipliers")[index]
        for index, part in enumerate(parts)
    )

"""Queries for the effects of the additive model, fitted on the stored ratings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecast.functions.features import years_since_release
from ratecast.functions.metrics import rounded_sort_key, snap_to_zero
from ratecast.operators import histograms, trends
from ratecast.operators.diagnostics import compare_shrinkage
from ratecast.operators.effects import (
    AGE,
    ALL_FACTORS,
    DEFAULT_PENALTY,
    MOVIE,
    MOVIE_ONLY_PENALTY,
    STANDARD_FACTORS,
    USER,
    YEAR,
    Factor,
    factor_named,
)
from ratecast.plans import taste, training, updates
from ratecast.plans.training import fit_stored_ratings
from ratecast.queries import sql
from ratecast.scratch import new_scratch_path
from ratecast.sources.inputs import Inputs


def _fit_last_factor_effects(
    spark: SparkSession, data_dir: str, factors: Sequence[Factor], penalty: float
) -> DataFrame:
    factor = factors[-1]
    effects = fit_stored_ratings(Inputs(spark, data_dir), factors, penalty).effects(
        factor
    )
    return (
        effects.withColumn(factor.effect, snap_to_zero(F.col(factor.effect)))
        if penalty == 0
        else effects
    )


def _last_factor_effects_sql(
    factors: Sequence[str], penalty: float, column: str
) -> str:
    factor = factors[-1]
    effect_expr = sql.snapped("effect") if penalty == 0 else "effect"
    return f"""
    WITH {sql.TRAIN}, {sql.model(factors, [penalty])}
    SELECT {sql.FACTOR_KEYS[factor]}, {effect_expr} AS {column}, n FROM fit_{factor}"""


def movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's unregularized effect: its mean rating minus the global mean."""
    return _fit_last_factor_effects(spark, data_dir, [MOVIE], 0)


MOVIE_EFFECTS_SQL = _last_factor_effects_sql(["movie"], 0, "b_i")


def user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's unregularized effect (rating bias), controlling for movie effects."""
    return _fit_last_factor_effects(spark, data_dir, [MOVIE, USER], 0)


USER_EFFECTS_SQL = _last_factor_effects_sql(["movie", "user"], 0, "b_u")


def year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return release-year effects ranked in ascending order, controlling for movie and user effects."""
    # The unpartitioned window is small: one row per four-digit year.
    window = Window.orderBy(
        rounded_sort_key(F.col(YEAR.effect)), F.asc_nulls_last(YEAR.key)
    )
    return _fit_last_factor_effects(spark, data_dir, STANDARD_FACTORS, 0).withColumn(
        "place", F.row_number().over(window)
    )


YEAR_EFFECTS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY round(b_ry, 9), year_released NULLS LAST)::INTEGER AS place
FROM ({_last_factor_effects_sql(sql.THREE_FACTORS, 0, "b_ry")})"""


def age_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effects of movie age at rating time, controlling for movie, user and release-year effects."""
    return _fit_last_factor_effects(spark, data_dir, ALL_FACTORS, 0)


AGE_EFFECTS_SQL = _last_factor_effects_sql(sql.FOUR_FACTORS, 0, "b_ma")


def regularized_movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie effects of the movie-only model at its tuned penalty of 1.5."""
    return _fit_last_factor_effects(spark, data_dir, [MOVIE], MOVIE_ONLY_PENALTY)


REGULARIZED_MOVIE_EFFECTS_SQL = _last_factor_effects_sql(["movie"], 1.5, "b_i")


def regularized_user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user effects at penalty 4.75, fitted on the residuals of the regularized movie effects."""
    return _fit_last_factor_effects(spark, data_dir, [MOVIE, USER], DEFAULT_PENALTY)


REGULARIZED_USER_EFFECTS_SQL = _last_factor_effects_sql(["movie", "user"], 4.75, "b_u")


def regularized_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return release-year effects at penalty 4.75, controlling for the regularized movie and user effects."""
    return _fit_last_factor_effects(spark, data_dir, STANDARD_FACTORS, DEFAULT_PENALTY)


REGULARIZED_YEAR_EFFECTS_SQL = _last_factor_effects_sql(sql.THREE_FACTORS, 4.75, "b_ry")


def regularized_age_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movie-age effects, fitted as a fourth factor of the regularized model."""
    return _fit_last_factor_effects(spark, data_dir, ALL_FACTORS, DEFAULT_PENALTY)


REGULARIZED_AGE_EFFECTS_SQL = _last_factor_effects_sql(sql.FOUR_FACTORS, 4.75, "b_ma")


def regularized_genre_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effect of each unsplit ``genres`` string, fitted as a fourth factor of the regularized model."""
    genres_factor = factor_named("genres")
    effects = _fit_last_factor_effects(
        spark, data_dir, [*STANDARD_FACTORS, genres_factor], DEFAULT_PENALTY
    )
    return effects.withColumnRenamed(genres_factor.effect, "effect")


REGULARIZED_GENRE_EFFECTS_SQL = _last_factor_effects_sql(
    [*sql.THREE_FACTORS, "genres"], 4.75, "effect"
)


def shrinkage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's regularized effect, unregularized effect and rating count."""
    comparison = compare_shrinkage(
        fit_stored_ratings(Inputs(spark, data_dir), [MOVIE], 0)
    )
    return comparison.withColumns(
        {name: snap_to_zero(F.col(name)) for name in ("b_i", "b_i_reg")}
    )


SHRINKAGE_COMPARISON_SQL = f"""
WITH {sql.TRAIN}, {sql.model(["movie"], [0, 1.5])}
SELECT movie_id, n, {sql.snapped("plain.effect")} AS b_i, {sql.snapped("shrunk.effect")} AS b_i_reg, sqrt(n) AS sqrt_n
FROM fit_movie plain JOIN fit_movie shrunk USING (movie_id, n) WHERE plain.penalty = 0 AND shrunk.penalty > 0"""


def effect_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ten-bin histogram of the unregularized movie effects."""
    effects = fit_stored_ratings(Inputs(spark, data_dir), [MOVIE], 0).effects(MOVIE)
    return histograms.effect_histogram(effects, MOVIE.effect)


EFFECT_HISTOGRAM_SQL = f"""
WITH {sql.TRAIN}, points AS (SELECT avg(rating) - (SELECT avg(rating) FROM train) AS x FROM train GROUP BY movie_id)
SELECT * FROM ({sql.histogram(10)})"""


def year_effect_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of the release-year effect on years since release, as of 2020."""
    effects = fit_stored_ratings(Inputs(spark, data_dir), STANDARD_FACTORS, 0).effects(
        YEAR
    )
    regression = trends.least_squares_line(
        effects, years_since_release(F.col(YEAR.key)), F.col(YEAR.effect)
    )
    return regression.withColumnRenamed("n_points", "n_years")


YEAR_EFFECT_TREND_SQL = f"""
WITH {sql.TRAIN}, {sql.model(sql.THREE_FACTORS, [0])}
SELECT count(*) AS n_years,
       CASE WHEN count(*) > 1 THEN regr_slope(effect, 2020 - year_released) END AS slope,
       CASE WHEN count(*) > 1 THEN regr_intercept(effect, 2020 - year_released) END AS intercept
FROM fit_year WHERE year_released IS NOT NULL"""


def age_effect_loess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the movie-age effects with local quadratic regression (LOESS)."""
    effects = fit_stored_ratings(Inputs(spark, data_dir), ALL_FACTORS, 0).effects(AGE)
    return trends.loess(effects, AGE.key, AGE.effect)


def converged_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit movie and user effects jointly until convergence, so the result is independent of factor order."""
    return taste.fit_joint_effects(
        spark, data_dir, new_scratch_path(spark, "converged_effects")
    )


def train_and_save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the regularized movie, user and release-year model, save it, and return the saved rows."""
    return training.train_model(
        spark, data_dir, new_scratch_path(spark, "train_and_save_model")
    )


TRAIN_AND_SAVE_MODEL_SQL = (
    f"WITH {sql.TRAIN}, {sql.model(sql.THREE_FACTORS, [4.75])} {sql.MODEL_ROWS}"
)


def refresh_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the current ratings and their model, apply the feed in monthly batches, and return the refreshed model."""
    return updates.refresh_model(
        spark, data_dir, new_scratch_path(spark, "refresh_model")
    )


REFRESH_MODEL_SQL = f"""
WITH train AS ({sql.with_features(f"({sql.latest(sql.STORED_AND_FEED_RATINGS)})")}), {sql.model(sql.THREE_FACTORS, [4.75])}
{sql.MODEL_ROWS}"""

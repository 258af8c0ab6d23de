"""Queries for diagnosing prediction errors and effects estimated from too few ratings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ratecast.operators import diagnostics
from ratecast.operators.effects import (
    AGE,
    ALL_FACTORS,
    MOVIE,
    STANDARD_FACTORS,
    USER,
    YEAR,
)
from ratecast.plans.training import fit_stored_ratings
from ratecast.queries import sql
from ratecast.sources.inputs import Inputs


def top_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten test ratings that the unregularized three-effect model under-predicts most."""
    inputs = Inputs(spark, data_dir)
    model = fit_stored_ratings(inputs, penalty=0)
    return diagnostics.get_top_residuals(
        model, inputs.valid("holdout_ratings"), inputs.table("movies")
    )


TOP_RESIDUALS_SQL = f"""
WITH {sql.TRAIN_AND_TEST}, {sql.scored_model(sql.THREE_FACTORS, [0])}
SELECT row_number() OVER (ORDER BY round(rating - prediction, 9) DESC, user_id, movie_id)::INTEGER AS place,
       user_id, movie_id, title, rating, prediction, rating - prediction AS residual
FROM fit_scored QUALIFY place <= 10"""


def _extremes_sql(factors: Sequence[str], column: str) -> str:
    key = sql.FACTOR_KEYS[factors[-1]]
    return f"""
    WITH {sql.TRAIN}, {sql.model(factors, [0])}
    SELECT side,
           row_number() OVER (PARTITION BY side ORDER BY sign * round(effect, 9), {key} NULLS LAST)::INTEGER AS place,
           {key}, effect AS {column}, n
    FROM (SELECT *, unnest(['highest', 'lowest']) AS side, unnest([-1, 1]) AS sign FROM fit_{factors[-1]})
    QUALIFY place <= 10"""


def extreme_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom ten movies by unregularized movie effect, with their rating counts."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.get_extreme_movies(
        fit_stored_ratings(inputs, [MOVIE], 0), inputs.table("movies")
    )


EXTREME_MOVIES_SQL = f"""
SELECT side, place, movie_id, title, b_i, n
FROM ({_extremes_sql(["movie"], "b_i")}) LEFT JOIN movies USING (movie_id)"""


def extreme_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom ten users by user effect, with their rating counts."""
    return diagnostics.get_extreme_effects(
        fit_stored_ratings(Inputs(spark, data_dir), [MOVIE, USER], 0), USER
    )


EXTREME_USERS_SQL = _extremes_sql(["movie", "user"], "b_u")


def extreme_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom ten release years by year effect."""
    return diagnostics.get_extreme_effects(
        fit_stored_ratings(Inputs(spark, data_dir), STANDARD_FACTORS, 0), YEAR
    )


EXTREME_YEARS_SQL = _extremes_sql(sql.THREE_FACTORS, "b_ry")


def extreme_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom ten movie ages by age effect."""
    return diagnostics.get_extreme_effects(
        fit_stored_ratings(Inputs(spark, data_dir), ALL_FACTORS, 0), AGE
    )


EXTREME_AGES_SQL = _extremes_sql(sql.FOUR_FACTORS, "b_ma")


def top_regularized_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies after regularization shrinks small-sample estimates towards the mean."""
    inputs = Inputs(spark, data_dir)
    comparison = diagnostics.compare_shrinkage(fit_stored_ratings(inputs, [MOVIE], 0))
    return diagnostics.get_top_regularized_movies(comparison, inputs.table("movies"))


TOP_REGULARIZED_MOVIES_SQL = f"""
WITH {sql.TRAIN},
per_movie AS (
    SELECT title, count(*) AS n, sum(rating - (SELECT avg(rating) FROM train)) AS excess
    FROM train GROUP BY movie_id, title),
lines AS (
    SELECT DISTINCT ON (title, n, round(b_i_reg, 9), round(b_i, 9))
           title, excess / (n + 1.5) AS b_i_reg, excess / n AS b_i, n
    FROM per_movie)
SELECT row_number() OVER (ORDER BY round(b_i_reg, 9) DESC, title NULLS LAST, n)::INTEGER AS place, *
FROM lines QUALIFY place <= 10"""


def error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare unregularized and regularized RMSE, bucketed by the number of training ratings per movie and per user."""
    inputs = Inputs(spark, data_dir)
    train = inputs.valid("ratings")
    test = inputs.valid("holdout_ratings")
    return diagnostics.compute_error_by_support(train, test, inputs.table("movies"))


ERROR_BY_SUPPORT_SQL = f"""
WITH {sql.TRAIN_AND_TEST}, {sql.scored_model(sql.THREE_FACTORS, [0, 4.75])}
SELECT factor, pow(2, floor(log2(support)))::BIGINT AS support_band, count(*) FILTER (penalty = 0) AS n_test,
       sqrt(avg(square) FILTER (penalty = 0)) AS plain_rmse, sqrt(avg(square) FILTER (penalty > 0)) AS regularized_rmse
FROM (
    SELECT penalty, pow(rating - prediction, 2) AS square,
           unnest(['movie', 'user']) AS factor, unnest([movie_n, user_n]) AS support
    FROM fit_scored)
GROUP BY factor, support_band"""


def bootstrap_rmse_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the RMSE gains from the release-year effect and regularization to test if they exceed sampling noise."""
    inputs = Inputs(spark, data_dir)
    train = inputs.valid("ratings")
    test = inputs.valid("holdout_ratings")
    return diagnostics.bootstrap_model_gains(train, test, inputs.table("movies"))

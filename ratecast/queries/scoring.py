"""Prediction and evaluation queries. Models are fitted on the stored ratings and scored on the holdout ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.functions.metrics import snap_to_zero
from ratecast.operators import diagnostics, sketches
from ratecast.operators.effects import ALL_FACTORS
from ratecast.plans import training
from ratecast.plans.training import fit_stored_ratings
from ratecast.queries import sql
from ratecast.schemas import RATING_COLUMNS
from ratecast.scratch import new_scratch_path
from ratecast.sources.inputs import Inputs


def final_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit with the cold-start holdout rows included, and return the final RMSE on the unseen validation rows."""
    return training.final_rmse(spark, data_dir, new_scratch_path(spark, "final_rmse"))


FINAL_RMSE_SQL = f"""
WITH {sql.DEVELOPMENT}, {sql.scored_model(sql.THREE_FACTORS, [4.75], train="development")}
SELECT (SELECT n FROM fit_mean) AS n_development, (SELECT count(*) FROM development WHERE restored) AS n_restored,
       count(*) AS n_validation, (SELECT mu FROM fit_mean) AS mu, {sql.RMSE} AS rmse
FROM fit_scored"""


def mean_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the baseline model, which always predicts the global mean rating."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.score_mean_model(
        inputs.valid("ratings"), inputs.valid("holdout_ratings")
    )


MEAN_MODEL_SQL = f"""
WITH {sql.TRAIN_AND_TEST}
SELECT (SELECT avg(rating) FROM train) AS mu, (SELECT count(*) FROM train) AS n_train, count(*) AS n_test,
       {sql.RMSE} AS rmse, round_even({sql.RMSE}, 3) AS rmse_rounded
FROM (SELECT rating, (SELECT avg(rating) FROM train) AS prediction FROM test)"""


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the regularized model, then predict a rating for every user-movie pair in the holdout set."""
    output_dir = new_scratch_path(spark, "predict_ratings")
    training.train_model(spark, data_dir, f"{output_dir}/model")
    return training.predict_ratings(spark, f"{output_dir}/model", data_dir, output_dir)


PREDICT_RATINGS_SQL = f"""
WITH {sql.TRAIN},
requests AS (SELECT DISTINCT user_id, movie_id, year_released FROM ({sql.with_features("holdout_ratings", "true")})),
{sql.scored_model(sql.THREE_FACTORS, [4.75], rows="requests")}
SELECT user_id, movie_id, movie_effect AS b_i, user_effect AS b_u, year_effect AS b_ry, prediction FROM fit_scored"""


def attach_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the four unregularized effects to each holdout rating. Effects are null for keys unseen in training."""
    inputs = Inputs(spark, data_dir)
    model = fit_stored_ratings(inputs, ALL_FACTORS, penalty=0)
    predictions = model.predict(inputs.valid("holdout_ratings"), inputs.table("movies"))
    return predictions.select(
        *RATING_COLUMNS, *[factor.effect for factor in ALL_FACTORS], "prediction"
    )


ATTACH_EFFECTS_SQL = f"""
WITH {sql.TRAIN_AND_TEST}, {sql.scored_model(sql.FOUR_FACTORS, [0], rows="holdout")}
SELECT user_id, movie_id, rating, rated_at,
       movie_effect AS b_i, user_effect AS b_u, year_effect AS b_ry, age_effect AS b_ma, prediction
FROM fit_scored"""


def holdout_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction and residual of the unregularized three-factor model for every test rating."""
    inputs = Inputs(spark, data_dir)
    scored = fit_stored_ratings(inputs, penalty=0).scored(
        inputs.valid("holdout_ratings")
    )
    score_columns = [
        snap_to_zero(F.col(name)).alias(name) for name in ("prediction", "residual")
    ]
    return scored.select(*RATING_COLUMNS, *score_columns)


HOLDOUT_RESIDUALS_SQL = f"""
WITH {sql.TRAIN_AND_TEST}, {sql.scored_model(sql.THREE_FACTORS, [0])}
SELECT user_id, movie_id, rating, rated_at,
       {sql.snapped("prediction")} AS prediction, {sql.snapped("rating - fit_scored.prediction")} AS residual
FROM fit_scored"""


def rmse_with_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the regularized model on the full holdout set, reporting how many rows it cannot predict."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.score_with_coverage(
        fit_stored_ratings(inputs).predict(inputs.valid("holdout_ratings"))
    )


RMSE_WITH_COVERAGE_SQL = f"""
WITH {sql.TRAIN_AND_TEST}, {sql.scored_model(sql.THREE_FACTORS, [4.75], rows="holdout")}
SELECT count(*) AS n_rows, count(*) - count(prediction) AS n_unscored, {sql.RMSE} AS scored_rmse,
       CASE WHEN n_unscored = 0 THEN scored_rmse END AS rmse
FROM fit_scored"""


def cold_start_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the regularized model on cold-start users and movies, defaulting missing effects to 0."""
    inputs = Inputs(spark, data_dir)
    model = fit_stored_ratings(inputs)
    return diagnostics.score_with_fallback(
        model, inputs.valid("holdout_ratings"), inputs.table("movies")
    )


COLD_START_RMSE_SQL = f"""
WITH {sql.TRAIN_AND_TEST}, {sql.scored_model(sql.THREE_FACTORS, [4.75], rows="holdout")}
SELECT new_user, new_movie, count(*) AS n, {sql.RMSE} AS rmse, sqrt(avg(pow(rating - mu, 2))) AS mean_only_rmse
FROM (
    SELECT user_n IS NULL AS new_user, movie_n IS NULL AS new_movie, rating, (SELECT mu FROM fit_mean) AS mu,
           (SELECT mu FROM fit_mean) + list_sum([0, movie_effect, user_effect, year_effect]) AS prediction
    FROM fit_scored)
GROUP BY new_user, new_movie"""


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare regularized predictions with actual ratings per half-star bin, with RMSE before and after clipping."""
    inputs = Inputs(spark, data_dir)
    return diagnostics.compute_calibration(
        fit_stored_ratings(inputs).scored(inputs.valid("holdout_ratings"))
    )


PREDICTION_CALIBRATION_SQL = f"""
WITH {sql.TRAIN_AND_TEST}, {sql.scored_model(sql.THREE_FACTORS, [4.75])}
SELECT floor(round(prediction, 9) * 2) / 2 AS lower_edge, count(*) AS n, avg(prediction) AS mean_prediction,
       avg(rating) AS mean_rating, {sql.RMSE} AS rmse,
       sqrt(avg(pow(rating - least(5, greatest(0.5, prediction)), 2))) AS clipped_rmse
FROM fit_scored GROUP BY lower_edge"""


def approx_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the regularized model's test residuals."""
    inputs = Inputs(spark, data_dir)
    return sketches.estimate_residual_quantiles(
        fit_stored_ratings(inputs).scored(inputs.valid("holdout_ratings"))
    )

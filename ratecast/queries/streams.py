"""Streaming queries, each of which runs until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from ratecast.plans.training import train_model
from ratecast.queries import sql
from ratecast.scratch import new_scratch_path
from ratecast.streaming import effects, scoring, tables


def stream_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming rating lines into the table of ratings with titles and genres."""
    return tables.ingest_lines(
        spark, data_dir, new_scratch_path(spark, "stream_ingest_lines")
    )


STREAM_INGEST_LINES_SQL = f"""
WITH {sql.PARSED_RATING_LINES}
SELECT line_id, user_id, movie_id, rating, rated_at, title, genres
FROM parsed_rating_lines LEFT JOIN movies USING (movie_id) WHERE reason IS NULL"""


def stream_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest rating for each user-movie pair in the event stream."""
    return tables.track_latest_ratings(
        spark, data_dir, new_scratch_path(spark, "stream_latest_ratings")
    )


STREAM_LATEST_RATINGS_SQL = sql.latest("rating_feed")


def stream_movie_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the global mean and the regularized movie effects as events arrive."""
    return effects.track_movie_effects(
        spark, data_dir, new_scratch_path(spark, "stream_movie_effects")
    )


STREAM_MOVIE_EFFECTS_SQL = f"""
WITH {sql.EVENTS}, {sql.model(["movie"], [4.75], train="events_once")}
SELECT movie_id, n, (SELECT mu FROM fit_mean) AS mu, effect AS b_i FROM fit_movie"""


def stream_user_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the user effects as events arrive, holding the movie effects fixed."""
    return effects.track_user_effects(
        spark, data_dir, new_scratch_path(spark, "stream_user_effects")
    )


STREAM_USER_EFFECTS_SQL = f"""
WITH {sql.TRAIN}, {sql.EVENTS},
together AS (
    SELECT user_id, movie_id, rating, false AS is_event FROM train
    UNION ALL SELECT user_id, movie_id, rating, true FROM events_once),
{sql.scored_model(["movie"], [4.75], rows="together")}
SELECT user_id, count(*) FILTER (NOT is_event) AS n_stored, count(*) FILTER (is_event) AS n_events,
       sum(rating - prediction) / (count(*) + 4.75) AS b_u
FROM fit_scored WHERE prediction IS NOT NULL GROUP BY user_id HAVING n_events > 0"""


def stream_score_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the regularized model, then use it to score every incoming event."""
    output_dir = new_scratch_path(spark, "stream_score_ratings")
    train_model(spark, data_dir, f"{output_dir}/model")
    return scoring.score_ratings(spark, f"{output_dir}/model", data_dir, output_dir)


STREAM_SCORE_RATINGS_SQL = f"""
WITH {sql.TRAIN}, {sql.EVENTS}, {sql.scored_model(sql.THREE_FACTORS, [4.75], rows="events_once")}
SELECT event_id, user_id, movie_id, rating, prediction, rating - prediction AS residual FROM fit_scored"""


def stream_daily_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the regularized model, then monitor its daily RMSE and cold-start event count."""
    output_dir = new_scratch_path(spark, "stream_daily_rmse")
    train_model(spark, data_dir, f"{output_dir}/model")
    return scoring.monitor_daily_rmse(
        spark, f"{output_dir}/model", data_dir, output_dir
    )


STREAM_DAILY_RMSE_SQL = f"""
WITH {sql.TRAIN}, {sql.EVENTS}, {sql.scored_model(sql.THREE_FACTORS, [4.75], rows="events_once")}
SELECT make_timestamp(epoch_us(received_at))::DATE AS received_day, count(prediction) AS n_scored,
       count(*) - count(prediction) AS n_cold, {sql.RMSE} AS rmse
FROM fit_scored GROUP BY received_day"""

"""Streaming jobs that update effects incrementally. Each micro-batch adds its counts and sums to per-key totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.functions.metrics import double_literal, total
from ratecast.operators.effects import DEFAULT_PENALTY, MOVIE, USER, fit, shrunk_mean
from ratecast.operators.joins import HotKeys, attach
from ratecast.plans.stages import StageCache
from ratecast.sources.inputs import Inputs
from ratecast.sources.outputs import KeyedTable, Table
from ratecast.streaming.runner import (
    MicroBatch,
    Pace,
    read_deduplicated_events,
    run_stream,
)


def track_movie_effects(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    penalty: float = DEFAULT_PENALTY,
    publish_seconds: int = 60,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain ``movie_effects``: the global mean of all events so far and each movie's regularized effect.

    Each micro-batch is upserted into ``movie_totals``. A change in the mean affects every movie, including
    those without new events, so the effect table is recomputed from the totals every ``publish_seconds`` if
    they have changed, and when the stream ends.
    """
    totals_table = movie_totals(spark, output_dir)

    def process_batch(batch: MicroBatch) -> None:
        batch.upsert(
            totals_table,
            batch.rows.select(
                "movie_id", F.lit(1).alias("n"), F.col("rating").alias("sum")
            ),
        )

    def publish_effects() -> None:
        if commit := totals_table.latest():
            stage_cache = StageCache(
                spark, output_dir, {**commit.note, "penalty": penalty}
            )
            stage_cache.table(
                "movie_effects",
                lambda: _compute_movie_effects(totals_table.read(commit), penalty),
            )

    events = read_deduplicated_events(
        Inputs(spark, input_dir), pace, "movie_id", "rating"
    )
    run_stream(
        events, output_dir, pace, process_batch, publish_effects, publish_seconds
    )
    return Table(spark, f"{output_dir}/movie_effects").read()


def track_user_effects(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    penalty: float = DEFAULT_PENALTY,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert the effects of users with new events, including new users, into ``user_effects``.

    The first run fits the mean and the movie effects on the stored ratings and saves them as
    ``frozen_model``; later runs reuse that model and its penalty. Events for movies not in the model are skipped.
    """
    inputs = Inputs(spark, input_dir)
    model = StageCache(spark, output_dir, {}).model(
        "frozen_model",
        lambda: fit(
            inputs.check("ratings").valid("ratings"),
            factors=[MOVIE, USER],
            penalty=penalty,
        ),
    )
    effects = user_effects(spark, output_dir)
    stored_sum = F.col(USER.effect) * (F.col("n") + model.penalty)

    def process_batch(batch: MicroBatch) -> None:
        lookups = model.narrowed_to(batch.rows, batch.n_rows).tables
        hot_keys = HotKeys(batch.rows)
        residual = F.col("rating") - double_literal(model.mu) - F.col(MOVIE.effect)
        matched_events = attach(
            batch.rows, lookups[MOVIE].select(MOVIE.effect), "inner", hot_keys
        )
        updates = matched_events.groupBy("user_id").agg(
            F.count("*").alias("n_events"), F.sum(residual).alias("event_sum")
        )
        stored = lookups[USER].select(
            F.col("n").alias("n_stored"), stored_sum.alias("stored_sum")
        )
        batch.upsert(
            effects,
            attach(updates, stored, hot=hot_keys)
            .fillna(0)
            .withColumn("penalty", double_literal(model.penalty)),
        )

    run_stream(
        read_deduplicated_events(inputs, pace, "user_id", "movie_id", "rating"),
        output_dir,
        pace,
        process_batch,
    )
    return effects.read().select("user_id", "n_stored", "n_events", USER.effect)


def user_effects(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table maintained by :func:`track_user_effects`, with its penalty. Safe to read while streaming."""
    return KeyedTable(
        spark, f"{output_dir}/user_effects", ["user_id"], _merge_user_events
    )


def movie_totals(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of per-movie counts and sums maintained by :func:`track_movie_effects`."""
    return KeyedTable(
        spark, f"{output_dir}/movie_totals", ["movie_id"], _merge_movie_totals
    )


def _merge_movie_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("movie_id").agg(
        total("n").alias("n"), F.sum("sum").alias("sum")
    )


def _compute_movie_effects(totals: DataFrame, penalty: float) -> DataFrame:
    n = F.col("n")
    mu = double_literal(totals.agg(F.sum("sum") / F.sum("n")).first()[0])
    effect = shrunk_mean(F.col("sum") / n - mu, n, penalty)
    return totals.select("movie_id", n, mu.alias("mu"), effect.alias(MOVIE.effect))


def _merge_user_events(rows: DataFrame) -> DataFrame:
    """Sum each user's event totals and recompute the effect. The stored values are identical across a user's rows."""
    stored_aggs = [
        F.max(name).alias(name) for name in ("n_stored", "stored_sum", "penalty")
    ]
    event_aggs = [F.sum(name).alias(name) for name in ("n_events", "event_sum")]
    effect = (F.col("stored_sum") + F.col("event_sum")) / (
        F.col("n_stored") + F.col("n_events") + F.col("penalty")
    )
    return (
        rows.groupBy("user_id")
        .agg(*stored_aggs, *event_aggs)
        .withColumn(USER.effect, effect)
    )

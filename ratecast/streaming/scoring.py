"""Streaming jobs that score incoming ratings with a saved model.

The first run snapshots the model to ``frozen_model`` in its output directory, and later runs reuse that snapshot.
A table therefore never mixes results from two models, even if the saved model is replaced between runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.functions.features import timestamp_to_utc_date
from ratecast.functions.metrics import pooled_rmse
from ratecast.operators.effects import AGE, AdditiveModel
from ratecast.schemas import INPUT_SCHEMAS
from ratecast.sources.inputs import Inputs
from ratecast.sources.models import load_model, save_model
from ratecast.sources.outputs import KeyedTable, Table
from ratecast.streaming.runner import (
    MicroBatch,
    Pace,
    read_deduplicated_events,
    run_stream,
)


def score_ratings(
    spark: SparkSession,
    model_dir: str,
    input_dir: str,
    output_dir: str,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append each event once to ``scored_events`` with its prediction and residual (null for cold-start events)."""
    model = _load_model_snapshot(spark, model_dir, output_dir)
    scored_table = Table(spark, f"{output_dir}/scored_events")

    def write_batch(batch: MicroBatch) -> None:
        columns = [
            "event_id",
            "user_id",
            "movie_id",
            "rating",
            "prediction",
            "residual",
        ]
        batch.append(scored_table, _compute_residuals(model, batch).select(columns))

    run_stream(
        _read_scoring_events(model, Inputs(spark, input_dir), pace),
        output_dir,
        pace,
        write_batch,
    )
    return scored_table.read()


def monitor_daily_rmse(
    spark: SparkSession,
    model_dir: str,
    input_dir: str,
    output_dir: str,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert the model's RMSE and cold-start event count into ``daily_scores``, per UTC day of receipt.

    Days are never finalized, so an event updates its day no matter how late it arrives.
    """
    model = _load_model_snapshot(spark, model_dir, output_dir)
    daily_table = daily_scores(spark, output_dir)
    residual = F.col("residual")

    def write_batch(batch: MicroBatch) -> None:
        events = _compute_residuals(model, batch).select(
            timestamp_to_utc_date(F.col("received_at")).alias("received_day"),
            residual.isNotNull().cast("bigint").alias("n_scored"),
            residual.isNull().cast("bigint").alias("n_cold"),
            (residual * residual).alias("squared_error"),
        )
        batch.upsert(daily_table, events)

    run_stream(
        _read_scoring_events(model, Inputs(spark, input_dir), pace, "received_at"),
        output_dir,
        pace,
        write_batch,
    )
    return daily_table.read().drop("squared_error")


def daily_scores(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table maintained by :func:`monitor_daily_rmse`. It can be read while the stream runs."""
    return KeyedTable(
        spark, f"{output_dir}/daily_scores", ["received_day"], _merge_daily_metrics
    )


def _load_model_snapshot(
    spark: SparkSession, model_dir: str, output_dir: str
) -> AdditiveModel:
    snapshot_table = Table(spark, f"{output_dir}/frozen_model")
    if not snapshot_table.latest():
        save_model(load_model(Table(spark, model_dir)), snapshot_table)
    return load_model(snapshot_table)


def _read_scoring_events(
    model: AdditiveModel, inputs: Inputs, pace: Pace, *columns: str
) -> DataFrame:
    keys = ["rated_at" if factor == AGE else factor.key for factor in model.tables]
    required = {"user_id", "movie_id", "rating", *keys, *columns}
    return read_deduplicated_events(
        inputs,
        pace,
        *[name for name in INPUT_SCHEMAS["rating_feed"].names if name in required],
    )


def _compute_residuals(model: AdditiveModel, batch: MicroBatch) -> DataFrame:
    return model.narrowed_to(batch.rows, batch.n_rows).residuals(batch.rows)


def _merge_daily_metrics(rows: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("n_scored", "n_cold", "squared_error")]
    daily_totals = rows.groupBy("received_day").agg(*sums)
    return daily_totals.withColumn(
        "rmse", pooled_rmse(F.col("squared_error"), F.col("n_scored"))
    )

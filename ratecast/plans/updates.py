"""Apply incremental updates to stored tables and refresh the saved model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.functions.features import timestamp_to_utc_date
from ratecast.operators.effects import fit
from ratecast.operators.merges import (
    INSERTED,
    UNCHANGED,
    latest_ratings,
    latest_with_outcome,
    merge_catalogue,
)
from ratecast.plans.datasets import quarantine_ratings
from ratecast.plans.ingest import load_catalogue_export
from ratecast.plans.stages import StageCache
from ratecast.schemas import PAIR_COLUMNS, RATING_COLUMNS
from ratecast.scratch import materialize
from ratecast.sources.inputs import Inputs
from ratecast.sources.models import read_model_params, read_model_rows
from ratecast.sources.outputs import KeyedTable, Table
from ratecast.sources.text import SEPARATOR

# Date formats that derive a delivery period from the UTC date an event was received.
DELIVERY_FORMATS = {"day": "yyyy-MM-dd", "month": "yyyy-MM", "year": "yyyy"}


def upsert_ratings(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Upsert the feed into ``merged_ratings``, which holds one rating per user and movie.

    The first run initializes the table from the stored ratings, and ``outcome`` records each row's change
    from that baseline. The upsert is idempotent. Invalid events go to ``rejected_rating_feed``.
    """
    inputs = Inputs(spark, input_dir).check("ratings", "rating_feed")
    ratings_table = merged_ratings(spark, output_dir)
    if not ratings_table.latest():
        ratings_table.upsert(
            inputs.valid("ratings").withColumn("outcome", F.lit(UNCHANGED))
        )
    quarantine_ratings(inputs, "rating_feed", output_dir)
    ratings_table.upsert(
        inputs.valid("rating_feed").withColumn("outcome", F.lit(INSERTED))
    )
    return ratings_table.read()


def upsert_catalogue(
    spark: SparkSession, input_dir: str, output_dir: str, separator: str = SEPARATOR
) -> DataFrame:
    """Upsert a catalogue export into ``movies``.

    The first run starts from the stored catalogue, and ``outcome`` records each row's change from that
    baseline. The upsert is idempotent. Lines without a valid id go to ``rejected_movie_lines``.
    """
    catalogue = Table(spark, f"{output_dir}/movies")
    if catalogue.latest():
        current = catalogue.read()
    else:
        current = (
            Inputs(spark, input_dir)
            .check("movies")
            .table("movies")
            .withColumn("outcome", F.lit(UNCHANGED))
        )
    return catalogue.replace(
        merge_catalogue(
            current, load_catalogue_export(spark, input_dir, output_dir, separator)
        )
    )


def refresh_model(
    spark: SparkSession, input_dir: str, output_dir: str, delivery: str = "month"
) -> DataFrame:
    """Upsert the feed into ``current_ratings`` in daily, monthly or yearly batches, then refit and replace ``model``.

    The first run initializes both from the stored ratings. Each batch is committed separately with a checksum,
    so later runs apply only new or changed batches. A change to the global mean shifts every effect, so
    the model is fully refitted with its saved parameters: once per run, and only if it is stale.
    """
    if delivery not in DELIVERY_FORMATS:
        raise ValueError(
            f"a delivery is one of {', '.join(DELIVERY_FORMATS)}, got {delivery!r}"
        )
    inputs = Inputs(spark, input_dir).check("ratings", "rating_feed", "movies")
    ratings_table, model_table = load_or_init_state(inputs, output_dir)

    feed = inputs.valid("rating_feed").withColumn(
        "delivery", _format_delivery_period(delivery)
    )
    checksum_expr = F.concat_ws(":", F.count("*"), F.bit_xor(F.xxhash64("event_id")))
    applied_checksums = ratings_table.note()
    pending = sorted(
        dict(feed.groupBy("delivery").agg(checksum_expr).collect()).items()
        - applied_checksums.items()
    )
    if pending:
        # Partition by delivery so each upsert scans only its own events.
        pending_events = feed.filter(
            F.col("delivery").isin([period for period, _ in pending])
        ).select(*RATING_COLUMNS, "delivery")
        feed = materialize(pending_events, partition_by="delivery")
    for period, checksum in pending:
        applied_checksums = applied_checksums | {period: checksum}
        ratings_table.upsert(
            feed.filter(F.col("delivery") == period), applied_checksums
        )
    _refit_if_stale(inputs, output_dir, ratings_table, model_table)
    return read_model_rows(model_table)


def load_or_init_state(inputs: Inputs, state_dir: str) -> tuple[KeyedTable, Table]:
    """Return the ``current_ratings`` and ``model`` tables, initializing missing ones from the stored ratings."""
    ratings_table = current_ratings(inputs.spark, state_dir)
    model_table = Table(inputs.spark, f"{state_dir}/model")
    if not ratings_table.latest():
        stored_ratings = inputs.valid("ratings")
        ratings_table.append(latest_ratings(stored_ratings, stored_ratings.count()))
    if not model_table.latest():
        _refit_if_stale(inputs, state_dir, ratings_table, model_table)
    return ratings_table, model_table


def merged_ratings(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table maintained by :func:`upsert_ratings`."""
    return KeyedTable(
        spark, f"{output_dir}/merged_ratings", PAIR_COLUMNS, latest_with_outcome
    )


def current_ratings(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of latest ratings per user and movie, maintained by :func:`refresh_model` or a streaming job."""
    return KeyedTable(
        spark, f"{output_dir}/current_ratings", PAIR_COLUMNS, latest_ratings
    )


def _refit_if_stale(
    inputs: Inputs, state_dir: str, ratings_table: KeyedTable, model_table: Table
) -> None:
    stage = StageCache.reading(inputs, ("movies",), state_dir).having(
        deliveries=ratings_table.note()
    )
    model_params = read_model_params(model_table) if model_table.latest() else ()
    if not stage.is_finished("model"):
        stage.model(
            "model",
            lambda: fit(ratings_table.compact(), inputs.table("movies"), *model_params),
        )


def _format_delivery_period(delivery: str) -> Column:
    return F.date_format(
        timestamp_to_utc_date(F.col("received_at")), DELIVERY_FORMATS[delivery]
    )

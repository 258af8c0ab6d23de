"""Run streaming queries with exactly-once writes to their output tables.

Spark replays the last micro-batch on restart. Each table records its last committed batch id in the same
commit as that batch's rows, and skips the replay.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ratecast.errors import IntegrityError
from ratecast.functions.features import on_scale
from ratecast.session import with_settings
from ratecast.sources.inputs import Inputs
from ratecast.sources.outputs import KeyedTable, Table

# Keep streaming state on disk instead of the executor heap, unless the session overrides these settings.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Coalesce small micro-batches to avoid writing a tiny file per state partition.
MIN_ROWS_PER_TASK = 50_000

_STREAM_START_LOCK = Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a stream. By default it processes all available files and then stops.

    With ``follow_seconds`` it keeps running and polls for new files at that interval.
    """

    files_per_batch: int | None = None
    follow_seconds: int | None = None


@dataclass(frozen=True)
class MicroBatch:
    """A cached micro-batch with idempotent append and upsert operations."""

    rows: DataFrame
    n_rows: int
    stream_id: str
    batch_id: int

    def append(self, table: Table, df: DataFrame) -> None:
        if self._is_new_to(table):
            table.append(df, self._note())

    def upsert(self, table: KeyedTable, df: DataFrame) -> None:
        if self._is_new_to(table):
            table.upsert(df, self._note())

    def _note(self) -> dict:
        return {"stream_id": self.stream_id, "batch_id": self.batch_id}

    def _is_new_to(self, table: Table) -> bool:
        last_commit = table.note()
        if (
            last_commit.get("stream_id")
            and self.stream_id
            and last_commit["stream_id"] != self.stream_id
        ):
            raise IntegrityError(
                f"{table.path} was filled from another checkpoint; its rows would be doubled"
            )
        return not last_commit or self.batch_id > last_commit["batch_id"]


def read_valid_events(inputs: Inputs, pace: Pace) -> DataFrame:
    """Stream the feed events whose rating is on the star scale, including redelivered duplicates."""
    return inputs.stream("rating_feed", pace.files_per_batch).filter(
        on_scale(F.col("rating"))
    )


def read_deduplicated_events(inputs: Inputs, pace: Pace, *columns: str) -> DataFrame:
    """Stream valid events deduplicated by ``event_id``, selecting only that id and ``columns``.

    Duplicates can arrive arbitrarily late, so there is no watermark: the state store holds every event id, and
    nothing else, distributed evenly across the shuffle partitions. Spark would shuffle all duplicates of an event
    to the same task, so each task first deduplicates locally. This uses Arrow because streaming has no built-in
    way to do it without a second state store as large as the first.
    """
    events = read_valid_events(inputs, pace).select("event_id", *columns)
    return events.mapInArrow(_deduplicate_batches, events.schema).dropDuplicates(
        ["event_id"]
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(batch["event_id"].to_numpy(), return_index=True)
        yield batch.take(first_indices)


def run_stream(
    stream: DataFrame,
    output_dir: str,
    pace: Pace,
    write_batch: Callable[[MicroBatch], None],
    publish: Callable[[], None] = lambda: None,
    publish_seconds: int = 60,
) -> None:
    """Call ``write_batch`` for each micro-batch, checkpointing the stream under ``output_dir``.

    ``publish`` is for work that is too expensive to repeat for every micro-batch. It is called every
    ``publish_seconds`` while the stream runs, and once more when it ends.
    """
    spark = stream.sparkSession
    # Spark disables adaptive query execution for stateful streams, although processing a cached batch is stateless.
    aqe_settings = {
        "spark.sql.adaptive.enabled": spark.conf.get("spark.sql.adaptive.enabled")
    }

    def process_batch(df: DataFrame, batch_id: int) -> None:
        stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        try:
            n_rows = df.persist().count()
            with with_settings(df.sparkSession, aqe_settings):
                write_batch(
                    MicroBatch(
                        df.coalesce(n_rows // MIN_ROWS_PER_TASK + 1),
                        n_rows,
                        stream_id,
                        batch_id,
                    )
                )
        finally:
            df.unpersist()

    trigger = (
        {"processingTime": f"{pace.follow_seconds} seconds"}
        if pace.follow_seconds
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    )
    query = _start_query(spark, writer.trigger(**trigger))
    try:
        while not query.awaitTermination(publish_seconds):
            publish()
    finally:
        query.stop()
    if not any(progress.numInputRows for progress in query.recentProgress):
        # No input arrived: write an empty batch, numbered before the first real one, to create any missing tables.
        write_batch(
            MicroBatch(
                spark.createDataFrame([], stream.schema), 0, stream_id="", batch_id=-1
            )
        )
    publish()


def _start_query(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start the query with the state store defaults, set only temporarily since it copies settings at startup."""
    with _STREAM_START_LOCK, with_settings(
        spark,
        {
            name: spark.conf.get(name, value)
            for name, value in STATE_STORE_DEFAULTS.items()
        },
    ):
        return writer.start()

"""Intermediate results in the shared folder that ``spark.checkpoint.dir`` names.

A result that is read more than once is stored there, which cuts its lineage and outlives any executor.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratecast.errors import RatecastError
from ratecast.files import SharedPath
from ratecast.schemas import PAIR_COLUMNS


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors, setting it as the checkpoint directory if none is set.

    Only a local session may leave it unconfigured, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    root_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RatecastError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root_dir = tempfile.mkdtemp(prefix="ratecast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root_dir)
    return root_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/ratecast/{prefix}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession, prefix: str = "scratch") -> str:
    """Create an empty scratch directory that is deleted when the application exits, and return its path."""
    path = SharedPath(spark, new_scratch_path(spark, prefix))
    path.create_folder()
    path.remove_at_exit()
    return path.location


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` as Parquet and read them back. The result is valid until the application exits.

    This suits large tables: later scans benefit from column pruning, and the optimizer gets accurate size
    statistics. Filters on the ``partition_by`` column use partition pruning.
    """
    return _write_and_scan(rows, create_scratch_dir(rows.sparkSession), partition_by)


class IterationStateStore:
    """Persists each iteration's state as :func:`materialize` does, and deletes older states.

    Only the latest ``keep`` states remain readable.
    """

    def __init__(self, keep: int = 1):
        self._keep = keep
        self._folders: list[SharedPath] = []

    def __call__(self, rows: DataFrame) -> DataFrame:
        self._folders.append(
            SharedPath(rows.sparkSession, create_scratch_dir(rows.sparkSession))
        )
        persisted_df = _write_and_scan(rows, self._folders[-1].location)
        while len(self._folders) > self._keep:
            self._folders.pop(0).remove()
        return persisted_df


def choose_compression(rows: DataFrame) -> str | None:
    """Return ``"zstd"`` if ``rows`` has user and movie IDs and the session sets no Parquet codec, else ``None``.

    zstd compresses these tables much better than Snappy.
    """
    codec_unset = (
        rows.sparkSession.conf.get("spark.sql.parquet.compression.codec", None) is None
    )
    return "zstd" if codec_unset and set(PAIR_COLUMNS) <= set(rows.columns) else None


def _write_and_scan(
    rows: DataFrame, empty_dir: str, partition_by: str | None = None
) -> DataFrame:
    rows.write.parquet(
        empty_dir,
        mode="append",
        partitionBy=partition_by,
        compression=choose_compression(rows),
    )
    persisted_df = rows.sparkSession.read.schema(rows.schema).parquet(empty_dir)
    return persisted_df.select(*rows.columns) if partition_by else persisted_df


def checkpoint(rows: DataFrame) -> DataFrame:
    """Persist ``rows`` as a reliable checkpoint, which is cheaper for tables that are always read in full.

    A checkpoint keeps the size estimate of its plan, and joins multiply estimates. A loop that joins a table
    with one derived from it must therefore call :func:`materialize` once per iteration.
    """
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def persist_with_metrics(
    persist_fn: Callable[[DataFrame], DataFrame], rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Apply :func:`materialize` or :func:`checkpoint`, and collect aggregate metrics during the write.

    The metrics are computed in the job's final stage, where Spark counts each partition once even if its task
    is retried.
    """
    observation = Observation()
    persisted_df = persist_fn(
        rows.observe(
            observation, *[expr.alias(name) for name, expr in measures.items()]
        )
    )
    return persisted_df, observation.get


def create_small_df(
    spark: SparkSession, rows: Iterable[Iterable[Any]], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as a parameter grid, via Arrow so it is scanned without a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )

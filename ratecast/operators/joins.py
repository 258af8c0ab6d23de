"""Size- and skew-aware joins between a large DataFrame and a lookup table with one row per key.

Lookup tables (the catalogue, movie and user effects) grow with the data, so their size is measured. A table
is broadcast only if it fits within ``spark.sql.autoBroadcastJoinThreshold``. Otherwise both sides are
shuffled, and keys with too many rows for one task are salted across several tasks.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from ratecast.scratch import checkpoint, persist_with_metrics
from ratecast.session import broadcast_limit, get_shuffle_partitions

FIELD_BYTES = 8
ROW_OVERHEAD_BYTES = 16
# Maximum lookup size per task for a shuffle hash join, which avoids sorting the large side.
MAX_HASHED_BYTES = 64 << 20


@dataclass(frozen=True)
class LookupTable:
    """A table with one row per ``key``, together with its metrics.

    ``bounded`` indicates that the key has a small fixed domain, such as a four-digit year.
    """

    rows: DataFrame
    key: str
    measures: Mapping[str, Any]
    bounded: bool = False

    @classmethod
    def of_numbers(cls, rows: DataFrame, key: str, n_keys: int) -> LookupTable:
        """Wrap stored rows whose count is already known. Keys must be non-null and all columns fixed-width."""
        return cls(rows, key, {"_n_keys": n_keys, "_n_null_keys": 0})

    @property
    def n_keys(self) -> int:
        return self.measures["_n_keys"]

    @property
    def has_null_key(self) -> bool:
        return self.measures["_n_null_keys"] > 0

    @property
    def size_bytes(self) -> int:
        columns = self.rows.columns
        fixed_bytes = self.n_keys * (ROW_OVERHEAD_BYTES + FIELD_BYTES * len(columns))
        return fixed_bytes + sum(
            self.measures.get(f"_bytes_{name}") or 0 for name in columns
        )

    @property
    def fits_broadcast(self) -> bool:
        return self.bounded or self.size_bytes <= broadcast_limit(
            self.rows.sparkSession
        )

    def select(self, *columns: Column | str) -> LookupTable:
        """Select the key and ``columns``. Do not rename strings or arrays: their sizes are tracked by column name."""
        return replace(self, rows=self.rows.select(self.key, *columns))

    def drop(self, *columns: str) -> LookupTable:
        return replace(self, rows=self.rows.drop(*columns))

    def narrowed_to(self, rows: DataFrame, n_rows: int) -> LookupTable:
        """Filter to the keys in ``rows`` when ``n_rows`` is small, to avoid shuffling a large lookup table."""
        can_broadcast_keys = n_rows * (
            ROW_OVERHEAD_BYTES + FIELD_BYTES
        ) <= broadcast_limit(rows.sparkSession)
        if (
            self.fits_broadcast
            or self.has_null_key
            or not can_broadcast_keys
            or dict(rows.dtypes).get(self.key) != "bigint"
        ):
            return self
        filtered_df = self.rows.join(
            F.broadcast(rows.select(self.key)), self.key, "left_semi"
        )
        return replace(
            self,
            rows=filtered_df,
            measures={**self.measures, "_n_keys": min(n_rows, self.n_keys)},
        )


def materialize_lookup(
    rows: DataFrame, key: str, bounded: bool = False, **measures: Column
) -> LookupTable:
    """Checkpoint a lookup table, collecting its size and any additional ``measures`` during the write."""
    checkpointed_df, metrics = persist_with_metrics(
        checkpoint, rows, **_build_size_metrics(rows, key), **measures
    )
    return LookupTable(checkpointed_df, key, metrics, bounded)


def build_lookup_from_stored(
    rows: DataFrame, key: str, bounded: bool = False, **measures: Column
) -> LookupTable:
    """Build a lookup table from already stored rows, computing its metrics in a single scan."""
    metric_exprs = {**_build_size_metrics(rows, key), **measures}
    metrics = (
        rows.agg(*[expr.alias(name) for name, expr in metric_exprs.items()])
        .collect()[0]
        .asDict()
    )
    return LookupTable(rows, key, metrics, bounded)


def _build_size_metrics(rows: DataFrame, key: str) -> dict[str, Column]:
    metrics = {"_n_keys": F.count("*"), "_n_null_keys": F.count_if(F.isnull(key))}
    for field in rows.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            metrics[f"_bytes_{field.name}"] = F.sum(F.octet_length(field.name))
        elif isinstance(field.dataType, ArrayType):
            metrics[f"_bytes_{field.name}"] = F.sum(
                F.array_size(field.name)
            ) * _estimate_type_bytes(field.dataType.elementType)
        elif isinstance(field.dataType, StructType):
            metrics[f"_bytes_{field.name}"] = F.count(
                field.name
            ) * _estimate_type_bytes(field.dataType)
    return metrics


def _estimate_type_bytes(data_type: DataType) -> int:
    """Estimate the size in bytes of a number, or of a numeric struct including its null bitmap and pointer."""
    return FIELD_BYTES * (
        len(data_type) + 2 if isinstance(data_type, StructType) else 1
    )


class HotKeys:
    """Detects and caches the skewed key values of a large table that would overload a single task.

    Detection uses exact counts when they are already available and a sample otherwise. It affects only how rows
    are distributed across tasks, never the results. A key is hot if it has more than ``1 / slots`` of the rows;
    ``slots`` defaults to a small multiple of the shuffle partition count.
    """

    SAMPLE_FRACTION = 0.01
    MIN_SAMPLED_ROWS = 10
    SALTS_PER_PARTITION = 4

    def __init__(self, rows: DataFrame, slots: int | None = None):
        self.rows = rows
        self._slots = slots
        self._counted: dict[str, tuple[LookupTable, int]] = {}
        self._salts: dict[str, dict[int, int]] = {}

    def use_counts(self, counts: LookupTable, n_rows: int) -> HotKeys:
        """Use the exact per-key row counts in column ``n`` of ``counts`` instead of sampling."""
        self._counted[counts.key] = counts, n_rows
        return self

    def has_any(self, key: str) -> bool:
        """Return whether any value of the key is hot."""
        if key not in self._salts:
            self._salts[key] = self._find(key)
        return bool(self._salts[key])

    def salt_count(self, key: str) -> Column:
        """Return the number of salts for a key value: proportional to its row count if hot, otherwise 1."""
        if not self.has_any(key):
            return F.lit(1)
        salt_counts = self._salts[key]
        hashes = ", ".join(f"{key_hash}L" for key_hash in salt_counts)
        entries = ", ".join(
            f"{key_hash}L, {count}" for key_hash, count in salt_counts.items()
        )
        return F.expr(
            f"if(xxhash64(`{key}`) IN ({hashes}), map({entries})[xxhash64(`{key}`)], 1)"
        )

    def salted(self, rows: DataFrame, key: str) -> DataFrame:
        """Add a ``_salt`` column.

        The salt is a hash of the row's id columns and partition id. The partition id spreads exact duplicates, and
        both are stable across task retries. Hashing more columns would mean reading and shuffling them just for this.
        """
        id_columns = [name for name in rows.columns if name.endswith("_id")]
        return rows.withColumn(
            "_salt",
            F.pmod(F.hash(F.spark_partition_id(), *id_columns), self.salt_count(key)),
        )

    def cluster(self, rows: DataFrame, key: str) -> DataFrame:
        """Repartition by ``key``, spreading hot keys across several partitions."""
        return self.salted(rows, key).repartition(key, "_salt").drop("_salt")

    def partition_for_joins(self, rows: DataFrame, key: str) -> DataFrame:
        """Salt and repartition as :func:`attach` would. Joins on ``key`` do not reshuffle the result if cached."""
        return self.salted(rows, key).repartition(
            get_shuffle_partitions(rows.sparkSession), key, "_salt"
        )

    def _find(self, key: str) -> dict[int, int]:
        """Map hot key hashes to salt counts. Each has over ``1 / slots`` of the rows, so fewer than ``slots`` exist."""
        slots = (
            self._slots
            or get_shuffle_partitions(self.rows.sparkSession) * self.SALTS_PER_PARTITION
        )
        top_counts, n_rows = (
            self._largest_counted if key in self._counted else self._largest_sampled
        )(key, slots)
        return {
            key_hash: math.ceil(slots * n / n_rows)
            for key_hash, n in top_counts.items()
            if slots * n > n_rows
        }

    def _largest_counted(self, key: str, slots: int) -> tuple[dict[int, int], int]:
        counts, n_rows = self._counted[key]
        hot_keys_df = counts.rows.filter(F.col("n") > n_rows / slots).select(
            F.xxhash64(key), "n"
        )
        return dict(hot_keys_df.orderBy(F.desc("n")).take(slots)), n_rows

    def _largest_sampled(self, key: str, slots: int) -> tuple[dict[int, int], int]:
        sample_df = self.rows.sample(self.SAMPLE_FRACTION, seed=0).select(
            F.xxhash64(key).alias("key_hash")
        )
        counts_df = (
            sample_df.rollup("key_hash")
            .count()
            .filter(F.col("count") >= self.MIN_SAMPLED_ROWS)
        )
        top_counts = dict(counts_df.orderBy(F.desc("count")).take(slots + 1))
        return top_counts, top_counts.pop(None, 0)


def attach(
    rows: DataFrame, table: LookupTable, how: str = "left", hot: HotKeys | None = None
) -> DataFrame:
    """Join ``rows`` with a lookup table on its key, using null-safe equality.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. When chaining joins, pass the ``hot``
    keys of the source table so that no join is executed just for sampling.
    """
    lookup_df = table.rows.withColumnRenamed(table.key, "_key")
    left_key = F.col(table.key)
    right_key = F.col("_key")
    join_condition = (
        left_key.eqNullSafe(right_key) if table.has_null_key else left_key == right_key
    )
    if table.fits_broadcast:
        return rows.join(F.broadcast(lookup_df), join_condition, how).drop("_key")

    if hot is None or table.key not in hot.rows.columns:
        hot = HotKeys(rows)
    salts = F.explode(F.sequence(F.lit(0), hot.salt_count(table.key) - 1))
    lookup_df = table.rows.withColumn("_key_salt", salts).withColumnRenamed(
        table.key, "_key"
    )
    if table.size_bytes <= MAX_HASHED_BYTES * get_shuffle_partitions(rows.sparkSession):
        lookup_df = lookup_df.hint("shuffle_hash")
    salted_df = rows if "_salt" in rows.columns else hot.salted(rows, table.key)
    joined_df = salted_df.join(
        lookup_df, join_condition & (F.col("_salt") == F.col("_key_salt")), how
    )
    return joined_df.drop("_key", "_salt", "_key_salt")


def get_distinct_keys(rows: DataFrame, key: str) -> LookupTable:
    """Return the distinct values of ``key`` as a lookup table."""
    return materialize_lookup(rows.select(key).distinct(), key)


def filter_by_keys(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` appears in ``keys``, which may contain duplicates."""
    return attach(rows, get_distinct_keys(keys, key), "left_semi")

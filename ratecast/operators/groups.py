"""Shuffle whole rating tables as compressed Arrow payloads into partitions of bounded size.

A narrow row takes about twice as much space in Spark's shuffle as in a payload, and Spark spills when a partition
exceeds task memory. Here the partition count scales with the row count, so each partition fits in memory. Hot keys
are salted across several partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ratecast.operators.joins import HotKeys, LookupTable, attach
from ratecast.operators.parcels import count_blocks, seal, seal_groups, unseal

ROWS_PER_GROUP = 2_000_000
ROWS_PER_BATCH = 20_000

Batches = Iterator[pa.RecordBatch]


class KeyPartitioner:
    """Partitions ``source`` (about ``n_rows`` rows), or any table with one row per source row, by ``key``."""

    def __init__(self, source: DataFrame, key: str, n_rows: int):
        self._key = key
        self._n = count_blocks(
            n_rows, ROWS_PER_GROUP, source.sparkSession.sparkContext.defaultParallelism
        )
        self._hot = HotKeys(source, slots=2 * self._n)
        # Data that fits in one partition does not justify the Python serialization overhead.
        self.are_needed = n_rows > ROWS_PER_GROUP

    def is_split(self) -> Column:
        """Return whether a row's key is salted across several partitions."""
        return self._hot.salt_count(self._key) > 1

    def apply(
        self,
        rows: DataFrame,
        columns: Sequence[str],
        work: Callable[[Batches], Batches],
        schema: StructType,
    ) -> DataFrame:
        """Apply ``work`` to the selected ``columns`` of each partition, with rows sorted by key."""
        assigned_df = self._addressed(self._hot.salted(rows, self._key), columns)
        return self._shuffle(assigned_df).mapInArrow(
            partial(_process_group, self._key, work), schema
        )

    def reduce(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        combine: Callable[[pa.Table], pa.Table],
    ) -> DataFrame:
        """Reduce to one row per combination of ``keys``, which must include the partition key.

        ``combine`` performs this reduction on an Arrow table and must preserve its columns. It also runs map-side.
        """
        salted_df = rows.withColumn(
            "_salt", F.pmod(F.hash(*keys), self._hot.salt_count(self._key))
        )
        payloads_df = self._shuffle(self._addressed(salted_df, rows.columns), combine)
        return payloads_df.mapInArrow(
            partial(_process_group, self._key, iter, combine=combine), rows.schema
        )

    def attach(self, rows: DataFrame, lookup: LookupTable) -> DataFrame:
        """Left join as in :func:`ratecast.operators.joins.attach`. Every column of ``rows`` is shuffled."""
        if lookup.fits_broadcast or not self.are_needed:
            return attach(rows, lookup)
        key = self._key
        lookup_fields = [
            StructField(field.name, field.dataType)
            for field in lookup.rows.drop(key).schema
        ]

        def join_partition(payloads: pa.Table, right: pa.Table) -> pa.Table:
            if not len(payloads):
                return pa.table({})
            left = _sort_by_key(_deserialize_tables(payloads["parcel"]), key)
            match_indices = pc.index_in(left[key], right[key].combine_chunks())
            for field in lookup_fields:
                left = left.append_column(
                    field.name, right[field.name].take(match_indices)
                )
            return pa.Table.from_batches(left.to_batches(ROWS_PER_BATCH))

        payloads_df = self._shuffle(
            self._addressed(self._hot.salted(rows, key), rows.columns)
        )
        lookup_df = lookup.rows.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), self._hot.salt_count(key) - 1))
        )
        lookup_df = self._addressed(lookup_df, lookup.rows.columns).repartitionById(
            self._n, "_group"
        )
        cogrouped = payloads_df.groupBy("_group").cogroup(lookup_df.groupBy("_group"))
        return cogrouped.applyInArrow(
            join_partition, StructType([*rows.schema, *lookup_fields])
        )

    def _addressed(self, salted_df: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Assign partition ids. The key is hashed as a string so both join sides agree regardless of integer width."""
        partition_id = F.pmod(
            F.xxhash64(F.col(self._key).cast("string")) % self._n + F.col("_salt"),
            F.lit(self._n),
        )
        return salted_df.select(partition_id.cast("int").alias("_group"), *columns)

    def _shuffle(
        self,
        assigned_df: DataFrame,
        combine: Callable[[pa.Table], pa.Table] | None = None,
    ) -> DataFrame:
        def serialize_batches(batches: Batches) -> Batches:
            if combine:
                batches = (
                    combined
                    for batch in batches
                    for combined in combine(pa.table(batch)).to_batches()
                )
            return seal_groups(["_group"], None, batches, _serialize_table)

        return assigned_df.mapInArrow(
            serialize_batches, "_group int, parcel binary"
        ).repartitionById(self._n, "_group")


def first_of_each(
    rows: pa.Table, keys: Sequence[str], summed: Sequence[str] = ()
) -> pa.Table:
    """Deduplicate by ``keys`` within a task, keeping the first row and summing the ``summed`` columns."""
    grouped = rows.append_column("_place", pa.array(np.arange(len(rows)))).group_by(
        keys, use_threads=False
    )
    aggregated = grouped.aggregate(
        [("_place", "min"), *[(name, "sum") for name in summed]]
    ).sort_by("_place_min")
    first_rows = rows.take(aggregated["_place_min"])
    columns = [
        aggregated[f"{name}_sum"] if name in summed else first_rows[name]
        for name in rows.column_names
    ]
    return pa.table(columns, schema=rows.schema)


def _process_group(
    key: str, work: Callable, batches: Batches, combine: Callable | None = None
) -> Batches:
    if payloads := [payload for batch in batches for payload in batch["parcel"]]:
        table = _sort_by_key(
            (
                combine(_deserialize_tables(payloads))
                if combine
                else _deserialize_tables(payloads)
            ),
            key,
        )
        yield from work(iter(table.to_batches(ROWS_PER_BATCH)))


def _serialize_table(rows: pa.Table) -> bytes:
    """Serialize a table, dictionary-encoding string columns because their offsets compress poorly."""
    columns = [
        column.dictionary_encode() if column.type == pa.string() else column
        for column in rows.columns
    ]
    return seal(pa.table(columns, names=rows.column_names))


def _deserialize_tables(payloads: Iterable[pa.Scalar]) -> pa.Table:
    table = pa.concat_tables(map(unseal, payloads))
    columns = [
        column.cast(pa.string()) if pa.types.is_dictionary(column.type) else column
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names).combine_chunks()


def _sort_by_key(rows: pa.Table, key: str) -> pa.Table:
    return rows.take(
        pc.array_sort_indices(rows[key].combine_chunks(), null_placement="at_start")
    )

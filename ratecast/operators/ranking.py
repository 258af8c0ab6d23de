"""Top-k selection, global row numbering and cumulative sums."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecast.functions.metrics import rounded_sort_key
from ratecast.scratch import materialize, create_small_df

DEFAULT_TOP_K = 10


def get_top_k(
    df: DataFrame,
    order: Sequence[Column],
    k: int = DEFAULT_TOP_K,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows, ranked from 1. Each task keeps only ``k`` rows, avoiding a full sort."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    )


def get_top_and_bottom_k(
    df: DataFrame, value_col: str, key: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top and bottom ``k`` rows by ``value_col``, with ``side`` and ``place``. Smaller keys win ties."""
    sort_key = rounded_sort_key(F.col(value_col))
    tie_break = F.asc_nulls_last(key)
    top_df = get_top_k(df, [sort_key.desc(), tie_break], k).withColumn(
        "side", F.lit("highest")
    )
    bottom_df = get_top_k(df, [sort_key.asc(), tie_break], k).withColumn(
        "side", F.lit("lowest")
    )
    return top_df.unionByName(bottom_df).select("side", "place", *df.columns)


def with_position(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add a zero-based global row number, ``position``, to a DataFrame of any size.

    Rows are numbered within each range partition of a distributed sort, then offset by the row count of the
    preceding partitions. Only one row per partition is collected to the driver.
    """
    sorted_df = _materialize_sorted(df, order)
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_row_id"), F.count("*")).collect()
    )
    starts = accumulate((size for _, _, size in partition_stats), initial=0)
    offset_df = _join_partition_offsets(
        sorted_df,
        [
            (partition_id, start - first_id)
            for (partition_id, first_id, _), start in zip(partition_stats, starts)
        ],
    )
    return offset_df.select(
        *df.columns, (F.col("_row_id") + F.col("_shift")).alias("position")
    )


def with_exclusive_cumsum(
    df: DataFrame, order: Sequence[Column], amount: Column
) -> DataFrame:
    """Add ``total_before``, the sum of an integer ``amount`` over all preceding rows, using per-partition offsets."""
    sorted_df = _materialize_sorted(df, order)
    partition_totals = dict(
        sorted(sorted_df.groupBy("_range").agg(F.sum(amount)).collect())
    )
    partition_cumsum = (
        F.sum(amount).over(Window.partitionBy("_range").orderBy("_row_id")) - amount
    )
    offset_df = _join_partition_offsets(
        sorted_df,
        zip(partition_totals, accumulate(partition_totals.values(), initial=0)),
    )
    return offset_df.select(
        *df.columns, (partition_cumsum + F.col("_shift")).alias("total_before")
    )


def _materialize_sorted(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    id_columns = {
        "_range": F.spark_partition_id(),
        "_row_id": F.monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order).withColumns(id_columns))


def _join_partition_offsets(
    sorted_df: DataFrame, offsets: Iterable[tuple[int, int]]
) -> DataFrame:
    return sorted_df.join(
        F.broadcast(
            create_small_df(
                sorted_df.sparkSession, offsets, "_range int, _shift bigint"
            )
        ),
        "_range",
    )

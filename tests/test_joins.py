from collections import Counter
from itertools import islice

import pytest
from pyspark.sql import functions as F
from ratecast.operators.joins import HotKeys, attach, build_lookup_from_stored
from ratecast.operators.ranking import get_top_and_bottom_k, with_position
from ratecast.scratch import create_small_df
from ratecast.session import broadcast_limit
from tests.large import get_executed_plan
from tests.samples import collect_tuples

ROWS = 90_000


def create_skewed_df(spark, hot_key):
    """Create a DataFrame in which a third of the rows are duplicates of a single hot-key row."""
    is_hot = F.col("id") % 3 == 0
    key = F.when(is_hot, F.lit(hot_key)).otherwise(F.col("id") % 5000).alias("key")
    return spark.range(0, ROWS, 1, 32).select(
        key, F.when(is_hot, 0).otherwise(F.col("id")).alias("payload")
    )


def create_lookup_df(spark, with_null_key):
    keys = [*range(0, 5000, 2), *([None] if with_null_key else [])]
    return create_small_df(
        spark, [(key, f"value {key}") for key in keys], "key bigint, value string"
    )


def get_max_partition_size(df):
    return max(n for _, n in collect_tuples(df.groupBy(F.spark_partition_id()).count()))


@pytest.fixture
def fixed_partitions(configure):
    configure("spark.sql.shuffle.partitions", "16")
    configure("spark.sql.adaptive.enabled", "false")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "hot_key, with_null_key", [(42, False), (43, False), (None, True), (None, False)]
)
def test_salted_join_matches_unsalted_join(
    spark, as_if_large, how, hot_key, with_null_key
):
    df = create_skewed_df(spark, hot_key)
    lookup_df = create_lookup_df(spark, with_null_key)
    expected_df = df.join(
        lookup_df.toDF("other", "value"), F.col("key").eqNullSafe(F.col("other")), how
    ).drop("other")
    assert Counter(
        collect_tuples(attach(df, build_lookup_from_stored(lookup_df, "key"), how))
    ) == Counter(collect_tuples(expected_df))


@pytest.mark.parametrize("hot_key", [42, None])
def test_hot_key_is_spread_across_partitions(
    spark, as_if_large, fixed_partitions, hot_key
):
    df = create_skewed_df(spark, hot_key)
    assert get_max_partition_size(df.repartition("key")) > ROWS / 3
    assert (
        get_max_partition_size(
            attach(df, build_lookup_from_stored(create_lookup_df(spark, True), "key"))
        )
        < ROWS / 6
    )
    assert get_max_partition_size(HotKeys(df).cluster(df, "key")) < ROWS / 6


def test_salted_joins_recover_from_lost_shuffle_output(
    spark, as_if_large, fixed_partitions
):
    df = create_skewed_df(spark, 42)
    lookup = build_lookup_from_stored(create_lookup_df(spark, False), "key")
    joined_iter = (
        attach(attach(df, lookup), lookup.select(F.length("value")))
        .select(df.columns)
        .toLocalIterator()
    )
    rows_before_loss = list(islice(joined_iter, ROWS // 2))
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert Counter(map(tuple, [*rows_before_loss, *joined_iter])) == Counter(
        collect_tuples(df)
    )


def test_lookup_is_broadcast_only_if_measured_size_is_within_threshold(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "1m")
    assert broadcast_limit(spark) == 2**20
    df = create_skewed_df(spark, 42)
    keys_df = spark.range(2000).toDF("key")
    small_lookup, large_lookup = (
        build_lookup_from_stored(
            keys_df.withColumn("text", F.repeat(F.lit("x"), size)), "key"
        )
        for size in (10, 1000)
    )
    assert "_salt" not in get_executed_plan(attach(df, small_lookup))
    assert "_salt" in get_executed_plan(attach(df, large_lookup))
    assert large_lookup.select(F.length("text").alias("length")).fits_broadcast


def test_large_lookup_is_filtered_to_batch_keys(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "20k")
    lookup = build_lookup_from_stored(create_lookup_df(spark, False), "key")
    batch_df = spark.range(3, 7).toDF("key")
    filtered_lookup = lookup.narrowed_to(batch_df, 4)
    assert not lookup.fits_broadcast
    assert filtered_lookup.rows.count() == 2
    assert sorted(collect_tuples(attach(batch_df, filtered_lookup))) == [
        (3, None),
        (4, "value 4"),
        (5, None),
        (6, "value 6"),
    ]


def test_positions_are_consecutive_across_partitions(spark, fixed_partitions):
    df = spark.range(5000).select((F.col("id") * 37 % 101).alias("value"), "id")
    numbered_rows = collect_tuples(
        with_position(df, [F.desc("value"), F.col("id")]), "position", "value", "id"
    )
    expected = sorted(collect_tuples(df), key=lambda row: (-row[0], row[1]))
    assert sorted(numbered_rows) == [
        (position, *row) for position, row in enumerate(expected)
    ]


def test_top_and_bottom_k_ignore_float_noise_and_sort_null_keys_last(spark):
    df = create_small_df(
        spark,
        [(None, 1.0), (2, 1.0 + 1e-13), (1, 1.0), (3, -1.0)],
        "key int, value double",
    )
    ranked_rows = sorted(
        collect_tuples(
            get_top_and_bottom_k(df, "value", "key", k=3), "side", "place", "key"
        )
    )
    assert [key for _, _, key in ranked_rows] == [1, 2, None, 3, 1, 2]

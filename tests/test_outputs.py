from contextlib import nullcontext
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.errors import IntegrityError, MissingTableError, RatecastError
from ratecast.scratch import (
    IterationStateStore,
    materialize,
    get_scratch_root,
    create_small_df,
)
from ratecast.sources.outputs import GUARD_FILE_NAME, KeyedTable, Table
from tests.samples import collect_tuples
from tests.stops import stopped_at


def ids(table):
    return sorted(row[0] for row in collect_tuples(table.read(), "id"))


def add_up(rows):
    return rows.groupBy("id").agg(F.sum("n").alias("n"))


def test_replace_and_append(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(MissingTableError):
        table.read()
    table.append(spark.range(2), {"step": 1})
    table.append(spark.range(5, 7), {"step": 2})
    assert (ids(table), table.note()) == ([0, 1, 5, 6], {"step": 2})
    table.replace(table.read().filter("id > 0"))
    assert ids(Table(spark, str(tmp_path))) == [1, 5, 6]


def test_sequential_writers_see_latest_commit(spark, tmp_path):
    first_writer = Table(spark, str(tmp_path))
    second_writer = Table(spark, str(tmp_path))
    first_writer.replace(spark.range(1))
    for start in (1, 2, 3):
        second_writer.replace(spark.range(start, start + 1))
    first_writer.append(spark.range(9, 10))
    assert ids(first_writer) == ids(second_writer) == [3, 9]


def test_failed_and_rejected_writes_are_not_visible(spark, tmp_path):
    def fail_validation(staged_df):
        raise IntegrityError(f"{staged_df.count()} rows")

    table = Table(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(IntegrityError, match="9 rows"):
        table.replace(spark.range(9), verify=fail_validation)
    with pytest.raises(PySparkException):
        table.append(spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()))
    assert ids(table) == [0, 1]
    table.append(spark.range(7, 8))
    assert ids(table) == [0, 1, 7]


def test_partitioned_table_preserves_schema_even_when_empty(spark, tmp_path):
    df = spark.range(4).select(F.lit("007").alias("part"), "id")
    table = Table(spark, str(tmp_path))
    assert sorted(
        collect_tuples(table.replace(df, partition_by="part"))
    ) == collect_tuples(df)
    assert table.replace(df.limit(0), partition_by="part").dtypes == df.dtypes


def test_upserts_are_compacted_without_deleting_versions_from_previous_runs(
    spark, tmp_path
):
    KeyedTable(spark, str(tmp_path), ["id"], add_up).upsert(
        create_small_df(spark, [(None, 1)] * 2, "id int, n bigint")
    )
    previous_run_paths = set(tmp_path.rglob("*"))

    table = KeyedTable(spark, str(tmp_path), ["id"], add_up)
    table.MIN_CHANGES_TO_FOLD = 2
    for step in range(1, 13):
        table.upsert(
            create_small_df(spark, [(None, 1), (step % 3 + 1, 1)], "id int, n bigint"),
            {"step": step},
        )
    assert collect_tuples(table.read().orderBy("id")) == [
        (None, 14),
        (1, 4),
        (2, 4),
        (3, 4),
    ]
    assert table.note() == {"step": 12}
    assert len(list(tmp_path.glob("table_version=*"))) < 12
    assert previous_run_paths <= set(tmp_path.rglob("*"))


def assert_plain_readers_fail(spark, table_dir):
    readers = [
        lambda: spark.read.parquet(table_dir).count(),
        lambda: spark.read.schema("id bigint").parquet(table_dir).count(),
        lambda: pq.read_table(table_dir),
        lambda: duckdb.connect()
        .sql(f"SELECT * FROM '{table_dir}/**/*.parquet'")
        .fetchall(),
    ]
    for read in readers:
        with pytest.raises(Exception, match=GUARD_FILE_NAME):
            read()


@pytest.mark.parametrize("event", ["rerun", "stopped write"])
def test_direct_parquet_read_returns_correct_rows_or_fails(spark, tmp_path, event):
    table_dir = str(tmp_path / "numbers")
    Table(spark, table_dir).replace(spark.range(2))
    Table(spark, table_dir).append(spark.range(2, 3))
    assert sorted(collect_tuples(spark.read.parquet(table_dir), "id")) == [
        (0,),
        (1,),
        (2,),
    ]
    assert pq.read_table(table_dir).num_rows == 3

    with stopped_at("numbers") if event == "stopped write" else nullcontext():
        Table(spark, table_dir).replace(spark.range(3))
    assert_plain_readers_fail(spark, table_dir)
    Table(spark, table_dir).append(spark.range(3, 4))
    assert_plain_readers_fail(spark, table_dir)
    assert ids(Table(spark, table_dir)) == [0, 1, 2, 3]


def test_uncompacted_changes_require_matching_merge_function(spark, tmp_path):
    table_dir = str(tmp_path)
    change_df = create_small_df(spark, [(1, 1)], "id bigint, n bigint")
    table = KeyedTable(spark, table_dir, ["id"], add_up)
    table.upsert(spark.range(20_000).withColumn("n", F.xxhash64("id") % 1000))
    assert (
        Table(spark, table_dir).read().count()
        == spark.read.parquet(table_dir).count()
        == 20_000
    )
    for _ in range(3):
        table.upsert(change_df)
    assert table.require().appended_bytes < table.require().base_bytes / 20

    assert_plain_readers_fail(spark, table_dir)
    for incompatible_table in (
        Table(spark, table_dir),
        KeyedTable(spark, table_dir, ["id"], DataFrame.distinct),
    ):
        for operation in (
            incompatible_table.read,
            partial(incompatible_table.append, change_df),
        ):
            with pytest.raises(RatecastError, match="add_up"):
                operation()
    table.compact()
    assert Table(spark, table_dir).read().count() == 20_000


def test_iteration_state_store_retains_only_latest_states(spark):
    store = IterationStateStore(keep=2)
    df = spark.range(3)
    state_dirs = []
    for _ in range(4):
        df = store(df.selectExpr("id + 1 AS id"))
        state_dirs.append(Path(urlparse(df.inputFiles()[0]).path).parent)
    assert sorted(collect_tuples(df)) == [(4,), (5,), (6,)]
    assert [state_dir.exists() for state_dir in state_dirs] == [
        False,
        False,
        True,
        True,
    ]


def test_scratch_tables_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert get_scratch_root(spark) == str(checkpoint_dir)
    assert all(
        file.startswith(checkpoint_dir.as_uri())
        for file in materialize(spark.range(3)).inputFiles()
    )

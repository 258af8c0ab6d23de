"""Tests for cluster behaviour: task retries, partitioning reuse, and executors without the package installed."""

import re
import subprocess
import sys
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ratecast.errors import RatecastError
from ratecast.operators.effects import MOVIE, USER, fit
from ratecast.operators.joins import HotKeys, materialize_lookup
from ratecast.operators.matrix import SparseMatrix
from ratecast.operators.splits import nested_split, validation_split
from ratecast.scratch import (
    checkpoint,
    materialize,
    get_scratch_root,
    persist_with_metrics,
)
from ratecast.sources.inputs import Inputs
from tests import brute_force
from tests.large import get_executed_plan, watching_plans
from tests.samples import create_input_df, generate_ratings, collect_tuples
from tests.stops import fail_first_task_attempt

RATINGS = generate_ratings(3000, 200, 50)


@pytest.mark.parametrize("store", [checkpoint, materialize])
def test_task_retries_do_not_double_count_metrics(spark, store):
    persisted_df, metrics = persist_with_metrics(
        store,
        fail_first_task_attempt(create_input_df(spark, "ratings", RATINGS)),
        n=F.count("*"),
    )
    assert persisted_df.count() == metrics["n"] == len(RATINGS)


def test_split_and_fit_are_unaffected_by_task_retries(spark, as_if_large):
    ratings = create_input_df(spark, "ratings", RATINGS)
    assert Counter(
        collect_tuples(validation_split(fail_first_task_attempt(ratings)))
    ) == Counter(collect_tuples(validation_split(ratings)))
    effects = fit(
        fail_first_task_attempt(ratings), factors=[MOVIE, USER], penalty=1
    ).effects(USER)
    assert dict(collect_tuples(effects, "user_id", "b_u")) == pytest.approx(
        brute_force.Model(RATINGS, [1, 1]).effects[1]
    )


def test_repeated_products_shuffle_vectors_but_not_matrix(spark, as_if_large):
    ratings = create_input_df(spark, "ratings", RATINGS).withColumnRenamed(
        "rating", "value"
    )
    vector = materialize_lookup(
        spark.range(51).select(F.col("id").alias("movie_id"), F.lit(2.0).alias("x")),
        "movie_id",
    )
    with SparseMatrix(ratings, HotKeys(ratings)) as matrix:
        for _ in range(2):
            product = matrix.gather(vector, y=F.sum(F.col("value") * F.col("x")))
            downstream_plan, cache_scan, _ = get_executed_plan(product).partition(
                "InMemoryTableScan"
            )
            assert sum(y for _, y in collect_tuples(product)) == 2 * sum(
                row[2] for row in RATINGS
            )
        assert cache_scan and "ShuffledHashJoin" in downstream_plan
        assert "Exchange" not in downstream_plan.partition("ShuffledHashJoin")[2]
    assert "InMemoryTableScan" not in get_executed_plan(product.select("y"))


def test_salted_joins_preserve_predicate_pushdown_and_column_pruning(
    spark, configure, as_if_large, awkward_dir
):
    configure("spark.sql.maxMetadataStringLength", "1000")
    ratings = Inputs(spark, awkward_dir).valid("ratings")
    plan = get_executed_plan(
        fit(ratings, factors=[MOVIE, USER]).residuals(ratings).select("residual")
    )
    assert "_salt" in plan
    assert "GreaterThanOrEqual(rating,0.5)" in plan
    assert "rated_at" not in plan


def test_split_scans_input_at_most_seven_times(spark, as_if_large, given_dir):
    plans = []
    with watching_plans(spark, plans.append):
        collect_tuples(validation_split(Inputs(spark, given_dir).valid("ratings")))
    # The plan that numbers duplicate rows references the input twice, but both branches reuse one exchange.
    [numbering_plan] = [plan for plan in plans if "_copies" in plan]
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]",
        "".join(plan for plan in plans if plan != numbering_plan),
    )
    assert 1 + len(scans) <= 7
    assert sum("rated_at" in columns for columns in scans) == 2


def test_nested_split_rematerializes_only_sampled_rows(spark, monkeypatch):
    row_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr("ratecast.operators.splits.materialize", materialize_and_count)
    assert nested_split(create_input_df(spark, "ratings", RATINGS)).count() == len(
        RATINGS
    )
    assert sum(row_counts) == pytest.approx(1.1 * len(RATINGS), rel=0.01)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RatecastError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))

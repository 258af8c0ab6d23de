import pytest
from pyspark.sql import functions as F

from ratecast.operators import summaries
from tests.large import counting_shuffles
from tests.samples import collect_tuples


def test_task_memory_does_not_grow_with_pair_count(spark, monkeypatch):
    monkeypatch.setattr(summaries, "PAIRS_PER_TASK", 100_000, raising=False)

    def measure_memory(n_rows):
        pair_id = F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
        columns = (
            F.floor(pair_id / 3000).alias("user_id"),
            (pair_id % 3000).alias("movie_id"),
            F.lit(4.0).alias("rating"),
        )
        with counting_shuffles(spark) as metrics:
            [summary] = collect_tuples(
                summaries.summarize_matrix(
                    spark.range(0, n_rows, 1, 1).select(*columns)
                )
            )
        n_users = n_rows // 3000
        n_pairs = n_rows * 2 // 3 + 1
        assert summary == pytest.approx(
            (n_rows, 4.0, n_users, 2001, n_pairs, n_pairs / n_users / 2001), rel=1e-12
        )
        return metrics.memory

    assert measure_memory(6_000_000) < 1.2 * measure_memory(900_000)

import math
import random

import pytest
from pyspark.sql import functions as F

from ratecast.llm import negatives
from ratecast.scratch import create_small_df
from tests.large import get_executed_plan
from tests.llm import brute_force, samples
from tests.stops import fail_first_task_attempt

SCHEMA = "vec_id bigint, embedding array<double>, label int"
IS_ANCHOR = "vec_id % 10 = 0"


def generate_embedding_rows(count, steps):
    """Generate random quantized embeddings with labels. A small ``steps`` value produces many tied scores."""
    rng = random.Random(steps)
    return [
        (
            vec_id,
            [rng.randint(-steps, steps) / steps for _ in range(4)],
            rng.randrange(12),
        )
        for vec_id in range(count)
    ]


def collect_hard_negatives(embeddings_df, **kwargs):
    return sorted(
        negatives.mine_hard_negatives(
            embeddings_df, F.expr(IS_ANCHOR), **kwargs
        ).collect()
    )


def brute_force_hard_negatives(rows, *args):
    return brute_force.mine_hard_negatives(rows, lambda vec_id: vec_id % 10 == 0, *args)


def test_overlapping_score_windows_match_hand_computed_negatives(spark):
    scores = {1: 100, 2: 90, 3: 90, 4: 50, 5: -10}, {
        11: 101,
        12: 100,
        13: 90,
        14: 90,
        15: 80,
        16: 79,
        17: 40,
        18: 39,
    }
    rows = [
        (0, [1 / 256], 0),
        *[
            (vec_id, [x / 256], label)
            for label in (0, 1)
            for vec_id, x in scores[label].items()
        ],
    ]
    actual = {}
    for row in collect_hard_negatives(
        create_small_df(spark, [*rows, (19, [-10 / 256], 1)], SCHEMA), n_negatives=4
    ):
        actual.setdefault(row.positive_id, []).append(row.negative_id)
    assert actual == {
        1: [12, 13, 14, 15],
        2: [13, 14, 15, 16],
        3: [13, 14, 15, 16],
        4: [17],
    }


@pytest.mark.parametrize(
    "steps, settings", [(1, (5, 5, 80)), (200, (5, 5, 80)), (3, (40, 2, 0))]
)
def test_small_blocks_match_brute_force(
    spark, as_if_large, monkeypatch, steps, settings
):
    monkeypatch.setattr(negatives, "ANCHORS_PER_BLOCK", 9)
    monkeypatch.setattr(negatives, "VALUES_PER_BLOCK", 200)
    monkeypatch.setattr(negatives, "SCORES_PER_STEP", 120)
    rows = generate_embedding_rows(400, steps)
    kwargs = dict(zip(("n_positives", "n_negatives", "lower_percent"), settings))
    assert (
        collect_hard_negatives(
            create_small_df(spark, rows, SCHEMA).repartition(3), **kwargs
        )
        == brute_force_hard_negatives(rows, *settings)
        != []
    )


def test_edge_case_rows_match_brute_force_with_task_retries(spark):
    rows = generate_embedding_rows(120, 4)
    rows += [
        (200, None, 1),
        (210, [1.0] * 4, None),
        (None, [1.0] * 4, 1),
        (220, [1.0, None, 1.0, 1.0], 1),
    ]
    rows += [
        (230, [math.nan] * 4, 1),
        (240, [1.0, -math.inf, 0.0, 0.0], 2),
        (250, [], 3),
        (260, [0.0] * 4, 3),
    ]
    rows += [
        (270, [1.0], 4),
        (-280, [0.5] * 9, 4),
        (290, [1.0] * 4, 99),
        (2**62 + 6, [1.0] * 4, 5),
        *rows[:15],
    ]
    embeddings_df = samples.with_clashing_columns(
        create_small_df(spark, rows, SCHEMA)
    ).withColumn("row", F.lit("extra"))
    assert (
        collect_hard_negatives(embeddings_df)
        == collect_hard_negatives(
            fail_first_task_attempt(create_small_df(spark, rows, SCHEMA))
        )
        == brute_force_hard_negatives(rows)
    )


def test_scores_are_exact_beyond_double_precision_and_saturate_at_int64_max(spark):
    rows = [(vec_id, [2.0**22, vec_id / 256], vec_id % 2) for vec_id in range(10, 20)]
    assert (
        collect_hard_negatives(create_small_df(spark, rows, SCHEMA))
        == brute_force_hard_negatives(rows)
        != []
    )
    overflow_df = create_small_df(
        spark, [(0, [1e300], 0), (1, [1e30], 0), (2, [1e200], 1)], SCHEMA
    )
    assert collect_hard_negatives(overflow_df) == [(0, 1, 1, 2, 2**63 - 1, 2**63 - 1)]


def test_skewed_embeddings_use_partial_top_k_before_shuffle(spark, as_if_large):
    rows = [
        (vec_id, [0.5] * 4 if vec_id % 3 == 0 else vector, label % 2)
        for vec_id, vector, label in generate_embedding_rows(900, 50)
    ]
    triplets_df = negatives.mine_hard_negatives(
        create_small_df(spark, rows, SCHEMA), F.expr(IS_ANCHOR)
    )
    assert sorted(triplets_df.collect()) == brute_force_hard_negatives(rows)
    assert "row_number(), 5, Partial" in get_executed_plan(triplets_df)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, [1.0], 0)],
        [(0, [1.0], 0), (1, [1.0], 0)],
        [(0, [1.0], 0), (1, [1.0], 1)],
    ],
)
def test_returns_no_triplets_without_anchors_positives_or_negatives(spark, rows):
    assert collect_hard_negatives(create_small_df(spark, rows, SCHEMA)) == []

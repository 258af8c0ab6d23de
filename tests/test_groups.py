"""Test that batched shuffles of large rating tables produce the same rows as native Spark shuffles."""

from collections import Counter
from random import Random

import pytest

from ratecast.operators import blocks, groups
from ratecast.operators.catalogue import with_year_features
from ratecast.operators.effects import MOVIE, USER, fit
from ratecast.operators.joins import HotKeys
from ratecast.operators.merges import latest_ratings
from ratecast.operators.splits import train_test_split
from ratecast.scratch import materialize
from ratecast.sources.outputs import Table
from tests import brute_force
from tests.large import counting_shuffles
from tests.samples import (
    create_input_df,
    generate_movies,
    generate_ratings,
    collect_tuples,
)

# Skewed data: a hot user, a hot movie and the duplicates of a single row each exceed the group size.
RATINGS = [
    *generate_ratings(12_000, 60, 20),
    *[(7, *row[1:]) for row in generate_ratings(7000, 5, 20, seed=1)],
    *[(9, 3, 4.0, 1_000_000_000)] * 7000,
]
RATINGS_WITH_NULLS = [
    (None, 1, 3.0, 5),
    (1, None, 3.0, 5),
    (None, None, 2.0, None),
    (70, 1, 5.0, None),
    (70, 1, 1.0, -9),
] * 2


def run_with_and_without_grouping(spark, monkeypatch, build_df):
    """Collect ``build_df()`` without and with grouping, asserting the latter shuffles far fewer rows than the input has."""
    baseline_rows = collect_tuples(build_df())
    monkeypatch.setattr(groups, "ROWS_PER_GROUP", 6000)
    monkeypatch.setattr(HotKeys, "MIN_SAMPLED_ROWS", 40)
    with counting_shuffles(spark) as shuffle_metrics:
        grouped_rows = collect_tuples(build_df())
    assert shuffle_metrics.rows < len(RATINGS) / 3
    return baseline_rows, grouped_rows


def test_large_fit_shuffles_ratings_once(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(blocks, "CELLS_PER_BLOCK", 50_000)
    monkeypatch.setattr(blocks, "count_blocks", lambda *_: 2)
    # Each rating has 52 random bits, so shuffle compression cannot reduce it below six bytes.
    rng = Random(0)
    ratings = [(i % 100, i % 7, 1 + rng.random(), 0) for i in range(60_000)]
    with counting_shuffles(spark) as shuffle_metrics:
        effects = fit(
            create_input_df(spark, "ratings", ratings), factors=[MOVIE, USER], penalty=1
        ).effects(USER)
    assert dict(collect_tuples(effects, "user_id", "b_u")) == pytest.approx(
        brute_force.Model(ratings, [1, 1]).effects[1]
    )
    assert shuffle_metrics.bytes < 12 * len(ratings)


def test_grouped_split_matches_baseline(spark, as_if_large, monkeypatch):
    baseline_rows, grouped_rows = run_with_and_without_grouping(
        spark,
        monkeypatch,
        lambda: train_test_split(
            create_input_df(spark, "ratings", RATINGS + RATINGS_WITH_NULLS)
        ),
    )
    assert Counter(grouped_rows) == Counter(baseline_rows)


def test_grouped_year_features_match_baseline(spark, as_if_large, monkeypatch):
    ratings = create_input_df(spark, "ratings", RATINGS + RATINGS_WITH_NULLS)
    movies = create_input_df(spark, "movies", generate_movies(15))

    def build_df():
        return with_year_features(
            ratings,
            movies,
            "title",
            groups=groups.KeyPartitioner(ratings, "movie_id", len(RATINGS)),
        )

    baseline_rows, grouped_rows = run_with_and_without_grouping(
        spark, monkeypatch, build_df
    )
    assert Counter(grouped_rows) == Counter(baseline_rows)


def test_grouped_latest_ratings_match_baseline(spark, as_if_large, monkeypatch):
    ties = [
        (80, movie_id, rating, 5)
        for movie_id, tied_ratings in enumerate([(2.0, float("nan")), (None, 2.0)])
        for rating in tied_ratings
    ]
    rows = (
        RATINGS
        + RATINGS_WITH_NULLS
        + ties
        + generate_ratings(15_000, 9000, 9000, seed=3)
    )
    baseline_rows, grouped_rows = run_with_and_without_grouping(
        spark,
        monkeypatch,
        lambda: latest_ratings(create_input_df(spark, "ratings", rows), len(rows)),
    )
    assert Counter(map(repr, grouped_rows)) == Counter(map(repr, baseline_rows))


def test_ratings_default_to_zstd_unless_session_sets_codec(spark, configure, tmp_path):
    def write_and_get_codecs(df):
        written_dfs = materialize(df), Table(spark, str(tmp_path)).replace(df)
        return {
            path.split(".")[-2]
            for written_df in written_dfs
            for path in written_df.inputFiles()
        }

    assert write_and_get_codecs(
        create_input_df(spark, "ratings", RATINGS_WITH_NULLS)
    ) == {"zstd"}
    assert write_and_get_codecs(
        create_input_df(spark, "movies", generate_movies(3))
    ) == {"snappy"}
    configure("spark.sql.parquet.compression.codec", "snappy")
    assert write_and_get_codecs(
        create_input_df(spark, "ratings", RATINGS_WITH_NULLS)
    ) == {"snappy"}

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratecast.operators import splits
from ratecast.operators.sampling import pivot_grid, sample_keys, build_sparsity_grid
from ratecast.schemas import RATING_COLUMNS
from tests import brute_force
from tests.samples import create_input_df, generate_ratings, collect_tuples

SPARSE_RATINGS = generate_ratings(1500, 700, 300) + [(1, 1, 3.0, None)] * 30


def create_ratings_df(spark, values):
    return create_input_df(
        spark,
        "ratings",
        [(user_id, 1, value, 0) for user_id, value in enumerate(values)],
    )


def filter_rows(rows, column_index, *values):
    return [row[:4] for row in rows if row[column_index] in values]


def assert_ten_percent_per_stratum(sample, population):
    get_stratum = brute_force.make_stratum_finder(population)
    assert Counter(get_stratum(row[2]) for row in sample) == brute_force.holdout_sizes(
        population
    )


def test_strata_match_hand_computed_values(spark):
    ratings_df = create_ratings_df(spark, [step / 2 for step in range(1, 11)] * 2)
    expected = [
        (0, 0.5, 1.5, 6, 1),
        (1, 1.5, 2.75, 4, 1),
        (2, 2.75, 4.0, 6, 1),
        (3, 4.0, 5.0, 4, 1),
    ]
    assert collect_tuples(splits.describe_strata(ratings_df)) == expected
    assert collect_tuples(
        splits.describe_strata(create_ratings_df(spark, [3.0] * 30))
    ) == [(0, 3.0, 3.0, 30, 3)]


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from([0.5, 3.0, 3.0001, 5.0])
        | st.integers(500, 5000).map(lambda n: n / 1000),
        min_size=1,
    )
)
def test_strata_match_interpolated_quartiles(spark, values):
    get_stratum = brute_force.make_stratum_finder([(0, 0, value) for value in values])
    assert {
        s.number: s.n for s in splits.find_strata(create_ratings_df(spark, values))
    } == Counter(map(get_stratum, values))


def test_quartiles_are_exact_for_high_cardinality_ratings(spark):
    values = 3 + np.random.default_rng(0).standard_cauchy(30_002).clip(-1e8, 1e8) * 1e-8
    strata = splits.find_strata(create_ratings_df(spark, values))
    assert [s.upper_edge for s in strata] == pytest.approx(
        np.quantile(values, [0.25, 0.5, 0.75, 1]), abs=1e-15
    )


@pytest.mark.parametrize("tenths", [1, 3])
def test_split_samples_exact_fraction_per_stratum(spark, tenths):
    rows = collect_tuples(
        splits.stratified_split(
            create_input_df(spark, "ratings", SPARSE_RATINGS), share=tenths / 10
        )
    )
    get_stratum = brute_force.make_stratum_finder(SPARSE_RATINGS)
    assert Counter(row[:4] for row in rows) == Counter(SPARSE_RATINGS)
    assert all(row[4] == get_stratum(row[2]) for row in rows)
    assert Counter(row[4] for row in rows if row[5]) == brute_force.holdout_sizes(
        SPARSE_RATINGS, tenths
    )


def test_split_depends_on_seed_but_not_row_order_or_partitioning(spark):
    shuffled_df = create_input_df(
        spark, "ratings", random.Random(0).sample(SPARSE_RATINGS, len(SPARSE_RATINGS))
    ).repartition(3)
    baseline = Counter(
        collect_tuples(
            splits.stratified_split(create_input_df(spark, "ratings", SPARSE_RATINGS))
        )
    )
    assert Counter(collect_tuples(splits.stratified_split(shuffled_df))) == baseline
    assert (
        Counter(collect_tuples(splits.stratified_split(shuffled_df, seed=2)))
        != baseline
    )


def test_split_samples_duplicates_individually_and_has_no_group_bias(spark):
    duplicate_row = (5, 5, 4.0, 1)
    ratings_df = create_input_df(
        spark, "ratings", generate_ratings(30_000, 900, 200) + [duplicate_row] * 15_000
    )
    rows = collect_tuples(splits.stratified_split(ratings_df))
    group_predicates = [
        lambda r: r[:4] == duplicate_row,
        lambda r: r[0] % 2,
        lambda r: r[1] > 90,
        lambda r: r[3] > 10**9,
    ]
    for in_group in group_predicates:
        assert np.mean([row[5] for row in rows if in_group(row)]) == pytest.approx(
            0.1, abs=0.012
        )


def test_validation_split_moves_cold_start_rows_to_development(spark):
    rows = collect_tuples(
        splits.validation_split(create_input_df(spark, "ratings", SPARSE_RATINGS))
    )
    sampled = filter_rows(rows, 4, True)
    unsampled = filter_rows(rows, 4, False)
    validation = filter_rows(rows, 5, "validation")
    assert Counter(filter_rows(rows, 5, "development", "validation")) == Counter(
        SPARSE_RATINGS
    )
    assert_ten_percent_per_stratum(sampled, SPARSE_RATINGS)
    assert Counter(validation) == Counter(
        brute_force.filter_known_rows(sampled, unsampled)
    )
    assert 0 < len(validation) < len(sampled)


def test_train_test_split_drops_cold_start_rows(spark, as_if_large):
    rows = collect_tuples(
        splits.train_test_split(create_input_df(spark, "ratings", SPARSE_RATINGS))
    )
    sampled = filter_rows(rows, 4, "test", "dropped")
    test = filter_rows(rows, 4, "test")
    assert Counter(sampled + filter_rows(rows, 4, "train")) == Counter(SPARSE_RATINGS)
    assert_ten_percent_per_stratum(sampled, SPARSE_RATINGS)
    assert Counter(test) == Counter(
        brute_force.filter_known_rows(sampled, filter_rows(rows, 4, "train"))
    )
    assert 0 < len(test) < len(sampled)


def test_nested_split_takes_two_independent_samples(spark):
    rows = collect_tuples(
        splits.nested_split(create_input_df(spark, "ratings", SPARSE_RATINGS)),
        *RATING_COLUMNS,
        "restored",
        "subset",
    )
    development = filter_rows(rows, 5, *splits.DEVELOPMENT_SUBSETS)
    test_sample = filter_rows(rows, 5, "test", "dropped")
    restored = filter_rows(rows, 4, True)
    validation = filter_rows(rows, 5, "validation")
    assert Counter(development + validation) == Counter(SPARSE_RATINGS)
    assert_ten_percent_per_stratum(validation + restored, SPARSE_RATINGS)
    assert_ten_percent_per_stratum(test_sample, development)

    unsampled = list((Counter(development) - Counter(restored)).elements())
    assert brute_force.filter_known_rows(validation + restored, unsampled) == validation
    assert brute_force.filter_known_rows(
        test_sample, filter_rows(rows, 5, "train")
    ) == filter_rows(rows, 5, "test")
    assert sum(row in test_sample for row in restored) < len(restored) / 3


@pytest.mark.parametrize("share", [0, 1, -0.1])
def test_split_rejects_out_of_range_fraction(spark, share):
    with pytest.raises(ValueError):
        splits.stratified_split(create_ratings_df(spark, [3.0]), share)


def test_users_are_sampled_regardless_of_activity(spark):
    ratings_df = create_input_df(spark, "ratings", SPARSE_RATINGS)
    counts_by_user = Counter(row[0] for row in SPARSE_RATINGS)
    sample = sorted(collect_tuples(sample_keys(ratings_df, "user_id")))
    assert [position for position, _, _ in sample] == list(range(1, 101))
    assert len({user for _, user, n in sample if counts_by_user[user] == n}) == 100
    single_rating_fraction = np.mean([n == 1 for n in counts_by_user.values()])
    assert np.mean([n == 1 for _, _, n in sample]) == pytest.approx(
        single_rating_fraction, abs=0.15
    )
    assert (
        sorted(collect_tuples(sample_keys(ratings_df.repartition(3), "user_id")))
        == sample
    )
    assert sorted(collect_tuples(sample_keys(ratings_df, "user_id", seed=2))) != sample
    assert sample_keys(ratings_df, "user_id", size=5000).count() == len(counts_by_user)


def test_sparsity_grid_is_complete_and_matches_ratings(spark):
    grid_df = build_sparsity_grid(
        create_input_df(spark, "ratings", SPARSE_RATINGS), n_users=20, n_movies=15
    )
    cells = collect_tuples(grid_df)
    rated_pairs = {row[:2] for row in SPARSE_RATINGS}
    assert sorted(cell[:2] for cell in cells) == [
        (movie, user) for movie in range(1, 16) for user in range(1, 21)
    ]
    assert len({(cell[2], cell[3]) for cell in cells}) == 15 * 20
    assert all(
        rated == (1 if (user, movie) in rated_pairs else None)
        for _, _, movie, user, rated in cells
    )
    matrix = sorted(collect_tuples(pivot_grid(grid_df, n_users=20)))
    assert [value for row in matrix for value in row[2:]] == [
        cell[4] for cell in sorted(cells)
    ]
    assert all(1 in row[2:] for row in matrix)

import pytest

from ratecast.operators import backtest
from ratecast.operators.backtest import backtest_by_year
from ratecast.operators.joins import HotKeys
from ratecast.plans.training import cross_validate
from ratecast.sources.outputs import Table
from tests import brute_force
from tests.large import counting_shuffles, watching_plans
from tests.samples import (
    create_input_df,
    generate_movies,
    generate_ratings,
    read_input,
    collect_tuples,
)

CANDIDATES = [
    (),
    (2.0,),
    (0.0, 7.0),
    (1.0, 0.0, 3.0),
    (0.0, 0.0, 0.0, 0.0),
    (4.0, 3.0, 2.0, 1.0),
]


def with_heavy_user(rows, user_id):
    return [(user_id, *row[1:]) if i % 3 == 0 else row for i, row in enumerate(rows)]


def test_cross_validation_is_reproducible_from_saved_folds(
    spark, awkward_dir, tmp_path
):
    cv_results_df = cross_validate(spark, awkward_dir, str(tmp_path), grid=[0, 2.5, 10])
    ratings = brute_force.valid(read_input(awkward_dir, "ratings"))
    movies = read_input(awkward_dir, "movies")
    fold_rows = collect_tuples(Table(spark, f"{tmp_path}/folds").read())
    fold_by_pair = {(user_id, movie_id): fold for user_id, movie_id, fold in fold_rows}
    assert len(fold_rows) == len({row[:2] for row in ratings})

    expected = []
    for penalty in (0, 2.5, 10):
        errors = []
        for fold in range(5):
            train, test = (
                [row for row in ratings if (fold_by_pair[row[:2]] == fold) == is_test]
                for is_test in (False, True)
            )
            assert 0.12 < len(test) / len(ratings) < 0.28
            errors += brute_force.Model(train, [penalty] * 3, movies).errors(test)
        expected.append(
            pytest.approx((penalty, len(errors), brute_force.root_mean_square(errors)))
        )
    assert sorted(collect_tuples(cv_results_df)) == expected


def fit_candidates_separately(ratings, movies, penalty=4.75):
    expected = []
    years = [brute_force.year_from_epoch(row[3]) for row in ratings]
    for test_year in sorted(set(years)):
        train = [
            row for row, rating_year in zip(ratings, years) if rating_year < test_year
        ]
        test = [
            row for row, rating_year in zip(ratings, years) if rating_year == test_year
        ]
        errors = (
            brute_force.Model(train, [penalty] * 3, movies).errors(test)
            if train
            else []
        )
        rmse = brute_force.root_mean_square(errors) if errors else None
        expected.append(
            pytest.approx(
                (test_year, len(train), len(errors), len(test) - len(errors), rmse),
                abs=1e-10,
            )
        )
    return expected


def test_backtest_with_outlier_years_matches_separate_fits_without_extra_exchanges(
    spark, as_if_large
):
    clean_ratings = generate_ratings(600, 40, 30)
    movies = generate_movies(26)
    outliers = generate_ratings(200, 44, 32, seed=1)
    outliers = [
        (*row[:3], -62_000_000_000 + i * 1_570_000_000)
        for i, row in enumerate(outliers)
    ]

    def run_backtest(ratings):
        plans = []
        with watching_plans(spark, plans.append):
            rows = collect_tuples(
                backtest_by_year(
                    create_input_df(spark, "ratings", ratings),
                    create_input_df(spark, "movies", movies),
                )
            )
        return sorted(rows), "".join(plans).count("Exchange")

    actual, n_exchanges = run_backtest(clean_ratings + outliers)
    assert len(actual) > 200 and actual == fit_candidates_separately(
        clean_ratings + outliers, movies
    )
    assert n_exchanges == run_backtest(clean_ratings)[1]


@pytest.mark.parametrize("penalty, most_restless", [(4.75, 24), (0, 1)])
def test_future_years_on_popular_movies_do_not_fan_out_to_users(
    spark, monkeypatch, penalty, most_restless
):
    monkeypatch.setattr(backtest, "MAX_RESTLESS_MOVIES", most_restless)
    propagate = backtest._passed_on
    propagated_dfs = []
    monkeypatch.setattr(
        backtest,
        "_passed_on",
        lambda *args: propagated_dfs.append(propagate(*args)) or propagated_dfs[-1],
    )
    clean_ratings = generate_ratings(1500, 300, 30)
    movies = generate_movies(26)
    future_ratings = [
        (1 + i, 1 + i % 2, 1.0 + i % 5, 2_000_000_000 + i * 40_000_000)
        for i in range(250)
    ]

    def run_backtest(ratings):
        propagated_dfs.clear()
        result_df = backtest_by_year(
            create_input_df(spark, "ratings", ratings),
            create_input_df(spark, "movies", movies),
            penalty,
        )
        return sorted(collect_tuples(result_df)), sum(
            df.count() for df in propagated_dfs
        )

    actual, n_propagated_rows = run_backtest(clean_ratings + future_ratings)
    assert actual == fit_candidates_separately(
        clean_ratings + future_ratings, movies, penalty
    )
    # If the limit covers only one of the two movies, the other fans out to its users but gives the same result.
    assert (n_propagated_rows < 1.5 * run_backtest(clean_ratings)[1]) == (
        most_restless > 1
    )


@pytest.mark.parametrize("penalty", [4.75, 0])
def test_blockwise_backtest_matches_separate_fits_with_skewed_user_and_volatile_movies(
    spark, monkeypatch, penalty
):
    monkeypatch.setattr("ratecast.operators.blocks.CELLS_PER_BLOCK", 1500)
    monkeypatch.setattr("ratecast.operators.joins.HotKeys.SAMPLE_FRACTION", 1.0)
    heavy_user_ratings = [(7, *row[1:]) for row in generate_ratings(600, 5, 34, seed=2)]
    future_ratings = [
        (1 + i, 1 + i % 2, 1.0 + i % 5, 2_000_000_000 + i * 40_000_000)
        for i in range(250)
    ]
    ratings = generate_ratings(1500, 300, 30) + heavy_user_ratings + future_ratings
    movies = generate_movies(26)
    result_df = backtest_by_year(
        create_input_df(spark, "ratings", ratings),
        create_input_df(spark, "movies", movies),
        penalty,
    )
    assert sorted(collect_tuples(result_df)) == fit_candidates_separately(
        ratings, movies, penalty
    )


def test_large_backtest_avoids_shuffling_per_rating_or_per_user_rows(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr("ratecast.operators.blocks.CELLS_PER_BLOCK", 10_000)
    ratings = generate_ratings(30_000, 20_000, 6)
    movies = generate_movies(5)
    with counting_shuffles(spark) as metrics:
        actual = collect_tuples(
            backtest_by_year(
                create_input_df(spark, "ratings", ratings),
                create_input_df(spark, "movies", movies),
            )
        )
    assert sorted(actual) == fit_candidates_separately(ratings, movies)
    assert metrics.rows < len(ratings) / 3

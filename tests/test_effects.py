import pytest

from ratecast.operators import blocks
from ratecast.operators.catalogue import with_year_features
from ratecast.operators.effects import (
    AGE,
    ALL_FACTORS,
    MOVIE,
    USER,
    YEAR,
    factor_named,
    fit,
    fit_per_penalty,
)
from ratecast.queries import sql
from ratecast.scratch import materialize
from ratecast.sources.inputs import Inputs
from tests import brute_force
from tests.comparison import assert_same_rows, run_sql
from tests.large import counting_shuffles, watching_plans
from tests.samples import (
    create_input_df,
    generate_movies,
    generate_ratings,
    collect_tuples,
    write_inputs,
)

MOVIES = [(1, "A (1995)", ""), (2, "B (1995)", ""), (3, "C (2000)", "")]
TRAIN = [
    (1, 1, 5.0, 0),
    (1, 2, 3.0, 0),
    (2, 1, 4.0, 0),
    (2, 3, 2.0, 0),
    (3, 2, 4.0, 0),
    (3, 3, 3.0, 0),
]
TEST = [(1, 3, 3.0, 0), (2, 2, 2.5, 0), (3, 1, 5.0, 0)]


def effects(model, factor):
    return dict(collect_tuples(model.effects(factor), factor.key, factor.effect))


@pytest.mark.parametrize(
    "penalty, of_movies, of_users, of_years, predictions",
    [
        (0, [1, 0, -1], [0, -1 / 2, 1 / 2], [0, 0], [5 / 2, 3, 5]),
        (
            1,
            [2 / 3, 0, -2 / 3],
            [1 / 9, -1 / 3, 2 / 9],
            [1 / 9, -5 / 27],
            [149 / 54, 59 / 18, 9 / 2],
        ),
    ],
)
def test_model_matches_hand_computed_values(
    spark, penalty, of_movies, of_users, of_years, predictions
):
    model = fit(
        create_input_df(spark, "ratings", TRAIN),
        create_input_df(spark, "movies", MOVIES),
        penalty=penalty,
    )
    assert (model.mu, model.n_rows) == (3.5, 6)
    assert effects(model, MOVIE) == pytest.approx(dict(zip([1, 2, 3], of_movies)))
    assert effects(model, USER) == pytest.approx(dict(zip([1, 2, 3], of_users)))
    assert effects(model, YEAR) == pytest.approx(dict(zip([1995, 2000], of_years)))
    actual = dict(
        collect_tuples(
            model.predict(create_input_df(spark, "ratings", TEST)),
            "user_id",
            "prediction",
        )
    )
    assert actual == pytest.approx(dict(zip([1, 2, 3], predictions)))


def test_predictions_are_unclipped_and_null_for_unseen_keys(spark):
    train = [(1, 1, 5.0, 0), (1, 2, 0.5, 0), (2, 2, 5.0, 0)]
    model = fit(
        create_input_df(spark, "ratings", train), factors=[MOVIE, USER], penalty=0
    )
    test_df = create_input_df(
        spark, "ratings", [(2, 1, None, 0), (9, 1, None, 1), (2, 9, None, 2)]
    )
    assert dict(collect_tuples(model.predict(test_df), "rated_at", "prediction")) == {
        0: 7.25,
        1: None,
        2: None,
    }


def test_predict_overwrites_effect_columns_from_previous_model(spark):
    train_df = create_input_df(spark, "ratings", TRAIN)
    test_df = create_input_df(spark, "ratings", TEST)
    unregularized, regularized = fit_per_penalty(train_df, None, [MOVIE, USER], [0, 1])
    expected = regularized.predict(test_df)
    assert_same_rows(
        regularized.predict(unregularized.predict(test_df)).select(expected.columns),
        expected.toArrow(),
    )


def test_fit_per_penalty_matches_separate_fits(spark):
    train = generate_ratings(400, 40, 30)
    movies = generate_movies(27)
    ratings = create_input_df(spark, "ratings", train).repartition(5)
    models = fit_per_penalty(
        ratings, create_input_df(spark, "movies", movies), ALL_FACTORS, [0, 3]
    )
    for model in models:
        reference_model = brute_force.Model(train, [model.penalty] * 4, movies)
        for factor, expected in zip(ALL_FACTORS, reference_model.effects):
            assert effects(model, factor) == pytest.approx(expected, abs=1e-12)
    unregularized, regularized = (effects(model, MOVIE) for model in models)
    assert all(
        0 <= regularized[movie_id] / unregularized[movie_id] < 1
        for movie_id in unregularized
    )
    for factor in ALL_FACTORS:
        assert sum(
            n * effect for _, effect, n in collect_tuples(models[0].effects(factor))
        ) == pytest.approx(0, abs=1e-9)


def test_ratings_are_shuffled_twice_without_broadcast_joins(
    spark, as_if_large, tmp_path
):
    train = generate_ratings(400, 40, 30)
    movies = generate_movies(27)
    plans = []
    inputs = Inputs(spark, write_inputs(tmp_path, ratings=train, movies=movies))
    with watching_plans(spark, plans.append):
        model = fit(inputs.valid("ratings"), inputs.table("movies"), ALL_FACTORS)
    for factor, expected in zip(
        ALL_FACTORS, brute_force.Model(train, [4.75] * 4, movies).effects
    ):
        assert effects(model, factor) == pytest.approx(expected, abs=1e-12)

    # Ratings are unaggregated between their scan (the first in each plan) and the nearest aggregation.
    pre_aggregation_plans = [
        plan.partition("FileScan")[0].rpartition("HashAggregate")[2]
        for plan in plans
        if "rating#" in plan
    ]
    assert "".join(pre_aggregation_plans).count("Exchange") == 2


@pytest.mark.parametrize(
    "names",
    [
        ("user", "movie"),
        ("age", "genres", "user"),
        ("year", "movie", "age"),
        ("movie", "user", "age", "genres"),
    ],
)
def test_fit_supports_any_factor_order(spark, as_if_large, awkward_dir, names):
    inputs = Inputs(spark, awkward_dir)
    model = fit(
        inputs.valid("ratings"),
        inputs.table("movies"),
        [*map(factor_named, names)],
        penalty=2,
    )
    predictions_df = model.predict(
        inputs.valid("holdout_ratings"), inputs.table("movies")
    )
    reference_sql = f"""
        WITH {sql.TRAIN_AND_TEST}, {sql.scored_model(names, [2], rows="holdout")}
        SELECT user_id, movie_id, rated_at, prediction FROM fit_scored"""
    assert_same_rows(
        predictions_df.select("user_id", "movie_id", "rated_at", "prediction"),
        run_sql(reference_sql, awkward_dir),
    )


@pytest.mark.parametrize(
    "factors, penalty", [([], 1), ([MOVIE, MOVIE], 1), ([MOVIE], -1), ([MOVIE, AGE], 1)]
)
def test_fit_rejects_invalid_parameters(spark, factors, penalty):
    with pytest.raises(ValueError):
        fit(create_input_df(spark, "ratings", TRAIN), factors=factors, penalty=penalty)


@pytest.mark.parametrize(
    "later, dated",
    [((), False), (("age", "genres", "year"), False), (("year", "age"), True)],
)
def test_block_based_fit_matches_join_based_fit(
    spark, as_if_large, monkeypatch, later, dated
):
    train = [
        *generate_ratings(9000, 400, 8),
        (None, 1, 2.0, 0),
        (1, None, 4.0, None),
        *[(5, 2, 5.0, 0)] * 4000,
    ]
    ratings = create_input_df(spark, "ratings", train)
    movies = create_input_df(spark, "movies", generate_movies(7))
    ratings = materialize(with_year_features(ratings, movies)) if dated else ratings
    factors = [MOVIE, USER, *map(factor_named, later)]
    join_models = fit_per_penalty(ratings, movies, factors, [0, 4.75])
    monkeypatch.setattr(blocks, "CELLS_PER_BLOCK", 5000)
    with counting_shuffles(spark) as shuffle_metrics:
        block_models = fit_per_penalty(ratings, movies, factors, [0, 4.75])
    assert shuffle_metrics.rows < len(train) / 4
    for model, reference_model in zip(block_models, join_models):
        for factor in factors:
            expected = {
                row[0]: pytest.approx(row[1:], abs=1e-10)
                for row in collect_tuples(reference_model.effects(factor))
            }
            assert {
                row[0]: row[1:] for row in collect_tuples(model.effects(factor))
            } == expected
            assert model.tables[factor].n_keys == len(expected)

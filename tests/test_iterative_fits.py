"""Test the joint fit, decompositions and latent factors against dense linear algebra and holdout error."""

import os

import numpy as np
import pytest
from ratecast.operators import decomposition
from ratecast.operators.effects import MOVIE, USER
from ratecast.operators.joint_fit import fit_jointly
from ratecast.sources.outputs import Table
from tests import brute_force
from tests.large import counting_shuffles
from tests.samples import (
    create_input_df,
    generate_ratings,
    collect_tuples,
    write_inputs,
)


def solve_ridge(train, penalty=4.75):
    keys = sorted(
        {("user", row[0]) for row in train} | {("movie", row[1]) for row in train}
    )
    design = np.array(
        [
            [key in (("user", row[0]), ("movie", row[1])) for key in keys]
            for row in train
        ],
        dtype=float,
    )
    centred = np.array([row[2] for row in train]) - np.mean([row[2] for row in train])
    return dict(
        zip(
            keys,
            np.linalg.solve(
                design.T @ design + penalty * np.eye(len(keys)), design.T @ centred
            ),
        )
    )


def stack_vectors(df, keys):
    vectors_by_key = {row[0]: row[-1] for row in collect_tuples(df)}
    assert sorted(vectors_by_key) == keys
    return np.array([vectors_by_key[key] for key in keys])


def test_joint_fit_converges_with_skewed_user_movie_pair(spark, as_if_large):
    train = generate_ratings(4000, 30, 20) + [(99, 99, 5.0, 0)] * 2000
    model = fit_jointly(create_input_df(spark, "ratings", train), max_steps=10)
    effects = {
        (factor.name, key): effect
        for factor in (MOVIE, USER)
        for key, effect, _ in collect_tuples(model.effects(factor))
    }
    assert effects == pytest.approx(solve_ridge(train), abs=2e-3)


def test_joint_fit_iterations_do_not_shuffle_per_user_rows(spark, as_if_large):
    ratings = create_input_df(spark, "ratings", generate_ratings(9000, 6000, 10))
    with counting_shuffles(spark) as shuffle_metrics:
        model = fit_jointly(ratings)
    assert shuffle_metrics.rows < model.tables[USER].n_keys / 2


@pytest.mark.parametrize(
    "train",
    [
        pytest.param(generate_ratings(60, 30, 3), id="three movies"),
        pytest.param(generate_ratings(90, 2, 60), id="two users"),
        pytest.param(
            [
                (user_id, movie_id, 3.0, 0)
                for user_id in range(4)
                for movie_id in range(30)
            ],
            id="nothing left",
        ),
        pytest.param(
            [(u, m, 1.0 + 3 * ((u + m) % 2), 0) for u in range(12) for m in range(30)],
            id="rank one",
        ),
    ],
)
def test_svd_and_pca_handle_small_and_degenerate_matrices(spark, train):
    matrix, _, movie_ids = brute_force.residual_matrix(train)
    residuals = decomposition.build_residual_matrix(
        create_input_df(spark, "ratings", train)
    )
    singular_values = [
        value
        for _, value in collect_tuples(
            decomposition.compute_truncated_svd(residuals).values
        )
    ]
    assert singular_values == pytest.approx(
        np.linalg.svd(matrix, compute_uv=False)[:10], rel=0.01, abs=1e-9
    )
    loadings = stack_vectors(decomposition.compute_pca(residuals).loadings, movie_ids)
    np.testing.assert_allclose(
        loadings.T @ loadings, np.eye(min(5, len(movie_ids))), atol=1e-6
    )


def test_eigensolver_does_not_shuffle_per_user_rows(spark, as_if_large):
    residuals = decomposition.build_residual_matrix(
        create_input_df(spark, "ratings", generate_ratings(30_000, 20_000, 4))
    )
    with counting_shuffles(spark) as shuffle_metrics:
        decomposition.compute_pca(residuals)
    assert shuffle_metrics.rows < residuals.n_users / 2

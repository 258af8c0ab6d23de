"""Test the quantized iterative solver for multi-block matrix decompositions against dense linear algebra."""

import numpy as np
import pyarrow as pa
import pytest

from ratecast.operators import blocks, decomposition, parcels
from ratecast.operators.joins import HotKeys
from tests import brute_force
from tests.large import counting_shuffles
from tests.samples import create_input_df, generate_ratings, collect_tuples


def build_two_block_residual_matrix(spark, monkeypatch, train):
    monkeypatch.setattr(blocks, "CELLS_PER_BLOCK", len(train) // 2)
    monkeypatch.setattr(blocks, "count_blocks", lambda *_: 2)
    monkeypatch.setattr(HotKeys, "SAMPLE_FRACTION", 1.0)
    return decomposition.build_residual_matrix(create_input_df(spark, "ratings", train))


def stack_by_key(df, keys):
    vectors_by_key = {row[0]: row[-1] for row in collect_tuples(df)}
    return np.array([vectors_by_key[key] for key in keys])


@pytest.mark.parametrize(
    "numbers", [[0, 0], [-128, 127], [-129, 128], [-(2**62), 2**62], [0.1, -1e300]]
)
def test_matrix_serialization_round_trip_is_lossless(numbers):
    matrix = np.array([numbers, numbers[::-1], numbers]).T
    np.testing.assert_array_equal(
        parcels.unseal_matrix(pa.scalar(parcels.serialize_matrix(matrix))), matrix
    )


def test_svd_is_accurate_with_bounded_shuffle_bytes_per_movie(
    spark, as_if_large, monkeypatch
):
    train = generate_ratings(12_000, 600, 2500)
    matrix, users, movies = brute_force.residual_matrix(train)
    with counting_shuffles(spark) as shuffle_metrics:
        svd = decomposition.compute_truncated_svd(
            build_two_block_residual_matrix(spark, monkeypatch, train)
        )
    singular_values = [value for _, value in collect_tuples(svd.values)]
    assert singular_values == pytest.approx(
        np.linalg.svd(matrix, compute_uv=False)[:10], rel=0.01
    )
    left = stack_by_key(svd.users, users)
    right = stack_by_key(svd.movies, movies)
    np.testing.assert_allclose(left.T @ left, np.eye(10), atol=1e-6)
    np.testing.assert_allclose(right.T @ right, np.eye(10), atol=1e-6)
    np.testing.assert_allclose(
        left.T @ matrix @ right, np.diag(singular_values), atol=1e-6
    )
    assert shuffle_metrics.bytes < 3000 * len(movies)


def test_pca_is_accurate_when_user_spans_blocks(spark, monkeypatch):
    train = generate_ratings(1500, 200, 30) + [
        (7, *row[1:]) for row in generate_ratings(9000, 5, 900, seed=1)
    ]
    matrix, _, movies = brute_force.residual_matrix(train)
    pca = decomposition.compute_pca(
        build_two_block_residual_matrix(spark, monkeypatch, train)
    )
    axes = stack_by_key(pca.loadings, movies)
    eigenvalues = np.linalg.eigvalsh(np.cov(matrix.T))[::-1]
    variances = np.var(matrix @ axes, axis=0, ddof=1)
    np.testing.assert_allclose(axes.T @ axes, np.eye(5), atol=1e-6)
    assert variances == pytest.approx(eigenvalues[:5], rel=0.01)
    expected = [
        pytest.approx((component, variance, variance / eigenvalues.sum()))
        for component, variance in enumerate(variances, start=1)
    ]
    assert collect_tuples(pca.variances) == expected


@pytest.mark.parametrize("contrast", [0, 3])
def test_quantization_preserves_singular_values_of_low_rank_matrix(
    spark, monkeypatch, contrast
):
    train = [
        (user, movie, 1.0 + contrast * ((user + movie) % 2), 0)
        for user in range(12)
        for movie in range(30)
    ]
    svd = decomposition.compute_truncated_svd(
        build_two_block_residual_matrix(spark, monkeypatch, train)
    )
    expected = np.linalg.svd(brute_force.residual_matrix(train)[0], compute_uv=False)[
        :10
    ]
    assert [value for _, value in collect_tuples(svd.values)] == pytest.approx(
        expected, rel=0.01, abs=1e-9
    )

"""Test user-block aggregations against dense matrix products, and check the shuffle volume of a latent factor fit."""

import numpy as np
import pytest

from ratecast.operators import blocks
from ratecast.scratch import create_small_df
from tests.large import counting_shuffles
from tests.samples import collect_tuples


def test_sums_match_dense_products_with_split_user_duplicate_pairs_and_null_ids(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(blocks, "CELLS_PER_BLOCK", 3000)
    rng = np.random.default_rng(0)
    user_ids = rng.integers(0, 50, 9000)
    movie_ids = rng.integers(0, 20, 9000)
    values = rng.normal(size=9000)
    user_ids[::3] = 7
    matrix = np.zeros((50, 20))
    vectors = rng.normal(size=(20, 2))
    np.add.at(matrix, (user_ids, movie_ids), values)
    rows = [
        (user_id or None, movie_id or None, value)
        for user_id, movie_id, value in zip(user_ids, movie_ids, values)
    ]
    cells = create_small_df(
        spark, rows, "user_id bigint, movie_id bigint, value double"
    )
    movie_vectors = [
        (movie_id or None, list(vector)) for movie_id, vector in enumerate(vectors)
    ]
    movie_vectors = create_small_df(
        spark, movie_vectors, "movie_id bigint, vector array<double>"
    )

    def compute_user_terms(block, input_vectors):
        return [block.value * block.of_movies(column) for column in input_vectors.T]

    def compute_movie_terms(block, input_vectors):
        return [block.value * block.of_users(column) for column in input_vectors.T]

    def collect_sorted_by_key(sums_df):
        return [
            vector
            for _, vector in sorted(
                collect_tuples(sums_df), key=lambda row: row[0] or 0
            )
        ]

    with blocks.UserBlocks(cells, len(rows)) as user_blocks:
        assert user_blocks._has_split
        np.testing.assert_allclose(
            collect_sorted_by_key(
                user_blocks.user_sums(movie_vectors, compute_user_terms)
            ),
            matrix @ vectors,
        )
        with counting_shuffles(spark) as shuffle_metrics:
            gram_product = collect_sorted_by_key(
                user_blocks.there_and_back(
                    movie_vectors, compute_user_terms, compute_movie_terms
                )
            )
    np.testing.assert_allclose(gram_product, matrix.T @ matrix @ vectors)
    # Only the vectors (twice, because one user spans blocks) and the sums are shuffled, not the matrix cells.
    assert shuffle_metrics.rows == 2 * len(vectors) + 3 * user_blocks._n**2

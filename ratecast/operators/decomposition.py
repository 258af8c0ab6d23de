"""Truncated SVD and PCA of the residuals left after removing the movie and user effects.

The residual matrix A has one row per user and one column per movie, and is zero where there is no rating. Both
decompositions need the top eigenvectors of A^T A, which is never materialized. They are computed with a
thick-restart block Krylov method: each iteration multiplies a few search vectors by A and A^T, computes the best
eigenvector approximations in the current subspace, and uses their residuals as the next search directions.

When the ratings span more than one user block, vectors are transferred and stored as small quantized integers. The
quantization error counts against the same tolerance, and the final result is computed from an unquantized product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.errors import NotConvergedError
from ratecast.functions.metrics import total
from ratecast.functions.randomness import DEFAULT_SEED, random_uniform_vector
from ratecast.operators import blocks as user_blocks
from ratecast.operators import residual_blocks as tall
from ratecast.operators.blocks import RatingBlock, UserBlocks, attach_sums
from ratecast.operators.effects import DEFAULT_PENALTY, MOVIE, USER, fit
from ratecast.operators.joins import LookupTable, materialize_lookup
from ratecast.operators.matrix import (
    SparseMatrix,
    compute_inner_products,
    sum_elementwise,
    multiply_by_matrix,
)
from ratecast.operators.residual_blocks import PairSums, ResidualBlocks, to_users
from ratecast.scratch import (
    IterationStateStore,
    checkpoint,
    materialize,
    create_small_df,
    persist_with_metrics,
)
from ratecast.session import eager_shuffle_cleanup

NUM_SINGULAR_VALUES = 10
NUM_PRINCIPAL_COMPONENTS = 5
TOLERANCE = 0.01
MAX_ITERATIONS = 60
OVERSAMPLING_VECTORS = 10

# Search vectors that add less than this squared norm to the span of the others are dropped as linearly dependent.
RANK_TOLERANCE = 1e-8
# Eigenvalues below this fraction of the largest, or below the absolute floor, are indistinguishable from rounding noise.
RELATIVE_NOISE_FLOOR = 1e-12
ABSOLUTE_NOISE_FLOOR = 1e-18

# Fraction of the tolerance budgeted for quantization error in the products.
QUANTIZATION_ERROR_FRACTION = 0.2
# RMS of the integer entries of a quantized search vector. Only its direction matters, so it can be coarse.
QUANTIZATION_RESOLUTION = 4
# The quantized search restarts from its best vectors after this many iterations, which bounds the state per movie.
MAX_RETAINED_ITERATIONS = 10


@dataclass(frozen=True)
class ResidualMatrix:
    """Sparse matrix whose entries are the mean residual for each (user, movie) pair."""

    matrix: SparseMatrix
    n_users: int
    n_movies: int


@dataclass(frozen=True)
class SingularVectors:
    """SVD result: ``values`` has one row per component; ``users`` and ``movies`` have one ``vector`` entry for each."""

    values: DataFrame
    users: DataFrame
    movies: DataFrame


@dataclass(frozen=True)
class PrincipalComponents:
    """PCA result: the ``loadings`` of each movie and the explained ``variances`` of each component."""

    loadings: DataFrame
    variances: DataFrame


def build_residual_matrix(
    ratings: DataFrame, penalty: float = DEFAULT_PENALTY
) -> ResidualMatrix | PairSums:
    """Fit movie and user effects and subtract them from the ratings. Large inputs defer the user step to user blocks."""
    has_long_ids = {(MOVIE.key, "bigint"), (USER.key, "bigint")} <= set(ratings.dtypes)
    if has_long_ids and ratings.count() > user_blocks.CELLS_PER_BLOCK:
        return PairSums.of(ratings, fit(ratings, factors=[MOVIE], penalty=penalty))
    model = fit(ratings, factors=[MOVIE, USER], penalty=penalty)
    hot_keys = model.hot_keys(ratings)
    cells_df = model.residual_cells(ratings, hot_keys)
    return ResidualMatrix(
        SparseMatrix(cells_df, hot_keys),
        model.tables[USER].n_keys,
        model.tables[MOVIE].n_keys,
    )


def compute_truncated_svd(
    residuals: ResidualMatrix | PairSums,
    k: int = NUM_SINGULAR_VALUES,
    tolerance: float = TOLERANCE,
    seed: int = DEFAULT_SEED,
) -> SingularVectors:
    """Compute the ``k`` largest singular values, each within a relative ``tolerance``, and their singular vectors.

    The user vector for a zero singular value is arbitrary and is returned as zeros.
    """
    k = min(k, residuals.n_users, residuals.n_movies)
    tolerance = tolerance * (2 - tolerance)
    if isinstance(residuals, PairSums):
        eigenvalues, movie_vectors, user_vectors = _compute_eigenvectors_quantized(
            residuals, k, tolerance, seed, centred=False
        )
        singular_values = np.sqrt(eigenvalues).tolist()
    else:
        with residuals.matrix as matrix:
            eigenvalues, movie_vectors = _compute_top_eigenvectors(
                residuals, k, tolerance, seed, centred=False
            )
            singular_values = np.sqrt(eigenvalues).tolist()
            terms = [
                f"value * vector[{j}] * {1 / value if value else 0.0}D"
                for j, value in enumerate(singular_values)
            ]
            user_vectors = checkpoint(
                matrix.gather(
                    movie_vectors.select("vector"),
                    vector=sum_elementwise(terms).cast("array<double>"),
                )
            )
    values_df = create_small_df(
        user_vectors.sparkSession,
        enumerate(singular_values, start=1),
        "component int, singular_value double",
    )
    return SingularVectors(values_df, user_vectors, movie_vectors.select("vector").rows)


def compute_pca(
    residuals: ResidualMatrix | PairSums,
    k: int = NUM_PRINCIPAL_COMPONENTS,
    tolerance: float = TOLERANCE,
    seed: int = DEFAULT_SEED,
) -> PrincipalComponents:
    """Compute the top ``k`` principal components across users. Columns are centred implicitly to preserve sparsity."""
    k = min(k, residuals.n_movies)
    if isinstance(residuals, PairSums):
        eigenvalues, movie_vectors, _ = _compute_eigenvectors_quantized(
            residuals, k, tolerance, seed, centred=True
        )
    else:
        with residuals.matrix:
            eigenvalues, movie_vectors = _compute_top_eigenvectors(
                residuals, k, tolerance, seed, centred=True
            )
    n_users = max(residuals.n_users, 1)
    sum_of_squares_expr = F.sum(F.col("squares") - F.col("sum") ** 2 / n_users)
    total_sum_of_squares = movie_vectors.rows.agg(sum_of_squares_expr).first()[0]
    variance_rows = [
        (
            axis,
            eigenvalue / max(n_users - 1, 1),
            eigenvalue / total_sum_of_squares if eigenvalue else 0.0,
        )
        for axis, eigenvalue in enumerate(eigenvalues.tolist(), start=1)
    ]
    return PrincipalComponents(
        movie_vectors.rows.select(
            "movie_id", "n_users", F.col("vector").alias("loadings")
        ),
        create_small_df(
            movie_vectors.rows.sparkSession,
            variance_rows,
            "axis int, variance double, explained_share double",
        ),
    )


def _compute_top_eigenvectors(
    residuals: ResidualMatrix, k: int, tolerance: float, seed: int, centred: bool
) -> tuple[np.ndarray, LookupTable]:
    """Return the top eigenvalues of A^T A, descending, and a movie lookup table with the eigenvectors in ``vector``.

    Converges once ``|A^T A v - lambda * v| <= tolerance * lambda`` for every eigenpair, which bounds the eigenvalue error.
    The per-movie state is the current ``basis`` and its ``image`` under A^T A, persisted once per iteration. The
    eigenvectors and their residuals (the next search vectors) are products of that state with a small matrix.
    """
    value = F.col("value")
    empty_array = F.array().cast("array<double>")
    stat_exprs = {
        "n_users": F.count("*"),
        "sum": F.sum(value),
        "squares": F.sum(value * value),
    }
    movie_stats_df = residuals.matrix.cells.groupBy("movie_id").agg(
        *[expr.alias(name) for name, expr in stat_exprs.items()]
    )
    movie_stats_df, metrics = persist_with_metrics(
        materialize, movie_stats_df, n_cells=total("n_users")
    )
    if not k:
        return np.zeros(0), materialize_lookup(
            movie_stats_df.withColumn("vector", empty_array), "movie_id"
        )

    block_size = k + OVERSAMPLING_VECTORS
    state_store = IterationStateStore()
    search_df = movie_stats_df.withColumn(
        "vector",
        random_uniform_vector(
            "search", seed, block_size, F.sqrt("n_users"), "movie_id"
        ),
    )
    state_df = search_df.withColumns({"basis": empty_array, "image": empty_array})
    _, user_totals = _compute_search_stats(search_df)
    with eager_shuffle_cleanup(movie_stats_df.sparkSession), UserBlocks(
        residuals.matrix.cells, metrics["n_cells"]
    ) as blocks:
        for _ in range(MAX_ITERATIONS):
            means = (
                user_totals / residuals.n_users
                if centred
                else np.zeros_like(user_totals)
            )
            product_df = blocks.there_and_back(
                search_df.select("movie_id", "vector"),
                to_users,
                partial(_center_user_products, means),
            )
            extended_cols = {
                "basis": F.concat("basis", "vector"),
                "image": F.concat("image", "sums"),
            }
            extended_df = state_store(
                attach_sums(state_df, product_df)
                .withColumns(extended_cols)
                .drop("vector", "sums")
            )

            eigenvalues, rotation = _solve_rayleigh_ritz(
                compute_inner_products(
                    extended_df, F.col("basis"), F.concat("basis", "image")
                )
            )
            eigenvalues, rotation = (
                eigenvalues[: 2 * block_size],
                rotation[:, : 2 * block_size],
            )
            state_df, search_df = _rotate_basis(
                extended_df, eigenvalues, rotation, min(block_size, len(eigenvalues))
            )
            residual_norms, user_totals = _compute_search_stats(search_df)

            noise_floor = _compute_noise_floor(eigenvalues)
            if np.all(residual_norms[:k] <= tolerance * eigenvalues[:k] + noise_floor):
                eigenvectors_df = extended_df.select(
                    "movie_id",
                    *stat_exprs,
                    multiply_by_matrix(F.col("basis"), rotation[:, :k]).alias("vector"),
                )
                return np.where(eigenvalues > noise_floor, eigenvalues, 0.0)[
                    :k
                ], materialize_lookup(eigenvectors_df, "movie_id")
    raise NotConvergedError(
        f"the leading {k} components did not settle in {MAX_ITERATIONS} steps"
    )


def _compute_eigenvectors_quantized(
    residuals: PairSums, k: int, tolerance: float, seed: int, centred: bool
) -> tuple[np.ndarray, LookupTable, DataFrame | None]:
    """Return the results of :func:`_compute_top_eigenvectors` and, unless ``centred``, each user's singular ``vector``."""
    n_vectors = max(k, 1)
    initial_vector = random_uniform_vector(
        "search",
        seed,
        n_vectors + OVERSAMPLING_VECTORS,
        F.sqrt(3 * F.col("n")),
        "movie_id",
    )
    with eager_shuffle_cleanup(residuals.pairs.sparkSession), ResidualBlocks(
        residuals
    ) as blocks:
        state_df = blocks.begin(
            F.transform(initial_vector, lambda x: F.rint(x).cast("int"))
        )
        state_df, weights = _run_quantized_search(
            blocks, state_df, residuals, n_vectors, tolerance, centred
        )
        eigenvectors_df = materialize(
            tall.build_search_vectors(
                state_df,
                weights
                * residuals.n_movies**0.5
                / (QUANTIZATION_ERROR_FRACTION * tolerance),
            )
        )
        state_df, user_sums_df = materialize(
            tall.reset_state_to_search(state_df, eigenvectors_df)
        ), blocks.user_sums(eigenvectors_df, to_users)
        user_sums_df = user_sums_df if centred else checkpoint(user_sums_df)
        projected = compute_inner_products(user_sums_df, F.col("sums"), F.col("sums"))

    identity = np.eye(1 + len(projected))
    totals, gram = np.hsplit(
        tall.compute_state_products(state_df, identity[:, 1:], identity), [1]
    )
    eigenvalues, rotation = _solve_rayleigh_ritz(
        np.hstack([gram, projected - centred * totals @ totals.T / residuals.n_users])
    )
    eigenvalues = np.where(
        eigenvalues > _compute_noise_floor(eigenvalues), eigenvalues, 0.0
    )[:k]
    rotation = rotation[:, :k]
    movie_vectors = materialize_lookup(
        tall.extract_movie_vectors(state_df, identity[:, 1:] @ rotation), "movie_id"
    )
    user_vector = multiply_by_matrix(
        F.col("sums"), rotation * _safe_inverse_sqrt(eigenvalues)
    ).alias("vector")
    return (
        eigenvalues,
        movie_vectors,
        None if centred else user_sums_df.select("user_id", user_vector),
    )


def _run_quantized_search(
    blocks: ResidualBlocks,
    state_df: DataFrame,
    residuals: PairSums,
    k: int,
    tolerance: float,
    centred: bool,
) -> tuple[DataFrame, np.ndarray]:
    """Iterate until the residual norm plus the quantization error of each eigenvector is within the tolerance.

    Returns the final state and the weights that map its matrix to the eigenvectors. Search vectors and their images
    stay in quantized form; only small weight matrices are rotated. The allowed quantization step for an image depends
    on the k-th eigenvalue, initially estimated from the diagonal of A^T A. If that estimate proves too high, the
    search restarts with a finer step.
    """
    movie_stats_df = tall.extract_movie_vectors(state_df, np.zeros((1, 1)))
    trace, n_partial_sums = movie_stats_df.agg(
        F.sum("squares"), F.sum("n_blocks")
    ).first()
    eigenvalue_estimate = (
        min(movie_stats_df.select("squares").orderBy(F.desc("squares")).take(k))[0] / 2
    )
    error_budget = tolerance * eigenvalue_estimate + ABSOLUTE_NOISE_FLOOR
    search_norm = residuals.model.n_rows**0.5
    block_size = n_search_vectors = k + OVERSAMPLING_VECTORS
    initial_state_df = state_df
    search_df = state_df.drop("facts", "pieces")
    state_store, search_store, scale_history = (
        IterationStateStore(),
        IterationStateStore(),
        [],
    )
    for iteration in range(MAX_ITERATIONS):
        # The RMS error of a partial sum is at most half a quantization step. The lower bound prevents 64-bit overflow.
        scale = search_norm * max(
            2 * QUANTIZATION_ERROR_FRACTION * error_budget / n_partial_sums**0.5,
            trace / 2**58,
        )
        state_df = state_store(blocks.extend(state_df, search_df, scale, iteration))
        scale_history.append(np.full(n_search_vectors, scale))

        scales = np.concatenate(scale_history)
        is_image = np.concatenate(
            [
                np.repeat([False, True], len(step_scales))
                for step_scales in scale_history
            ]
        )
        sum_selector, vector_selectors = np.hsplit(np.eye(1 + len(is_image)), [1])
        basis = vector_selectors[:, ~is_image]
        image = vector_selectors[:, is_image] * scales
        totals, products = np.hsplit(
            tall.compute_state_products(
                state_df, basis, np.hstack([sum_selector, basis, image])
            ),
            [1],
        )
        if centred:
            image -= sum_selector @ totals.T / residuals.n_users
            products[:, len(scales) :] -= totals @ totals.T / residuals.n_users
        eigenvalues, rotation = (
            array[..., :block_size] for array in _solve_rayleigh_ritz(products)
        )
        ritz_weights = basis @ rotation
        residual_weights = image @ rotation - basis @ rotation * eigenvalues
        residual_gram = tall.compute_state_products(
            state_df, residual_weights, residual_weights
        )

        residual_norms = np.sqrt(np.diag(residual_gram))[:k]
        thresholds = tolerance * eigenvalues[:k].clip(0) + _compute_noise_floor(
            eigenvalues
        )
        quantization_errors = (
            np.linalg.norm(scales[:, None] * rotation[:, :k], axis=0)
            * n_partial_sums**0.5
            / 2
        )
        if np.all(residual_norms + quantization_errors <= thresholds):
            return state_df, ritz_weights[:, :k]
        is_too_coarse = np.any(quantization_errors > thresholds / 2) and np.all(
            residual_norms <= thresholds + 2 * quantization_errors
        )
        should_restart = is_too_coarse or len(scale_history) == MAX_RETAINED_ITERATIONS
        directions = (
            ritz_weights
            if should_restart
            else residual_weights @ _compute_orthonormal_transform(residual_gram)
        )
        search_norm = QUANTIZATION_RESOLUTION * residuals.n_movies**0.5
        n_search_vectors = directions.shape[1]
        search_df = search_store(
            tall.build_search_vectors(state_df, directions * search_norm)
        )
        if should_restart:
            state_df, scale_history, eigenvalue_estimate = initial_state_df, [], 0.0
        error_budget = max(thresholds[-1], tolerance * eigenvalue_estimate)
    raise NotConvergedError(
        f"the leading {k} components did not settle in {MAX_ITERATIONS} steps"
    )


def _compute_search_stats(search_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the norm of each search vector v and the sum of A v over all users."""
    products = compute_inner_products(
        search_df, F.col("vector"), F.concat("vector", F.array("sum"))
    )
    return np.sqrt(np.diag(products)), products[:, -1]


def _center_user_products(
    means: np.ndarray, block: RatingBlock, tastes: np.ndarray
) -> Iterator[np.ndarray]:
    """Return the per-rating terms of A^T times the centred user-side product, equivalent to centring A's columns."""
    return (
        block.value * block.of_users(column - mean)
        for column, mean in zip(tastes.T, means)
    )


def _solve_rayleigh_ritz(products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Apply Rayleigh-Ritz to ``[B^T B | B^T A^T A B]``; return eigenvalues and the matrix mapping B to eigenvectors."""
    gram, projected = np.hsplit(products, 2)
    transform = _compute_orthonormal_transform(gram)
    eigenvalues, eigenvectors = np.linalg.eigh(
        transform.T @ (projected + projected.T) @ transform / 2
    )
    return eigenvalues[::-1], transform @ eigenvectors[:, ::-1]


def _compute_orthonormal_transform(gram: np.ndarray) -> np.ndarray:
    """Given the Gram matrix ``B^T B``, return the matrix that maps B to an orthonormal basis of its span."""
    scale = _safe_inverse_sqrt(np.diag(gram))
    eigenvalues, eigenvectors = np.linalg.eigh(gram * np.outer(scale, scale))
    is_independent = eigenvalues > RANK_TOLERANCE
    return (
        scale[:, None]
        * eigenvectors[:, is_independent]
        / np.sqrt(eigenvalues[is_independent])
    )


def _safe_inverse_sqrt(values: np.ndarray) -> np.ndarray:
    roots = np.sqrt(values)
    return np.divide(1, roots, out=np.zeros_like(roots), where=roots > 0)


def _compute_noise_floor(eigenvalues: np.ndarray) -> float:
    return max(RELATIVE_NOISE_FLOOR * eigenvalues[0], ABSOLUTE_NOISE_FLOOR)


def _rotate_basis(
    state_df: DataFrame,
    eigenvalues: np.ndarray,
    rotation: np.ndarray,
    n_search_vectors: int,
) -> tuple[DataFrame, DataFrame]:
    """Rotate basis and image onto the new eigenvectors and set ``vector`` to the first ``n_search_vectors`` residuals.

    Returns the rotated state and a narrower DataFrame for callers that need only the search vectors.
    """
    zeros = np.zeros_like(rotation)
    basis_size = len(eigenvalues)
    residual_weights = np.vstack([-rotation * eigenvalues, rotation])[
        :, :n_search_vectors
    ]
    combined_weights = np.hstack(
        [np.block([[rotation, zeros], [zeros, rotation]]), residual_weights]
    )

    def slice_rotated(start: int, length: int) -> Column:
        return F.slice("rotated", start + 1, length)

    rotated_df = state_df.withColumn(
        "rotated", multiply_by_matrix(F.concat("basis", "image"), combined_weights)
    )
    vector_cols = {
        "basis": slice_rotated(0, basis_size),
        "image": slice_rotated(basis_size, basis_size),
        "vector": slice_rotated(2 * basis_size, n_search_vectors),
    }
    search_df = state_df.select(
        "movie_id",
        "sum",
        multiply_by_matrix(F.concat("basis", "image"), residual_weights).alias(
            "vector"
        ),
    )
    return rotated_df.withColumns(vector_cols).drop("rotated"), search_df

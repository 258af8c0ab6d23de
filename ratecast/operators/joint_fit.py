"""Fit movie and user effects jointly, so that the result does not depend on factor order.

The objective is the sum of squared errors plus ``penalty`` times the squared effects. Given the movie effects,
the optimal user effects take a single aggregation, which leaves a linear system in the movie effects. It is solved
by conjugate gradients (Hestenes and Stiefel, 1952), which needs about a third as many passes as alternating least
squares and does not stall when a user-movie pair has a very large number of ratings.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.errors import NotConvergedError
from ratecast.functions.metrics import double_literal
from ratecast.operators.blocks import RatingBlock, UserBlocks, attach_sums
from ratecast.operators.effects import DEFAULT_PENALTY, MOVIE, USER, AdditiveModel, fit
from ratecast.operators.joins import LookupTable, materialize_lookup
from ratecast.scratch import IterationStateStore, persist_with_metrics
from ratecast.session import eager_shuffle_cleanup

TOLERANCE = 5e-6
MAX_ITERATIONS = 200


def fit_jointly(
    ratings: DataFrame,
    penalty: float = DEFAULT_PENALTY,
    tolerance: float = TOLERANCE,
    max_steps: int = MAX_ITERATIONS,
) -> AdditiveModel:
    """Iterate until refitting either factor alone would change no effect by more than ``tolerance``.

    Raises ``NotConvergedError`` if the fit does not converge within ``max_steps`` iterations.
    """
    if penalty <= 0:
        raise ValueError("the joint fit is unique only with a positive penalty")
    initial_model = fit(ratings, factors=[MOVIE], penalty=penalty)
    centred_df = ratings.withColumn(
        "value", F.col("rating") - double_literal(initial_model.mu)
    )
    with eager_shuffle_cleanup(ratings.sparkSession), UserBlocks(
        centred_df, initial_model.n_rows
    ) as blocks:
        movies = _solve_movie_effects(
            blocks, initial_model.effects(MOVIE), penalty, tolerance, max_steps
        )
        residual_sum = F.col("sums")[0]
        n = F.col("sums")[1].cast("bigint")
        users = blocks.user_sums(
            _as_vector(movies.rows, "b_i"), _compute_movie_residuals
        )
        users = materialize_lookup(
            users.select(
                "user_id", (residual_sum / (n + penalty)).alias("b_u"), n.alias("n")
            ),
            "user_id",
        )
    return AdditiveModel(
        initial_model.mu,
        initial_model.n_rows,
        float(penalty),
        {MOVIE: movies, USER: users},
    )


def _as_vector(movies: DataFrame, column: str) -> DataFrame:
    return movies.select("movie_id", F.array(column).alias("vector"))


def _compute_movie_residuals(
    block: RatingBlock, effects: np.ndarray
) -> list[np.ndarray]:
    return [block.value - block.of_movies(effects[:, 0]), np.ones(len(block.value))]


def _compute_user_residuals(
    penalty: float, block: RatingBlock, sums: np.ndarray
) -> Iterator[np.ndarray]:
    return (
        block.value - effect for effect in _compute_user_effects(penalty, block, sums)
    )


def _expand_movie_effects(block: RatingBlock, effects: np.ndarray) -> list[np.ndarray]:
    return [block.of_movies(effects[:, 0]), np.ones(len(block.value))]


def _compute_user_effects(
    penalty: float, block: RatingBlock, sums: np.ndarray
) -> list[np.ndarray]:
    return [block.of_users(sums[:, 0] / (sums[:, 1] + penalty))]


def _solve_movie_effects(
    blocks: UserBlocks,
    initial_df: DataFrame,
    penalty: float,
    tolerance: float,
    max_steps: int,
) -> LookupTable:
    """Solve for the movie effects using preconditioned conjugate gradients.

    The ``slope`` column is the residual (negative gradient), and ``bend`` is the system matrix times ``direction``.
    """
    weight = F.col("n") + penalty
    movie_sum = F.col("sums")[0]
    state_store = IterationStateStore()
    effect, residual, direction, matvec = (
        F.col(name) for name in ("b_i", "slope", "direction", "bend")
    )
    # This also equals the change in each effect if only the movie factor were refitted.
    preconditioned_residual = residual / weight

    def compute_residual_norms(movies: DataFrame) -> tuple[float | None, float | None]:
        return movies.agg(
            F.sum(residual * preconditioned_residual),
            F.max(F.abs(preconditioned_residual)),
        ).first()

    sums = blocks.there_and_back(
        _as_vector(initial_df, "b_i"),
        _compute_movie_residuals,
        partial(_compute_user_residuals, penalty),
    )
    state_df = attach_sums(initial_df, sums).withColumns(
        {"slope": movie_sum - weight * effect, "direction": F.lit(0.0)}
    )
    state_df = state_store(state_df.drop("sums"))
    steps, beta, (rho, max_update) = 0, 0.0, compute_residual_norms(state_df)
    while (max_update or 0.0) > tolerance:
        if steps == max_steps:
            raise NotConvergedError(
                f"an effect still moves by {max_update:.3g} after {steps} steps"
            )
        direction_df = state_df.withColumn(
            "direction", preconditioned_residual + beta * direction
        )
        sums = blocks.there_and_back(
            _as_vector(direction_df, "direction"),
            _expand_movie_effects,
            partial(_compute_user_effects, penalty),
        )
        matvec_df = (
            attach_sums(direction_df, sums)
            .withColumn("bend", weight * direction - movie_sum)
            .drop("sums")
        )
        matvec_df, metrics = persist_with_metrics(
            state_store, matvec_df, curvature=F.sum(direction * matvec)
        )
        step_size = rho / metrics["curvature"]
        previous_rho = rho
        state_df = matvec_df.withColumns(
            {
                "b_i": effect + step_size * direction,
                "slope": residual - step_size * matvec,
            }
        ).drop("bend")
        rho, max_update = compute_residual_norms(state_df)
        steps, beta = steps + 1, rho / previous_rho
    return materialize_lookup(state_df.select("movie_id", effect, "n"), "movie_id")

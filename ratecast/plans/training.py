"""Fit, tune, save and apply the additive model."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ratecast.errors import IntegrityError
from ratecast.functions.randomness import DEFAULT_SEED
from ratecast.operators import tuning
from ratecast.operators.cold_start import DevelopmentSets, move_cold_rows_to_train
from ratecast.operators.diagnostics import score_with_coverage
from ratecast.operators.effects import (
    DEFAULT_PENALTY,
    STANDARD_FACTORS,
    AdditiveModel,
    Factor,
    factor_named,
    fit,
)
from ratecast.operators.evaluation import Evaluator
from ratecast.operators.quality import find_invalid_ratings
from ratecast.operators.splits import (
    NUM_FOLDS,
    assign_fold,
    filter_subsets,
    train_test_split,
)
from ratecast.plans.stages import StageCache
from ratecast.schemas import PAIR_COLUMNS
from ratecast.scratch import create_small_df
from ratecast.session import run_concurrently, compute_once
from ratecast.sources.inputs import Inputs
from ratecast.sources.models import load_model, read_model_rows, save_model
from ratecast.sources.outputs import Table, write_tables

log = logging.getLogger(__name__)

STANDARD_FACTOR_NAMES = tuple(factor.name for factor in STANDARD_FACTORS)
TRAINING_INPUT_TABLES = ("ratings", "holdout_ratings", "movies")


def train_model(
    spark: SparkSession,
    input_dir: str,
    model_dir: str,
    factors: Sequence[str] = STANDARD_FACTOR_NAMES,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Fit the model on the stored ratings, save it, and return the saved model's rows.

    ``factors`` are fitted in the given order. Rejected ratings are counted by reason; the
    counts are logged and saved with the model.
    """
    inputs = Inputs(spark, input_dir).check("ratings", "movies")
    fit_model = partial(
        fit_stored_ratings, inputs, [*map(factor_named, factors)], penalty
    )
    count_rejected = (
        find_invalid_ratings(inputs.table("ratings")).groupBy("reason").count().collect
    )
    model, rejected_counts = run_concurrently(spark, [fit_model, count_rejected])
    log.info(
        "fitted on %d ratings; rejected: %s",
        model.n_rows,
        dict(rejected_counts) or "none",
    )
    model_table = Table(spark, model_dir)
    save_model(model, model_table, {"rejected_ratings": dict(rejected_counts)})
    return read_model_rows(model_table)


def predict_ratings(
    spark: SparkSession, model_dir: str, input_dir: str, output_dir: str
) -> DataFrame:
    """Write ``predictions``: the saved model's effects and prediction for each user-movie pair in ``holdout_ratings``.

    If the model has an age effect, each pair gets one prediction per distinct ``rated_at``.
    """
    inputs = Inputs(spark, input_dir).check("holdout_ratings", "movies")
    model = load_model(Table(spark, model_dir))
    pairs = inputs.table("holdout_ratings").select(
        *PAIR_COLUMNS, *(["rated_at"] if model.needs_time else [])
    )
    predictions = model.predict(pairs.distinct(), inputs.table("movies"))
    columns = [
        *pairs.columns,
        *[factor.effect for factor in model.tables],
        "prediction",
    ]
    return Table(spark, f"{output_dir}/predictions").replace(
        predictions.select(columns)
    )


def final_rmse(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Fit on the full development set, evaluate on the held-out validation set, and write the result to ``score``."""
    inputs = Inputs(spark, input_dir).check(*TRAINING_INPUT_TABLES)
    splits = development_sets(inputs)
    model = fit(splits.development, inputs.table("movies"), penalty=penalty)
    row = (
        model.n_rows,
        splits.n_restored,
        splits.n_validation,
        model.mu,
        compute_validation_rmse(model, splits.validation),
    )
    schema = "n_development bigint, n_restored bigint, n_validation bigint, mu double, rmse double"
    return Table(spark, f"{output_dir}/score").replace(
        create_small_df(spark, [row], schema), {"penalty": penalty}
    )


def tune_and_refit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    grid: Sequence[float] = tuning.FULL_GRID,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Tune the penalty on a split of the development set, refit on the full set, and evaluate once on validation.

    Writes ``subsets``, ``penalty_curve``, ``model`` and ``score``, reusing any completed stages.
    """
    inputs = Inputs(spark, input_dir)
    split_stage = StageCache.reading(inputs, TRAINING_INPUT_TABLES, output_dir).having(
        seed=seed
    )
    stages = split_stage.having(grid=list(grid))
    movies = inputs.table("movies")
    get_splits = compute_once(partial(development_sets, inputs))

    def compute_penalty_curve() -> DataFrame:
        subsets = split_stage.table(
            "subsets",
            lambda: train_test_split(get_splits().development, seed=seed),
            "subset",
        )
        evaluator = Evaluator.on_holdout(
            filter_subsets(subsets, "train"), filter_subsets(subsets, "test"), movies
        )
        return tuning.penalty_curve(
            evaluator.scores(tuning.sweep(STANDARD_FACTORS, grid))
        )

    def refit_and_score() -> DataFrame:
        best = tuning.best_point(stages.table("penalty_curve", compute_penalty_curve))
        model = stages.model(
            "model", lambda: fit(get_splits().development, movies, penalty=best.penalty)
        )
        row = (
            model.n_rows,
            get_splits().n_validation,
            best.penalty,
            best.rmse,
            compute_validation_rmse(model, get_splits().validation),
        )
        schema = "n_development bigint, n_validation bigint, penalty double, test_rmse double, rmse double"
        return create_small_df(spark, [row], schema)

    return stages.table("score", refit_and_score)


def cross_validate(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    grid: Sequence[float] = tuning.FULL_GRID,
    folds: int = NUM_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write each user-movie pair's fold to ``folds`` and the cross-validated error per penalty to ``penalty_curve``."""
    inputs = Inputs(spark, input_dir).check("ratings", "movies")
    ratings = inputs.valid("ratings")
    metadata = {"folds": folds, "seed": seed}
    fold_assignments = (
        ratings.select(*PAIR_COLUMNS)
        .distinct()
        .withColumn("fold", assign_fold(folds, seed))
    )
    curve = tuning.cross_validate(ratings, inputs.table("movies"), grid, folds, seed)
    outputs = {"folds": fold_assignments, "penalty_curve": curve}
    return write_tables(output_dir, outputs, metadata)["penalty_curve"]


def fit_stored_ratings(
    inputs: Inputs,
    factors: Sequence[Factor] = STANDARD_FACTORS,
    penalty: float = DEFAULT_PENALTY,
) -> AdditiveModel:
    """Fit the model on the stored ratings that have a valid star rating."""
    return fit(inputs.valid("ratings"), inputs.table("movies"), factors, penalty)


def development_sets(inputs: Inputs) -> DevelopmentSets:
    """Return the development set (stored ratings plus cold-start holdout rows) and validation set (other holdout rows)."""
    return move_cold_rows_to_train(
        inputs.valid("ratings"), inputs.valid("holdout_ratings")
    )


def compute_validation_rmse(
    model: AdditiveModel, validation: DataFrame
) -> float | None:
    """Return the validation RMSE, or ``None`` for an empty set. Raise if any row has no prediction."""
    score = score_with_coverage(model.predict(validation)).collect()[0]
    if score.n_unscored:
        raise IntegrityError(
            f"{score.n_unscored} of {score.n_rows} validation rows have no prediction"
        )
    return score.rmse

"""Promote a retrained model only if it outperforms the active model on later ratings."""

from __future__ import annotations

import logging
import math
from dataclasses import asdict
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.functions.metrics import (
    EFFECT_DECIMALS,
    rating_moments,
    rmse_from_moments,
    total,
)
from ratecast.operators.effects import MOVIE, USER, AdditiveModel, fit
from ratecast.operators.merges import latest_ratings
from ratecast.plans.stages import StageCache
from ratecast.plans.updates import load_or_init_state
from ratecast.schemas import PAIR_COLUMNS, RATING_COLUMNS
from ratecast.scratch import materialize, create_small_df
from ratecast.session import run_concurrently
from ratecast.sources.inputs import Inputs
from ratecast.sources.models import load_model, save_model
from ratecast.sources.outputs import Commit, Table

log = logging.getLogger(__name__)

DEFAULT_CUTOFF_DATE = "2020-09-01"
SAVED, CANDIDATE = "saved", "candidate"

_SCORES_SCHEMA = "model string, n_train bigint, n_trial bigint, n_cold bigint, rmse double, in_use boolean"


def promote_model(
    spark: SparkSession,
    model_dir: str,
    input_dir: str,
    output_dir: str,
    cut: str = DEFAULT_CUTOFF_DATE,
) -> DataFrame:
    """Retrain with events received before ``cut``, evaluate both models on the rest, and activate the better one.

    ``model_dir`` contains ``current_ratings`` and the active ``model``, as maintained by :func:`refresh_model`. Missing
    tables are initialized from the stored ratings. ``cut`` is an ISO timestamp and defaults to UTC. Evaluation
    deduplicates events, excludes user-movie pairs the candidate was trained on, and treats unknown effects as 0.

    Writes ``saved_model`` (a rollback copy), ``candidate_ratings``, ``candidate_model`` and ``scores``, whose
    ``in_use`` column marks the winner. The saved model wins ties. If the candidate wins, it is published to
    ``model_dir`` with its ratings. An interrupted or repeated release uses the same base state and has the same result.
    """
    inputs = Inputs(spark, input_dir)
    cutoff = _to_utc(cut)
    stages = StageCache.reading(inputs, ("rating_feed", "movies"), output_dir).having(
        cut=cutoff.isoformat()
    )
    ratings_table, model_table = load_or_init_state(inputs.check("ratings"), model_dir)
    ratings_commit, model_commit = _resolve_base_commits(
        Table(spark, f"{model_dir}/releases"), stages.stamp, ratings_table, model_table
    )
    release_key = stages.stamp
    stages = stages.having(
        start=[model_dir, ratings_commit.version, model_commit.version]
    )

    events = inputs.valid("rating_feed")
    is_before_cutoff = F.col("received_at") < F.lit(cutoff)
    new_ratings = events.filter(is_before_cutoff).select(*RATING_COLUMNS)
    movies = inputs.table("movies")

    def merge_new_ratings() -> DataFrame:
        combined = ratings_table.read(ratings_commit).unionByName(new_ratings)
        return latest_ratings(combined, combined.count())

    saved = stages.model("saved_model", partial(load_model, model_table, model_commit))
    ratings = stages.table("candidate_ratings", merge_new_ratings)
    candidate = stages.model(
        "candidate_model",
        partial(fit, ratings, movies, list(saved.tables), saved.penalty),
    )
    compare = partial(
        _compare_models,
        {SAVED: saved, CANDIDATE: candidate},
        events.filter(~is_before_cutoff),
        ratings,
        movies,
    )
    scores = stages.table("scores", compare)

    winner = scores.filter("in_use").first().model
    log.info("the %s model wins", winner)
    if winner == CANDIDATE and model_table.require().version == model_commit.version:
        # Reload the candidate to verify that it was written completely.
        verified_model = load_model(Table(spark, f"{output_dir}/candidate_model"))
        ratings_table.upsert(new_ratings, ratings_table.note())
        save_model(verified_model, model_table, {"release": release_key})
    return scores


def _to_utc(timestamp: str) -> datetime:
    parsed = datetime.fromisoformat(timestamp)
    return (
        parsed.astimezone(timezone.utc)
        if parsed.tzinfo
        else parsed.replace(tzinfo=timezone.utc)
    )


def _resolve_base_commits(
    releases: Table, release_key: dict, ratings_table: Table, model_table: Table
) -> tuple[Commit, Commit]:
    """Return the release's base ratings and model commits, recording them before it makes any changes.

    If another writer has since replaced the model, the release restarts from the latest commits.
    """
    base_state = releases.note()
    model_commit = model_table.require()
    can_resume = base_state.get("release") == release_key and (
        base_state["model"]["version"] == model_commit.version
        or model_commit.note.get("release") == release_key
    )
    if not can_resume:
        base_state = {
            "release": release_key,
            "ratings": asdict(ratings_table.require()),
            "model": asdict(model_commit),
        }
        row = (
            release_key["cut"],
            base_state["ratings"]["version"],
            model_commit.version,
        )
        releases.append(
            create_small_df(
                releases.spark,
                [row],
                "cut string, ratings_version int, model_version int",
            ),
            base_state,
        )
    return Commit(**base_state["ratings"]), Commit(**base_state["model"])


def _compare_models(
    models: dict[str, AdditiveModel],
    events: DataFrame,
    learned: DataFrame,
    movies: DataFrame,
) -> DataFrame:
    """Score the models on user-movie pairs not in ``learned`` and select the first with the lowest RMSE."""
    keys = [*PAIR_COLUMNS, *(["rated_at"] if models[SAVED].needs_time else [])]
    moments = (
        events.select("event_id", *keys, "rating")
        .distinct()
        .groupBy(*keys)
        .agg(*rating_moments())
    )
    holdout = materialize(moments.join(learned, list(PAIR_COLUMNS), "left_anti"))

    def score_model(name: str, model: AdditiveModel) -> tuple:
        is_cold = F.isnull(
            sum(
                (
                    F.col(factor.effect)
                    for factor in (MOVIE, USER)
                    if factor in model.tables
                ),
                F.lit(0),
            )
        )
        counts = total("n_ratings"), total(F.when(is_cold, F.col("n_ratings")))
        metrics = (
            model.predict(holdout, movies)
            .agg(*counts, rmse_from_moments(model.fallback_prediction()))
            .first()
        )
        return name, model.n_rows, *metrics

    rows = run_concurrently(
        holdout.sparkSession, [partial(score_model, *item) for item in models.items()]
    )
    best = min(
        rows,
        key=lambda row: (
            math.inf if row[-1] is None else round(row[-1], EFFECT_DECIMALS)
        ),
    )
    return create_small_df(
        holdout.sparkSession, [(*row, row is best) for row in rows], _SCORES_SCHEMA
    )

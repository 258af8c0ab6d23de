"""Ranking metrics that evaluate recommendations against the held-out movies each user liked.

Low rating error does not imply a good ranking, so these metrics use only ranks. They are averaged over users, with
equal weight regardless of activity. Only the ranks of each user's hits are collected, so the cutoff bounds array size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.functions.metrics import total
from ratecast.operators.effects import MOVIE, USER, AdditiveModel
from ratecast.operators.joins import HotKeys, attach
from ratecast.operators.recommend import LIKED_FROM
from ratecast.schemas import PAIR_COLUMNS

CUTOFFS = (1, 5, 10)


def get_relevant_pairs(
    model: AdditiveModel,
    train: DataFrame,
    holdout: DataFrame,
    min_rating: float = LIKED_FROM,
) -> DataFrame:
    """Return the distinct liked pairs in ``holdout`` that have a known user and movie and are not in ``train``."""
    liked_df = holdout.filter(F.col("rating") >= min_rating).select(*PAIR_COLUMNS)
    hot_keys = HotKeys(liked_df)
    relevant_df = liked_df.distinct().join(
        train.select(*PAIR_COLUMNS).distinct(), list(PAIR_COLUMNS), "anti"
    )
    for factor in (MOVIE, USER):
        relevant_df = attach(
            relevant_df, model.tables[factor].select(), "left_semi", hot_keys
        )
    return relevant_df


def evaluate_recommendations(
    recommendations: DataFrame, relevant_df: DataFrame, cutoffs: Sequence[int] = CUTOFFS
) -> DataFrame:
    """Score stored ``recommendations`` against the distinct pairs in ``relevant_df``, with one row per ``cutoff``.

    ``n_movies`` is the number of distinct movies recommended. The other metrics cover the ``n_users`` users in
    ``relevant_df``: total ``n_hits`` and mean ``hit_rate``, ``precision``, ``recall``, ``mrr`` (reciprocal rank of the
    first hit) and ``ndcg``. Users without recommendations score 0, so all methods are compared on the same users.
    The means are null if there are no users.
    """
    cutoffs, rank = sorted(set(cutoffs)), F.col("place")
    if not cutoffs or cutoffs[0] < 1:
        raise ValueError(
            f"there must be a cutoff, and each must be 1 or more, got {cutoffs}"
        )
    recommendations = recommendations.filter(rank <= cutoffs[-1]).select(
        *PAIR_COLUMNS, rank
    )
    best_ranks_df = recommendations.groupBy("movie_id").agg(F.min(rank).alias("place"))
    [n_movies] = best_ranks_df.agg(
        *[F.count_if(rank <= cutoff) for cutoff in cutoffs]
    ).collect()

    joined_df = relevant_df.join(recommendations, list(PAIR_COLUMNS), "left")
    user_hits_df = joined_df.groupBy("user_id").agg(
        F.count("*").alias("n_liked"), F.collect_list(rank).alias("places")
    )
    return user_hits_df.agg(
        F.array(*map(_build_ranking_metrics, cutoffs, n_movies)).alias("scores")
    ).select(F.inline("scores"))


def _build_ranking_metrics(cutoff: int, n_movies: int) -> Column:
    hits = F.filter("places", lambda rank: rank <= cutoff)
    n_relevant = F.col("n_liked")
    dcg = F.aggregate(hits, F.lit(0.0), lambda acc, rank: acc + 1 / F.log2(rank + 1))
    ideal_dcgs = F.lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, cutoff + 1)))
    )
    metrics = {
        "cutoff": F.lit(cutoff),
        "n_movies": F.lit(n_movies).cast("bigint"),
        "n_users": F.count("*"),
        "n_hits": total(F.size(hits)),
        "hit_rate": F.avg(F.signum(F.size(hits))),
        "precision": F.avg(F.size(hits) / cutoff),
        "recall": F.avg(F.size(hits) / n_relevant),
        "mrr": F.avg(F.coalesce(1 / F.array_min(hits), F.lit(0.0))),
        "ndcg": F.avg(
            dcg
            / F.element_at(ideal_dcgs, F.least(n_relevant, F.lit(cutoff)).cast("int"))
        ),
    }
    return F.struct(*[expr.alias(name) for name, expr in metrics.items()])

"""Brute-force reference for item-based recommendations, and hand-computed checks of ranking metrics."""

import math
from collections import defaultdict

import pytest
from ratecast.operators import list_quality
from ratecast.operators.effects import MOVIE, USER, fit
from ratecast.scratch import materialize, create_small_df
from tests.samples import generate_ratings, collect_tuples

N_MOVIES = 60
# Include two edge cases: a user who has rated every movie and one who has rated all but three.
TRAIN = (
    generate_ratings(700, 70, N_MOVIES)
    + [(101, movie, 1.0 + movie % 5, 0) for movie in range(1, N_MOVIES + 1)]
    + [(102, movie, 5.0 - movie % 3, 0) for movie in range(4, N_MOVIES + 1)]
)
PAIR_SCHEMA = "user_id bigint, movie_id bigint"


def brute_force_pair_scores(
    model, residuals_df, similarities_df, k, max_neighbors, damping
):
    neighbors = defaultdict(list)
    contributions = defaultdict(list)
    for movie, neighbor, weight in collect_tuples(
        similarities_df, "movie_id", "similar_movie_id", "similarity"
    ):
        neighbors[movie].append((-round(weight, 9), neighbor, weight))
    for user, movie, value in collect_tuples(
        residuals_df, "user_id", "movie_id", "value"
    ):
        for _, neighbor, weight in sorted(neighbors[movie])[:max_neighbors]:
            contributions[user, neighbor].append((movie, weight, weight * value))

    rated_pairs = {row[:2] for row in TRAIN}
    movie_effects = collect_tuples(model.effects(MOVIE))
    expected = []
    for user, user_effect, _ in collect_tuples(model.effects(USER)):
        candidates = []
        for movie, movie_effect, _ in (
            row for row in movie_effects if (user, row[0]) not in rated_pairs
        ):
            terms = contributions[user, movie]
            score = movie_effect + (
                sum(term[2] for term in terms)
                / (sum(term[1] for term in terms) + damping)
                if terms
                else 0
            )
            _, top_contributor = min(
                (
                    (-round(term, 9), source_movie)
                    for source_movie, _, term in terms
                    if term > 0
                ),
                default=(0, None),
            )
            candidates.append(
                (
                    -round(score, 9),
                    movie,
                    model.mu + score + user_effect,
                    len(terms),
                    top_contributor,
                )
            )
        expected += [
            (user, rank, *entry[1:])
            for rank, entry in enumerate(sorted(candidates)[:k], 1)
        ]
    return sorted(expected)


def test_ranking_metrics_match_hand_computed_values(spark):
    # User 1 has four relevant movies, two in the top 3. User 2 has a hit at rank 1.
    # User 3 has no recommendations and user 4 has no relevant movies.
    recommendations = [
        (1, 10, 1),
        (1, 11, 2),
        (1, 12, 3),
        (2, 10, 1),
        (2, 13, 2),
        (4, 14, 1),
        (1, 15, 4),
    ]
    relevant_df = create_small_df(
        spark, [(1, 11), (1, 12), (1, 15), (1, 16), (2, 10), (3, 10)], PAIR_SCHEMA
    )
    metrics_df = list_quality.evaluate_recommendations(
        create_small_df(spark, recommendations, f"{PAIR_SCHEMA}, place int"),
        relevant_df,
        [3, 1, 3],
    )
    dcg_ranks_2_3 = 1 / math.log2(3) + 1 / 2
    assert collect_tuples(metrics_df) == [
        pytest.approx((1, 2, 3, 1, 1 / 3, 1 / 3, 1 / 3, 1 / 3, 1 / 3)),
        pytest.approx(
            (
                3,
                5,
                3,
                3,
                2 / 3,
                1 / 3,
                1 / 2,
                1 / 2,
                (dcg_ranks_2_3 / (1 + dcg_ranks_2_3) + 1) / 3,
            )
        ),
    ]

"""Tests for promoting a retrained model to production."""

from datetime import datetime, timezone

import pytest

from ratecast.plans.release import promote_model
from ratecast.plans.updates import current_ratings
from ratecast.sources.models import load_model
from ratecast.sources.outputs import Table
from tests import brute_force
from tests.samples import generate_movies, collect_tuples, write_inputs
from tests.stops import list_commit_files, find_rewritten_tables, stopped_at

AUGUST = datetime(2020, 8, 31, 23, 59, 59, tzinfo=timezone.utc)
CUT = datetime(2020, 9, 1, tzinfo=timezone.utc)
MOVIES = generate_movies(9)
STORED_RATINGS = [
    (user, movie, 1.0 + (user * movie) % 4, 100)
    for user in range(1, 6)
    for movie in range(1, 7)
]
# A new user gives only top ratings, and an existing user updates a rating.
EARLY_RATINGS = [*[(9, movie, 5.0, 200) for movie in range(1, 5)], (1, 1, 4.5, 200)]


def write_inputs_with_trial(base_dir, eval_ratings):
    """Write input tables with the evaluation ratings arriving at the cutoff.

    The feed also includes a stale update, a rating for a user-movie pair in the training set,
    and a duplicate of every event.
    """
    pre_cutoff = [*EARLY_RATINGS, (2, 2, 5.0, 50)]
    post_cutoff = [*eval_ratings, (9, 1, 0.5, 300), (8, 1, 7.0, 300)]
    events = [(*row, AUGUST) for row in pre_cutoff] + [
        (*row, CUT) for row in post_cutoff
    ]
    feed = [(event_id, *event) for event_id, event in enumerate(events)]
    return write_inputs(
        base_dir / "in",
        ratings=STORED_RATINGS + STORED_RATINGS[:2],
        rating_feed=feed * 2,
        movies=MOVIES,
    )


def test_better_candidate_is_promoted_exactly_once_despite_interruptions(
    spark, tmp_path
):
    eval_ratings = [(9, 5, 5.0, 300), (9, 5, 4.5, 301), (9, 6, 5.0, 300)]
    dirs = (
        str(tmp_path / "use"),
        write_inputs_with_trial(tmp_path, eval_ratings),
        str(tmp_path / "out"),
    )
    active_model_table = Table(spark, f"{dirs[0]}/model")
    for failure_point in ("candidate_model", "model"):
        with stopped_at(failure_point):
            promote_model(spark, *dirs)
        assert load_model(active_model_table).n_rows == len(STORED_RATINGS)

    candidate_score, saved_score = scores = sorted(
        collect_tuples(promote_model(spark, *dirs))
    )
    expected_model = brute_force.Model(
        STORED_RATINGS[1:] + EARLY_RATINGS, [4.75] * 3, MOVIES
    )
    assert candidate_score == pytest.approx(
        ("candidate", 34, 3, 0, expected_model.rmse(eval_ratings), True)
    )
    assert (
        saved_score[:4] == ("saved", 30, 3, 3)
        and saved_score[4] > candidate_score[4]
        and not saved_score[5]
    )
    assert load_model(active_model_table).mu == pytest.approx(expected_model.mu)
    assert sorted(collect_tuples(current_ratings(spark, dirs[0]).read())) == sorted(
        STORED_RATINGS[1:] + EARLY_RATINGS
    )
    assert load_model(Table(spark, f"{dirs[2]}/saved_model")).n_rows == len(
        STORED_RATINGS
    )

    commits_before = list_commit_files(tmp_path)
    assert (
        sorted(
            collect_tuples(promote_model(spark, *dirs, cut="2020-09-01T02:00+02:00"))
        )
        == scores
    )
    assert not find_rewritten_tables(commits_before, tmp_path)

    # The next release uses the promoted model as its baseline. With no evaluation data left, it stays active.
    next_scores = sorted(collect_tuples(promote_model(spark, *dirs, cut="2021-01-01")))
    assert next_scores == [
        ("candidate", 36, 0, 0, None, False),
        ("saved", 34, 0, 0, None, True),
    ]


def test_worse_candidate_leaves_active_model_and_ratings_unchanged(spark, tmp_path):
    model_dir = str(tmp_path / "use")
    scores_df = promote_model(
        spark,
        model_dir,
        write_inputs_with_trial(tmp_path, [(9, 5, 0.5, 300)]),
        str(tmp_path / "out"),
    )
    assert dict(collect_tuples(scores_df, "model", "in_use")) == {
        "saved": True,
        "candidate": False,
    }
    assert [
        len(list_commit_files(model_dir)[name]) for name in ("model", "current_ratings")
    ] == [1, 1]

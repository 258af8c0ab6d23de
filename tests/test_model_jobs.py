"""Tests for model persistence, validation scoring and hyperparameter tuning."""

from collections import Counter

import numpy as np
import pytest

from ratecast.errors import IntegrityError, MissingTableError
from ratecast.operators.splits import DEVELOPMENT_SUBSETS
from ratecast.plans import training
from ratecast.schemas import RATING_COLUMNS
from ratecast.sources.inputs import Inputs
from ratecast.sources.models import load_model
from ratecast.sources.outputs import Table
from tests import brute_force
from tests.comparison import assert_same_rows
from tests.samples import (
    make_edge_case_tables,
    append_input_file,
    read_input,
    collect_tuples,
    write_inputs,
)
from tests.stops import list_commit_files, find_rewritten_tables, stopped_at


def read_written_subset(spark, output_dir, *names):
    rows = collect_tuples(
        Table(spark, f"{output_dir}/subsets").read(), *RATING_COLUMNS, "subset"
    )
    return [row[:4] for row in rows if row[4] in names]


def compute_expected_dev_validation_split(data_dir):
    ratings = read_input(data_dir, "ratings")
    holdout = read_input(data_dir, "holdout_ratings")
    return brute_force.split_development_validation(ratings, holdout)


def test_saved_model_with_custom_factors_matches_fitted_predictions(
    spark, awkward_dir, tmp_path
):
    factors = ["genres", "user", "age", "movie"]
    reader = Inputs(spark, awkward_dir)
    saved_model_df = training.train_model(
        spark, awkward_dir, f"{tmp_path}/model", factors, penalty=2
    )
    assert ("genres", "Drama|Quest") in collect_tuples(
        saved_model_df, "factor", "key_value"
    )
    assert Table(spark, f"{tmp_path}/model").note()["rejected_ratings"] == {
        "null_rating": 2,
        "off_scale": 5,
    }

    predictions_df = training.predict_ratings(
        spark, f"{tmp_path}/model", awkward_dir, str(tmp_path)
    )
    fitted_model = training.fit_stored_ratings(
        reader, [*map(training.factor_named, factors)], 2
    )
    expected_df = fitted_model.predict(
        reader.table("holdout_ratings"), reader.table("movies")
    )
    assert_same_rows(
        predictions_df, expected_df.select(predictions_df.columns).distinct().toArrow()
    )


def test_interrupted_training_keeps_previous_model(spark, awkward_dir, tmp_path):
    model_dir = f"{tmp_path}/model"
    with stopped_at("model"):
        training.train_model(spark, awkward_dir, model_dir, ["movie"])
    with pytest.raises(MissingTableError):
        load_model(Table(spark, model_dir))
    training.train_model(spark, awkward_dir, model_dir, ["movie"], penalty=1)
    with stopped_at("model"):
        training.train_model(spark, awkward_dir, model_dir, ["movie"], penalty=2)
    assert load_model(Table(spark, model_dir)).penalty == 1


def test_load_model_rejects_incomplete_model(spark, awkward_dir, tmp_path):
    table = Table(spark, str(tmp_path))
    training.train_model(spark, awkward_dir, table.path, ["movie", "user"])
    table.replace(
        table.read().filter("user_id IS DISTINCT FROM 1"), table.note(), "factor"
    )
    with pytest.raises(IntegrityError, match="user keys"):
        load_model(table)
    table.replace(table.read())
    with pytest.raises(IntegrityError, match="no model"):
        load_model(table)


def test_validation_rmse_raises_on_missing_predictions(spark, awkward_dir):
    reader = Inputs(spark, awkward_dir)
    with pytest.raises(IntegrityError, match="no prediction"):
        training.compute_validation_rmse(
            training.fit_stored_ratings(reader), reader.valid("holdout_ratings")
        )


def test_tuning_resumes_from_saved_curve_and_restarts_on_new_input(spark, tmp_path):
    input_dir = write_inputs(tmp_path / "in", **make_edge_case_tables())
    output_dir = str(tmp_path / "out")
    penalty_grid = [0.0, 1.0, 4.0, 30.0]
    with stopped_at("model"):
        training.tune_and_refit(spark, input_dir, output_dir, penalty_grid)
    commits_before = list_commit_files(output_dir)
    [result] = collect_tuples(
        training.tune_and_refit(spark, input_dir, output_dir, penalty_grid)
    )
    assert find_rewritten_tables(commits_before, output_dir) == {"model", "score"}

    (development, validation), movies = compute_expected_dev_validation_split(
        input_dir
    ), read_input(input_dir, "movies")
    assert Counter(
        read_written_subset(spark, output_dir, *DEVELOPMENT_SUBSETS)
    ) == Counter(development)
    train, test = (
        read_written_subset(spark, output_dir, subset) for subset in ("train", "test")
    )
    test_rmse, penalty = brute_force.find_best_penalty(
        train, test, movies, penalty_grid
    )
    validation_rmse = brute_force.Model(development, [penalty] * 3, movies).rmse(
        validation
    )
    assert result == pytest.approx(
        (len(development), len(validation), penalty, test_rmse, validation_rmse),
        abs=1e-10,
    )

    append_input_file(input_dir, "ratings", [(1, 1, 5.0, 1)])
    assert (
        training.tune_and_refit(spark, input_dir, output_dir, penalty_grid)
        .first()
        .n_development
        == len(development) + 1
    )

"""Streaming results must match the batch results despite out-of-order input, crashes and restarts."""

import random
import threading
import time
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ratecast.cli import export_table
from ratecast.errors import RatecastError, SchemaMismatchError
from ratecast.plans.training import train_model
from ratecast.queries import streams
from ratecast.sources.outputs import GUARD_FILE_NAME, KeyedTable, Table
from ratecast.streaming import effects, runner, scoring, tables
from ratecast.streaming.runner import Pace
from tests.comparison import assert_same_rows, run_sql
from tests.samples import (
    make_edge_case_tables,
    append_input_file,
    generate_events,
    collect_tuples,
    write_inputs,
)
from tests.stops import SimulatedCrash, stopped_at

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)

# Each case is (job, streaming source table, last sink table committed, reference SQL).
STREAMS = [
    (tables.ingest_lines, "rating_lines", "ratings", streams.STREAM_INGEST_LINES_SQL),
    (
        tables.track_latest_ratings,
        "rating_feed",
        "current_ratings",
        streams.STREAM_LATEST_RATINGS_SQL,
    ),
    (
        effects.track_movie_effects,
        "rating_feed",
        "movie_totals",
        streams.STREAM_MOVIE_EFFECTS_SQL,
    ),
    (
        effects.track_user_effects,
        "rating_feed",
        "user_effects",
        streams.STREAM_USER_EFFECTS_SQL,
    ),
    (
        scoring.score_ratings,
        "rating_feed",
        "scored_events",
        streams.STREAM_SCORE_RATINGS_SQL,
    ),
    (
        scoring.monitor_daily_rmse,
        "rating_feed",
        "daily_scores",
        streams.STREAM_DAILY_RMSE_SQL,
    ),
]


@pytest.fixture(scope="module")
def model_dir(spark, awkward_dir, tmp_path_factory):
    model_path = str(tmp_path_factory.mktemp("model"))
    train_model(spark, awkward_dir, model_path)
    return model_path


def crash_after_write(write_fn):
    def write_then_crash(*args):
        write_fn(*args)
        raise SimulatedCrash("stopped after a commit")

    return write_then_crash


@pytest.mark.parametrize(
    "job, source, sink, statement", STREAMS, ids=[case[0].__name__ for case in STREAMS]
)
def test_output_is_exactly_once_across_restarts(
    spark,
    configure,
    monkeypatch,
    awkward_dir,
    model_dir,
    tmp_path,
    job,
    source,
    sink,
    statement,
):
    configure("spark.sql.shuffle.partitions", "2")
    configure("spark.sql.autoBroadcastJoinThreshold", "1500")
    monkeypatch.setattr(KeyedTable, "MIN_CHANGES_TO_FOLD", 2)
    static_tables = make_edge_case_tables()
    source_rows = static_tables.pop(source)
    random.Random(0).shuffle(source_rows)
    input_dir = write_inputs(tmp_path / "in", **static_tables)
    model_kwargs = (
        {"model_dir": model_dir} if job.__module__ == scoring.__name__ else {}
    )
    run_job = partial(
        job,
        spark,
        input_dir=input_dir,
        output_dir=str(tmp_path / "out"),
        pace=ONE_FILE_PER_BATCH,
        **model_kwargs,
    )

    Path(input_dir, f"{source}.parquet").mkdir()
    assert run_job().isEmpty()
    for file_index in range(3):
        append_input_file(input_dir, source, source_rows[file_index::5])
    with stopped_at(sink, after=1):
        run_job()
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped after a commit"
    ):
        for method_name in ("append", "upsert"):
            patch.setattr(
                runner.MicroBatch,
                method_name,
                crash_after_write(getattr(runner.MicroBatch, method_name)),
            )
        run_job()
    for file_index in range(3, 5):
        append_input_file(input_dir, source, source_rows[file_index::5])
    assert_same_rows(run_job(), run_sql(statement, awkward_dir))
    assert_same_rows(run_job(), run_sql(statement, awkward_dir))


@pytest.mark.parametrize(
    "job, statement",
    [(case[0], case[3]) for case in STREAMS[-2:]],
    ids=["events", "days"],
)
def test_restart_uses_original_model_after_retraining(
    spark, configure, awkward_dir, tmp_path, job, statement
):
    configure("spark.sql.shuffle.partitions", "2")
    events = make_edge_case_tables()["rating_feed"]
    model_path = f"{tmp_path}/model"
    input_dir = write_inputs(tmp_path / "in", rating_feed=events[::2])
    train_model(spark, awkward_dir, model_path)
    job(spark, model_path, input_dir, f"{tmp_path}/out")
    train_model(spark, awkward_dir, model_path, ["movie"], penalty=0)
    append_input_file(input_dir, "rating_feed", events[1::2])
    assert_same_rows(
        job(spark, model_path, input_dir, f"{tmp_path}/out"),
        run_sql(statement, awkward_dir),
    )


def test_user_effects_readers_return_merged_rows_or_raise(spark, configure, tmp_path):
    configure("spark.sql.shuffle.partitions", "2")
    input_dir = write_inputs(
        tmp_path / "in", ratings=make_edge_case_tables()["ratings"]
    )
    output_dir = f"{tmp_path}/out"
    for file_index in range(3):
        append_input_file(
            input_dir, "rating_feed", generate_events(60, 8, 8)[file_index::3]
        )
    expected = effects.track_user_effects(
        spark, input_dir, output_dir, penalty=2, pace=ONE_FILE_PER_BATCH
    ).toArrow()
    exported_df = export_table(spark, output_dir, "user_effects", f"{tmp_path}/plain")
    for df in (effects.user_effects(spark, output_dir).read(), exported_df):
        assert_same_rows(df.select(expected.column_names), expected)
    with pytest.raises(RatecastError, match="merges its changes"):
        Table(spark, f"{output_dir}/user_effects").read()
    with pytest.raises(Exception, match=GUARD_FILE_NAME):
        spark.read.parquet(f"{output_dir}/user_effects").count()


def test_table_rejects_batches_from_another_checkpoint(spark, awkward_dir, tmp_path):
    latest_df = tables.track_latest_ratings(spark, awkward_dir, f"{tmp_path}/first")
    first_table, second_table = (
        tables.current_ratings(spark, f"{tmp_path}/{name}")
        for name in ("first", "second")
    )
    second_table.replace(latest_df, first_table.note())
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        tables.track_latest_ratings(spark, awkward_dir, f"{tmp_path}/second")


def test_deduplicates_heavily_redelivered_event(spark, tmp_path):
    events = generate_events(50, 5, 5)
    input_dir = write_inputs(
        tmp_path / "in", rating_feed=events + events[:1] * 25_000, movies=[]
    )
    result_df = effects.track_movie_effects(spark, input_dir, f"{tmp_path}/out")
    assert_same_rows(result_df, run_sql(streams.STREAM_MOVIE_EFFECTS_SQL, input_dir))


def test_rejects_feed_with_mismatched_schema(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/rating_feed.parquet")
    with pytest.raises(SchemaMismatchError):
        tables.track_latest_ratings(spark, str(tmp_path), f"{tmp_path}/out")


def test_running_stream_republishes_movie_effects(spark, tmp_path):
    events = generate_events(30, 5, 5)
    effects_table = Table(spark, f"{tmp_path}/out/movie_effects")
    input_dir = write_inputs(tmp_path / "in", rating_feed=events[:10])
    timing_kwargs = {"publish_seconds": 1, "pace": Pace(follow_seconds=1)}
    run_job = partial(
        effects.track_movie_effects,
        spark,
        input_dir,
        f"{tmp_path}/out",
        **timing_kwargs,
    )

    def wait_for_event_count(n_events):
        deadline = time.monotonic() + 90
        while not (
            effects_table.latest()
            and sum(n for (n,) in collect_tuples(effects_table.read(), "n")) == n_events
        ):
            assert time.monotonic() < deadline
            time.sleep(0.3)

    job_thread = threading.Thread(target=run_job)
    job_thread.start()
    try:
        wait_for_event_count(10)
        append_input_file(input_dir, "rating_feed", events[5:])
        wait_for_event_count(30)
    finally:
        for query in spark.streams.active:
            query.stop()
        job_thread.join()

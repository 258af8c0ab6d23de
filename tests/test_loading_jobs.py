"""Tests for ingestion, validation and upsert jobs. The malformed input lines are synthetic."""

import os
import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ratecast.errors import IntegrityError, SchemaMismatchError
from ratecast.plans import datasets, ingest, updates
from ratecast.queries import effects, loading
from ratecast.sources.models import read_model_rows
from ratecast.sources.outputs import Table
from ratecast.sources.text import accepted
from tests import brute_force
from tests.comparison import assert_same_rows, run_sql
from tests.large import get_bytes_read, watching_plans
from tests.samples import (
    make_edge_case_tables,
    append_input_file,
    generate_events,
    generate_ratings,
    read_input,
    collect_tuples,
    write_inputs,
    create_zip_archive,
)
from tests.stops import list_commit_files, find_rewritten_tables, stopped_at


@pytest.mark.parametrize("folder", ["given_dir", "awkward_dir"])
def test_archive_ingestion_matches_reference_unzip(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected, _ = brute_force.ingest_archives(read_input(data_dir, "rating_archives"))
    assert Counter(collect_tuples(loading.ingest_archives(spark, data_dir))) == Counter(
        expected
    )


def test_interrupted_ingestion_resumes_without_reloading_archives(
    spark, as_if_large, awkward_dir, tmp_path
):
    input_dir = str(tmp_path / "in")
    for part in range(4):
        append_input_file(
            input_dir,
            "rating_archives",
            read_input(awkward_dir, "rating_archives")[part::4],
        )
    with stopped_at("parsed_lines", after=2):
        ingest.ingest_archives(spark, input_dir, str(tmp_path), bytes_per_load=1)
    resumed_df = ingest.ingest_archives(
        spark, input_dir, str(tmp_path), bytes_per_load=1
    )
    expected, _ = brute_force.ingest_archives(
        read_input(awkward_dir, "rating_archives")
    )
    assert Counter(collect_tuples(resumed_df)) == Counter(expected)

    quarantine_df = Table(spark, f"{tmp_path}/quarantine").read()
    assert set(
        collect_tuples(
            quarantine_df.filter("line_no IS NULL"), "archive_id", "member", "reason"
        )
    ) == {
        (30, "ratings.dat", "missing_member"),
        (40, None, "unreadable"),
        (50, None, "no_content"),
        (60, None, "unreadable"),
        (70, "movies.dat", "missing_member"),
    }
    reasons = dict(collect_tuples(quarantine_df, "line_text", "reason"))
    assert (reasons["1,2,3,4"], reasons["id::title::genres"]) == (
        "field_count",
        "bad_movie",
    )

    commits_before = list_commit_files(tmp_path)
    assert ingest.ingest_archives(spark, awkward_dir, str(tmp_path)).count() == len(
        expected
    )
    assert not find_rewritten_tables(commits_before, tmp_path)


def test_new_zip_files_append_ratings_and_update_existing_titles(spark, tmp_path):
    landing_dir = tmp_path / "drop"
    output_dir = str(tmp_path / "out")
    landing_dir.mkdir()
    (landing_dir / "b c.zip").write_bytes(
        create_zip_archive({"ratings.dat": "1::2::3::4", "movies.dat": "2::Old::Drama"})
    )
    assert collect_tuples(
        ingest.ingest_archives(spark, str(landing_dir), output_dir)
    ) == [(1, 1, 2, 3.0, 4, "Old", "Drama")]
    (landing_dir / "a.zip").write_bytes(
        create_zip_archive({"ratings.dat": "5::6::1::8", "movies.dat": "2::New"})
    )
    assert sorted(
        collect_tuples(ingest.ingest_archives(spark, str(landing_dir), output_dir))
    ) == [
        (1, 1, 2, 3.0, 4, "New", ""),
        (2, 5, 6, 1.0, 8, None, None),
    ]


def test_partially_uploaded_zip_is_ingested_exactly_once_when_complete(spark, tmp_path):
    landing_dir = tmp_path / "drop"
    output_dir = str(tmp_path / "out")
    landing_dir.mkdir()
    archive_bytes = create_zip_archive(
        {"ratings.dat": "1::2::3::4\n1::2::5::6", "movies.dat": "2::Film"}
    )

    def run_ingestion():
        ratings_df = ingest.ingest_archives(spark, str(landing_dir), output_dir)
        quarantined_rows = collect_tuples(
            Table(spark, f"{output_dir}/quarantine").read(), "archive_id", "reason"
        )
        return (
            sorted(collect_tuples(ratings_df, "archive_id", "rating")),
            quarantined_rows,
        )

    (landing_dir / "a.zip").write_bytes(archive_bytes[:-20])
    (landing_dir / "b.zip").write_bytes(
        create_zip_archive({"ratings.dat": "7::2::1::8", "movies.dat": "3::Other"})
    )
    assert run_ingestion() == ([(2, 1.0)], [(1, "unreadable")])
    (landing_dir / "a.zip").write_bytes(archive_bytes)
    assert run_ingestion() == ([(1, 3.0), (1, 5.0), (2, 1.0)], [])
    os.utime(landing_dir / "a.zip", (1, 1))
    assert run_ingestion() == ([(1, 3.0), (1, 5.0), (2, 1.0)], [])
    commits_before = list_commit_files(output_dir)
    run_ingestion()
    assert not find_rewritten_tables(commits_before, output_dir)


def test_batched_ingestion_reads_input_bytes_once(spark, as_if_large, tmp_path):
    landing_dir = tmp_path / "drop"
    padding = random.Random(1).randbytes(2 << 20)
    landing_dir.mkdir()
    for number in range(8):
        (landing_dir / f"{number} é.zip").write_bytes(
            create_zip_archive(
                {"ratings.dat": f"{number}::2::3::4", "padding": padding}
            )
        )
    input_bytes = sum(path.stat().st_size for path in landing_dir.iterdir())
    bytes_read_before = get_bytes_read(spark)
    ratings_df = ingest.ingest_archives(
        spark,
        str(landing_dir),
        f"{tmp_path}/out",
        bytes_per_load=input_bytes // 4 - 100,
    )
    assert 1 <= (get_bytes_read(spark) - bytes_read_before) / input_bytes < 1.1
    assert len(list_commit_files(tmp_path)["parsed_lines"]) == 4
    assert sorted(collect_tuples(ratings_df, "archive_id", "user_id")) == [
        (number + 1, number) for number in range(8)
    ]


def test_text_files_are_ingested_and_rerun_overwrites_table(spark, tmp_path):
    export_dir = tmp_path / "export"
    output_dir = str(tmp_path / "out")
    export_dir.mkdir()
    (export_dir / "ratings.dat").write_text(
        "1::2::3.5::946684800\nbroken\n1::3::1::0\n"
    )
    (export_dir / "movies.dat").write_text(
        "2::Old (1990)::A\nno id\n2::New (1991)::B\n"
    )
    for _ in range(2):
        assert sorted(
            collect_tuples(
                ingest.ingest_rating_files(spark, str(export_dir), output_dir)
            )
        ) == [
            (1, 1, 2, 3.5, 946684800, "New (1991)", "B", 1991, 2000),
            (3, 1, 3, 1.0, 0, None, None, None, 1970),
        ]
    assert collect_tuples(
        Table(spark, f"{output_dir}/rejected_rating_lines").read(),
        "line_id",
        "line_text",
    ) == [(2, "broken")]
    assert collect_tuples(
        Table(spark, f"{output_dir}/rejected_movie_lines").read()
    ) == [(2, "no id", "bad_movie")]


def test_ingestion_is_not_committed_on_line_count_mismatch(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        ingest,
        "accepted",
        lambda parsed_df: accepted(parsed_df).filter("line_id <> 40"),
    )
    with pytest.raises(IntegrityError, match="do not add up"):
        ingest.ingest_rating_files(spark, awkward_dir, str(tmp_path))
    assert "ratings" not in list_commit_files(tmp_path)


def test_schema_mismatch_error_lists_invalid_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"user_id": [1], "movie_id": [1], "rating": ["5"]}),
        tmp_path / "ratings.parquet",
    )
    with pytest.raises(
        SchemaMismatchError,
        match="rating should be double but is string; rated_at .* missing",
    ):
        datasets.validate_ratings(spark, str(tmp_path), str(tmp_path / "out"))


def test_prepared_datasets_account_for_every_row(spark, awkward_dir, tmp_path):
    input_ratings = read_input(awkward_dir, "ratings")
    release_years = brute_force.parse_release_years(read_input(awkward_dir, "movies"))
    rows = collect_tuples(datasets.prepare_datasets(spark, awkward_dir, str(tmp_path)))
    assert Counter(row[:4] for row in rows) == Counter(brute_force.valid(input_ratings))
    assert all(
        row[4:6] == (release_years.get(row[1]), brute_force.year_from_epoch(row[3]))
        for row in rows
    )
    reason_counts = Counter(
        collect_tuples(Table(spark, f"{tmp_path}/rejected_ratings").read(), "reason")
    )
    assert reason_counts == {("null_rating",): 2, ("off_scale",): 5}
    for subset in ("train", "test", "validation"):
        [partition_dir] = tmp_path.glob(f"subsets/*/subset={subset}")
        assert spark.read.parquet(str(partition_dir)).count() == sum(
            row[-1] == subset for row in rows
        )


def test_ratings_upsert_is_unaffected_by_batching_reruns_or_interruptions(
    spark, awkward_dir, tmp_path
):
    tables = make_edge_case_tables()
    output_dir = str(tmp_path / "out")
    input_dir = write_inputs(
        tmp_path / "in",
        ratings=tables["ratings"],
        rating_feed=tables["rating_feed"][1::2],
    )
    updates.upsert_ratings(spark, input_dir, output_dir)
    append_input_file(input_dir, "rating_feed", tables["rating_feed"][::2])
    with stopped_at("merged_ratings"):
        updates.upsert_ratings(spark, input_dir, output_dir)
    for _ in range(2):
        assert_same_rows(
            updates.upsert_ratings(spark, input_dir, output_dir),
            run_sql(loading.UPSERT_RATINGS_SQL, awkward_dir),
        )
    invalid_events = [
        event for event in tables["rating_feed"] if not brute_force.valid([event[1:]])
    ]
    assert Table(spark, f"{output_dir}/rejected_rating_feed").read().count() == len(
        invalid_events
    )


def test_catalog_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    with stopped_at("movies"):
        updates.upsert_catalogue(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        merged_df = updates.upsert_catalogue(spark, awkward_dir, str(tmp_path))
        assert_same_rows(
            merged_df, run_sql(loading.UPSERT_MOVIE_CATALOG_SQL, awkward_dir)
        )


def test_interrupted_refresh_keeps_previous_model_and_resumes(
    spark, awkward_dir, tmp_path
):
    tables = make_edge_case_tables()
    output_dir = str(tmp_path / "out")
    feed = tables["rating_feed"]
    input_dir = write_inputs(
        tmp_path / "in",
        ratings=tables["ratings"],
        movies=tables["movies"],
        rating_feed=feed[:5],
    )
    old_model = updates.refresh_model(spark, input_dir, output_dir).toArrow()

    append_input_file(input_dir, "rating_feed", feed[5:])
    with stopped_at("current_ratings", after=2):
        updates.refresh_model(spark, input_dir, output_dir)
    assert list(Table(spark, f"{output_dir}/current_ratings").note()) == [
        "2020-07",
        "2020-08",
    ]
    with stopped_at("model"):
        updates.refresh_model(spark, input_dir, output_dir)
    assert_same_rows(read_model_rows(Table(spark, f"{output_dir}/model")), old_model)

    assert_same_rows(
        updates.refresh_model(spark, input_dir, output_dir),
        run_sql(effects.REFRESH_MODEL_SQL, awkward_dir),
    )
    commits_before = list_commit_files(output_dir)
    updates.refresh_model(spark, input_dir, output_dir)
    assert not find_rewritten_tables(commits_before, output_dir)


def test_refresh_scans_feed_twice_regardless_of_batch_count(spark, configure, tmp_path):
    configure("spark.sql.maxMetadataStringLength", "1000")
    tables = {
        "ratings": generate_ratings(20, 5, 5),
        "movies": [],
        "rating_feed": generate_events(30, 5, 5),
    }
    input_dir = write_inputs(tmp_path / "in", **tables)
    plans = []
    with watching_plans(spark, plans.append):
        model_df = updates.refresh_model(
            spark, input_dir, f"{tmp_path}/out", delivery="day"
        )
    assert_same_rows(model_df, run_sql(effects.REFRESH_MODEL_SQL, input_dir))
    assert "".join(plans).count("rating_feed.parquet") == 2
    assert (
        len(re.findall(r"PartitionFilters: \[[^]]*delivery#\d+ = 2020", "".join(plans)))
        == 7
    )

"""Tests for reading and parsing text exports. The malformed lines are synthetic."""

import gzip
import itertools

import pytest

from ratecast.errors import MissingTableError
from ratecast.queries import loading
from ratecast.sources import text
from tests.samples import create_input_df, collect_tuples, write_inputs


def test_rating_line_reports_first_validation_failure(spark):
    cases = {
        " 7 :: 042 :: 3.50 :: 9 ": None,
        None: "blank",
        "  ": "blank",
        "\t": "field_count",
        "1::2::3::4::5": "field_count",
        "x::y::z::w": "bad_user",
        "1:::2::3::4": "bad_movie",
        "1::2::NaN::x": "bad_rating",
        "1::2::5.5::x": "off_scale",
        "1::2::3::4\n": "bad_time",
    }
    lines_df = create_input_df(spark, "movie_lines", enumerate(cases))
    assert (
        dict(collect_tuples(text.parse_rating_lines(lines_df), "line_text", "reason"))
        == cases
    )


def test_movie_line_parses_into_exactly_three_fields(spark):
    cases = {
        '1::"Great" Show: A, B (1998)::Drama': (
            1,
            '"Great" Show: A, B (1998)',
            "Drama",
        ),
        "2::a::b::c": (2, "a", "b::c"),
        "3::short": (3, "short", ""),
        "x:: kept :: as is ": (None, " kept ", " as is "),
        None: (None, "", ""),
    }
    parsed_df = text.parse_movie_lines(
        create_input_df(spark, "movie_lines", enumerate(cases))
    )
    assert collect_tuples(parsed_df, "movie_id", "title", "genres") == list(
        cases.values()
    )


@pytest.mark.parametrize("separator", ["::", "|", "\t", ".*", "\\E"])
def test_reads_directories_with_literal_separator(spark, tmp_path, separator):
    (tmp_path / "nested").mkdir()
    (tmp_path / "ratings.dat").write_bytes(
        "1,2,3,4\r\nbroken\n5,6,1,8".replace(",", separator).encode()
    )
    (tmp_path / "nested" / "ratings.dat.gz").write_bytes(
        gzip.compress(separator.join("9954").encode())
    )
    (tmp_path / "movies.dat").write_bytes(
        f"2{separator}Å (2000){separator}".encode() + b"\xff"
    )
    ratings_df = text.read_ratings(spark, str(tmp_path), separator, "ratings*")
    assert sorted(collect_tuples(ratings_df)) == [
        (1, 2, 3.0, 4),
        (5, 6, 1.0, 8),
        (9, 9, 5.0, 4),
    ]
    movies_df = text.read_movies(spark, str(tmp_path), separator, "movies*")
    assert collect_tuples(movies_df) == [
        (1, 2, "Å (2000)", "\N{REPLACEMENT CHARACTER}")
    ]


def test_distinguishes_missing_export_from_empty_export(spark, tmp_path):
    (tmp_path / "movies.dat").write_text("")
    assert text.read_movies(spark, str(tmp_path), name_pattern="movies.dat").isEmpty()
    with pytest.raises(MissingTableError):
        text.read_ratings(spark, str(tmp_path), name_pattern="ratings.dat")


def test_line_ids_are_consecutive_across_files_and_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "700")
    configure("spark.sql.files.openCostInBytes", "10")
    for file_name, line_ids in {
        "a": range(1, 40),
        "b": range(40, 900),
        "c": range(900, 903),
    }.items():
        (tmp_path / file_name).write_text("".join(f"{i}\n" for i in line_ids))
    lines_df = text.read_numbered_lines(spark, str(tmp_path))
    assert sorted(collect_tuples(lines_df, "line_id", "line_text")) == [
        (i, str(i)) for i in range(1, 903)
    ]
    assert collect_tuples(
        lines_df.filter("file_name LIKE '%/c' AND line_text = '901'"), "line_id"
    ) == [(901,)]


@pytest.mark.parametrize(
    "query",
    [
        "ingest_rating_files",
        "rejected_rating_lines",
        "read_movies",
        "upsert_movie_catalog",
    ],
)
def test_no_lines_are_lost_when_split_size_changes_mid_job(
    spark, configure, monkeypatch, tmp_path, query
):
    line_ids = range(1, 1501)
    (tmp_path / "ratings.dat").write_text(
        "".join(f"{i}::1::{3 if i % 3 else 'bad'}::0\n" for i in line_ids)
    )
    (tmp_path / "movies.dat").write_text("".join(f"{i}::{i}::\n" for i in line_ids))
    write_inputs(tmp_path, movies=[])
    configure("spark.sql.files.openCostInBytes", "10")
    configure("spark.sql.leafNodeDefaultParallelism", "4")
    parallelism_values = itertools.count(6)
    original_materialize = text.materialize

    def materialize_and_increase_parallelism(df):
        materialized_df = original_materialize(df)
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", next(parallelism_values))
        return materialized_df

    monkeypatch.setattr(text, "materialize", materialize_and_increase_parallelism)
    columns, expected = {
        "ingest_rating_files": (
            ["line_id", "user_id"],
            [(i, i) for i in line_ids if i % 3],
        ),
        "rejected_rating_lines": (
            ["line_id", "line_text"],
            [(i, f"{i}::1::bad::0") for i in line_ids[2::3]],
        ),
        "read_movies": (["line_id", "movie_id"], [(i, i) for i in line_ids]),
        "upsert_movie_catalog": (
            ["movie_id", "title"],
            [(i, str(i)) for i in line_ids],
        ),
    }[query]
    assert (
        sorted(collect_tuples(getattr(loading, query)(spark, str(tmp_path)), *columns))
        == expected
    )

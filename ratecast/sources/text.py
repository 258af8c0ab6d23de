"""Read and parse headerless text exports: ``user::movie::rating::seconds`` and ``movie::title::genres``.

These formats have no quoting or escaping. The parsers accept any batch or streaming DataFrame with a column of
lines. They never raise on a malformed line, and record the validation error in ``reason`` instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.errors import MissingTableError
from ratecast.functions.features import on_scale
from ratecast.functions.fields import (
    decimal_field,
    integer_field,
    split_fields,
    text_field,
)
from ratecast.operators.joins import attach, materialize_lookup
from ratecast.operators.ranking import with_exclusive_cumsum
from ratecast.schemas import RATING_COLUMNS
from ratecast.scratch import materialize
from ratecast.sources.inputs import Inputs

SEPARATOR = "::"

# File names of the two exports, whether delivered as standalone files or as archive members.
RATINGS_FILE = "ratings.dat"
MOVIES_FILE = "movies.dat"


def parse_rating_lines(
    lines: DataFrame, separator: str = SEPARATOR, column: str = "line_text"
) -> DataFrame:
    """Add the four typed rating columns and ``reason``, the line's first validation error or null if it is valid."""
    fields = F.col("_fields")
    parsed_df = _with_typed_fields(
        lines,
        split_fields(F.col(column), separator),
        _field_count=F.size(fields),
        user_id=integer_field(fields, 0),
        movie_id=integer_field(fields, 1),
        rating=decimal_field(fields, 2),
        rated_at=integer_field(fields, 3),
    )
    reason = (
        F.when(_is_blank(F.col(column)), "blank")
        .when(F.col("_field_count") != len(RATING_COLUMNS), "field_count")
        .when(F.isnull("user_id"), "bad_user")
        .when(F.isnull("movie_id"), "bad_movie")
        .when(F.isnull("rating"), "bad_rating")
        .when(~on_scale(F.col("rating")), "off_scale")
        .when(F.isnull("rated_at"), "bad_time")
    )
    return parsed_df.withColumn("reason", reason).drop("_field_count")


def parse_movie_lines(
    lines: DataFrame, separator: str = SEPARATOR, column: str = "line_text"
) -> DataFrame:
    """Add ``movie_id``, ``title``, ``genres`` and ``reason``, which is null if the line has a valid id.

    Lines are split on the first two separators only, so any further ones remain in ``genres``.
    """
    fields = F.col("_fields")
    parsed_df = _with_typed_fields(
        lines,
        split_fields(F.col(column), separator, limit=3),
        movie_id=integer_field(fields, 0),
        title=text_field(fields, 1),
        genres=text_field(fields, 2),
    )
    reason = F.when(_is_blank(F.col(column)), "blank").when(
        F.isnull("movie_id"), "bad_movie"
    )
    return parsed_df.withColumn("reason", reason)


def accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that passed validation."""
    return parsed_df.filter(F.isnull("reason")).drop("reason")


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation."""
    return parsed_df.filter(F.isnotnull("reason"))


def read_ratings(
    spark: SparkSession,
    folder: str,
    separator: str = SEPARATOR,
    name_pattern: str = "*",
) -> DataFrame:
    """Read a rating export and return its valid lines as typed ratings."""
    lines = read_export(spark, folder, "rating_lines", name_pattern, numbered=False)
    return accepted(parse_rating_lines(lines, separator)).select(*RATING_COLUMNS)


def read_movies(
    spark: SparkSession,
    folder: str,
    separator: str = SEPARATOR,
    name_pattern: str = "*",
) -> DataFrame:
    """Read every line of a movie catalogue export as ``line_id`` and three typed fields."""
    lines = read_export(spark, folder, "movie_lines", name_pattern)
    return parse_movie_lines(lines, separator).select(
        "line_id", "movie_id", "title", "genres"
    )


def read_export(
    spark: SparkSession,
    folder: str,
    table: str,
    name_pattern: str,
    numbered: bool = True,
) -> DataFrame:
    """Read an export's lines from ``table`` if it exists in the folder, otherwise from the matching text files."""
    inputs = Inputs(spark, folder)
    if inputs.has(table):
        return inputs.check(table).table(table)
    return (read_numbered_lines if numbered else read_lines)(
        spark, folder, name_pattern
    )


def read_lines(spark: SparkSession, path: str, name_pattern: str = "*") -> DataFrame:
    """Read the UTF-8 files under ``path`` as ``file_name`` and ``line_text``. Lines may end in LF or CRLF."""
    return _scan_text(spark, path, name_pattern).drop("split_start")


def read_numbered_lines(
    spark: SparkSession, path: str, name_pattern: str = "*"
) -> DataFrame:
    """Like :func:`read_lines`, but add a sequential ``line_id``, starting at 1, across the files in name order.

    The files are scanned once, and each line is materialized with its input split. Spark sizes splits by the
    number of cores currently available, so a second scan could produce different split boundaries.
    Ids in each split are then offset by the number of preceding lines, which avoids sorting the text.
    """
    split_key = F.concat_ws(":", "split_start", "file_name").alias("split")
    lines = materialize(
        _scan_text(spark, path, name_pattern).withColumn(
            "row_id", F.monotonically_increasing_id()
        )
    )
    splits = lines.groupBy("file_name", "split_start").agg(
        F.count("*").alias("n"), F.min("row_id").alias("first_id")
    )
    splits = with_exclusive_cumsum(
        splits, [F.col("file_name"), F.col("split_start")], F.col("n")
    )
    offset = (F.col("total_before") + 1 - F.col("first_id")).alias("offset")
    lines_with_offset = attach(
        lines.select("*", split_key),
        materialize_lookup(splits.select(split_key, offset), "split"),
    )
    return lines_with_offset.select(
        (F.col("row_id") + F.col("offset")).alias("line_id"), "file_name", "line_text"
    )


def _scan_text(spark: SparkSession, path: str, name_pattern: str) -> DataFrame:
    text_df = spark.read.text(
        path, lineSep="\n", pathGlobFilter=name_pattern, recursiveFileLookup=True
    )
    if text_df.isEmpty() and not text_df.inputFiles():
        raise MissingTableError(f"{path} holds no file called {name_pattern}")
    return text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.regexp_replace(F.make_valid_utf8("value"), r"\r\z", "").alias("line_text"),
    )


def _is_blank(line: Column) -> Column:
    return line.isNull() | (F.trim(line) == "")


def _with_typed_fields(
    lines: DataFrame, fields: Column, **typed_columns: Column
) -> DataFrame:
    """Split each line into ``_fields`` and add the ``typed_columns`` derived from them.

    The columns go through a single-row generator to block predicate pushdown. Otherwise a filter on
    ``reason`` would split the line again for every field it references.
    """
    record = F.struct(*[expr.alias(name) for name, expr in typed_columns.items()])
    return lines.withColumn("_fields", fields).select(
        *lines.columns, F.inline(F.array(record))
    )

"""Ingest text files and archives into typed tables and quarantine invalid records."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecast.errors import IntegrityError
from ratecast.operators.catalogue import enrich, with_year_features
from ratecast.operators.joins import attach, materialize_lookup
from ratecast.operators.merges import deduplicate_movies
from ratecast.plans.stages import StageCache
from ratecast.schemas import RATING_COLUMNS
from ratecast.scratch import materialize
from ratecast.session import run_concurrently
from ratecast.sources.archives import iter_pending_batches, read_archives, unpack
from ratecast.sources.outputs import Table
from ratecast.sources.text import (
    MOVIES_FILE,
    RATINGS_FILE,
    SEPARATOR,
    accepted,
    parse_movie_lines,
    parse_rating_lines,
    read_export,
    rejected,
)

log = logging.getLogger(__name__)

BYTES_PER_LOAD = 256 << 30


def quarantine_rating_lines(
    spark: SparkSession, input_dir: str, output_dir: str, separator: str = SEPARATOR
) -> DataFrame:
    """Write the rating lines that cannot be loaded, each with its reason, to ``rejected_rating_lines``."""
    parsed = parse_rating_lines(
        read_export(spark, input_dir, "rating_lines", RATINGS_FILE), separator
    )
    return _quarantine_rating_lines(parsed, output_dir)


def ingest_rating_files(
    spark: SparkSession, input_dir: str, output_dir: str, separator: str = SEPARATOR
) -> DataFrame:
    """Parse and join the rating and catalogue exports, add year features, and write ``ratings``.

    ``input_dir`` contains either the ``rating_lines`` and ``movie_lines`` tables, or ``ratings.dat`` and
    ``movies.dat`` files at any depth. Invalid lines go to ``rejected_rating_lines`` and ``rejected_movie_lines``.
    The existing table is replaced only if the loaded and rejected row counts reconcile with an independent
    count of the input.
    """
    lines = read_export(spark, input_dir, "rating_lines", RATINGS_FILE)
    parse_ratings = partial(
        materialize,
        parse_rating_lines(lines, separator).withColumn("line_text", _rejected_text()),
    )
    load_catalogue = partial(
        load_catalogue_export, spark, input_dir, output_dir, separator
    )
    count_input = read_export(
        spark, input_dir, "rating_lines", RATINGS_FILE, numbered=False
    ).count
    parsed, movies, n_lines = run_concurrently(
        spark, [parse_ratings, load_catalogue, count_input]
    )
    n_rejected = _quarantine_rating_lines(parsed, output_dir).count()

    def reconcile_row_counts(written: DataFrame) -> None:
        if (n_loaded := written.count()) + n_rejected != n_lines:
            raise IntegrityError(
                f"{n_loaded} loaded and {n_rejected} rejected lines do not add up to {n_lines}"
            )

    ratings = accepted(parsed).select("line_id", *RATING_COLUMNS)
    ratings = with_year_features(ratings, movies, "title", "genres").drop("movie_age")
    return Table(spark, f"{output_dir}/ratings").replace(
        ratings, verify=reconcile_row_counts
    )


def load_catalogue_export(
    spark: SparkSession, input_dir: str, output_dir: str, separator: str
) -> DataFrame:
    """The last entry of each movie in a catalogue export. Lines without an id go to ``rejected_movie_lines``."""
    parsed = parse_movie_lines(
        read_export(spark, input_dir, "movie_lines", MOVIES_FILE), separator
    )
    rejected_lines = rejected(parsed).select("line_id", "line_text", "reason")
    Table(spark, f"{output_dir}/rejected_movie_lines").replace(rejected_lines)
    return materialize(deduplicate_movies(accepted(parsed)))


def extract_lines(
    spark: SparkSession, input_dir: str, output_dir: str, member: str = RATINGS_FILE
) -> DataFrame:
    """Extract the text lines of ``member`` from every valid archive into ``archive_lines``.

    ``input_dir`` contains zip files or the ``rating_archives`` table. Archives that yield no lines are
    counted in the log and recorded with a reason in the ``kind=skipped`` partition.
    """
    kind = F.when(F.isnull("reason"), "line").otherwise("skipped")
    unpacked = unpack(read_archives(spark, input_dir), [member]).withColumn(
        "kind", kind
    )
    written = Table(spark, f"{output_dir}/archive_lines").replace(
        unpacked, {"member": member}, partition_by="kind"
    )
    if skipped_counts := dict(
        _filter_by_kind(written, "skipped").groupBy("reason").count().collect()
    ):
        log.warning("archives without lines of %s: %s", member, skipped_counts)
    return _filter_by_kind(written, "line").select(
        "archive_id", "member", "line_no", "line_text"
    )


def ingest_archives(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    bytes_per_load: int = BYTES_PER_LOAD,
) -> DataFrame:
    """Incrementally load zip archives into ``ratings`` (with titles and genres), ``movies`` and ``quarantine``.

    ``input_dir`` contains zip files or the ``rating_archives`` table. Archives are unpacked into
    ``parsed_lines`` in batches. Each batch is committed together with its archive manifest, so later runs
    process only archives that are new or left over from an interrupted run. A modified zip file is
    reloaded, and its previous rows are removed from all three tables.
    """
    parsed_table = Table(spark, f"{output_dir}/parsed_lines")
    loaded_archives = (
        _filter_by_kind(parsed_table.read(), "archive")
        if parsed_table.latest()
        else None
    )
    for batch in iter_pending_batches(
        spark, input_dir, loaded_archives, bytes_per_load
    ):
        parsed_table.append(_parse_archives(batch), partition_by="kind")

    lines = (
        parsed_table.read()
        if loaded_archives is None
        else _filter_latest_attempts(parsed_table.read())
    )
    stages = StageCache(
        spark, output_dir, {"parsed_lines": parsed_table.require().version}
    )
    rejects = _filter_by_kind(lines, "rejected").select(
        "archive_id", "file_name", "member", "line_no", "line_text", "reason"
    )
    catalogue = deduplicate_movies(
        _filter_by_kind(lines, "movie"), order=["archive_id", "member_no", "line_no"]
    )
    movies = stages.tables(
        {"quarantine": lambda: rejects, "movies": lambda: catalogue}
    )["movies"]
    ratings = _filter_by_kind(lines, "rating").select("archive_id", *RATING_COLUMNS)
    return stages.table("ratings", partial(enrich, ratings, movies))


def _quarantine_rating_lines(parsed: DataFrame, output_dir: str) -> DataFrame:
    rejected_lines = rejected(parsed).select(
        "line_id", "file_name", "line_text", "reason"
    )
    return Table(parsed.sparkSession, f"{output_dir}/rejected_rating_lines").replace(
        rejected_lines
    )


def _filter_latest_attempts(lines: DataFrame) -> DataFrame:
    retried = _filter_by_kind(lines, "archive").filter(F.col("attempt") > 1)
    latest = materialize_lookup(
        retried.groupBy("archive_id").agg(F.max("attempt").alias("last_attempt")),
        "archive_id",
    )
    return attach(lines, latest).filter(
        F.col("attempt") == F.coalesce("last_attempt", F.lit(1))
    )


def _parse_archives(archives: DataFrame) -> DataFrame:
    """Parse the ratings and movies members in one pass into rows whose ``kind`` is rating, movie or rejected.

    Each archive also produces at least one row of kind ``archive`` to mark it as loaded.
    """
    is_movie = F.substring_index("member", "/", -1) == MOVIES_FILE
    text = F.col("line_text")
    lines = unpack(archives, [RATINGS_FILE, MOVIES_FILE]).withColumnRenamed(
        "reason", "archive_fault"
    )
    lines = lines.withColumns(
        {"entry_text": F.when(is_movie, text), "rating_text": F.when(~is_movie, text)}
    )
    lines = parse_movie_lines(lines, column="entry_text")
    lines = lines.withColumnsRenamed({"movie_id": "entry_id", "reason": "entry_fault"})
    lines = parse_rating_lines(lines, column="rating_text")

    reason = F.coalesce(
        "archive_fault",
        F.when(is_movie, F.col("entry_fault")).otherwise(F.col("reason")),
    )
    lines = lines.withColumns(
        {"reason": reason, "movie_id": F.coalesce("entry_id", "movie_id")}
    )
    kind = (
        F.when(F.isnotnull("reason"), "rejected")
        .when(is_movie, "movie")
        .otherwise("rating")
    )
    kinds = F.when(F.col("line_no") > 1, F.array(kind)).otherwise(
        F.array(kind, F.lit("archive"))
    )
    # Valid ratings make up nearly all rows and only need archive-level lineage.
    lineage_names = ("file_name", "stamp", "member", "member_no", "line_no")
    lineage_cols = [
        F.when(F.col("kind") != "rating", F.col(name)).alias(name)
        for name in lineage_names
    ]
    data_cols = [
        *RATING_COLUMNS,
        "title",
        "genres",
        _rejected_text().alias("line_text"),
        "reason",
    ]
    return lines.withColumn("kind", F.explode(kinds)).select(
        "archive_id", "attempt", *lineage_cols, *data_cols, "kind"
    )


def _filter_by_kind(lines: DataFrame, kind: str) -> DataFrame:
    return lines.filter(F.col("kind") == kind)


def _rejected_text() -> Column:
    """Return the raw text for rejected lines only; valid lines do not need it after parsing."""
    return F.when(F.isnotnull("reason"), F.col("line_text"))

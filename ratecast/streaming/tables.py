"""Streaming jobs that maintain the rating tables. Neither needs any state beyond its output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratecast.operators.catalogue import build_attribute_lookup
from ratecast.operators.joins import attach
from ratecast.plans.updates import current_ratings
from ratecast.schemas import RATING_COLUMNS
from ratecast.sources.inputs import Inputs
from ratecast.sources.outputs import Table
from ratecast.sources.text import SEPARATOR, accepted, parse_rating_lines, rejected
from ratecast.streaming.runner import MicroBatch, Pace, run_stream, read_valid_events


def ingest_lines(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    separator: str = SEPARATOR,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append arriving rating lines to ``ratings``, typed and with titles, or to ``rejected_rating_lines``."""
    inputs = Inputs(spark, input_dir).check("movies")
    movie_lookup = build_attribute_lookup(inputs.table("movies"), "title", "genres")
    ratings = Table(spark, f"{output_dir}/ratings")
    quarantine = Table(spark, f"{output_dir}/rejected_rating_lines")

    def write_batch(batch: MicroBatch) -> None:
        valid_df = accepted(batch.rows).select("line_id", *RATING_COLUMNS)
        batch.append(
            quarantine,
            rejected(batch.rows).select("line_id", "file_name", "line_text", "reason"),
        )
        batch.append(
            ratings, attach(valid_df, movie_lookup.narrowed_to(valid_df, batch.n_rows))
        )

    lines = inputs.stream("rating_lines", pace.files_per_batch)
    run_stream(parse_rating_lines(lines, separator), output_dir, pace, write_batch)
    return ratings.read()


def track_latest_ratings(
    spark: SparkSession, input_dir: str, output_dir: str, pace: Pace = Pace()
) -> DataFrame:
    """Upsert incoming events into ``current_ratings``, keeping the latest rating per user and movie.

    The latest rating is selected by a max aggregation, so late and duplicate events need no special handling.
    """
    ratings_table = current_ratings(spark, output_dir)
    events = read_valid_events(Inputs(spark, input_dir), pace)
    run_stream(
        events, output_dir, pace, lambda batch: batch.upsert(ratings_table, batch.rows)
    )
    return ratings_table.read()

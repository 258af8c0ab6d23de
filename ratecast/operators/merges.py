"""Deduplicate and upsert ratings and catalogue entries, keeping the latest version of each.

The latest record is selected by aggregation, so each task reduces its rows map-side however often a key repeats.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.operators.groups import KeyPartitioner, first_of_each
from ratecast.schemas import PAIR_COLUMNS, RATING_COLUMNS

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def latest_ratings(ratings: DataFrame, n_rows: int = 0) -> DataFrame:
    """Return the latest rating per user and movie. Null timestamps count as oldest; ties go to the highest rating.

    When ``n_rows`` is large, rows are deduplicated within user partitions to avoid sorts that spill.
    """
    if (
        n_rows
        and (partitioner := KeyPartitioner(ratings, "user_id", n_rows)).are_needed
    ):
        return partitioner.reduce(
            ratings.select(*RATING_COLUMNS), PAIR_COLUMNS, _deduplicate_in_partition
        )
    latest_df = ratings.groupBy(*PAIR_COLUMNS).agg(
        F.max(F.struct("rated_at", "rating")).alias("winner")
    )
    return latest_df.select(*PAIR_COLUMNS, "winner.rating", "winner.rated_at")


def _deduplicate_in_partition(ratings: pa.Table) -> pa.Table:
    """Keep the latest rating per user and movie. As in Spark's ordering, NaN sorts highest and null lowest."""
    sort_keys = pa.table(
        {
            "time": ratings["rated_at"],
            "is_nan": pc.is_nan(ratings["rating"]),
            "stars": ratings["rating"],
        }
    )
    sort_indices = pc.sort_indices(
        sort_keys, [(name, "descending") for name in sort_keys.column_names]
    )
    return first_of_each(ratings.take(sort_indices), list(PAIR_COLUMNS))


def latest_with_outcome(ratings: DataFrame) -> DataFrame:
    """Deduplicate as in :func:`latest_ratings`, tracking the merge ``outcome``.

    Existing rows must be marked ``unchanged`` and new rows ``inserted``. The resulting outcome is relative to the
    existing rows, and remains so if the result is merged again with the same or additional rows.
    """
    outcome = F.col("outcome")
    latest_df = ratings.groupBy(*PAIR_COLUMNS).agg(
        F.max(
            F.struct("rated_at", "rating", (outcome == UNCHANGED).alias("stored"))
        ).alias("winner"),
        F.bool_and(outcome == INSERTED).alias("is_new"),
    )
    merge_outcome = (
        F.when(F.col("is_new"), INSERTED)
        .when(F.col("winner.stored"), UNCHANGED)
        .otherwise(UPDATED)
    )
    return latest_df.select(
        *PAIR_COLUMNS,
        "winner.rating",
        "winner.rated_at",
        merge_outcome.alias("outcome"),
    )


def deduplicate_movies(
    movies: DataFrame, order: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Return one catalogue entry per ``movie_id``, keeping the last by ``order``."""
    latest_df = movies.groupBy("movie_id").agg(
        F.max(F.struct(*order, "title", "genres")).alias("winner")
    )
    return latest_df.select("movie_id", "winner.title", "winner.genres")


def merge_catalogue(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert ``updates_df`` into a catalogue that has an ``outcome`` column. No rows are deleted.

    Movies that this merge does not change keep their outcome, so the merge is idempotent.
    """
    entry = F.struct("title", "genres")
    joined_df = existing_df.select("movie_id", entry.alias("old"), "outcome")
    joined_df = joined_df.join(
        updates_df.select("movie_id", entry.alias("new")), "movie_id", "full"
    )
    old = F.col("old")
    new = F.col("new")
    outcome = F.col("outcome")
    merge_outcome = (
        F.when(old.isNull() | (outcome == INSERTED), INSERTED)
        .when(new != old, UPDATED)
        .otherwise(outcome)
    )
    current = F.coalesce(new, old)
    return joined_df.select(
        "movie_id",
        current["title"].alias("title"),
        current["genres"].alias("genres"),
        merge_outcome.alias("outcome"),
    )

"""Join ratings with the movie catalogue and derive year features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.functions.features import movie_age, rating_year, release_year
from ratecast.operators.groups import KeyPartitioner
from ratecast.operators.joins import LookupTable, attach, build_lookup_from_stored
from ratecast.scratch import checkpoint


def select_movie_attributes(movies: DataFrame, *columns: str) -> DataFrame:
    """Select ``movie_id`` and the given catalogue columns, which may include the derived ``year_released``."""
    if "year_released" not in movies.columns:
        movies = movies.withColumn("year_released", release_year(F.col("title")))
    return movies.select("movie_id", *columns)


def build_attribute_lookup(movies: DataFrame, *columns: str) -> LookupTable:
    """Build a lookup table from :func:`select_movie_attributes` for joining to ratings."""
    return build_lookup_from_stored(
        select_movie_attributes(movies, *columns), "movie_id"
    )


def enrich(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``title`` and ``genres`` to any rows with a ``movie_id``. Rows with no catalogue match are kept."""
    return attach(ratings, build_attribute_lookup(movies, "title", "genres"))


def with_year_features(
    ratings: DataFrame,
    movies: DataFrame,
    *columns: str,
    groups: KeyPartitioner | None = None,
) -> DataFrame:
    """Add any catalogue ``columns``, then ``year_released``, ``year_rated`` and ``movie_age``; null if unknown.

    If ``groups`` partitions the ratings by movie, a join that needs a shuffle moves them as serialized batches.
    """
    enriched = (groups.attach if groups else attach)(
        ratings, build_attribute_lookup(movies, *columns, "year_released")
    )
    enriched = enriched.withColumn("year_rated", rating_year(F.col("rated_at")))
    return enriched.withColumn(
        "movie_age", movie_age(F.col("year_rated"), F.col("year_released"))
    )


def enrich_top_list(top_n: DataFrame, movies: DataFrame, *columns: str) -> DataFrame:
    """Add catalogue columns to a top-N list without a shuffle. The list's fixed length bounds both broadcasts."""
    top_n = checkpoint(top_n)
    attributes = select_movie_attributes(movies, *columns).join(
        F.broadcast(top_n), "movie_id", "left_semi"
    )
    return top_n.join(F.broadcast(attributes), "movie_id", "left")

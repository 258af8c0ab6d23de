"""Summary statistics. Ratings are pre-aggregated per movie, so only the aggregates are joined to the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.functions.features import (
    AS_OF_YEAR,
    movie_age,
    rating_year,
    years_since_release,
)
from ratecast.functions.metrics import total
from ratecast.operators.catalogue import enrich_top_list, select_movie_attributes
from ratecast.operators.joins import HotKeys
from ratecast.operators.ranking import get_top_k
from ratecast.schemas import PAIR_COLUMNS, RATING_COLUMNS
from ratecast.session import get_shuffle_partitions

PREVIEW_ROWS = 6
PAIRS_PER_TASK = 500_000


def preview_rows(
    ratings: DataFrame, movies: DataFrame, n: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``n`` rows by user, movie, time and rating, with title and genres. Accepts unvalidated ratings."""
    sort_keys = [
        F.asc_nulls_last(name) for name in ("user_id", "movie_id", "rated_at", "rating")
    ]
    preview = enrich_top_list(
        get_top_k(ratings, sort_keys, n), movies, "title", "genres"
    )
    return preview.select("place", *RATING_COLUMNS, "title", "genres")


def profile_columns(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the data type, null count and table dimensions for each column of the ratings joined to the catalogue."""
    rating_null_counts = {
        name: F.count_if(F.isnull(name)).alias(f"nulls_in_{name}")
        for name in ratings.columns
    }
    per_movie = ratings.groupBy("movie_id").agg(
        F.count("*").alias("_n"), *rating_null_counts.values()
    )
    dtypes = dict(ratings.dtypes) | dict(movies.drop("movie_id").dtypes)
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("place"),
            F.lit(data_type).alias("data_type"),
            total("_n").alias("n_rows"),
            F.lit(len(dtypes)).alias("n_columns"),
            total(
                f"nulls_in_{name}"
                if name in rating_null_counts
                else F.when(F.isnull(name), F.col("_n"))
            ).alias("n_null"),
        )
        for position, (name, data_type) in enumerate(dtypes.items(), start=1)
    ]
    profile = per_movie.join(movies, "movie_id", "left").agg(
        F.array(*column_stats).alias("columns")
    )
    return profile.select(F.inline("columns"))


def summarize_matrix(ratings: DataFrame) -> DataFrame:
    """Return a single row with the mean rating and the size and density of the user-movie matrix.

    Nearly every pair is distinct, so map-side aggregation would hold a task's entire input in memory. Rows are first
    repartitioned into bounded-size partitions instead. Only heavily duplicated pairs (hot keys) are aggregated map-side.
    """
    hashed = ratings.select(
        *PAIR_COLUMNS, "rating", F.xxhash64(*PAIR_COLUMNS).alias("pair")
    )
    n_partitions = max(
        hashed.count() // PAIRS_PER_TASK + 1,
        get_shuffle_partitions(hashed.sparkSession),
    )
    is_hot = HotKeys(hashed, slots=n_partitions).salt_count("pair") > 1
    branches = hashed.filter(is_hot), hashed.filter(~is_hot).drop("pair").repartition(
        n_partitions, *PAIR_COLUMNS
    )
    aggregates = F.count("*").alias("n"), F.sum("rating").alias("sum")
    pairs = DataFrame.union(
        *[branch.groupBy(*PAIR_COLUMNS).agg(*aggregates) for branch in branches]
    )
    summary = pairs.agg(
        total("n").alias("n_ratings"),
        (F.sum("sum") / F.sum("n")).alias("mu"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"),
        F.count("*").alias("n_pairs"),
    )
    n_cells = F.col("n_users").cast("double") * F.col("n_movies")
    return summary.withColumn("density", F.try_divide(F.col("n_pairs"), n_cells))


def count_by_key(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count ratings per title, movie, user, release year and movie age, as ``key_name``, ``key_value`` and ``n``."""
    key_columns = {
        "title": "title",
        "movie": "movie_id",
        "year": "year_released",
        "age": "movie_age",
    }
    string_keys = [
        F.col(column).cast("string").alias(name) for name, column in key_columns.items()
    ]
    by_movie = count_by_movie_and_age(ratings, movies).select("n", *string_keys)
    by_movie = by_movie.unpivot("n", list(key_columns), "key_name", "key_value")
    by_user = (
        ratings.groupBy("user_id")
        .count()
        .select(F.lit("user"), F.col("user_id").cast("string"), "count")
    )
    return (
        by_movie.groupBy("key_name", "key_value")
        .agg(F.sum("n").alias("n"))
        .union(by_user)
    )


def compute_mean_support(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the number of groups and the mean group size for each grouping key of :func:`count_by_key`."""
    counts = count_by_key(ratings, movies)
    return counts.groupBy("key_name").agg(
        F.count("*").alias("n_keys"), F.avg("n").alias("mean_n")
    )


def count_by_movie_and_age(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the rating count ``n`` per movie and rating year, with ``title``, ``year_released`` and ``movie_age``."""
    year_rated = rating_year(F.col("rated_at")).alias("year_rated")
    counts = ratings.groupBy("movie_id", year_rated).agg(F.count("*").alias("n"))
    enriched = counts.join(
        select_movie_attributes(movies, "title", "year_released"), "movie_id", "left"
    )
    return enriched.withColumn(
        "movie_age", movie_age(F.col("year_rated"), F.col("year_released"))
    )


def mean_rating_by_year(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the rating count and mean rating per release year."""
    per_movie = ratings.groupBy("movie_id").agg(
        F.count("*").alias("n"), F.sum("rating").alias("sum")
    )
    enriched = per_movie.join(
        select_movie_attributes(movies, "year_released"), "movie_id", "left"
    )
    return enriched.groupBy("year_released").agg(
        F.sum("n").alias("n"), (F.sum("sum") / F.sum("n")).alias("mean_rating")
    )


def get_rated_movies(
    ratings: DataFrame, movies: DataFrame, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Return each distinct movie in ``ratings`` with its title, release year and years since release."""
    movie_ids = ratings.select("movie_id").distinct()
    enriched = movie_ids.join(
        select_movie_attributes(movies, "title", "year_released"), "movie_id", "left"
    )
    return enriched.withColumn(
        "years_since_release", years_since_release(F.col("year_released"), as_of_year)
    )

"""Data quality checks for stored ratings. Inputs may contain ratings outside the valid scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.functions.features import RATING_STEP, on_scale, rating_year
from ratecast.functions.metrics import total
from ratecast.operators.catalogue import select_movie_attributes
from ratecast.schemas import PAIR_COLUMNS, RATING_COLUMNS


def find_invalid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows that must be excluded from training, with a ``reason`` of ``null_rating`` or ``off_scale``."""
    rating = F.col("rating")
    reason = F.when(rating.isNull(), "null_rating").otherwise("off_scale")
    return ratings.filter(~on_scale(rating).eqNullSafe(True)).withColumn(
        "reason", reason
    )


def count_failed_checks(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``check_name``, ``n_failed`` and ``n_rows`` for each check. An input row may fail several checks."""
    rating, n = F.col("rating"), F.col("n")
    year_rated = F.col("year_rated")
    year_released = F.col("year_released")
    movie_year_counts_df = ratings.groupBy(
        "movie_id", rating_year(F.col("rated_at")).alias("year_rated")
    ).agg(
        F.count("*").alias("n"),
        F.count_if(rating.isNull()).alias("n_null"),
        F.count_if(~on_scale(rating)).alias("n_off_scale"),
        F.count_if(on_scale(rating) & (rating % RATING_STEP != 0)).alias("n_off_step"),
    )
    catalogue_df = select_movie_attributes(movies, "year_released").withColumn(
        "listed", F.lit(True)
    )
    pair_counts_df = (
        ratings.select(*RATING_COLUMNS)
        .distinct()
        .groupBy(*PAIR_COLUMNS)
        .agg(F.count("*").alias("n_distinct"))
    )
    stats_df = movie_year_counts_df.join(catalogue_df, "movie_id", "left").unionByName(
        pair_counts_df.select("n_distinct"), allowMissingColumns=True
    )

    checks = {
        "null_rating": total("n_null"),
        "off_scale": total("n_off_scale"),
        "off_step": total("n_off_step"),
        "unknown_time": total(F.when(year_rated.isNull(), n)),
        "unlisted_movie": total(F.when(F.isnull("listed"), n)),
        "no_release_year": total(F.when(year_released.isNull(), n)),
        "before_release": total(F.when(year_rated < year_released, n)),
        "repeated_row": total(n) - total("n_distinct"),
        "repeated_pair": total(n) - F.count("n_distinct"),
    }
    counts_df = stats_df.agg(
        total(n).alias("n_rows"), *[count.alias(name) for name, count in checks.items()]
    )
    return counts_df.unpivot("n_rows", list(checks), "check_name", "n_failed").select(
        "check_name", "n_failed", "n_rows"
    )

"""Histograms as tables of ``bin``, ``lower_edge``, ``upper_edge`` and ``n``, including empty bins.

Bins are centred on multiples of their width and closed on the right; the first includes its lower edge.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecast.functions.features import MAX_RATING, MIN_RATING
from ratecast.functions.metrics import FLOAT_TOLERANCE
from ratecast.scratch import materialize, persist_with_metrics

COUNT_BINS = 30
EFFECT_BINS = 10
RATING_BIN_WIDTH = 0.2

# Values within this distance of a bin edge, measured in bin widths, are treated as on the edge.
EDGE_TOLERANCE = 1e-8


@dataclass(frozen=True)
class Bins:
    """``count`` bins of equal ``width`` starting at ``origin``. A width of 0 means one bin for a single value."""

    origin: float
    width: float
    count: int

    @classmethod
    def of_width(cls, low: float, high: float, width: float) -> Bins:
        origin = width / 2 + width * math.floor(
            (low - width / 2) / width + EDGE_TOLERANCE
        )
        return cls(
            origin, width, max(1, math.ceil((high - origin) / width - EDGE_TOLERANCE))
        )

    @classmethod
    def spanning(cls, low: float | None, high: float | None, n_bins: int) -> Bins:
        if n_bins < 2:
            raise ValueError("a histogram needs at least two bins")
        if low is None:
            return cls(0.0, 0.0, 0)
        return (
            cls.of_width(low, high, (high - low) / (n_bins - 1))
            if high - low >= FLOAT_TOLERANCE
            else cls(low, 0.0, 1)
        )

    def number(self, value: Column) -> Column:
        if not self.width:
            return F.lit(0)
        return F.greatest(
            F.lit(0), F.ceil((value - self.origin) / self.width - EDGE_TOLERANCE) - 1
        ).cast("int")


def compute_histogram(
    df: DataFrame, bin_by: Column, bins: Bins, value: Column
) -> DataFrame:
    """Count rows per bin of ``bin_by``. The ``mean`` column holds the overall mean of ``value`` on every row."""
    binned_df = df.select(
        bins.number(bin_by).alias("bin"), value.cast("double").alias("value")
    )
    empty_bins_df = df.sparkSession.range(0, bins.count, 1, 1).select(
        F.col("id").cast("int"), F.lit(None)
    )
    counts_df = (
        binned_df.union(empty_bins_df)
        .groupBy("bin")
        .agg(F.count("value").alias("n"), F.sum("value").alias("sum"))
    )
    lower_edge = F.lit(bins.origin) + F.col("bin") * bins.width
    global_window = Window.partitionBy()
    mean = F.try_divide(
        F.sum("sum").over(global_window), F.sum("n").over(global_window)
    )
    return counts_df.select(
        "bin",
        lower_edge.alias("lower_edge"),
        (lower_edge + bins.width).alias("upper_edge"),
        "n",
        mean.alias("mean"),
    )


def rating_histogram(ratings: DataFrame, width: float = RATING_BIN_WIDTH) -> DataFrame:
    """Return the distribution of ratings over the full rating scale, with ``mean_rating``."""
    rating = F.col("rating")
    bins = Bins.of_width(MIN_RATING, MAX_RATING, width)
    return compute_histogram(ratings, rating, bins, rating).withColumnRenamed(
        "mean", "mean_rating"
    )


def effect_histogram(
    effects: DataFrame, effect_col: str, n_bins: int = EFFECT_BINS
) -> DataFrame:
    """Return the distribution of a factor's effects, weighting every key equally."""
    value = F.col(effect_col)
    low, high = effects.agg(F.min(value), F.max(value)).first()
    return compute_histogram(
        effects, value, Bins.spanning(low, high, n_bins), value
    ).drop("mean")


def user_activity_histogram(ratings: DataFrame, n_bins: int = COUNT_BINS) -> DataFrame:
    """Return a histogram of users by log10 of their rating count, with ``mean_count``."""
    return _log_count_histogram(ratings.groupBy("user_id").count(), n_bins)


def title_popularity_histogram(
    ratings: DataFrame, movies: DataFrame, n_bins: int = COUNT_BINS
) -> DataFrame:
    """Return a histogram of titles by log10 of their rating count, with ``mean_count``.

    Movies that share a title count as one, as do all movies without a title.
    """
    movie_counts_df = (
        ratings.groupBy("movie_id").count().join(movies, "movie_id", "left")
    )
    return _log_count_histogram(
        movie_counts_df.groupBy("title").agg(F.sum("count").alias("count")), n_bins
    )


def _log_count_histogram(counts_df: DataFrame, n_bins: int) -> DataFrame:
    log_count = F.log10("count")
    persisted_df, bounds = persist_with_metrics(
        materialize,
        counts_df.select("count"),
        low=F.min(log_count),
        high=F.max(log_count),
    )
    bins = Bins.spanning(bounds["low"], bounds["high"], n_bins)
    return compute_histogram(
        persisted_df, log_count, bins, F.col("count")
    ).withColumnRenamed("mean", "mean_count")

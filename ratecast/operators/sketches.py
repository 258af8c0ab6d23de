"""Approximate aggregations using mergeable sketches. Each task shuffles a fixed-size summary instead of its keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.operators.catalogue import build_attribute_lookup
from ratecast.operators.joins import attach

# With 2 ** 14 registers, a distinct count has a standard error of about 0.8%.
REGISTER_BITS = 14
QUANTILE_ACCURACY = 10_000
RESIDUAL_PERCENTS = (1, 5, 25, 50, 75, 95, 99)
POPULAR_MIN_FRACTION = 0.002
SKETCH_MERGE_TASKS = 256


def estimate_audience_by_year(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the rating count and HyperLogLog estimates of distinct users and movies per release year."""
    return (
        attach(ratings, build_attribute_lookup(movies, "year_released"))
        .groupBy("year_released")
        .agg(
            F.count("*").alias("n"),
            _estimate_distinct_count("user_id").alias("approx_users"),
            _estimate_distinct_count("movie_id").alias("approx_movies"),
        )
    )


def _estimate_distinct_count(column: str) -> Column:
    """Estimate a distinct count with HyperLogLog.

    The sketch is unioned with itself because the estimate of an unmerged sketch depends on row order.
    """
    sketch = F.hll_sketch_agg(column, REGISTER_BITS)
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def estimate_residual_quantiles(
    scored: DataFrame, percentiles: Sequence[int] = RESIDUAL_PERCENTS
) -> DataFrame:
    """Estimate ``residual`` percentiles, with a relative rank error of at most about ``1 / QUANTILE_ACCURACY``."""
    quantiles = F.percentile_approx(
        "residual", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    summary = scored.agg(F.count("*").alias("n_test"), quantiles.alias("quantiles"))
    exploded = summary.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("slot", "pct")
    )
    return exploded.select(
        "pct", "n_test", F.get("quantiles", "slot").alias("residual")
    )


def find_popular_movies(
    ratings: DataFrame, min_fraction: float = POPULAR_MIN_FRACTION
) -> DataFrame:
    """Return every movie with at least ``min_fraction`` of all ratings, and none with less than half that fraction.

    The frequent-items sketch is sized for an error below ``min_fraction / 4``, and its estimates are filtered at
    ``0.75 * min_fraction``. Sketches are merged in two stages so that no task receives one from every input partition.
    """
    max_tracked = math.ceil(12 / min_fraction)
    max_reported = math.ceil(2 / min_fraction)
    sketch = F.expr(f"approx_top_k_accumulate(movie_id, {max_tracked})").alias("sketch")
    merge_task = (F.spark_partition_id() % SKETCH_MERGE_TASKS).alias("merge_task")
    partial_sketches = (
        ratings.select("movie_id", merge_task)
        .groupBy("merge_task")
        .agg(sketch, F.count("*").alias("n"))
    )
    top_items = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {max_reported})"
    )
    # Group by a constant because the ungrouped form of this aggregate fails on an empty partition.
    summary = partial_sketches.groupBy(F.lit("all")).agg(
        top_items.alias("items"), F.sum("n").alias("n_total")
    )
    estimates = summary.select(
        F.inline("items").alias("movie_id", "approx_n"), "n_total"
    )
    return estimates.filter(F.col("approx_n") >= 0.75 * min_fraction * F.col("n_total"))

"""Reproducible key sampling, and a sampled grid for visualizing the sparsity of the ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.functions.randomness import DEFAULT_SEED, seeded_hash
from ratecast.operators.ranking import get_top_k

SAMPLE_SIZE = 100


def sample_keys(
    df: DataFrame, key: str, size: int = SAMPLE_SIZE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``size`` distinct keys uniformly, returning ``draw_no``, the key and its row count ``n``."""
    counts = df.groupBy(key).agg(F.count("*").alias("n"))
    return _sample_top_k(counts, key, size, seed, "draw_no").select("draw_no", key, "n")


def build_sparsity_grid(
    ratings: DataFrame,
    n_users: int = SAMPLE_SIZE,
    n_movies: int = SAMPLE_SIZE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample users, then movies they rated, and return one row per user-movie pair with ``rated`` set to 1 or null."""
    user_ids = [
        row.user_id
        for row in sorted(sample_keys(ratings, "user_id", n_users, seed).collect())
    ]
    sampled_ratings = ratings.filter(F.col("user_id").isin(user_ids))
    raters_by_movie = sampled_ratings.groupBy("movie_id").agg(
        F.collect_set("user_id").alias("drawn_raters")
    )
    movies = _sample_top_k(raters_by_movie, "movie_id", n_movies, seed, "movie_no")
    cells = movies.select(
        "*",
        F.posexplode(F.lit(user_ids).cast("array<bigint>")).alias("offset", "user_id"),
    )
    rated = F.when(F.array_contains("drawn_raters", F.col("user_id")), 1)
    return cells.select(
        "movie_no",
        (F.col("offset") + 1).alias("user_no"),
        "movie_id",
        "user_id",
        rated.alias("rated"),
    )


def pivot_grid(grid: DataFrame, n_users: int = SAMPLE_SIZE) -> DataFrame:
    """Pivot :func:`build_sparsity_grid` output for plotting: one row per movie and one ``user_<no>`` column per user."""
    user_columns = [f"user_{user_no}" for user_no in range(1, n_users + 1)]
    labeled = grid.withColumn("user", F.concat(F.lit("user_"), "user_no"))
    return (
        labeled.groupBy("movie_no", "movie_id").pivot("user", user_columns).max("rated")
    )


def _sample_top_k(
    df: DataFrame, key: str, size: int, seed: int, rank_column: str
) -> DataFrame:
    return get_top_k(
        df, [seeded_hash(f"sample of {key}", seed, key), F.col(key)], size, rank_column
    )

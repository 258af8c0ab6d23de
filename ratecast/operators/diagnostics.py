"""Model diagnostics: error metrics, error breakdowns and bootstrap confidence intervals for model comparisons."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecast.functions.features import RATING_STEP, clip_rating
from ratecast.functions.metrics import (
    rounded_sort_key,
    double_literal,
    rmse,
    round_metric,
    strict_rmse,
)
from ratecast.functions.randomness import DEFAULT_SEED, hash_bucket
from ratecast.operators.catalogue import enrich_top_list, select_movie_attributes
from ratecast.operators.cold_start import filter_known_rows
from ratecast.operators.copies import number_copies
from ratecast.operators.effects import (
    DEFAULT_PENALTY,
    MOVIE,
    MOVIE_ONLY_PENALTY,
    STANDARD_FACTORS,
    USER,
    YEAR,
    AdditiveModel,
    Factor,
    fit_per_penalty,
    shrunk_mean,
)
from ratecast.operators.ranking import DEFAULT_TOP_K, get_top_and_bottom_k, get_top_k
from ratecast.scratch import (
    checkpoint,
    materialize,
    create_small_df,
    persist_with_metrics,
)

BOOTSTRAP_GROUPS = 4096
BOOTSTRAP_RESAMPLES = 1000


def score_mean_model(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Evaluate the global-mean baseline on the holdout rows that the other models can also score."""
    mu, n_train = train.agg(F.avg("rating"), F.count("*")).first()
    rmse_expr = rmse(double_literal(mu), F.col("rating"))
    return filter_known_rows(holdout, train).agg(
        double_literal(mu).alias("mu"),
        F.lit(n_train).cast("bigint").alias("n_train"),
        F.count("*").alias("n_test"),
        rmse_expr.alias("rmse"),
        round_metric(rmse_expr).alias("rmse_rounded"),
    )


def score_with_coverage(predictions_df: DataFrame) -> DataFrame:
    """Return one row of metrics: ``scored_rmse`` excludes null predictions, and ``rmse`` is null if there are any."""
    prediction = F.col("prediction")
    rating = F.col("rating")
    return predictions_df.agg(
        F.count("*").alias("n_rows"),
        F.count_if(prediction.isNull()).alias("n_unscored"),
        rmse(prediction, rating).alias("scored_rmse"),
        strict_rmse(prediction, rating).alias("rmse"),
    )


def score_with_fallback(
    model: AdditiveModel, holdout: DataFrame, movies: DataFrame
) -> DataFrame:
    """Compute RMSE by ``new_user`` and ``new_movie``, scoring cold-start rows with unknown effects set to 0.

    ``mean_only_rmse`` is the RMSE of the global-mean baseline on the same rows.
    """
    mu = double_literal(model.mu)
    fallback = model.fallback_prediction()
    rating = F.col("rating")
    cold_start_flags = [
        F.isnull(USER.effect).alias("new_user"),
        F.isnull(MOVIE.effect).alias("new_movie"),
    ]
    return (
        model.predict(holdout, movies)
        .groupBy(*cold_start_flags)
        .agg(
            F.count("*").alias("n"),
            rmse(fallback, rating).alias("rmse"),
            rmse(mu, rating).alias("mean_only_rmse"),
        )
    )


def compute_calibration(scored_df: DataFrame) -> DataFrame:
    """Compare predicted and actual ratings for each half-star prediction bucket.

    ``clipped_rmse`` is the RMSE after clipping predictions to the rating scale, which only helps at its extremes.
    """
    prediction = F.col("prediction")
    rating = F.col("rating")
    bucket = F.floor(rounded_sort_key(prediction) / RATING_STEP) * RATING_STEP
    return scored_df.groupBy(bucket.alias("lower_edge")).agg(
        F.count("*").alias("n"),
        F.avg(prediction).alias("mean_prediction"),
        F.avg(rating).alias("mean_rating"),
        rmse(prediction, rating).alias("rmse"),
        rmse(clip_rating(prediction), rating).alias("clipped_rmse"),
    )


def get_top_residuals(
    model: AdditiveModel, test: DataFrame, movies: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the ``k`` test ratings with the highest residuals (rating minus prediction)."""
    sort_cols = [
        rounded_sort_key(F.col("residual")).desc(),
        F.col("user_id"),
        F.col("movie_id"),
    ]
    scored_df = model.scored(test).select(
        "user_id", "movie_id", "rating", "prediction", "residual"
    )
    enriched_df = enrich_top_list(get_top_k(scored_df, sort_cols, k), movies, "title")
    return enriched_df.select(
        "place", "user_id", "movie_id", "title", "rating", "prediction", "residual"
    )


def get_extreme_effects(
    model: AdditiveModel, factor: Factor, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return a factor's top and bottom ``k`` keys by effect. Without regularization, these tend to have few ratings."""
    return get_top_and_bottom_k(model.effects(factor), factor.effect, factor.key, k)


def get_extreme_movies(
    model: AdditiveModel, movies: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return :func:`get_extreme_effects` for the movie factor, enriched with titles."""
    enriched_df = enrich_top_list(get_extreme_effects(model, MOVIE, k), movies, "title")
    return enriched_df.select("side", "place", "movie_id", "title", MOVIE.effect, "n")


def compare_shrinkage(
    unregularized_model: AdditiveModel, penalty: float = MOVIE_ONLY_PENALTY
) -> DataFrame:
    """Return the unregularized movie effects alongside the same effects regularized with ``penalty``.

    ``sqrt_n`` is the marker size for a scatter plot of the two.
    """
    regularized_effect = shrunk_mean(F.col("b_i"), F.col("n"), penalty)
    return unregularized_model.effects(MOVIE).select(
        "movie_id",
        "n",
        "b_i",
        regularized_effect.alias("b_i_reg"),
        F.sqrt("n").alias("sqrt_n"),
    )


def get_top_regularized_movies(
    comparison_df: DataFrame, movies: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` movies from :func:`compare_shrinkage`, deduplicated on title, count and rounded effects."""
    enriched_df = comparison_df.join(
        select_movie_attributes(movies, "title"), "movie_id", "left"
    )
    dedup_keys = [
        "title",
        "n",
        rounded_sort_key(F.col("b_i_reg")).alias("shrunk"),
        rounded_sort_key(F.col("b_i")).alias("plain"),
    ]
    deduplicated_df = enriched_df.groupBy(*dedup_keys).agg(
        F.min("b_i_reg").alias("b_i_reg"), F.min("b_i").alias("b_i")
    )
    sort_cols = [
        F.desc("shrunk"),
        F.asc_nulls_last("title"),
        F.asc("n"),
        F.asc("plain"),
    ]
    return get_top_k(deduplicated_df, sort_cols, k).select(
        "place", "title", "b_i_reg", "b_i", "n"
    )


def compute_error_by_support(
    train: DataFrame,
    test: DataFrame,
    movies: DataFrame,
    penalty: float = DEFAULT_PENALTY,
) -> DataFrame:
    """Compute unregularized and regularized test RMSE by power-of-two bucket of training rows per movie or user."""
    rating = F.col("rating")
    scored_df = _predict_plain_and_regularized(train, test, movies, penalty)
    support_cols = [
        F.col(f"n_{factor.name}").alias(factor.name) for factor in (MOVIE, USER)
    ]
    unpivoted_df = scored_df.unpivot(
        ["rating", "plain", "regularized"], support_cols, "factor", "support"
    )
    bucket = F.expr("shiftleft(1L, length(bin(support)) - 1)").alias("support_band")
    return unpivoted_df.groupBy("factor", bucket).agg(
        F.count("*").alias("n_test"),
        rmse(F.col("plain"), rating).alias("plain_rmse"),
        rmse(F.col("regularized"), rating).alias("regularized_rmse"),
    )


def bootstrap_model_gains(
    train: DataFrame,
    test: DataFrame,
    movies: DataFrame,
    penalty: float = DEFAULT_PENALTY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate the test RMSE reductions from the release-year effect and regularization, with 95% confidence intervals."""
    numbered_df = number_copies(test)
    group = hash_bucket("bootstrap", seed, BOOTSTRAP_GROUPS, *numbered_df.columns)
    bucketed_df = materialize(
        numbered_df.select("user_id", "movie_id", "rating", group.alias("group"))
    )
    scored_df = _predict_plain_and_regularized(train, bucketed_df, movies, penalty)
    return bootstrap_gains(
        scored_df,
        {"year": ("without_year", "plain"), "penalty": ("plain", "regularized")},
        seed=seed,
    )


def bootstrap_gains(
    scored_df: DataFrame,
    comparisons: Mapping[str, tuple[str, str]],
    n_resamples: int = BOOTSTRAP_RESAMPLES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the RMSE reduction and its 95% confidence interval for each named (baseline, candidate) column pair.

    The ``group`` column must assign rows at random to a bounded number of groups. Resampling these groups
    has the same distribution as resampling rows but needs only per-group sums, so the data is scanned once and
    the resampling cost is independent of the row count.
    """
    prediction_cols = list(
        dict.fromkeys(name for pair in comparisons.values() for name in pair)
    )
    squared_error_sums = [
        F.sum((F.col("rating") - F.col(name)) ** 2).alias(name)
        for name in prediction_cols
    ]
    group_sums_df = scored_df.groupBy("group").agg(
        F.count("*").alias("n"), *squared_error_sums
    )
    indexed_df = group_sums_df.withColumn(
        "slot", F.row_number().over(Window.orderBy("group")) - 1
    )
    groups_df, metrics = persist_with_metrics(
        checkpoint, indexed_df, n_groups=F.count("*")
    )

    # Resample 0 includes every group exactly once, so it gives the point estimate.
    n_groups = max(metrics["n_groups"], 1)
    draw_id = F.col("id")
    resample_id = F.floor(draw_id / n_groups)
    group_index = F.when(resample_id == 0, draw_id.cast("int")).otherwise(
        hash_bucket("resample", seed, n_groups, draw_id)
    )
    draws_df = scored_df.sparkSession.range((n_resamples + 1) * n_groups).select(
        resample_id.alias("resample"), group_index.alias("slot")
    )

    def rmse_from_sums(name: str) -> Column:
        return F.sqrt(F.sum(name) / F.sum("n"))

    gain_exprs = [
        (rmse_from_sums(baseline) - rmse_from_sums(candidate)).alias(name)
        for name, (baseline, candidate) in comparisons.items()
    ]
    resampled_df = (
        draws_df.join(F.broadcast(groups_df), "slot")
        .groupBy("resample")
        .agg(*gain_exprs)
    )
    intervals_df = (
        resampled_df.unpivot("resample", list(comparisons), "comparison", "value")
        .groupBy("comparison")
        .agg(
            F.max(F.when(F.col("resample") == 0, F.col("value"))).alias("gain"),
            F.percentile("value", 0.025).alias("gain_low"),
            F.percentile("value", 0.975).alias("gain_high"),
        )
    )
    comparison_names_df = create_small_df(
        scored_df.sparkSession, zip(comparisons), "comparison string"
    )
    return comparison_names_df.join(intervals_df, "comparison", "left")


def _predict_plain_and_regularized(
    train: DataFrame, test: DataFrame, movies: DataFrame, penalty: float
) -> DataFrame:
    """Add ``without_year``, ``plain`` and ``regularized`` predictions and support counts to the test rows."""
    unregularized_model, regularized_model = fit_per_penalty(
        train, movies, STANDARD_FACTORS, [0, penalty]
    )
    prediction = F.col("prediction")
    unregularized_df = unregularized_model.scored(test).select(
        *test.columns,
        prediction.alias("plain"),
        (prediction - F.col(YEAR.effect)).alias("without_year"),
    )
    return regularized_model.predict(materialize(unregularized_df)).withColumnRenamed(
        "prediction", "regularized"
    )

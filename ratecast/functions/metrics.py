"""Error metrics and helpers for handling floating-point noise in reported values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Floating-point sums depend on summation order, so digits beyond this precision are treated as noise.
EFFECT_DECIMALS = 9
SCORE_DECIMALS = 12
FLOAT_TOLERANCE = 1e-9


def rmse(prediction: Column, actual: Column) -> Column:
    """Aggregate function: return the root mean squared error over rows with a non-null prediction."""
    error = actual - prediction
    return F.sqrt(F.avg(error * error))


def strict_rmse(prediction: Column, actual: Column) -> Column:
    """Aggregate function: like :func:`rmse`, but return null if any row is missing a prediction."""
    return F.when(
        F.count(actual - prediction) == F.count("*"), rmse(prediction, actual)
    )


def pooled_rmse(sum_squared_error: Column, n_rows: Column) -> Column:
    """Compute RMSE from a sum of squared errors and a row count. Returns null if the count is zero."""
    return F.sqrt(F.try_divide(F.greatest(sum_squared_error, F.lit(0.0)), n_rows))


def rating_moments() -> list[Column]:
    """Return count, mean and variance aggregates: sufficient statistics for scoring ratings that share a prediction."""
    return [
        F.count("*").alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
        F.var_pop("rating").alias("spread"),
    ]


def rmse_from_moments(prediction: Column) -> Column:
    """Aggregate function: compute :func:`rmse` from ratings pre-aggregated with :func:`rating_moments`."""
    mean_squared_error = F.col("spread") + (F.col("mean_rating") - prediction) ** 2
    return F.sqrt(F.sum(F.col("n_ratings") * mean_squared_error) / F.sum("n_ratings"))


def round_metric(score: Column, digits: int = 3) -> Column:
    """Round a score for display using half-even rounding."""
    return F.bround(score, digits)


def rounded_sort_key(value: Column, decimals: int = EFFECT_DECIMALS) -> Column:
    """Return a rounded sort key, so values that differ only by floating-point noise tie."""
    return F.round(value, decimals)


def snap_to_zero(value: Column) -> Column:
    """Replace values within ``FLOAT_TOLERANCE`` of zero with exactly zero."""
    return F.when(F.abs(value) < FLOAT_TOLERANCE, 0.0).otherwise(value)


def total(value: Column | str) -> Column:
    """Aggregate function: return the sum, or 0 instead of null for empty input."""
    return F.coalesce(F.sum(value), F.lit(0))


def double_literal(value: float | None) -> Column:
    """Return a literal typed as double even when the value is None, such as the mean of an empty table."""
    return F.lit(value).cast("double")

"""Minimum covariance determinant (MCD) estimation for many groups at once, using built-in column functions.

The estimate is the mean and covariance of the fixed-size subset of a group's rows whose covariance has the smallest
determinant, so the remaining rows cannot distort it, however extreme they are. It is found by *concentration steps*
(Rousseeuw and Van Driessen, 1999): keep the rows nearest to the current estimate, and refit on them.
Several initial estimates each get two steps, and only the best one per group is refined further.

No group's rows are sorted or collected. Each step sums a group's moments per narrow distance band, with partial
aggregation before the shuffle, then takes bands in order of increasing distance, weighting the last one fractionally.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecast.operators.joins import HotKeys, LookupTable, attach, materialize_lookup

log = logging.getLogger(__name__)

SUPPORT_FRACTION = 0.75
REWEIGHTING_QUANTILE = 0.975
BANDS_PER_DOUBLING = 16
RANDOM_STARTS = 12
TRIAL_STEPS = 2
# Every step improves the estimate, so it is still usable if this limit is reached before convergence.
MAX_STEPS = 20
LOG_DETERMINANT_TOLERANCE = 0.02


@dataclass(frozen=True)
class CovarianceEstimator:
    """MCD estimator for rows with a ``group`` column and feature columns ``x0``, ``x1``, ..., all non-null.

    ``resolutions`` gives, for each feature, a difference small enough to ignore. Its square is added to the
    variance as regularisation, which keeps the covariance invertible when most rows of a group are identical.

    In an estimate, ``m0`` is the mean of ``x0``, and ``p0_1`` is an entry of the precision (inverse covariance) matrix.
    """

    resolutions: Sequence[float]
    support: float = SUPPORT_FRACTION

    def fit(
        self, df: DataFrame, group_sizes: LookupTable, hot_keys: HotKeys
    ) -> LookupTable:
        """Fit each group that has a row count ``n`` in ``group_sizes``, then refit it on all of its inliers."""
        vectors = attach(
            df.select("group", *self._coordinates), group_sizes, "inner", hot_keys
        )
        trials = vectors.withColumn(
            "start", F.explode(F.sequence(F.lit(0), F.lit(RANDOM_STARTS)))
        )
        trials = trials.withColumn("trial", F.struct("group", "start"))
        candidates = materialize_lookup(
            self._quartile_start(trials).unionByName(self._random_starts(trials)),
            "trial",
        )
        candidates = self._concentrate(trials, candidates, HotKeys(trials), TRIAL_STEPS)

        best_params = F.min(F.struct(*self._parameters)).alias("best")
        best = materialize_lookup(
            candidates.rows.groupBy("trial.group")
            .agg(best_params)
            .select("group", "best.*"),
            "group",
        )
        best = self._concentrate(vectors, best, hot_keys, MAX_STEPS)
        if (best.measures["gain"] or 0) >= LOG_DETERMINANT_TOLERANCE:
            log.warning(
                "a log determinant still fell by %.3f in step %d, the last",
                best.measures["gain"],
                MAX_STEPS,
            )
        cutoff = chi_square_quantile(REWEIGHTING_QUANTILE, len(self.resolutions))
        inliers = self.with_distance(vectors, best, hot_keys).filter(
            F.col("distance") <= cutoff
        )
        return materialize_lookup(
            self._estimate(self._sum(inliers, "group"), REWEIGHTING_QUANTILE, "group"),
            "group",
        )

    def with_distance(
        self, df: DataFrame, estimates: LookupTable, hot_keys: HotKeys
    ) -> DataFrame:
        """Join each row to its estimate and add the squared Mahalanobis ``distance``, or null if it has no estimate."""
        terms = [
            f"{1 + (i != j)} * p{i}_{j} * (x{i} - m{i}) * (x{j} - m{j})"
            for i, j in self._pairs
        ]
        return attach(df, estimates, hot=hot_keys).withColumn(
            "distance", F.expr(f"abs({' + '.join(terms)})")
        )

    def _quartile_start(self, trials: DataFrame) -> DataFrame:
        """Initialise start 0 from per-feature quartiles. Rounding keeps each group's distinct value count low."""
        quartiles = [
            F.expr(
                f"percentile(round(x{i} / {step}D) * {step}D, array(0.25, 0.5, 0.75)) AS q{i}"
            )
            for i, step in enumerate(self.resolutions)
        ]
        variances = [
            f"pow((q{i}[2] - q{i}[0]) / 1.349D, 2) + {step**2}D"
            for i, step in enumerate(self.resolutions)
        ]
        return (
            trials.filter(F.col("start") == 0)
            .groupBy("trial")
            .agg(*quartiles)
            .selectExpr(
                "trial",
                "double('inf') AS log_determinant",
                *[f"q{i}[1] AS m{i}" for i in self._axes],
                *[
                    f"{int(i == j)} / ({variances[i]}) AS p{i}_{j}"
                    for i, j in self._pairs
                ],
            )
        )

    def _random_starts(self, trials: DataFrame) -> DataFrame:
        """Initialise the other starts from random samples small enough to have a good chance of being outlier-free."""
        is_sampled = (
            F.pmod(F.xxhash64("start", *self._coordinates), F.col("n"))
            < len(self.resolutions) + 3
        )
        return self._estimate(
            self._sum(trials.filter((F.col("start") > 0) & is_sampled), "trial"),
            1,
            "trial",
        )

    def _concentrate(
        self, df: DataFrame, estimates: LookupTable, hot_keys: HotKeys, max_steps: int
    ) -> LookupTable:
        """Run concentration steps until every log determinant converges or ``max_steps`` is reached."""
        key, n = estimates.key, F.col("n")
        band = F.floor(F.log2(1 + F.col("distance")) * BANDS_PER_DOUBLING)
        window = Window.partitionBy(key)
        remaining_support = F.ceil(F.sum(n).over(window) * self.support) - (
            F.sum(n).over(window.orderBy("band")) - n
        )
        weighted_sums = [
            F.expr(f"sum(share * {name}) AS {name}") for name in self._moments
        ]
        gain = F.max(F.abs(F.col("previous") - F.col("log_determinant")))
        for _ in range(max_steps):
            banded = self.with_distance(df, estimates, hot_keys).withColumn(
                "band", band
            )
            bands = self._sum(banded, key, "log_determinant", "band").withColumn(
                "share", F.least(remaining_support / n, F.lit(1.0))
            )
            moments = (
                bands.filter("share > 0")
                .groupBy(key)
                .agg(F.max("log_determinant").alias("previous"), *weighted_sums)
            )
            estimates = materialize_lookup(
                self._estimate(moments, self.support, key, "previous"), key, gain=gain
            )
            if (estimates.measures["gain"] or 0) < LOG_DETERMINANT_TOLERANCE:
                break
        return estimates

    def _sum(self, df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            *[F.expr(f"sum({term}) AS {name}") for name, term in self._moments.items()]
        )

    def _estimate(
        self, moments: DataFrame, fraction: float, *passthrough_cols: str
    ) -> DataFrame:
        """Estimate the mean and precision matrix of all rows from the moments of their central ``fraction``.

        Applying the sweep operator to each pivot of a symmetric matrix yields its negated inverse, and the product
        of the pivots is its determinant (Goodnight, 1979).
        """
        correction = consistency_factor(fraction, len(self.resolutions))
        covariances = [
            f"{correction}D * (s{i}_{j} / n - s{i} / n * s{j} / n) + {(i == j) * self.resolutions[i] ** 2}D AS c{i}_{j}"
            for i, j in self._pairs
        ]
        means = [f"s{i} / n AS m{i}" for i in self._axes]
        matrix = moments.selectExpr(
            f"struct({', '.join([*passthrough_cols, *means])}) AS kept",
            "0D AS logs",
            *covariances,
        )
        for pivot in self._axes:
            entries = [
                f"{_sweep_entry_sql(i, j, pivot)} AS c{i}_{j}" for i, j in self._pairs
            ]
            matrix = matrix.selectExpr(
                "kept", f"logs + ln(c{pivot}_{pivot}) AS logs", *entries
            )
        inverse = [f"-c{i}_{j} AS p{i}_{j}" for i, j in self._pairs]
        return matrix.selectExpr("kept.*", "logs AS log_determinant", *inverse)

    @cached_property
    def _axes(self) -> range:
        return range(len(self.resolutions))

    @cached_property
    def _coordinates(self) -> list[str]:
        return [f"x{i}" for i in self._axes]

    @cached_property
    def _pairs(self) -> list[tuple[int, int]]:
        return [(i, j) for i in self._axes for j in self._axes if i <= j]

    @cached_property
    def _moments(self) -> dict[str, str]:
        products = {f"s{i}_{j}": f"x{i} * x{j}" for i, j in self._pairs}
        return {"n": "1", **{f"s{i}": f"x{i}" for i in self._axes}, **products}

    @cached_property
    def _parameters(self) -> list[str]:
        return [
            "log_determinant",
            *[f"m{i}" for i in self._axes],
            *[f"p{i}_{j}" for i, j in self._pairs],
        ]


def consistency_factor(fraction: float, dimensions: int) -> float:
    """Return the ratio of a normal distribution's covariance to that of its central ``fraction``."""
    return (
        fraction
        / chi_square_cdf(chi_square_quantile(fraction, dimensions), dimensions + 2)
        if fraction < 1
        else 1.0
    )


def chi_square_cdf(value: float, degrees_of_freedom: int) -> float:
    """Evaluate the chi-square CDF at ``value``, using the series expansion of the incomplete gamma function."""
    shape, half = degrees_of_freedom / 2, value / 2
    return math.fsum(
        math.exp((shape + n) * math.log(half) - half - math.lgamma(shape + n + 1))
        for n in range(400)
    )


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Invert the chi-square CDF by bisection. Assumes a small number of degrees of freedom."""
    low, high = 0.0, 400.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, degrees_of_freedom) < probability
            else (low, middle)
        )
    return high


def _sweep_entry_sql(i: int, j: int, pivot: int) -> str:
    def entry_name(row: int, column: int) -> str:
        return f"c{min(row, column)}_{max(row, column)}"

    if pivot in (i, j):
        return f"{entry_name(i, j) if i != j else -1} / {entry_name(pivot, pivot)}"
    return f"{entry_name(i, j)} - {entry_name(i, pivot)} * {entry_name(j, pivot)} / {entry_name(pivot, pivot)}"

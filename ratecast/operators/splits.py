"""Reproducible stratified splits with exact holdout sizes per rating stratum.

Strata are the quartile intervals of the rating. Each row gets a seeded hash of its values and its index among
duplicate rows, and the rows with the lowest hashes in each stratum are held out. Only each stratum's hash
threshold is needed, so no stratum is ever sorted or collected into a single partition.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.errors import IntegrityError
from ratecast.functions.features import MAX_RATING, MIN_RATING
from ratecast.functions.randomness import (
    DEFAULT_SEED,
    MAX_HASH,
    hash_bucket,
    seeded_hash,
)
from ratecast.operators import groups
from ratecast.operators.cold_start import (
    COLD_START_FLAGS,
    flag_new_keys_in_holdout,
    is_cold,
)
from ratecast.operators.copies import number_copies
from ratecast.operators.selection import Span, locate, subdivide
from ratecast.schemas import PAIR_COLUMNS
from ratecast.scratch import materialize, create_small_df

HOLDOUT_FRACTION = 0.1
NUM_QUANTILES = 4
NUM_FOLDS = 5

# The subsets of a nested split that together make up the development set.
DEVELOPMENT_SUBSETS = ("train", "test", "dropped")


@dataclass(frozen=True)
class Stratum:
    """The ``n`` ratings in the interval ``(lower_edge, upper_edge]``. Stratum 0 also includes its lower edge."""

    number: int
    lower_edge: float
    upper_edge: float
    n: int

    def holdout_size(self, share: float) -> int:
        """Return ``ceil(share * n)``, using exact arithmetic so floating-point error cannot add an extra row."""
        return math.ceil(Fraction(str(share)) * self.n)


def find_strata(ratings: DataFrame) -> list[Stratum]:
    """Return the non-empty intervals between the distinct, linearly interpolated rating quartiles."""
    values = ratings.select(F.lit(0).alias("group"), F.col("rating").alias("value"))
    spans = subdivide(values, [Span(0, MIN_RATING, MAX_RATING)])
    if not spans:
        return []
    n = spans[-1].last_rank
    ranks = [1 + Fraction(i, NUM_QUANTILES) * (n - 1) for i in range(NUM_QUANTILES + 1)]
    spans_by_rank = locate(
        values,
        spans,
        {(0, round_fn(rank)) for rank in ranks for round_fn in (math.floor, math.ceil)},
    )

    cumulative_counts = {}
    for quantile_rank in ranks:
        lower_span = spans_by_rank[0, math.floor(quantile_rank)]
        upper_span = spans_by_rank[0, math.ceil(quantile_rank)]
        quantile = lower_span.high + float(quantile_rank % 1) * (
            upper_span.high - lower_span.high
        )
        cumulative_counts[quantile] = (
            upper_span.last_rank
            if quantile >= upper_span.high
            else lower_span.last_rank
        )
    edges = sorted(cumulative_counts)
    intervals = list(zip(edges, edges[1:] or edges))
    strata = [
        Stratum(
            stratum_id,
            lower,
            upper,
            cumulative_counts[upper] - (cumulative_counts[lower] if stratum_id else 0),
        )
        for stratum_id, (lower, upper) in enumerate(intervals)
    ]
    return [stratum for stratum in strata if stratum.n]


def describe_strata(ratings: DataFrame, share: float = HOLDOUT_FRACTION) -> DataFrame:
    """Return one row per stratum with its edges, row count and holdout size."""
    rows = [
        (s.number, s.lower_edge, s.upper_edge, s.n, s.holdout_size(share))
        for s in find_strata(ratings)
    ]
    schema = (
        "stratum int, lower_edge double, upper_edge double, n bigint, n_holdout bigint"
    )
    return create_small_df(ratings.sparkSession, rows, schema)


def stratified_split(
    ratings: DataFrame, share: float = HOLDOUT_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a stratified holdout, adding the ``stratum`` and ``held_out`` columns."""
    flagged = _sample_stratified(
        *_stratify_and_hash_rows(ratings, seed), share, seed, "holdout"
    )
    return flagged.withColumnRenamed("drawn", "held_out").drop("identity")


def validation_split(
    ratings: DataFrame, share: float = HOLDOUT_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split ratings into ``development`` and ``validation``, adding the ``drawn`` and ``subset`` columns.

    Sampled rows go to ``validation``, except cold-start rows, which stay in ``development``.
    """
    flagged = _sample_validation_rows(ratings, share, seed)
    return _label_subsets(
        flagged, undrawn="development", known="validation", cold="development"
    ).drop("identity")


def train_test_split(
    ratings: DataFrame, share: float = HOLDOUT_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``subset``: ``test`` for sampled rows, ``dropped`` for sampled cold-start rows and ``train`` for the rest."""
    return _inner_split(*_stratify_and_hash_rows(ratings, seed), share, seed).drop(
        "identity"
    )


def nested_split(
    ratings: DataFrame, share: float = HOLDOUT_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Hold out a validation set, then split the remaining rows into train and test with an independent sample.

    Adds ``subset`` and ``restored``, which flags cold-start rows moved from the validation sample back to development.
    """
    flagged = _sample_validation_rows(ratings, share, seed)
    is_restored = F.col("restored")
    # Unsampled rows are just a filter over materialized data, so only the sampled rows are written again.
    sampled = materialize(
        flag_new_keys_in_holdout(flagged, "drawn")
        .withColumn("restored", is_cold())
        .drop("drawn", *COLD_START_FLAGS)
    )
    unsampled = (
        flagged.filter(~F.col("drawn"))
        .withColumn("restored", F.lit(False))
        .drop("drawn")
    )
    development = unsampled.unionByName(sampled.filter(is_restored))
    train_test = _inner_split(development, find_strata(development), share, seed)
    return train_test.unionByName(
        sampled.filter(~is_restored).withColumn("subset", F.lit("validation"))
    ).drop("identity")


def filter_subsets(df: DataFrame, *names: str) -> DataFrame:
    """Filter a split to the named subsets and drop the ``subset`` column."""
    return df.filter(F.col("subset").isin(*names)).drop("subset")


def assign_fold(n_folds: int = NUM_FOLDS, seed: int = DEFAULT_SEED) -> Column:
    """Return a zero-based cross-validation fold. All ratings of a user-movie pair share a fold to prevent leakage."""
    return hash_bucket("fold", seed, n_folds, *PAIR_COLUMNS)


def _stratify_and_hash_rows(
    ratings: DataFrame, seed: int
) -> tuple[DataFrame, list[Stratum]]:
    """Find the strata and materialize the rows with an ``identity`` hash. Counting passes read only it and the rating.

    The hash takes more space than the rest of the row, so large inputs are materialized without it and hashed on read.
    """
    strata = find_strata(ratings)
    n_rows = sum(stratum.n for stratum in strata)
    numbered = number_copies(ratings, n_rows)
    columns = [
        *ratings.columns,
        seeded_hash("row", seed, *numbered.columns).alias("identity"),
    ]
    if n_rows > groups.ROWS_PER_GROUP:
        return materialize(numbered).select(columns), strata
    return materialize(numbered.select(columns)), strata


def _sample_validation_rows(ratings: DataFrame, share: float, seed: int) -> DataFrame:
    return _sample_stratified(
        *_stratify_and_hash_rows(ratings, seed), share, seed, "validation"
    ).drop("stratum")


def _inner_split(
    df: DataFrame, strata: Sequence[Stratum], share: float, seed: int
) -> DataFrame:
    flagged = _sample_stratified(df, strata, share, seed, "test")
    return _label_subsets(flagged, undrawn="train", known="test", cold="dropped").drop(
        "stratum", "drawn"
    )


def _sample_stratified(
    df: DataFrame, strata: Sequence[Stratum], share: float, seed: int, salt: str
) -> DataFrame:
    """Add ``stratum`` and the sample flag ``drawn``. Input rows must be distinct."""
    if not 0 < share < 1:
        raise ValueError(f"the holdout share must lie between 0 and 1, got {share}")
    row_hash = seeded_hash(salt, seed, "identity")
    stratum = _map_stratum_to_value(strata, [s.number for s in strata]).cast("int")

    hashes = df.select(stratum.alias("group"), row_hash.alias("value"))
    target_ranks = [(s.number, s.holdout_size(share)) for s in strata]
    spans = [
        Span(s.number, 0, MAX_HASH, n=s.n, guess=_estimate_threshold_bounds(s.n, share))
        for s in strata
    ]
    threshold_spans = locate(hashes, spans, target_ranks)
    if any(
        threshold_spans[stratum_id, rank].last_rank != rank
        for stratum_id, rank in target_ranks
    ):
        raise IntegrityError(
            f"two rows drew the same 63-bit ticket at a cut; use another seed than {seed}"
        )
    threshold = _map_stratum_to_value(
        strata, [threshold_spans[target].high for target in target_ranks]
    )
    return df.withColumns({"stratum": stratum, "drawn": row_hash <= threshold})


def _estimate_threshold_bounds(n: int, share: float) -> tuple[float, float]:
    """Estimate bounds on the hash threshold.

    Hashes are uniform, so the threshold should lie within five standard errors of ``share * MAX_HASH``.
    """
    margin = 5 * math.sqrt(share * (1 - share) / n) + 1 / n
    return (share - margin) * MAX_HASH, (share + margin) * MAX_HASH


def _map_stratum_to_value(strata: Sequence[Stratum], values: Sequence[int]) -> Column:
    cases = [
        F.when(F.col("rating") <= s.upper_edge, value)
        for s, value in zip(strata, values)
    ]
    return F.coalesce(*cases, F.lit(None).cast("bigint"))


def _label_subsets(df: DataFrame, undrawn: str, known: str, cold: str) -> DataFrame:
    """Add the ``subset`` label. Only sampled rows go through the cold-start join."""
    unsampled = df.filter(~F.col("drawn")).withColumn("subset", F.lit(undrawn))
    sampled = flag_new_keys_in_holdout(df, "drawn").withColumn(
        "subset", F.when(is_cold(), cold).otherwise(known)
    )
    return unsampled.unionByName(sampled.drop(*COLD_START_FLAGS))

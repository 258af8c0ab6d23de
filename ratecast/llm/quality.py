"""Quality filtering: two fixed rules, followed by per-group outlier detection.

Typical statistics vary by language and source, and low-quality text is often anomalous only in a combination of
features. Each document is therefore mapped to a vector of transformed statistics and compared with a robust estimate
of the mean and covariance for its language and source (:mod:`ratecast.llm.robust`). If that group has too few
documents, the comparison falls back to the whole language, and then to the whole corpus.

The texts are read once and never shuffled. Only built-in column functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.functions.metrics import total
from ratecast.llm.columns import WORD_PATTERN, bind_once, text_or_empty, split_words
from ratecast.llm.robust import (
    SUPPORT_FRACTION,
    CovarianceEstimator,
    chi_square_quantile,
)
from ratecast.operators.joins import HotKeys, LookupTable, attach, materialize_lookup
from ratecast.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
MIN_GROUP_SIZE = 50
# The fraction of normally distributed data that would be kept. Real statistics have heavier tails.
KEEP_QUANTILE = 0.9999

REFERENCE_LEVELS = ("source", "language", "corpus")
BASE_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
STATISTICS = (*BASE_STATISTICS, "n_lines", "n_letters", "n_capitals")

# Maps each feature expression to its resolution, a difference small enough to ignore. The arcsine square root
# transform stabilises the variance, so small and large proportions have about the same noise.
_FEATURE_RESOLUTIONS = {
    "ln(word_chars / n_words)": 0.05,
    "asin(sqrt(n_symbols / word_chars))": 0.05,
    "asin(sqrt(n_letters / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.05,
    "asin(sqrt(n_dup_lines / n_lines))": 0.2,
    "asin(sqrt(n_repeat_words / n_words))": 0.2,
}


def compute_text_statistics(
    documents: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Return ``passthrough_cols`` and the following counts for each row. All counts are 0 for null or empty text.

    ``n_words``         runs of characters other than ASCII whitespace
    ``word_chars``      code points in those words
    ``n_symbols``       characters among ``#*$%&|<>``
    ``n_dup_lines``     non-blank lines that duplicate an earlier line
    ``n_repeat_words``  words covered by a word trigram that occurs more than once, including its first occurrence
    ``n_lines``         non-blank lines
    ``n_letters``       letters and combining marks of any script
    ``n_capitals``      upper-case letters
    """
    text = text_or_empty()

    def count_chars(char_class: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, f"{char_class}+", ""))

    def build_stats(words: Column, lines: Column) -> Column:
        values = [
            F.size(words),
            F.length(F.array_join(words, "")),
            count_chars("[#*$%&|<>]"),
            F.size(lines) - F.size(F.array_distinct(lines)),
            _count_repeated_words(words),
            F.size(lines),
            count_chars(r"[\p{L}\p{M}]"),
            count_chars(r"\p{Lu}"),
        ]
        return F.struct(
            *[
                value.cast("bigint").alias(name)
                for name, value in zip(STATISTICS, values, strict=True)
            ]
        )

    nonblank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    stats = bind_once(
        split_words(text),
        lambda words: bind_once(
            nonblank_lines, lambda lines: build_stats(words, lines)
        ),
    )
    return documents.select(*passthrough_cols, F.inline(F.array(stats)))


def score_quality(
    documents: DataFrame,
    keep_quantile: float = KEEP_QUANTILE,
    min_group_size: int = MIN_GROUP_SIZE,
    support_fraction: float = SUPPORT_FRACTION,
) -> DataFrame:
    """Score each row, returning ``doc_id``, the :func:`compute_text_statistics` counts, ``base_failed``, ``kept``,
    the squared Mahalanobis ``distance`` and the reference level it is measured against (``standard``).

    A document fails the base rules if it has fewer than ``MIN_WORDS`` words (including null or empty text), or if over
    ``MAX_REPEAT_PERCENT`` of its words are repeated. It then has a null distance and is excluded from all estimates.
    Any other document is kept unless its distance exceeds the ``keep_quantile`` of the chi-square distribution.

    The reference group is the narrowest one with at least ``min_group_size`` passing documents: the document's source
    within its language, then its whole language. The final fallback is the corpus, regardless of size. ``standard``
    records the level: ``source``, ``language`` or ``corpus``. A null ``lang`` or ``source`` is a value like any other.

    Texts are never truncated, and the distance threshold is inclusive. Duplicate rows are each counted and get the
    same result. Empty input produces no rows, and extra columns are ignored.
    """
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    lang, source = (F.col(name).cast("string") for name in ("lang", "source"))
    level_cols = dict(zip(REFERENCE_LEVELS, ([lang, source], [lang], []), strict=True))
    group_keys = [
        F.xxhash64(F.to_json(F.array(F.lit(name), *cols))).alias(name)
        for name, cols in level_cols.items()
    ]
    stats = materialize(
        compute_text_statistics(documents, "doc_id", *group_keys).withColumn(
            "base_failed", base_failed
        )
    )
    features = {
        f"x{i}": F.expr(formula) for i, formula in enumerate(_FEATURE_RESOLUTIONS)
    }
    passed = stats.filter(~F.col("base_failed")).withColumns(features)
    references = _select_reference_groups(passed, min_group_size)

    # A document contributes to the estimate of every selected reference group that it belongs to.
    group_sizes = materialize_lookup(
        references.rows.select("group", F.col("size").alias("n")).distinct(),
        "group",
        n=total("n"),
    )
    members = passed.select(
        F.explode(F.array(*REFERENCE_LEVELS)).alias("group"), *features
    )
    members = materialize(attach(members, group_sizes.select(), "left_semi"))
    estimator = CovarianceEstimator(
        list(_FEATURE_RESOLUTIONS.values()), support_fraction
    )
    hot_groups = HotKeys(members).use_counts(group_sizes, group_sizes.measures["n"])
    estimates = estimator.fit(members, group_sizes, hot_groups)

    hot_sources = HotKeys(passed).use_counts(references, references.measures["n"])
    scored = estimator.with_distance(
        attach(passed, references, "inner", hot_sources), estimates, hot_groups
    )
    is_inlier = F.col("distance") <= chi_square_quantile(keep_quantile, len(features))
    common_cols = "doc_id", *STATISTICS, "base_failed"
    failed = stats.filter("base_failed").selectExpr(
        *common_cols, "false", "NULL", "NULL"
    )
    return scored.select(
        *common_cols, is_inlier.alias("kept"), "distance", "standard"
    ).union(failed)


def _select_reference_groups(passed: DataFrame, min_size: int) -> LookupTable:
    """Map each ``source`` to its document count ``n`` and its reference ``standard``, ``group`` and ``size``."""
    n = F.col("n")
    sources = materialize_lookup(
        passed.groupBy(*REFERENCE_LEVELS).agg(F.count("*").alias("n")),
        "source",
        n=total(n),
    )
    languages = materialize_lookup(
        sources.rows.groupBy("language").agg(F.sum(n).alias("n_in_language")),
        "language",
    )
    sizes = n, F.col("n_in_language"), F.lit(sources.measures["n"]).cast("bigint")
    source, language, corpus = (
        F.struct(
            F.lit(name).alias("standard"),
            F.col(name).alias("group"),
            size.alias("size"),
        )
        for name, size in zip(REFERENCE_LEVELS, sizes, strict=True)
    )
    reference = (
        F.when(source["size"] >= min_size, source)
        .when(language["size"] >= min_size, language)
        .otherwise(corpus)
    )
    references = attach(sources.rows, languages, "inner").select(
        "source", n, F.inline(F.array(reference))
    )
    return materialize_lookup(references, "source", n=total(n))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Each is encoded as its words then its position, so sorting groups duplicates."""

    def encode_ngram(start: Column) -> Column:
        return F.concat_ws(
            " ",
            *[words[start + offset] for offset in range(REPEAT_WINDOW)],
            start.cast("string"),
        )

    def filter_repeated(ngrams: Column, phrases: Column) -> Column:
        return F.filter(
            ngrams,
            lambda _, i: phrases[i].isin(F.get(phrases, i - 1), F.get(phrases, i + 1)),
        )

    def count_covered_words(ngrams: Column) -> Column:
        phrases = F.transform(
            ngrams, lambda ngram: F.substring_index(ngram, " ", REPEAT_WINDOW)
        )
        repeated = bind_once(
            phrases, lambda bound_phrases: filter_repeated(ngrams, bound_phrases)
        )
        starts = F.transform(
            repeated, lambda ngram: F.substring_index(ngram, " ", -1).cast("int")
        )
        positions = F.flatten(
            F.transform(
                starts, lambda start: F.sequence(start, start + (REPEAT_WINDOW - 1))
            )
        )
        return F.size(F.array_distinct(positions))

    last_start = F.size(words) - REPEAT_WINDOW
    sorted_ngrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), last_start), encode_ngram)
    )
    return F.when(
        last_start > 0, bind_once(sorted_ngrams, count_covered_words)
    ).otherwise(0)

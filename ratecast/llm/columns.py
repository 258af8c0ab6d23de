"""Column expressions and small DataFrame transformations shared by the corpus operators. All run in the JVM."""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.functions.randomness import DEFAULT_SEED, MAX_HASH, seeded_hash

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split a text into an array of words."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def document_key() -> Column:
    """Build a non-null join key for documents, shared only by rows with the same id and text."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark would otherwise inline it into the lambda of a higher-order function and re-evaluate it for every element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def replace_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace each run of overlapping or adjacent spans in ``text`` with ``marker``.

    ``spans`` is an array of structs with ``start`` and exclusive ``end``, as zero-based code point offsets. With
    starts and ends sorted independently, the text to keep lies between each end and the next start.
    """
    gap_starts = F.array_prepend(F.sort_array(spans["end"]), 0)
    gap_ends = F.array_append(F.sort_array(spans["start"]), F.length(text))
    gaps = F.zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: F.struct(
            start.alias("start"), (end - start).alias("length")
        ),
    )
    retained_gaps = F.filter(
        gaps, lambda gap, i: (gap["length"] > 0) | (i == 0) | (i == F.size(spans))
    )

    # In a fixed-width encoding, the cost of a substring depends on its length rather than its offset in the text.
    def extract_gap(encoded: Column, gap: Column) -> Column:
        gap_bytes = F.substring(encoded, gap["start"] * 4 + 1, gap["length"] * 4)
        return F.decode(
            F.concat(F.lit("\N{BYTE ORDER MARK}".encode("utf-32-be")), gap_bytes),
            "UTF-32",
        )

    segments = bind_once(
        F.encode(text, "UTF-32"),
        lambda encoded: F.transform(
            retained_gaps, lambda gap: extract_gap(encoded, gap)
        ),
    )
    # The single-row explode stops Spark inlining this into a downstream Python UDF's arguments, where it cannot be run.
    return F.explode(
        F.array(
            F.when(F.size(spans) > 0, F.array_join(segments, marker)).otherwise(text)
        )
    )


def add_working_columns(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Add working columns and rename the input columns to positional aliases to avoid name collisions."""
    renamed_cols = [
        _quoted_col(name).alias(f"input_{i}") for i, name in enumerate(rows.columns)
    ]
    return rows.select(
        *renamed_cols, *[column.alias(name) for name, column in working_cols.items()]
    )


def get_original_column(original_df: DataFrame, name: str) -> Column:
    """Reference a column of ``original_df`` by the alias that :func:`add_working_columns` gave it."""
    return F.col(f"input_{original_df.columns.index(name)}")


def restore_columns(
    rows: DataFrame, original_df: DataFrame, **result_cols: Column
) -> DataFrame:
    """Undo :func:`add_working_columns` and add ``result_cols``, replacing any original columns of the same name."""
    columns = {
        name.lower() if name.lower() in result_cols else name: get_original_column(
            original_df, name
        )
        for name in original_df.columns
    }
    return rows.select(
        *[column.alias(name) for name, column in (columns | result_cols).items()]
    )


def bounded_sample(
    rows: DataFrame, max_rows: int, purpose: str, *key_cols: str
) -> DataFrame:
    """Sample ``max_rows`` rows by a hash of ``key_cols``, or return all rows if the input is within that limit.

    Rows are filtered before the top-k, so the tasks' combined output is only slightly larger than the sample.
    """
    n_rows = rows.count()
    if n_rows <= max_rows:
        return rows
    row_hash = seeded_hash(purpose, DEFAULT_SEED, *key_cols)
    return (
        rows.filter(row_hash / MAX_HASH <= (1.1 * max_rows + 100) / n_rows)
        .orderBy(row_hash)
        .limit(max_rows)
    )


def collect_most_frequent(counts_df: DataFrame, max_rows: int) -> pa.Table:
    """Collect at most ``max_rows`` rows with the highest ``n``.

    The cutoff comes from a log-scale histogram, so tasks do not emit any rows beyond the result.
    """
    bucket = F.floor(4 * F.log2("n"))
    histogram = sorted(counts_df.groupBy(bucket).count().collect(), reverse=True)
    top_buckets = [
        b
        for (b, _), total in zip(histogram, accumulate(n for _, n in histogram))
        if total <= max_rows
    ]
    return counts_df.filter(bucket >= min(top_buckets, default=math.inf)).toArrow()


def _quoted_col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")

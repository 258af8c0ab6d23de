"""Exact token counts for every prefix of every text, and token budget queries built on them.

Truncating a text's token ids does not give the token count of the truncated text: its last tokens may merge
differently, and adding a character can even lower the count. :mod:`ratecast.llm.pieces` encodes all prefixes in a
single pass, without a shuffle.

The counts take just over one byte per character: ``floors`` holds the minimum count of each block of prefixes, and
``excess`` each prefix's delta from that minimum. Once they are stored, any budget can be evaluated with built-in
column functions, with no tokenizer and, for reports, without reading the texts.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.llm.batches import (
    to_binary_array,
    chunked_udf,
    to_list_array,
    segment_ids,
    concat_ranges,
)
from ratecast.llm.columns import (
    add_working_columns,
    bind_once,
    restore_columns,
    text_or_empty,
)
from ratecast.llm.pieces import SentencePieceModel

# A character is at most four tokens, so the deltas within a block fit comfortably in one byte.
BLOCK_SIZE = 32
CHUNK_BYTES = 4 << 20
BUDGETS_PER_PASS = 16


def with_prefix_counts(documents: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Add ``n_tokens`` (excluding BOS and EOS tokens) and the ``prefix_counts`` used by the rest of this module.

    Null or empty texts have zero tokens, and invalid UTF-8 bytes count as replacement characters. Texts are counted
    in full regardless of length. Duplicate rows each get their own counts, and empty input gives empty output. Extra
    columns are preserved, but existing ``n_tokens`` or ``prefix_counts`` columns are overwritten.
    """

    def compute_prefix_counts(texts: pa.Array) -> pa.Array:
        return _pack_prefix_counts(*model.encoder().prefix_counts(texts))

    count_udf = chunked_udf(
        compute_prefix_counts, "floors array<int>, excess binary", CHUNK_BYTES
    )
    with_counts = add_working_columns(
        documents, counts=count_udf(F.make_valid_utf8(text_or_empty()))
    )
    counts = F.col("counts")
    return restore_columns(
        with_counts,
        documents,
        n_tokens=_token_count_at(counts, _n_chars(counts)),
        prefix_counts=counts,
    )


def count_prefix_tokens(counts: Column, n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` code points, or of the whole text if it is shorter."""
    return _token_count_at(
        counts,
        F.least(F.greatest(F.lit(n_chars), F.lit(0)), _n_chars(counts)).cast("int"),
    )


def longest_prefix_length(counts: Column, budget: Column | int) -> Column:
    """Return the length in code points of the longest prefix with at most ``budget`` tokens.

    Counts are not monotonic, so this finds the last block with any prefix within budget, then the last such prefix
    in that block. The result is null for a negative or null budget.
    """

    def find_longest_in_block(block: Column) -> Column:
        lengths = F.sequence(
            block * BLOCK_SIZE,
            F.least(block * BLOCK_SIZE + (BLOCK_SIZE - 1), _n_chars(counts)),
        )
        return F.array_max(
            F.filter(lengths, lambda length: _token_count_at(counts, length) <= budget)
        )

    candidate_blocks = F.transform(
        counts["floors"], lambda block_min, block: F.when(block_min <= budget, block)
    )
    return bind_once(F.array_max(candidate_blocks), find_longest_in_block)


def truncate_to_budget(documents: DataFrame, budget: Column | int) -> DataFrame:
    """Truncate each ``text`` from :func:`with_prefix_counts` to its longest prefix within a non-negative budget.

    Updates ``n_tokens`` to match, adds ``truncated`` and drops ``prefix_counts``. Null texts stay null.
    """
    counts, length = F.col("counts"), F.col("length")
    df = add_working_columns(
        documents,
        counts=F.col("prefix_counts"),
        text=F.col("text"),
        budget=F.lit(budget),
    )
    df = df.withColumn("length", longest_prefix_length(counts, F.col("budget")))
    text = F.left(F.make_valid_utf8("text"), length)
    result = restore_columns(
        df,
        documents,
        text=text,
        n_tokens=_token_count_at(counts, length),
        truncated=length < _n_chars(counts),
    )
    return result.drop("prefix_counts")


def build_budget_report(
    documents: DataFrame, budgets: Sequence[int], *group_cols: str
) -> DataFrame:
    """Summarize what :func:`truncate_to_budget` would keep at each ``budget``, overall or by ``group_cols``.

    Columns: ``group_cols``, ``budget``, ``n_documents``, ``n_truncated``, ``n_tokens``, ``kept_tokens`` and
    ``kept_chars``.
    """
    counts = F.col("prefix_counts")
    budget = F.col("budget")
    length = F.col("_length")
    exploded = documents.select(
        *group_cols,
        counts,
        "n_tokens",
        F.explode(F.lit(sorted(set(budgets)))).alias("budget"),
    )
    return (
        exploded.withColumn("_length", longest_prefix_length(counts, budget))
        .groupBy(*group_cols, budget)
        .agg(
            F.count("*").alias("n_documents"),
            F.count_if(F.col("n_tokens") > budget).alias("n_truncated"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(_token_count_at(counts, length)).alias("kept_tokens"),
            F.sum(length).alias("kept_chars"),
        )
    )


def find_max_budget(documents: DataFrame, total_tokens: int) -> int:
    """Find the largest budget at which :func:`truncate_to_budget` keeps at most ``total_tokens`` across all rows.

    This shrinks the corpus by truncating only the longest texts. Returns the longest text's token count if everything
    fits, and 0 for empty input. The kept total never decreases as the budget grows, so the search converges in a few
    passes over the stored counts.
    """
    if total_tokens < 0:
        raise ValueError(f"the total must be 0 or more, got {total_tokens}")
    low = 0
    high = documents.agg(F.max("n_tokens")).first()[0] or 0
    while low < high:
        budgets = range(high, low, (low - high) // BUDGETS_PER_PASS)
        report_rows = (
            build_budget_report(documents, budgets)
            .select("budget", "kept_tokens")
            .collect()
        )
        low = max(
            (budget for budget, n in report_rows if n <= total_tokens), default=low
        )
        high = min(
            (budget - 1 for budget, n in report_rows if n > total_tokens), default=high
        )
    return low


def _n_chars(counts: Column) -> Column:
    return F.octet_length(counts["excess"]) - 1


def _token_count_at(counts: Column, length: Column) -> Column:
    delta = F.conv(F.hex(F.substring(counts["excess"], length + 1, 1)), 16, 10).cast(
        "bigint"
    )
    return F.get(counts["floors"], F.floor(length / BLOCK_SIZE).cast("int")) + delta


def _pack_prefix_counts(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    n_blocks = -(-np.diff(offsets) // BLOCK_SIZE)
    text_idx = segment_ids(n_blocks)
    starts = offsets[text_idx] + BLOCK_SIZE * concat_ranges(
        np.zeros_like(n_blocks), n_blocks
    )
    block_mins = np.minimum.reduceat(counts, starts)
    deltas = (
        pa.array(counts - np.repeat(block_mins, np.diff(starts, append=len(counts))))
        .cast(pa.uint8())
        .to_numpy()
    )
    fields = {
        "floors": to_list_array(pa.array(block_mins), text_idx, len(n_blocks)),
        "excess": to_binary_array(deltas, offsets),
    }
    return pa.record_batch(fields).to_struct_array()

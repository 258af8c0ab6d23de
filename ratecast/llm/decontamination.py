"""Benchmark decontamination: find passages in training documents that also appear in a benchmark.

Documents are never shuffled. Each task splits its partition into shards, builds an FM-index per shard
(:mod:`ratecast.llm.fm_index`), runs a backward search for the benchmark's n-gram windows, and merges the matched spans.

The benchmark is encoded once (:mod:`ratecast.llm.benchmark`). Shard size scales with benchmark size, so the remaining
per-shard cost of a larger benchmark is amortized over more documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.llm.batches import (
    Words,
    chunked_udf,
    coverage_mask,
    to_list_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
)
from ratecast.llm.benchmark import (
    BenchmarkBlock,
    split_normalized_words,
    distribute_benchmark,
)
from ratecast.llm.columns import (
    add_working_columns,
    replace_spans,
    restore_columns,
    text_or_empty,
)
from ratecast.llm.fm_index import SEPARATOR, FMIndex

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
# The target shard size is the benchmark size, clamped to between 1x and 4x this value.
SHARD_BYTES = 2 << 20

_OVERLAP_TYPE = "n_words bigint, n_hit bigint, item_ids array<string>, spans array<struct<start bigint, end bigint>>"


def find_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold_pct: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Add the overlap columns ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated``.

    ``benchmark`` must have ``item_id`` and ``text``. Words are runs of letters, digits and non-ASCII characters, with
    ASCII letters lowercased. A window is ``window_words`` consecutive words of an item, or the whole item if it is
    shorter; items without words have no windows. A document word is a *hit* if it is part of a window match.

    ``spans`` holds the runs of hit words, as ``start`` and exclusive ``end`` in code points. ``item_ids`` holds the
    ids of the matching items as sorted, deduplicated strings; null ids are omitted, but their hits still count.
    A document is contaminated if it has at least one hit and at least ``threshold_pct`` percent of its words are
    hits, so null and empty documents are never contaminated.

    Texts are searched in full, regardless of length. Duplicate rows get identical results, and an empty benchmark
    flags nothing. Input columns are preserved unless an output column has the same name.
    """
    overlap = F.col("overlap")
    overlap_df = add_working_columns(
        documents, overlap=_build_overlap_column(benchmark, window_words)
    )
    item_ids = F.sort_array(F.array_distinct(F.array_compact(overlap["item_ids"])))
    fields = {
        "n_words": overlap["n_words"],
        "n_hit": overlap["n_hit"],
        "item_ids": item_ids,
        "spans": overlap["spans"],
    }
    return restore_columns(
        overlap_df,
        documents,
        **fields,
        contaminated=_is_contaminated(overlap, threshold_pct),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold_pct: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Drop the rows that :func:`find_benchmark_overlap` flags as contaminated, leaving the rest unchanged."""
    overlap_df = add_working_columns(
        documents, overlap=_build_overlap_column(benchmark, window_words)
    )
    return restore_columns(
        overlap_df.filter(~_is_contaminated(F.col("overlap"), threshold_pct)), documents
    )


def remove_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    marker: str = "",
) -> DataFrame:
    """Replace each matched span in ``text`` with ``marker``, keeping all rows and columns. Null text stays null."""
    overlap_df = add_working_columns(
        documents,
        text=F.col("text"),
        overlap=_build_overlap_column(benchmark, window_words),
    )
    return restore_columns(
        overlap_df,
        documents,
        text=replace_spans(F.col("text"), F.col("overlap.spans"), marker),
    )


def _is_contaminated(overlap: Column, threshold_pct: int) -> Column:
    return (overlap["n_hit"] > 0) & (
        100 * overlap["n_hit"] >= threshold_pct * overlap["n_words"]
    )


def _build_overlap_column(benchmark: DataFrame, window_words: int) -> Column:
    if window_words < 1:
        raise ValueError(f"a window has at least one word, got {window_words}")
    read_blocks, n_bytes = distribute_benchmark(benchmark, window_words)

    def benchmark_overlap(texts: pa.Array) -> pa.Array:
        return _search_shard(texts, read_blocks())

    return chunked_udf(
        benchmark_overlap,
        _OVERLAP_TYPE,
        min(max(n_bytes, SHARD_BYTES), 4 * SHARD_BYTES),
    )(text_or_empty())


def _search_shard(texts: pa.Array, blocks: Iterator[BenchmarkBlock]) -> pa.Array:
    words = split_normalized_words(texts)
    encoded = words.values().dictionary_encode()
    symbols = np.insert(encoded.indices.to_numpy() + 1, words.offsets[1:], SEPARATOR)
    index = FMIndex(symbols)
    doc_by_position = segment_ids(words.counts + 1)

    is_hit = np.zeros(len(symbols), bool)
    matched_docs = [np.zeros(0, np.int64)]
    item_ids = [pa.array([], pa.string())]
    for block in blocks:
        first_rows, n_rows, lengths, window_phrases, window_items = _search_block(
            index, encoded, block
        )
        positions = index.locate(concat_ranges(first_rows, n_rows))
        phrase_idx = segment_ids(n_rows)
        is_hit |= coverage_mask(
            positions, positions + lengths[phrase_idx], len(symbols)
        )
        doc_idx, item_idx = _join_distinct_pairs(
            (phrase_idx, doc_by_position[positions]), (window_phrases, window_items)
        )
        matched_docs.append(doc_idx)
        item_ids.append(block.item_ids.cast(pa.string()).take(item_idx))

    matched_docs = np.concatenate(matched_docs)
    doc_order = np.argsort(matched_docs)
    fields = {
        "n_words": words.counts,
        "n_hit": np.bincount(doc_by_position[is_hit], minlength=len(texts)),
        "item_ids": to_list_array(
            pa.concat_arrays(item_ids).take(doc_order),
            matched_docs[doc_order],
            len(texts),
        ),
        "spans": _build_hit_spans(words, is_hit, doc_by_position),
    }
    return pa.record_batch(fields).to_struct_array()


def _search_block(
    index: FMIndex, shard: pa.DictionaryArray, block: BenchmarkBlock
) -> list[np.ndarray]:
    """Search a shard's index for the windows of one benchmark block.

    Returns the first FM-index row, row count and length of each distinct matched phrase, followed by the phrase
    index and item index of each matched window.
    """
    block_to_shard = (
        pc.index_in(block.vocabulary, value_set=shard.dictionary)
        .fill_null(SEPARATOR - 1)
        .to_numpy()
        + 1
    )
    shard_to_block = np.full(len(shard.dictionary) + 1, -1)
    shard_to_block[block_to_shard] = np.arange(len(block_to_shard))
    stops, item_idx = block.windows_ending_as(
        shard_to_block[1:][shard.indices.to_numpy()]
    )
    first_rows, n_rows = index.search(
        block_to_shard[block.words], stops, block.widths[item_idx]
    )
    has_match = n_rows > 0
    matches = np.stack([first_rows, n_rows, block.widths[item_idx]])[:, has_match]
    phrases, phrase_idx = np.unique(matches, axis=1, return_inverse=True)
    return [*phrases, phrase_idx.ravel(), item_idx[has_match]]


def _join_distinct_pairs(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Join two ``(keys, values)`` pairs on key and return the distinct value pairs. ``right`` must have every key."""
    (left_keys, left_values), (right_keys, right_values) = np.unique(
        left, axis=1
    ), np.unique(right, axis=1)
    counts = np.bincount(right_keys)
    right_idx = concat_ranges(lengths_to_offsets(counts)[left_keys], counts[left_keys])
    return np.unique(
        [np.repeat(left_values, counts[left_keys]), right_values[right_idx]], axis=1
    )


def _build_hit_spans(
    words: Words, is_hit: np.ndarray, doc_by_position: np.ndarray
) -> pa.Array:
    """Merge consecutive hit words into spans per document. Separators are never hits, so no span crosses documents."""
    starts, stops = find_runs(is_hit)
    doc_idx = doc_by_position[starts]
    continuation_offsets = np.flatnonzero(words.data & 0xC0 == 0x80)

    def to_code_points(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    doc_start = to_code_points(words.byte_offsets[doc_idx])
    start = to_code_points(words.starts[starts - doc_idx])
    end = to_code_points(words.stops[stops - doc_idx - 1])
    spans = pa.record_batch(
        {"start": start - doc_start, "end": end - doc_start}
    ).to_struct_array()
    return to_list_array(spans, doc_idx, len(words.counts))

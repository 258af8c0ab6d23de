"""Exact substring deduplication: remove long repeated passages by compacting the corpus's de Bruijn graph.

Every *window* of k consecutive words is an edge from the node of its first k - 1 words to the node of its last
k - 1, so each text is a walk. A repeated passage is a path shared by several walks, from a node where they merge or
start to one where they diverge or end. Such nodes are called *junctions*.

1. Most windows are unique and can be filtered out up front. Equal windows have the same minimizer, the short phrase
   in them with the smallest hash (Roberts et al., 2004). Only *excerpts* with duplicate minimizers are kept.
2. Visits are aggregated by node to identify the junctions.
3. The walks are joined with the junctions. All edges between two junctions are compacted into one path.
4. Each path occurrence is joined with its source text, and the words at its offsets are hashed. A path is a duplicate
   only if two occurrences have the same SHA-256, so collisions of the short hashes never cause a false removal.

There are no pairwise comparisons: even a passage shared by a third of all documents costs only one row per window
per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.functions.metrics import total
from ratecast.llm.batches import (
    Words,
    to_binary_array,
    chunks,
    coverage_mask,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
)
from ratecast.llm.columns import document_key, bind_once, text_or_empty
from ratecast.operators.joins import (
    HotKeys,
    LookupTable,
    attach,
    build_lookup_from_stored,
)
from ratecast.scratch import IterationStateStore, materialize
from ratecast.session import get_shuffle_partitions, with_settings

WINDOW_WORDS = 35

# Sentinel context for the first and last visit of a walk.
_END_OF_WALK = 0
_MULTIPLIER = 0x9E3779B97F4A7C15
_DOCUMENT = "document struct<doc_id bigint, text_hash bigint>"
# Every step materializes its result, so its shuffle files can be cleaned up.
_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def remove_repeated_passages(
    documents: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed`` and the remaining ``text`` for each row.

    A word and its trailing whitespace are removed if the word is in a window that also occurs at any other position
    in the input, even in the same document. All occurrences are removed, including the first, so duplicate rows count
    as repeats of each other. Texts shorter than a window are unchanged, and null texts become empty. Texts are
    searched in full regardless of length, empty input gives empty output, and extra columns are ignored.

    While this function runs, the session deletes the shuffle files of every finished query, including those of other
    threads. Spark recomputes them if such a query is rerun.
    """
    texts = _select_keyed_texts(documents)
    hot = HotKeys(texts)
    with_spans = attach(texts, _find_spans(texts, hot, window_words), hot=hot).select(
        "document.doc_id", "text", "spans"
    )
    return with_spans.mapInArrow(
        _remove_spans, "doc_id bigint, n_words bigint, n_removed bigint, text string"
    )


def find_repeated_spans(
    documents: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``doc_id`` and the zero-based word range ``[first, stop)`` for each occurrence of a repeated path.

    Paths that meet at a junction overlap by that junction's words. Duplicate rows are reported once.
    """
    texts = _select_keyed_texts(documents)
    return _find_spans(texts, HotKeys(texts), window_words).rows.select(
        "document.doc_id", F.inline("spans")
    )


def _select_keyed_texts(documents: DataFrame) -> DataFrame:
    return documents.select(
        document_key().alias("document"), text_or_empty().alias("text")
    )


def _find_spans(texts: DataFrame, hot: HotKeys, k: int) -> LookupTable:
    if k < 2:
        raise ValueError(f"a window has at least two words, got {k}")
    store = IterationStateStore()
    with with_settings(texts.sparkSession, _FREE_SHUFFLES):
        minimizer_spans = store(
            texts.mapInArrow(
                partial(_compute_minimizer_spans, k),
                f"{_DOCUMENT}, first int, stop int, content bigint",
            )
        )
        candidates = attach(texts, _find_duplicate_spans(minimizer_spans), "inner", hot)
        excerpts = candidates.mapInArrow(
            partial(_extract_excerpts, k),
            f"{_DOCUMENT}, origin int, n_nodes int, text string",
        )
        excerpts = store(
            excerpts.withColumn("excerpt_id", F.monotonically_increasing_id())
        )
        return _find_duplicate_spans(
            store(_hash_paths(excerpts, _find_junctions(excerpts, k), k))
        )


def _find_duplicate_spans(spans: DataFrame) -> LookupTable:
    """Return the spans whose ``content`` hash occurs more than once, grouped by document."""
    counts = spans.groupBy("content").agg(F.count("*").alias("n"))
    duplicate_hashes = build_lookup_from_stored(
        materialize(counts.filter(F.col("n") > 1)), "content"
    )
    duplicates = attach(
        spans,
        duplicate_hashes.drop("n"),
        "left_semi",
        HotKeys(spans).use_counts(duplicate_hashes, spans.count()),
    )
    per_document = duplicates.groupBy("document").agg(
        F.collect_set(F.struct("first", "stop")).alias("spans")
    )
    return build_lookup_from_stored(materialize(per_document), "document")


def _find_junctions(excerpts: DataFrame, k: int) -> DataFrame:
    """Return the junction positions along each excerpt's walk. Consecutive junctions bound a non-branching path.

    All visits to a non-junction node share the same incoming and outgoing edge, so a walk that traverses one edge
    of a path traverses all of them.
    """
    schema = "excerpt_id bigint, position int, node bigint, context bigint"
    visits = excerpts.select("excerpt_id", "text").mapInArrow(
        partial(_emit_node_visits, k), schema
    )
    is_branching = (F.min("context") != F.max("context")) | (
        F.min("context") == _END_OF_WALK
    )
    nodes = visits.groupBy("node").agg(
        F.count("*").alias("n"), is_branching.alias("branches")
    )
    # The interior nodes of a common passage are not junctions, but they skew the visits join as much as its endpoints.
    n_visits = excerpts.agg(total("n_nodes")).first()[0]
    is_junction = (F.col("n") > 1) & F.col("branches")
    is_hot = F.col("n") > n_visits / (
        get_shuffle_partitions(excerpts.sparkSession) * HotKeys.SALTS_PER_PARTITION
    )
    nodes = materialize(nodes.filter(is_junction | is_hot))

    hot = HotKeys(visits).use_counts(LookupTable(nodes, "node", {}), n_visits)
    junctions = build_lookup_from_stored(
        nodes.filter(is_junction).select("node"), "node"
    )
    junction_visits = attach(visits.drop("context"), junctions, "left_semi", hot)
    return junction_visits.groupBy("excerpt_id").agg(
        F.sort_array(F.collect_list("position")).alias("cuts")
    )


def _hash_paths(excerpts: DataFrame, junctions: DataFrame, k: int) -> DataFrame:
    """Return one row per path of each walk, with its word offsets in the document and the SHA-256 of its words."""
    split_points = F.col("cuts")
    origin = F.col("origin")

    def build_path(words: Column, index: Column) -> Column:
        start = split_points[index - 1]
        stop = split_points[index] + (k - 1)
        content_hash = F.unhex(
            F.sha2(F.array_join(F.slice(words, start + 1, stop - start), " "), 256)
        )
        return F.struct(
            (origin + start).alias("first"),
            (origin + stop).alias("stop"),
            content_hash.alias("content"),
        )

    indices = F.sequence(F.lit(1), F.size(split_points) - 1)
    paths = bind_once(
        F.split("text", " "),
        lambda words: F.transform(indices, lambda index: build_path(words, index)),
    )
    return excerpts.join(
        junctions.filter(F.size(split_points) > 1), "excerpt_id"
    ).select("document", F.inline(paths))


def _compute_minimizer_spans(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one span per run of windows that share a minimizer position, with the minimizer hash as ``content``.

    Ties go to the leftmost phrase, so two equal windows have different minimizer positions and produce two spans.
    """
    phrase_words = k // 3 + 1
    for batch in chunks(batches, "text"):
        words = Words(batch["text"])
        n_windows = np.maximum(words.counts - k + 1, 0)
        window_starts = concat_ranges(words.offsets[:-1], n_windows)
        phrase_hashes = _PhraseHasher(words).hashes(phrase_words)
        sort_keys = phrase_hashes >> 32 << 32 | np.arange(len(phrase_hashes))
        minimizer_positions = (
            _sliding_minimum(sort_keys, k - phrase_words + 1)[window_starts]
            & 0xFFFFFFFF
        )
        run_bounds = np.flatnonzero(np.diff(minimizer_positions, prepend=-1, append=-1))
        text_idx = segment_ids(n_windows)[run_bounds[:-1]]
        yield pa.record_batch(
            {
                "document": batch["document"].take(text_idx),
                "first": (
                    window_starts[run_bounds[:-1]] - words.offsets[text_idx]
                ).astype(np.int32),
                "stop": (
                    window_starts[run_bounds[1:] - 1] + k - words.offsets[text_idx]
                ).astype(np.int32),
                "content": phrase_hashes[minimizer_positions[run_bounds[:-1]]],
            }
        )


def _extract_excerpts(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one excerpt per contiguous run of candidate windows, so each candidate is in exactly one excerpt."""
    for batch in chunks(batches, "text"):
        words = Words(batch["text"])
        starts, stops = _to_batch_word_ranges(words, batch["spans"])
        starts, stops = find_runs(coverage_mask(starts, stops - k + 1, len(words)))
        text_idx = np.searchsorted(words.offsets, starts, "right") - 1
        yield pa.record_batch(
            {
                "document": batch["document"].take(text_idx),
                "origin": (starts - words.offsets[text_idx]).astype(np.int32),
                "n_nodes": (stops - starts + 1).astype(np.int32),
                "text": pa.array(
                    list(words.phrases(starts, stops + k - 1)), pa.binary()
                ).view(pa.string()),
            }
        )


def _emit_node_visits(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per node of each walk, with a hash of its incoming and outgoing edges as ``context``."""
    for batch in chunks(batches, "text"):
        words = Words(batch["text"])
        hasher = _PhraseHasher(words)
        n_nodes = words.counts - k + 2
        starts = concat_ranges(words.offsets[:-1], n_nodes)
        text_idx = segment_ids(n_nodes)
        bounds = lengths_to_offsets(n_nodes)
        context = np.pad(hasher.hashes(k + 1), 1)[starts]
        context[bounds[:-1]] = context[bounds[1:] - 1] = _END_OF_WALK
        yield pa.record_batch(
            {
                "excerpt_id": batch["excerpt_id"].take(text_idx),
                "position": (starts - words.offsets[text_idx]).astype(np.int32),
                "node": hasher.hashes(k - 1)[starts],
                "context": context,
            }
        )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "text"):
        words = Words(batch["text"])
        is_removed = coverage_mask(
            *_to_batch_word_ranges(words, batch["spans"]), len(words)
        )
        removed = np.flatnonzero(is_removed)
        text_ends = words.byte_offsets[np.searchsorted(words.offsets, removed, "right")]
        starts = words.starts[removed]
        byte_lengths = (
            np.minimum(np.append(words.starts, len(words.data))[removed + 1], text_ends)
            - starts
        )
        bounds = np.searchsorted(removed, words.offsets)
        data = np.delete(words.data, concat_ranges(starts, byte_lengths))
        remaining_texts = to_binary_array(
            data, words.byte_offsets - lengths_to_offsets(byte_lengths)[bounds]
        )
        columns = [
            batch["doc_id"],
            words.counts,
            np.diff(bounds),
            remaining_texts.view(pa.string()),
        ]
        yield pa.record_batch(columns, names=["doc_id", "n_words", "n_removed", "text"])


def _to_batch_word_ranges(
    words: Words, spans: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Convert each text's spans to batch-wide start and stop word indices."""
    text_offsets = np.repeat(
        words.offsets[:-1], spans.value_lengths().fill_null(0).to_numpy()
    )
    starts, stops = spans.flatten().flatten()
    return text_offsets + starts.to_numpy(), text_offsets + stops.to_numpy()


class _PhraseHasher:
    """Polynomial rolling hash of word n-grams, computed from prefix sums of the word hashes."""

    def __init__(self, words: Words):
        encoded = words.values().dictionary_encode()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
        )
        powers = np.cumprod(np.full(len(words), _MULTIPLIER, np.uint64))
        self._sums = np.pad(
            np.cumsum(word_hashes[encoded.indices.to_numpy()] * powers), (1, 0)
        )
        self._inverses = np.cumprod(
            np.full(len(words), pow(_MULTIPLIER, -1, 2**64), np.uint64)
        )

    def hashes(self, n_words: int) -> np.ndarray:
        """Return the hash of the ``n_words`` words starting at each position."""
        sums = self._sums[n_words:] - self._sums[:-n_words]
        return (sums * self._inverses[: len(sums)]).view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values, computed by repeatedly doubling the width."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values

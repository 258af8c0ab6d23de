"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, 2002).

Two documents share an edge if their fingerprints are within a small Hamming distance, and each connected component
is a near-duplicate group. No close pair is missed, and identical fingerprints are never compared pairwise:

1. Documents with the same fingerprint are aggregated into one row.
2. The bits are split into bands. Close fingerprints differ in only a few bands, so they share a bucket for at least
   one combination of bands (Manku, Jain and Das Sarma, 2007).
3. An oversized bucket is split into slices, and each pair of slices forms a *cell*. Any other bucket is a single
   cell. A bucket's cell count is quadratic in its distinct fingerprints, but cells are small and spread across tasks.
4. Each task compares the fingerprints within each of its cells (:mod:`ratecast.llm.hamming`) and emits only the
   edges needed to preserve connectivity.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.llm.batches import Words, chunked_udf, segment_ids, concat_ranges
from ratecast.llm.columns import (
    add_working_columns,
    document_key,
    restore_columns,
    text_or_empty,
)
from ratecast.llm.components import connected_components
from ratecast.llm.hamming import FINGERPRINT_BITS, find_close_pairs
from ratecast.operators.joins import HotKeys, LookupTable, attach, materialize_lookup
from ratecast.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# More bands give smaller buckets but replicate each fingerprint more. Bands are added until buckets are this small.
MEAN_BUCKET_SIZE = 256
MAX_AGREEING_BANDS = 3
SLICE_SIZE = 2048


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces. A bit is set if it is
    set in more than half of the shingles' XXH64 hashes, counting duplicates, so ties give 0. A text with fewer
    words is treated as a single shingle, and one that is null or has no words hashes to zero.
    """

    def simhash(texts: pa.Array) -> pa.Array:
        words = Words(pc.ascii_lower(texts))
        width = np.minimum(words.counts, shingle_words)
        n_shingles = np.where(width > 0, words.counts - width + 1, 0)
        shingle_starts = concat_ranges(words.offsets[:-1], n_shingles)
        text_idx = segment_ids(n_shingles)
        shingles = words.phrases(shingle_starts, shingle_starts + width[text_idx])
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
            "<u8",
            len(shingle_starts),
        )

        bit_counts = np.zeros((len(texts), FINGERPRINT_BITS), np.int64)
        non_empty = np.flatnonzero(n_shingles)
        starts = np.searchsorted(text_idx, non_empty)
        for byte, values in enumerate(
            np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8).T)
        ):
            for bit in range(8):
                bit_counts[non_empty, 8 * byte + bit] = np.add.reduceat(
                    values >> bit & 1, starts, dtype=np.uint32
                )
        return pa.array(
            np.packbits(2 * bit_counts > n_shingles[:, None], bitorder="little").view(
                "<i8"
            )
        )

    if shingle_words < 1:
        raise ValueError(f"a shingle has at least one word, got {shingle_words}")
    return chunked_udf(simhash, "bigint")(F.coalesce(text, F.lit("")))


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the group's smallest ``doc_id``) for each row.

    Texts without words all have fingerprint zero and so fall in the same group. ``component_id`` is null only if
    every id in the group is null. Texts are hashed in full regardless of length, tied bits are 0, and duplicate rows
    are preserved. Empty input gives empty output, and extra columns are ignored.
    """
    grouped = _group(documents, shingle_words, max_distance)
    return grouped.select(
        "document.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest ``doc_id``, with all its columns.

    Null ids sort last. Ties are broken by a hash of the text.
    """
    grouped = _group(documents, shingle_words, max_distance)
    canonical_keys = grouped.select(
        F.col("first").dropFields("unnamed").alias("document")
    )
    # Match the join key types exactly: a cast in the join would shuffle the texts a second time.
    key = document_key().cast(canonical_keys.schema["document"].dataType)
    deduplicated = add_working_columns(documents, document=key).dropDuplicates(
        ["document"]
    )
    return restore_columns(
        deduplicated.join(canonical_keys.distinct(), "document", "left_semi"), documents
    )


def link_fingerprints(
    fingerprints: LookupTable, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges (``left``, ``right``) between distinct fingerprints, with the same components as all close pairs."""
    if not 0 <= max_distance < FINGERPRINT_BITS // 4:
        raise ValueError(
            f"the distance must be from 0 to {FINGERPRINT_BITS // 4 - 1} bits, got {max_distance}"
        )
    value = F.col("fingerprint")
    buckets = [
        F.xxhash64(F.lit(mask), value.bitwiseAND(mask))
        for mask in _band_masks(fingerprints.n_keys, max_distance)
    ]
    members = fingerprints.rows.select(
        value, F.explode(F.array(*buckets)).alias("bucket")
    )

    bucket_sizes = members.groupBy("bucket").agg(F.count("*").alias("n"))
    oversized = materialize_lookup(
        bucket_sizes.filter(F.col("n") > 2 * SLICE_SIZE), "bucket"
    )
    members = attach(
        members,
        oversized,
        hot=HotKeys(members).use_counts(oversized, fingerprints.n_keys * len(buckets)),
    )
    n_slices = F.ceil(F.col("n") / SLICE_SIZE)
    own_slice = F.pmod(F.xxhash64(value), n_slices)
    other_slice = F.col("other")
    paired = members.withColumn(
        "other",
        F.explode_outer(F.array_remove(F.sequence(F.lit(0), n_slices - 1), own_slice)),
    )
    cells = paired.select(
        F.xxhash64(
            "bucket",
            F.least(own_slice, other_slice),
            F.greatest(own_slice, other_slice),
        ).alias("cell"),
        value,
    )

    sorted_cells = cells.repartition("cell").sortWithinPartitions("cell", "fingerprint")
    return sorted_cells.mapInArrow(
        partial(_link_within_buckets, max_distance), "left bigint, right bigint"
    )


def _group(documents: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint``, and its group's canonical document key as ``first``."""
    simhash = fingerprint(text_or_empty(), shingle_words)
    hashed = documents.select(
        document_key().alias("document"), simhash.alias("fingerprint")
    )
    rank = F.struct(
        F.isnull("document.doc_id").alias("unnamed"),
        "document.doc_id",
        "document.text_hash",
    )
    hashed = materialize(hashed).withColumn("rank", rank)
    fingerprints = hashed.groupBy("fingerprint").agg(
        F.count("*").alias("n"), F.min("rank").alias("rank")
    )
    fingerprints = materialize_lookup(fingerprints, "fingerprint", n_rows=F.sum("n"))

    # Most groups are singletons, which can be left out of the lookup table that is joined back.
    components = connected_components(
        link_fingerprints(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    duplicates = fingerprints.rows.join(components, "fingerprint", "left").filter(
        (F.col("n") > 1) | F.isnotnull("root")
    )
    duplicates = materialize(
        duplicates.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    canonical_keys = materialize_lookup(
        duplicates.groupBy("root").agg(F.min("rank").alias("first")), "root"
    )
    members = materialize_lookup(
        attach(duplicates, canonical_keys).select("fingerprint", "first"), "fingerprint"
    )

    hot_keys = HotKeys(hashed).use_counts(
        fingerprints, fingerprints.measures["n_rows"] or 0
    )
    canonical_key = F.coalesce("first", "rank").alias("first")
    return attach(hashed, members, hot=hot_keys).select(
        "document", "fingerprint", canonical_key
    )


def _band_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any two close fingerprints are equal under at least one of them."""
    for n_agreeing in range(1, MAX_AGREEING_BANDS + 1):
        n_bands = max_distance + n_agreeing
        if n_fingerprints <= MEAN_BUCKET_SIZE * 2 ** (
            FINGERPRINT_BITS * n_agreeing / n_bands
        ):
            break
    bounds = [1 << FINGERPRINT_BITS * band // n_bands for band in range(n_bands + 1)]
    masks = map(
        sum,
        combinations([high - low for low, high in zip(bounds, bounds[1:])], n_agreeing),
    )
    return np.fromiter(masks, np.uint64).view(np.int64).tolist()


def _link_within_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for cells, values in _rebatch_by_bucket(batches):
        positions = np.arange(len(values))
        roots = positions.copy()
        for left, right in find_close_pairs(
            values.view(np.uint64), np.searchsorted(cells, cells, "right"), max_distance
        ):
            _union_sets(roots, left, right)
        is_non_root = roots != positions
        yield pa.record_batch(
            {"left": values[is_non_root], "right": values[roots[is_non_root]]}
        )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted input so that no cell is split across batches."""
    pending = np.zeros((2, 0), np.int64)
    for batch in filter(len, batches):
        rows = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        last_cell_start = np.searchsorted(rows[0], rows[0, -1])
        pending = rows[:, last_cell_start:]
        yield rows[:, :last_cell_start]
    yield pending


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place. On entry and exit, ``roots`` maps each element to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents

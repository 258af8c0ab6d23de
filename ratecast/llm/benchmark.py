"""Encode a benchmark once for searching: words are dictionary-encoded and n-gram windows are sorted by suffix key.

Tasks encode the items in size-bounded blocks. A document shard then only has to map a block's vocabulary to its own
and search for the windows whose last few words it contains. Distribution depends on the measured size: a small
benchmark is broadcast, and a larger one is written to shared storage and streamed for each shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.llm.batches import (
    Words,
    chunks,
    serialize_arrays,
    concat_ranges,
    deserialize_arrays,
)
from ratecast.llm.columns import text_or_empty
from ratecast.llm.storage import open_file
from ratecast.operators.joins import build_lookup_from_stored
from ratecast.scratch import materialize

BLOCK_BYTES = 8 << 20
# Applies to the raw items. The encoded blocks are at most 8x that size, and usually under 3x.
MAX_BROADCAST_BYTES = 32 << 20

# Every ASCII character except digits and lowercase letters is a word separator.
_SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
# A suffix key packs the low _WORD_BITS bits of the last _ENDING_WORDS word ids, with the last word most significant.
_ENDING_WORDS, _WORD_BITS = 3, 21


def split_normalized_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split the texts into runs of letters, digits and non-ASCII characters."""
    return Words(pc.ascii_lower(texts), _SEPARATORS)


@dataclass(frozen=True)
class BenchmarkBlock:
    """A block of encoded benchmark items. ``words`` indexes into ``vocabulary``; item ``i`` starts at ``offsets[i]``.

    For each window, ``stops`` holds its exclusive end position in ``words`` and ``endings`` holds its suffix key.
    Windows are sorted by suffix key.
    """

    item_ids: pa.Array
    vocabulary: pa.Array
    words: np.ndarray
    offsets: np.ndarray
    widths: np.ndarray
    stops: np.ndarray
    endings: np.ndarray

    @classmethod
    def of(cls, items: pa.RecordBatch, window_words: int) -> BenchmarkBlock:
        words = split_normalized_words(items["text"])
        encoded = words.values().dictionary_encode()
        widths = np.minimum(words.counts, window_words)
        word_ids = encoded.indices.to_numpy()
        n_windows = np.where(widths > 0, words.counts - widths + 1, 0)
        stops = concat_ranges(words.offsets[:-1] + widths, n_windows).astype(np.int32)
        keys = _truncate_suffix_keys(
            _compute_suffix_keys(word_ids)[stops - 1], np.repeat(widths, n_windows)
        )
        order = np.argsort(keys)
        return cls(
            items["item_id"],
            encoded.dictionary,
            word_ids,
            words.offsets,
            widths,
            stops[order],
            keys[order],
        )

    def windows_ending_as(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the stop position and item index of every window whose suffix occurs in ``word_ids``.

        The result may include a few false positives.
        """
        keys, widths = _compute_suffix_keys(word_ids), np.unique(
            np.clip(self.widths, 1, _ENDING_WORDS)
        )
        keys = np.sort(
            np.concatenate([_truncate_suffix_keys(keys, width) for width in widths])
        )
        keys = keys[np.diff(keys, prepend=-1) > 0]
        lower_bounds = np.searchsorted(self.endings, keys)
        stops = self.stops[
            concat_ranges(
                lower_bounds,
                np.searchsorted(self.endings, keys, "right") - lower_bounds,
            )
        ]
        return stops, np.searchsorted(self.offsets, stops) - 1


def distribute_benchmark(
    benchmark: DataFrame, window_words: int
) -> tuple[Callable[[], Iterator[BenchmarkBlock]], int]:
    """Encode the benchmark's ``item_id`` and ``text`` columns into blocks and make them available to the executors.

    Returns a function that tasks call to iterate over all blocks, and the size of the raw items in bytes.
    """
    items_df = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().alias("text")
    )
    n_bytes = build_lookup_from_stored(items_df, "item_id").size_bytes

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_batches = list(batches)
        for chunk in chunks(
            [pa.concat_batches(partition_batches)] if partition_batches else [],
            "text",
            2 * BLOCK_BYTES,
        ):
            yield pa.record_batch(
                {
                    "block": [
                        serialize_arrays(**vars(BenchmarkBlock.of(chunk, window_words)))
                    ]
                }
            )

    blocks_df = items_df.repartition(
        max(math.ceil(n_bytes / BLOCK_BYTES), 1)
    ).mapInArrow(encode, "block binary")
    if n_bytes <= MAX_BROADCAST_BYTES:
        broadcast = items_df.sparkSession.sparkContext.broadcast(
            [vars(deserialize_arrays(block)) for (block,) in blocks_df.collect()]
        )
        return lambda: (BenchmarkBlock(**fields) for fields in broadcast.value), n_bytes
    uris = materialize(blocks_df).inputFiles()

    def stream_blocks() -> Iterator[BenchmarkBlock]:
        for uri in uris:
            with open_file(uri) as file:
                for batch in pq.ParquetFile(file).iter_batches(1, use_threads=False):
                    yield BenchmarkBlock(
                        **vars(deserialize_arrays(batch["block"][0].as_buffer()))
                    )

    return stream_blocks, n_bytes


def _compute_suffix_keys(word_ids: np.ndarray) -> np.ndarray:
    """Return the suffix key of the n-gram ending at each word."""
    low_bits = word_ids.astype(np.int64) & (1 << _WORD_BITS) - 1
    keys = np.zeros(len(word_ids), np.int64)
    for lag in range(min(_ENDING_WORDS, len(word_ids))):
        keys[lag:] |= low_bits[: len(low_bits) - lag] << _WORD_BITS * (
            _ENDING_WORDS - 1 - lag
        )
    return keys


def _truncate_suffix_keys(keys: np.ndarray, n_words: np.ndarray | int) -> np.ndarray:
    """Clear the bits of all but the last ``n_words`` words in each suffix key."""
    n_bits = _WORD_BITS * np.maximum(_ENDING_WORDS - n_words, 0)
    return keys >> n_bits << n_bits

"""Tokenize a corpus once, and give each text the corpus-wide count and the encoding of each of its words.

Each *chunk* of texts is dictionary-encoded: it is stored as a list of distinct words, with its texts as indices into
that list. The lists are hash-partitioned by word into *buckets*. A bucket sums each word's counts, encodes the word
once for the whole corpus, and responds to every list that contains it. This avoids hot keys, since a word appears at
most once per chunk. All words sent from one list to one bucket, or back, are packed into a single shuffle row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.llm.batches import (
    to_binary_array,
    chunks,
    lengths_to_offsets,
    get_binary_buffers,
    iter_bounded_slices,
)
from ratecast.llm.subwords import TOKEN_CHUNK_BYTES, dictionary_encode_tokens
from ratecast.operators.parcels import seal, unseal
from ratecast.scratch import materialize, persist_with_metrics
from ratecast.session import get_shuffle_partitions

MAX_BROADCAST_WORDS = 750_000
BUCKET_BYTES = 16 << 20

# Metadata for each word or encoding: its delta-encoded index in the word list, its size in bytes and its count.
_ENTRY_DTYPE = np.dtype([("step", "<i4"), ("size", "<i4"), ("n", "<i8")])
# The low bits of a chunk id hold its index within the input partition; the high bits hold the partition id.
_CHUNK_BITS = 32

Batches = Iterator[pa.RecordBatch]


class TokenizedChunk(NamedTuple):
    """A chunk's token ``counts``, token encodings (``spellings``) and dictionary-encoded ``texts``.

    In ``texts``, a ``numbers`` column of token indices replaces the text. Summed over all chunks, ``n_kinds`` is the
    number of distinct training tokens.
    """

    counts: np.ndarray
    spellings: pa.Array
    n_kinds: int
    texts: Batches


@dataclass(frozen=True)
class WordLists:
    """The ``stored`` chunks of a corpus with ``n_train`` training tokens, and the total size of their word lists."""

    stored: DataFrame
    n_partitions: int
    n_train: int
    n_words: int
    n_bytes: int

    def map_chunks(
        self,
        func: Callable[[Iterator[TokenizedChunk]], Batches],
        schema: str,
        spell: Callable[[pa.Array], pa.Array],
        max_broadcast_words: int = MAX_BROADCAST_WORDS,
    ) -> DataFrame:
        """Apply ``func`` to each task's chunks. ``spell`` maps an array of words to their binary encodings.

        Lookup responses are broadcast if the word lists are small, with at most ``max_broadcast_words`` in total.
        Otherwise they are shuffled and sorted ahead of their chunk's texts.
        """
        texts = self.stored.select("chunk", "texts").dropna()
        responses = self._answers(spell)
        if self.n_words <= max_broadcast_words and self.n_bytes <= BUCKET_BYTES:
            broadcast = texts.sparkSession.sparkContext.broadcast(
                responses.toArrow().sort_by("bucket")
            )

            def prepend_responses(batches: Batches) -> Batches:
                for chunk_id, rows in _group_by_chunk(batches):
                    yield from chain(
                        broadcast.value.filter(
                            pc.equal(broadcast.value["chunk"], chunk_id)
                        ).to_batches(),
                        rows,
                    )

            return texts.mapInArrow(
                lambda batches: func(_read_chunks(prepend_responses(batches))), schema
            )

        source_partition = F.shiftright("chunk", _CHUNK_BITS).cast("int")
        combined = responses.unionByName(
            texts, allowMissingColumns=True
        ).repartitionById(self.n_partitions, source_partition)
        ordered = combined.sortWithinPartitions("chunk", F.asc_nulls_last("bucket"))
        return ordered.mapInArrow(lambda batches: func(_read_chunks(batches)), schema)

    def _answers(self, spell: Callable[[pa.Array], pa.Array]) -> DataFrame:
        min_buckets = min(
            self.n_partitions, get_shuffle_partitions(self.stored.sparkSession)
        )
        n_buckets = max(
            math.ceil(
                (self.n_bytes + self.n_words * _ENTRY_DTYPE.itemsize) / BUCKET_BYTES
            ),
            min_buckets,
        )
        request_schema = "chunk bigint, bucket int, entries binary, data binary"
        requests = (
            self.stored.select("chunk", "words")
            .dropna()
            .mapInArrow(partial(_ask, n_buckets), request_schema)
        )
        buckets = requests.repartitionById(n_buckets, "bucket")
        return buckets.mapInArrow(
            partial(_resolve_word_lookups, spell), f"{request_schema}, n_kinds bigint"
        )


def build_word_lists(texts: DataFrame) -> WordLists:
    """Tokenize each row's ``text`` and count its tokens unless it is ``held_out``. Duplicate rows count each time."""
    schema = "chunk bigint, words binary, texts binary, n_train bigint, n_words bigint, n_bytes bigint"
    chunk_id = F.shiftleft(F.spark_partition_id().cast("bigint"), _CHUNK_BITS) + F.col(
        "chunk"
    )
    tokenized = texts.mapInArrow(_tokenize_chunks, schema).withColumn("chunk", chunk_id)
    n_partitions = F.coalesce(F.shiftright(F.max("chunk"), _CHUNK_BITS), F.lit(0)) + 1
    totals = {
        name: F.coalesce(F.sum(name), F.lit(0))
        for name in ("n_train", "n_words", "n_bytes")
    }
    stored, metrics = persist_with_metrics(
        materialize, tokenized, n_partitions=n_partitions, **totals
    )
    return WordLists(stored, **metrics)


def _tokenize_chunks(batches: Batches) -> Batches:
    """For each chunk, yield its encoded texts in rows of bounded size, then one row with its word list."""

    def build_row(
        chunk_id: int, words=None, texts=None, n_train=0, n_words=0, n_bytes=0
    ) -> pa.RecordBatch:
        payloads = {
            "words": pa.array([words], pa.binary()),
            "texts": pa.array([texts], pa.binary()),
        }
        sizes = {"n_train": [n_train], "n_words": [n_words], "n_bytes": [n_bytes]}
        return pa.record_batch({"chunk": [chunk_id]} | payloads | sizes)

    for chunk_id, batch in enumerate(chunks(batches, "text", 2 * TOKEN_CHUNK_BYTES)):
        words, token_ids = dictionary_encode_tokens(batch["text"])
        counts = np.zeros(len(words), np.int32)
        encoded = batch.drop_columns("text").append_column("numbers", token_ids)
        for row_slice in iter_bounded_slices(
            get_binary_buffers(batch["text"])[1], TOKEN_CHUNK_BYTES // 8
        ):
            train_ids = token_ids[row_slice].filter(
                pc.invert(batch["held_out"][row_slice])
            )
            np.add.at(
                counts, train_ids.flatten().to_numpy().astype(np.intp), np.int32(1)
            )
            yield build_row(chunk_id, texts=seal(pa.table(encoded[row_slice])))
        word_list = seal(pa.table({"word": words, "n": counts}))
        yield build_row(
            chunk_id,
            word_list,
            n_train=int(counts.sum()),
            n_words=len(words),
            n_bytes=words.total_values_length,
        )


def _ask(n_buckets: int, batches: Batches) -> Batches:
    for batch in batches:
        for chunk_id, payload in zip(batch["chunk"], batch["words"]):
            [word_list] = unseal(payload).to_batches()
            hashes = np.fromiter(
                map(xxhash.xxh3_64_intdigest, word_list["word"].to_numpy(False)),
                np.uint64,
                len(word_list),
            )
            buckets = (hashes % n_buckets).astype(np.min_scalar_type(n_buckets))
            order = np.argsort(buckets, kind="stable")
            bucket_sizes = np.bincount(buckets)
            entries = np.empty(len(order), _ENTRY_DTYPE)
            used_buckets = np.flatnonzero(bucket_sizes).astype(np.int32)
            entries["step"], entries["n"] = (
                np.diff(order, prepend=0),
                word_list["n"].to_numpy()[order],
            )
            packed = _pack_entries(
                entries,
                word_list["word"].take(order),
                lengths_to_offsets(bucket_sizes[used_buckets]),
            )
            yield pa.record_batch(
                {
                    "chunk": pa.repeat(chunk_id, len(used_buckets)),
                    "bucket": used_buckets,
                }
                | packed
            )


def _resolve_word_lookups(
    spell: Callable[[pa.Array], pa.Array], batches: Batches
) -> Batches:
    """Respond to each lookup request with the total counts and the encodings of its words.

    Each word is kept in memory only once, regardless of its length or how many lists request it.
    """
    vocabulary = pa.array([], pa.binary())
    counts = np.zeros(0, np.int64)
    requests = []
    for batch in batches:
        sizes = [
            zstandard.frame_content_size(data.as_buffer()) for data in batch["data"]
        ]
        for row_slice in iter_bounded_slices(lengths_to_offsets(sizes), BUCKET_BYTES):
            entries, words, bounds = _unpack_entries(batch[row_slice])
            encoded = pa.concat_arrays([vocabulary, words]).dictionary_encode()
            word_ids = encoded.indices[len(vocabulary) :].to_numpy().astype(np.intp)
            vocabulary = encoded.dictionary
            counts = np.pad(counts, (0, len(vocabulary) - len(counts)))
            np.add.at(counts, word_ids, entries["n"].copy())
            request_keys = {
                name: batch[name][row_slice].to_numpy().copy()
                for name in ("chunk", "bucket")
            }
            requests.append((request_keys, entries.copy(), word_ids, bounds))

    encodings = spell(vocabulary)
    n_distinct = np.count_nonzero(counts)
    for request_keys, entries, word_ids, bounds in requests:
        entries["n"], distinct_counts = counts[word_ids], np.zeros(
            len(bounds) - 1, np.int64
        )
        distinct_counts[0], n_distinct = n_distinct, 0
        yield pa.record_batch(
            request_keys
            | _pack_entries(entries, encodings.take(word_ids), bounds)
            | {"n_kinds": distinct_counts}
        )


def _read_chunks(batches: Batches) -> Iterator[TokenizedChunk]:
    """Decode chunks from rows. Each chunk's lookup responses must come first, in bucket order, then its texts."""
    for _, rows in _group_by_chunk(batches):
        sections = groupby(
            rows, lambda row: "texts" in row.column_names and row["texts"][0].is_valid
        )
        responses = pa.Table.from_batches(next(sections)[1])
        entries, encodings, _ = _unpack_entries(responses)
        order = np.empty(len(entries), np.intp)
        order[np.cumsum(entries["step"])] = np.arange(len(entries))
        texts = (
            batch
            for row in next(sections)[1]
            for batch in unseal(row["texts"][0]).to_batches()
        )
        yield TokenizedChunk(
            entries["n"][order],
            encodings.take(order),
            pc.sum(responses["n_kinds"]).as_py(),
            texts,
        )


def _group_by_chunk(batches: Batches) -> Iterator[tuple[int, Batches]]:
    """Split batches into single rows and group consecutive rows by chunk id."""
    rows = (batch.slice(index, 1) for batch in batches for index in range(len(batch)))
    return groupby(rows, lambda row: row["chunk"][0].as_py())


def _pack_entries(
    entries: np.ndarray, binaries: pa.Array, bounds: np.ndarray
) -> dict[str, list[bytes]]:
    """Compress entries and their binary values into one row per range between consecutive ``bounds``."""
    (data, offsets), compress = (
        get_binary_buffers(binaries),
        zstandard.ZstdCompressor(level=1).compress,
    )
    entries["size"] = np.diff(offsets)
    return {
        "entries": [
            compress(entries[start:stop].tobytes())
            for start, stop in pairwise(bounds.tolist())
        ],
        "data": [
            compress(data[start:stop])
            for start, stop in pairwise(offsets[bounds].tolist())
        ],
    }


def _unpack_entries(
    rows: pa.RecordBatch | pa.Table,
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Decompress rows written by :func:`_pack_entries` into entries, binary values and bounds."""
    decompress = zstandard.ZstdDecompressor().decompress
    entry_buffers, data = (
        [decompress(value.as_buffer()) for value in rows[name]]
        for name in ("entries", "data")
    )
    entries = np.frombuffer(b"".join(entry_buffers), _ENTRY_DTYPE)
    bounds = lengths_to_offsets(list(map(len, entry_buffers))) // _ENTRY_DTYPE.itemsize
    return (
        entries,
        to_binary_array(
            np.frombuffer(b"".join(data), np.uint8), lengths_to_offsets(entries["size"])
        ),
        bounds,
    )

"""Token alignment between two tokenizers, A and B, on the same texts, as needed for cross-tokenizer distillation.

Tokens are byte intervals. Tokens from both sides are sorted by start offset, and a new *group* begins wherever a start
reaches the running maximum end offset. Both sides of a group cover the same bytes. Within a group, every token except
the first starts inside the most recent token of the other side; these overlaps are called *links*.

No group crosses a split point shared by both tokenizers, so texts are split there into *fragments*, mostly words, and
each distinct fragment is aligned once. Only fragment counts and linked id pair counts are shuffled, after map-side
aggregation. To score documents, a bounded number of the most frequent fragments and pairs is broadcast, which covers
all hot keys. Tasks encode the remaining fragments locally, and the remaining id pairs are looked up with a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratecast.errors import RatecastError
from ratecast.llm.batches import (
    to_binary_array,
    chunks,
    lengths_to_offsets,
    segment_ids,
    get_binary_buffers,
    iter_bounded_slices,
)
from ratecast.llm.columns import collect_most_frequent
from ratecast.llm.pieces import PROBE, SPACE_MARK, SentencePieceModel
from ratecast.llm.tokenizing import Vocabulary, safe_cuts, resolve_tokenizer_path
from ratecast.operators.joins import attach, build_lookup_from_stored
from ratecast.scratch import materialize
from ratecast.session import get_shuffle_partitions

# Counting fragments needs less memory than aligning them, and larger chunks emit fewer partial counts.
COUNT_CHUNK_BYTES = 8 << 20
STEP_BYTES = 1 << 17
# Applies separately to fragments and to id pairs.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_FRAGMENT_BYTES = 40

# Optional output columns in addition to the counts. ``groups`` lists token ids as ``a1,a2|b1;a3|b2,b3``. ``links``
# holds the zero-based indices of two overlapping tokens in ``a_ids`` and ``b_ids``, and their overlap in bytes.
DETAIL_TYPES = {
    "a_ids": "array<int>",
    "b_ids": "array<int>",
    "groups": "string",
    "links": "array<struct<a int, b int, n_bytes int>>",
}

_COUNTS_SCHEMA = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint"
)
_ID_BITS = 32
# Separator after an id in ``groups``: within a side, after side A, after side B, and at the end of the text.
_SEPARATORS = (",", "|", ";", "")


class TokenizerPair:
    """A byte-level ``.json`` tokenizer (A) and a SentencePiece ``.model`` (B). Neither may normalise text.

    Relative paths are resolved against ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable.
    The methods run on executors.
    """

    def __init__(
        self, spark: SparkSession, a_file: str, b_file: str, folder: str | None = None
    ):
        self._a = Vocabulary(spark, a_file, folder, remember=False)
        self._b = SentencePieceModel(spark, b_file, folder)
        a_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(a_file, folder))
        vocabs = _decode_byte_level_vocab(a_tokenizer), self._b.token_bytes()
        id_strings = [
            f"{token_id}{separator}"
            for token_id in range(max(map(len, vocabs)))
            for separator in _SEPARATORS
        ]
        self._token_bytes = spark.sparkContext.broadcast(
            [pa.array(vocab, pa.binary()) for vocab in vocabs]
        )
        self._numerals = spark.sparkContext.broadcast(pa.array(id_strings))

        data = np.frombuffer(PROBE.encode(), np.uint8)
        fragments = [
            part.tobytes().decode()
            for part in np.split(data, np.flatnonzero(safe_cuts(data)))
        ]
        ids, *fragment_ids = (
            a_tokenizer.encode(text, add_special_tokens=False).ids
            for text in (PROBE, *fragments)
        )
        if (
            ids != sum(fragment_ids, [])
            or b"".join(vocabs[0][token_id] for token_id in ids) != PROBE.encode()
        ):
            raise RatecastError(
                f"{a_file} is not a byte-level tokenizer that spells each word apart and exactly"
            )

    def cut(self, texts: pa.Array) -> FragmentBatch:
        data, text_offsets = get_binary_buffers(texts)
        boundaries = np.zeros(len(data) + 1, bool)
        for chunk in iter_bounded_slices(text_offsets, STEP_BYTES):
            start = text_offsets[chunk.start]
            stop = text_offsets[chunk.stop]
            boundaries[start : stop + 1] = safe_cuts(
                data[start:stop]
            ) & self._b.encoder().safe_cuts(data[start:stop])
        boundaries[text_offsets] = True
        boundaries = np.flatnonzero(boundaries)
        encoded = to_binary_array(data, boundaries).dictionary_encode()
        return FragmentBatch(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, text_offsets),
        )

    def encode(self, fragments: pa.Array) -> pa.RecordBatch:
        """Encode fragments with both tokenizers, returning the columns ``fragment``, ``a_ids`` and ``b_ids``."""
        texts = fragments.view(pa.string())
        ids_with_eos, offsets = self._a.encode_chunk(texts)
        a_ids = _to_list_array(
            pa.array(np.delete(ids_with_eos, offsets[1:] - 1), pa.int32()),
            offsets - np.arange(len(offsets)),
        )
        text_chunks = (
            texts[part].to_numpy(zero_copy_only=False)
            for part in iter_bounded_slices(get_binary_buffers(texts)[1], STEP_BYTES)
        )
        b_ids = pa.chunked_array(
            [pa.array(self._b.ids(chunk), a_ids.type) for chunk in text_chunks],
            a_ids.type,
        )
        return pa.record_batch(
            {"fragment": fragments, "a_ids": a_ids, "b_ids": b_ids.combine_chunks()}
        )

    def align(self, encoded: pa.RecordBatch) -> Alignment:
        """Align the output of :meth:`encode`, treating each fragment as a separate text."""
        sides = []
        for id_lists, token_bytes in zip(
            (encoded["a_ids"], encoded["b_ids"]), self._token_bytes.value, strict=True
        ):
            ids = id_lists.flatten().to_numpy()
            lengths = np.diff(get_binary_buffers(token_bytes)[1])
            sides.append(
                TokenBatch(
                    ids,
                    lengths[ids],
                    lengths_to_offsets(id_lists.value_lengths().to_numpy()),
                )
            )
        return Alignment(*sides, self._numerals.value)

    def align_texts(
        self, batches: Iterable[pa.RecordBatch], cached: pa.RecordBatch | None = None
    ) -> Iterator[tuple[pa.RecordBatch, FragmentBatch, Alignment]]:
        """Yield each chunk of rows with the fragments of its ``text`` and the alignment of the distinct fragments."""
        for batch in chunks(batches, "text"):
            fragments = self.cut(batch["text"])
            if cached is None:
                yield batch, fragments, self.align(self.encode(fragments.distinct))
                continue
            match_indices = pc.index_in(
                cached["fragment"], value_set=fragments.distinct
            )
            hit_indices = match_indices.drop_null().to_numpy()
            miss_indices = np.delete(np.arange(len(fragments.distinct)), hit_indices)
            encoded_misses = self.encode(fragments.distinct.take(miss_indices))
            encoded = pa.concat_batches(
                [
                    cached.filter(match_indices.is_valid()).cast(encoded_misses.schema),
                    encoded_misses,
                ]
            )
            yield batch, fragments, self.align(
                encoded.take(np.argsort(np.append(hit_indices, miss_indices)))
            )


class TokenBatch(NamedTuple):
    """One side's token ids and byte ``lengths`` for a batch of texts. Tokens of text ``t`` start at ``offsets[t]``."""

    ids: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


class Alignment:
    """Groups and links between two gap-free tokenizations of the same texts. Each ``DETAIL_TYPES`` key is a method.

    ``id_strings`` holds every token id as a decimal string, once with each separator appended.
    """

    def __init__(self, a: TokenBatch, b: TokenBatch, id_strings: pa.Array):
        self._a = a
        self._b = b
        self._numerals = id_strings
        self._ends = np.concatenate([np.cumsum(a.lengths), np.cumsum(b.lengths)])
        starts = self._ends - np.concatenate([a.lengths, b.lengths])
        is_b = np.arange(len(starts)) >= len(a.ids)
        order = np.lexsort((is_b, starts))
        is_group_start = np.ones(len(order), bool)
        is_group_start[1:] = starts[order[1:]] >= np.maximum.accumulate(
            self._ends[order[:-1]]
        )
        self._firsts = np.flatnonzero(is_group_start)
        overlapping = np.flatnonzero(~is_group_start)
        self._b_so_far = np.cumsum(is_b[order])
        self._linked_b = self._b_so_far[overlapping] - 1
        self._linked_a = overlapping - self._linked_b - 1
        self._group_offsets = np.searchsorted(self._firsts, a.offsets + b.offsets)
        self.link_offsets = a.offsets + b.offsets - self._group_offsets

    @cached_property
    def pairs(self) -> np.ndarray:
        """The two token ids of each link, packed into one int64."""
        return (
            self._a.ids[self._linked_a].astype(np.int64) << _ID_BITS
            | self._b.ids[self._linked_b]
        )

    def counts(self) -> dict[str, np.ndarray]:
        offsets = (
            self._a.offsets,
            self._b.offsets,
            self._group_offsets,
            self.link_offsets,
        )
        return dict(
            zip(
                ("n_a", "n_b", "n_groups", "n_links"),
                map(np.diff, offsets),
                strict=True,
            )
        )

    def a_ids(self) -> pa.Array:
        return _to_list_array(pa.array(self._a.ids, pa.int32()), self._a.offsets)

    def b_ids(self) -> pa.Array:
        return _to_list_array(pa.array(self._b.ids, pa.int32()), self._b.offsets)

    def links(self) -> pa.Array:
        text_indices = segment_ids(np.diff(self.link_offsets))
        ends = np.minimum(
            self._ends[self._linked_a], self._ends[len(self._a.ids) + self._linked_b]
        )
        a = self._linked_a - self._a.offsets[text_indices]
        b = self._linked_b - self._b.offsets[text_indices]
        fields = [
            pa.array(values, pa.int32()) for values in (a, b, np.diff(ends, prepend=0))
        ]
        return _to_list_array(
            pa.StructArray.from_arrays(fields, ["a", "b", "n_bytes"]), self.link_offsets
        )

    def groups(self) -> pa.Array:
        n_tokens = len(self._ends)
        text_offsets = self._a.offsets + self._b.offsets
        group_ends = np.append(self._firsts, n_tokens)[1:]
        b_starts = group_ends - (
            self._b_so_far[group_ends - 1] - self._b_so_far[self._firsts]
        )
        separators = np.zeros(n_tokens + 1, np.uint8)
        separators[b_starts], separators[group_ends], separators[text_offsets] = 1, 2, 3
        is_a = np.logical_xor.accumulate(separators[:-1] > 0)
        ids = np.empty(n_tokens, np.uint32)
        ids[np.flatnonzero(is_a)], ids[np.flatnonzero(~is_a)] = self._a.ids, self._b.ids
        data, byte_offsets = get_binary_buffers(
            self._numerals.take(ids * len(_SEPARATORS) + separators[1:])
        )
        return to_binary_array(data, byte_offsets[text_offsets]).view(pa.string())


@dataclass(frozen=True)
class FragmentBatch:
    """Dictionary-encoded texts: ``numbers`` index the ``distinct`` fragments. Text ``t`` starts at ``offsets[t]``."""

    distinct: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray

    def add_up(self, values: np.ndarray) -> np.ndarray:
        """Compute per-text sums from one value per distinct fragment."""
        return np.diff(lengths_to_offsets(values.take(self.numbers))[self.offsets])

    def chain(self, lists: pa.Array) -> pa.Array:
        """Concatenate the lists of each text's fragments, given one list per distinct fragment."""
        lengths = lists.value_lengths().to_numpy().take(self.numbers)
        return _to_list_array(
            lists.take(self.numbers[lengths > 0]).flatten(),
            lengths_to_offsets(lengths)[self.offsets],
        )

    def assemble(
        self, alignment: Alignment, details: Sequence[str]
    ) -> dict[str, np.ndarray | pa.Array]:
        """Build the per-text count and detail columns from the alignment of the distinct fragments."""
        builders = {
            "a_ids": lambda: self.chain(alignment.a_ids()),
            "b_ids": lambda: self.chain(alignment.b_ids()),
            "groups": lambda: pc.binary_join(
                _to_list_array(alignment.groups().take(self.numbers), self.offsets), ";"
            ),
            "links": lambda: self._links(alignment),
        }
        counts = {
            name: self.add_up(values) for name, values in alignment.counts().items()
        }
        return counts | {name: builders[name]() for name in details}

    def _links(self, alignment: Alignment) -> pa.Array:
        """Return each text's links, converting fragment-relative token indices to text-relative ones."""
        links = self.chain(alignment.links())
        counts = alignment.counts()
        fields = dict(zip(("a", "b", "n_bytes"), links.values.flatten(), strict=True))
        for side in "ab":
            token_offsets = lengths_to_offsets(counts[f"n_{side}"][self.numbers])
            shifts = token_offsets[:-1] - np.repeat(
                token_offsets[self.offsets[:-1]], np.diff(self.offsets)
            )
            fields[side] = pc.add(
                fields[side],
                np.repeat(shifts.astype(np.int32), counts["n_links"][self.numbers]),
            )
        return pa.ListArray.from_arrays(
            links.offsets, pa.record_batch(fields).to_struct_array()
        )


@dataclass(frozen=True)
class AlignmentLexicon:
    """Two materialized tables of alignment statistics for a corpus.

    ``fragments`` has one row per ``fragment``, with its count ``n``, ``a_ids`` and ``b_ids``. ``links`` has one row per
    linked (``a_id``, ``b_id``) pair, with its link count ``n``. ``is_best`` flags the most frequent pair for each B id,
    including ties, which gives a mapping from B ids to A ids.
    """

    tokenizers: TokenizerPair
    fragments: DataFrame
    links: DataFrame


def align_tokens(
    documents: DataFrame,
    tokenizers: TokenizerPair,
    details: Sequence[str] = tuple(DETAIL_TYPES),
) -> DataFrame:
    """Return ``doc_id``, the counts ``n_a``, ``n_b``, ``n_groups`` and ``n_links``, and the chosen ``details`` per row.

    Both tokenizers see a leading space and treat special token strings as ordinary text. A text yields no tokens (zero
    counts and empty details) if it is null or empty, or if it would not round-trip through a tokenizer because it is
    invalid UTF-8 or contains B's space marker. Texts of any length are aligned without truncation. Duplicate rows each
    produce a result, empty input produces an empty result, and extra columns are ignored.
    """

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, fragments, alignment in tokenizers.align_texts(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **fragments.assemble(alignment, details)}
            )

    return _prepare_texts(documents).mapInArrow(
        align_partition, _build_output_schema(details)
    )


def build_lexicon(documents: DataFrame, tokenizers: TokenizerPair) -> AlignmentLexicon:
    """Count the links that :func:`align_tokens` finds across all rows, encoding each distinct fragment only once."""

    def count_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fragments in (
            tokenizers.cut(batch["text"])
            for batch in chunks(batches, "text", COUNT_CHUNK_BYTES)
        ):
            yield pa.record_batch(
                {"fragment": fragments.distinct, "n": np.bincount(fragments.numbers)}
            )

    def align_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "fragment"):
            alignment = tokenizers.align(
                encoded := tokenizers.encode(batch["fragment"].cast(pa.binary()))
            )
            pairs = _to_list_array(pa.array(alignment.pairs), alignment.link_offsets)
            yield encoded.append_column("n", batch["n"]).append_column("pairs", pairs)

    pair, n = F.col("pair"), F.col("n")
    counts = (
        _prepare_texts(documents)
        .select("text")
        .mapInArrow(count_fragments, "fragment binary, n bigint")
    )
    # Fragments are small but CPU-intensive to align, so set the partition count explicitly rather than by data size.
    counts = (
        counts.groupBy("fragment")
        .agg(F.sum(n).alias("n"))
        .repartition(get_shuffle_partitions(counts.sparkSession))
    )
    schema = "fragment binary, a_ids array<int>, b_ids array<int>, n bigint, pairs array<bigint>"
    fragments = materialize(counts.mapInArrow(align_fragments, schema))

    id_cols = F.shiftright(pair, _ID_BITS).cast("int").alias("a_id"), (
        pair % 2**_ID_BITS
    ).cast("int").alias("b_id")
    links = materialize(
        fragments.select(F.explode("pairs").alias("pair"), n)
        .groupBy(*id_cols)
        .agg(F.sum(n).alias("n"))
    )
    # Safe to broadcast: the row count is bounded by B's vocabulary size.
    max_counts = F.broadcast(links.groupBy("b_id").agg(F.max(n).alias("highest")))
    links = links.join(max_counts, "b_id").select(
        "a_id", "b_id", n, (n == F.col("highest")).alias("is_best")
    )
    return AlignmentLexicon(tokenizers, fragments.drop("pairs"), materialize(links))


def score_alignments(
    documents: DataFrame,
    lexicon: AlignmentLexicon,
    details: Sequence[str] = (),
    compact_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Like :func:`align_tokens`, but also score each row's links by their frequency in a lexicon from any corpus.

    ``count_sum`` is the sum of the lexicon counts of the row's links, and ``n_best`` is the number of its links flagged
    ``is_best``. Pairs missing from the lexicon contribute to neither. Intermediate rows are materialized;
    ``compact_fn`` is applied first and can reduce large detail columns to what the caller needs.
    """
    short_fragments = lexicon.fragments.filter(
        F.octet_length("fragment") <= MAX_BROADCAST_FRAGMENT_BYTES
    )
    cached_fragments = (
        collect_most_frequent(short_fragments, max_broadcast_rows)
        .drop_columns("n")
        .combine_chunks()
        .to_batches()
    )
    pair = F.shiftleft(F.col("a_id").cast("bigint"), _ID_BITS) + F.col("b_id")
    pair_counts = lexicon.links.select(
        pair.alias("pair"), "n", F.col("is_best").cast("bigint")
    )
    top_pairs = collect_most_frequent(pair_counts, max_broadcast_rows).sort_by("pair")
    # Append a sentinel that matches no pair and supplies zeros for pairs missing from the broadcast table.
    pair_lookup = [
        np.append(column, sentinel)
        for column, sentinel in zip(top_pairs.columns, (2**63 - 1, 0, 0), strict=True)
    ]
    tokenizers = lexicon.tokenizers
    lookups_bc = documents.sparkSession.sparkContext.broadcast(
        (cached_fragments, pair_lookup)
    )

    def align_and_score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, fragments, alignment in tokenizers.align_texts(
            batches, *lookups_bc.value[0]
        ):
            scores = _score_frequent_pairs(fragments, alignment, *lookups_bc.value[1])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **fragments.assemble(alignment, details),
                    **scores,
                }
            )

    schema = f"{_build_output_schema(details)}, n_best bigint, count_sum bigint, _others array<bigint>"
    scored = compact_fn(_prepare_texts(documents).mapInArrow(align_and_score, schema))
    scored = materialize(scored.withColumn("_row", F.monotonically_increasing_id()))
    rare_pair_scores = attach(
        scored.select("_row", F.explode("_others").alias("pair")),
        build_lookup_from_stored(pair_counts, "pair"),
        "inner",
    )
    rare_pair_scores = rare_pair_scores.groupBy("_row").agg(
        F.sum("is_best").alias("_n_best"), F.sum("n").alias("_count_sum")
    )
    totals = {
        name: F.col(name) + F.coalesce(f"_{name}", F.lit(0))
        for name in ("n_best", "count_sum")
    }
    return (
        scored.join(rare_pair_scores, "_row", "left")
        .withColumns(totals)
        .drop("_row", "_others", "_n_best", "_count_sum")
    )


def project_token_values(links: Column, values: Column, source: str = "a") -> Column:
    """Project per-token values, such as a teacher's log probabilities, from side ``source`` onto the other side.

    ``links`` is the column from :func:`align_tokens`. Each value is split in proportion to byte overlap, preserving
    each group's sum. Rows without exactly one value per source token yield null, and null values propagate as NaN.
    """
    if source not in ("a", "b"):
        raise ValueError(f"the source is side a or side b, got {source!r}")
    target = "b" if source == "a" else "a"

    def project_batch(links: pa.Array, values: pa.Array) -> pa.Array:
        n_links, n_values = (
            lists.value_lengths().fill_null(0).to_numpy() for lists in (links, values)
        )
        source_indices, target_indices, n_bytes = (
            links.flatten().field(name).to_numpy()
            for name in (source, target, "n_bytes")
        )
        text_indices = segment_ids(n_links)
        n_targets = np.zeros(len(links), np.int32)
        np.maximum.at(n_targets, text_indices, target_indices + 1)
        source_indices = source_indices + lengths_to_offsets(n_values)[text_indices]
        offsets = lengths_to_offsets(n_targets)
        value_per_byte = values.flatten().to_numpy(zero_copy_only=False) / np.bincount(
            source_indices, n_bytes
        )
        projected = np.bincount(
            target_indices + offsets[text_indices],
            value_per_byte[source_indices] * n_bytes,
        )
        return _to_list_array(pa.array(projected, pa.float64()), offsets)

    sizes_match = F.array_size(values) == F.coalesce(
        F.array_max(links[source]) + 1, F.array_size(links)
    )
    udf_args = F.when(sizes_match, links), F.when(
        sizes_match, values.cast("array<double>")
    )
    return F.when(sizes_match, F.arrow_udf(project_batch, "array<double>")(*udf_args))


def _score_frequent_pairs(
    fragments: FragmentBatch,
    alignment: Alignment,
    pairs: np.ndarray,
    counts: np.ndarray,
    is_best: np.ndarray,
) -> dict[str, np.ndarray | pa.Array]:
    """Return per-text score sums for links found in the sorted ``pairs``, plus each text's unmatched pairs."""
    encoded = pa.array(alignment.pairs).dictionary_encode()
    offsets = alignment.link_offsets
    distinct = encoded.dictionary.to_numpy()
    positions = np.searchsorted(pairs, distinct)
    positions = np.where(pairs[positions] == distinct, positions, -1)[
        encoded.indices.to_numpy()
    ]
    unmatched = np.flatnonzero(positions < 0)
    return {
        "n_best": fragments.add_up(
            np.diff(lengths_to_offsets(is_best[positions])[offsets])
        ),
        "count_sum": fragments.add_up(
            np.diff(lengths_to_offsets(counts[positions])[offsets])
        ),
        "_others": fragments.chain(
            _to_list_array(
                pa.array(alignment.pairs[unmatched]),
                np.searchsorted(unmatched, offsets),
            )
        ),
    }


def _prepare_texts(documents: DataFrame) -> DataFrame:
    """Prefix each text with a space, replacing null, empty or untokenizable texts with an empty string."""
    text = F.col("text").cast("string")
    has_tokens = (text != "") & F.is_valid_utf8(text) & ~text.contains(SPACE_MARK)
    prefixed_text = F.when(has_tokens, F.concat(F.lit(" "), text)).otherwise("")
    return documents.select(F.col("doc_id").cast("bigint"), prefixed_text.alias("text"))


def _build_output_schema(details: Sequence[str]) -> str:
    if not DETAIL_TYPES.keys() >= set(details):
        raise ValueError(
            f"details are among {', '.join(DETAIL_TYPES)}, got {list(details)}"
        )
    return ", ".join(
        [_COUNTS_SCHEMA, *[f"`{name}` {DETAIL_TYPES[name]}" for name in details]]
    )


def _to_list_array(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def _decode_byte_level_vocab(tokenizer: Tokenizer) -> list[bytes]:
    """Return each token id's bytes. Visible Latin-1 characters map to their own byte; other bytes use U+0100 onward."""
    code_points = count(0x100)
    char_to_byte = {
        chr(
            byte if chr(byte).isprintable() and byte != 0x20 else next(code_points)
        ): byte
        for byte in range(256)
    }
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return [
        (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
        for token in tokens
    ]

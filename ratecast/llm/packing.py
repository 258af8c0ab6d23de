"""Pack documents into fixed-length training sequences, splitting only the documents that exceed that length.

Bin packing (:mod:`ratecast.llm.bins`) runs on the piece lengths only. Pieces are hash-partitioned into groups of
bounded size, so each group has the length distribution of the whole corpus and packs about as well. The least-filled
sequences of many groups are then pooled and repacked, to avoid leaving a half-empty sequence in every group.
"""

from __future__ import annotations

import math
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecast.llm.batches import lengths_to_offsets, segment_ids
from ratecast.llm.bins import Bin, best_fit_decreasing, refine_bins
from ratecast.llm.columns import add_working_columns, restore_columns, text_or_empty
from ratecast.llm.tokenizing import END_ID, Vocabulary
from ratecast.scratch import materialize, persist_with_metrics

SEQUENCE_LENGTH = 2048
ID_BYTES = 4
PIECES_PER_GROUP = 16_384
UNDERFILLED_SEQUENCES_PER_GROUP = 8
GROUPS_PER_POOL = 64

_PLACEMENT_SCHEMA = (
    "item bigint, length bigint, sequence_id bigint, offset bigint, loose boolean"
)


def split_into_pieces(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
) -> DataFrame:
    """Encode each document, append ``end_id``, and split it into pieces of at most ``capacity`` token ids.

    Output columns: ``doc_id``, ``piece`` (0-based), ``start`` within the document, ``length``, and ``ids`` as
    little-endian uint32. A null or empty text produces one piece containing only the end id. Texts are never truncated,
    and duplicate rows are split separately. An empty input produces no pieces, and extra columns are ignored.
    """
    encoded = documents.select(
        "doc_id", vocabulary.encode(text_or_empty(), end_id).alias("encoded")
    )
    last_index = (F.octet_length("encoded") / ID_BYTES).cast("bigint") - 1
    pieces = encoded.select(
        "*",
        F.posexplode(F.sequence(F.lit(0), last_index, F.lit(capacity))).alias(
            "piece", "start"
        ),
    )
    length = F.least(last_index + 1 - F.col("start"), F.lit(capacity))
    ids = F.substring(
        "encoded", F.col("start") * ID_BYTES + 1, F.lit(capacity * ID_BYTES)
    )
    return pieces.select(
        "doc_id", "piece", "start", length.alias("length"), ids.alias("ids")
    )


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``, heuristically minimizing the number of sequences.

    The pieces in a sequence are contiguous from offset 0. Sequence ids are arbitrary, as is the placement of
    equal-length pieces relative to each other. Every row is placed, including duplicates.
    Raises ``ValueError`` if any length is null or outside 1 to ``capacity``.
    """
    length, item_id = F.col("length"), F.col("item")
    indexed, metrics = persist_with_metrics(
        materialize,
        add_working_columns(
            pieces, item=F.monotonically_increasing_id(), length=length.cast("bigint")
        ),
        n_short=F.count_if(length < capacity),
        n_unfit=F.count_if(~length.between(1, capacity).eqNullSafe(True)),
    )
    if metrics["n_unfit"]:
        raise ValueError(
            f"{metrics['n_unfit']} pieces have no length from 1 to {capacity}"
        )

    def pack_group(items: pa.Table) -> pa.Table:
        return _assign_items_to_bins(
            items,
            refine_bins(
                best_fit_decreasing(items["length"].to_pylist(), capacity), capacity
            ),
            capacity,
        )

    def repack_pool(items: pa.Table) -> pa.Table:
        bins = items.group_by("sequence_id", use_threads=False).aggregate(
            [("length", "list")]
        )["length_list"]
        return _assign_items_to_bins(
            items,
            refine_bins(sorted(map(sorted, bins.to_pylist())), capacity),
            capacity,
        )

    group_id = F.pmod(
        F.xxhash64(item_id), max(math.ceil(metrics["n_short"] / PIECES_PER_GROUP), 1)
    )
    short_pieces = indexed.filter(length < capacity).select(
        item_id, length, group_id.alias("group")
    )
    packed = materialize(
        short_pieces.groupBy("group").applyInArrow(pack_group, _PLACEMENT_SCHEMA)
    )
    underfilled = packed.filter("loose").withColumn(
        "pool", F.floor(group_id / GROUPS_PER_POOL)
    )
    placements = packed.filter(~F.col("loose")).union(
        underfilled.groupBy("pool").applyInArrow(repack_pool, _PLACEMENT_SCHEMA)
    )

    # A sequence takes the id of its first item, and a full-length piece forms its own sequence.
    placed = indexed.join(
        placements.select(item_id, "sequence_id", "offset"), "item", "left"
    )
    return restore_columns(
        placed,
        pieces,
        sequence_id=F.coalesce("sequence_id", item_id),
        offset=F.coalesce("offset", F.lit(0)),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, plus ``doc_ids`` and ``offsets`` for the attention mask."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    boundaries = [
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    ]
    return sequences.select("sequence_id", ids.alias("ids"), *boundaries)


def _assign_items_to_bins(items: pa.Table, bins: list[Bin], capacity: int) -> pa.Table:
    """Match each length in ``bins`` to an item of that length. The result is independent of the input row order."""
    bins = sorted(bins, key=sum)
    items_per_bin = np.array([len(pieces) for pieces in bins])
    lengths = np.fromiter(chain.from_iterable(bins), np.int64)
    bin_ids = segment_ids(items_per_bin)
    item_ids = np.empty_like(lengths)
    item_ids[np.argsort(lengths, kind="stable")] = items.sort_by(
        [("length", "ascending"), ("item", "ascending")]
    )["item"]

    bin_offsets = lengths_to_offsets(items_per_bin)
    token_offsets = lengths_to_offsets(lengths)
    is_underfilled = (np.diff(token_offsets[bin_offsets]) < capacity) & (
        np.arange(len(bins)) < UNDERFILLED_SEQUENCES_PER_GROUP
    )
    bin_start = bin_offsets[bin_ids]
    columns = [
        item_ids,
        lengths,
        item_ids[bin_start],
        token_offsets[:-1] - token_offsets[bin_start],
        is_underfilled[bin_ids],
    ]
    return pa.table(columns, names=["item", "length", "sequence_id", "offset", "loose"])

"""Mine hard negatives for contrastive training: rows with a different label that score just below a positive.

Each positive of an anchor defines a score window with its own score as the upper bound. The windows overlap, so their
upper bounds are used to split the scores into disjoint *slots*: slot ``j`` runs from the score of positive ``j`` down to
that of the next. Each candidate falls into exactly one slot, and only the top k per slot are needed. A window's result
is the top k of its own slot concatenated with the lower slots, cut off at its lower bound.

The search is exact. Anchors and rows are hash-partitioned into blocks of bounded size regardless of labels and values,
and each *tile* (one anchor block by one row block) is scored by matrix multiplication in a task. Each tile emits its top k
per slot, and these are combined within the task before the shuffle. Nothing is collected or broadcast.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecast.scratch import materialize, persist_with_metrics

N_POSITIVES = 5
N_NEGATIVES = 5
LOWER_PERCENT = 80
SCALE = 256

ANCHORS_PER_BLOCK = 16_384
VALUES_PER_BLOCK = 1 << 22
SCORES_PER_STEP = 1 << 21

_MAX_SCORE = 2**63 - 1
# Integer addition and multiplication in doubles are exact as long as all sums stay below this.
_EXACT_BELOW = 2.0**52
_FOUND_SCHEMA = "anchor bigint, slot bigint, vec_id bigint, score bigint"


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = N_POSITIVES,
    n_negatives: int = N_NEGATIVES,
    lower_percent: int = LOWER_PERCENT,
    scale: int = SCALE,
) -> DataFrame:
    """Return (``anchor_id``, ``positive_id``, ``negative_id``) triplets with the negative's ``rank`` and both scores.

    ``embeddings`` must have ``vec_id``, ``embedding`` and ``label``. Components are quantized to ``floor(scale * x)``,
    and a row's score is its inner product with the anchor. Rows are ranked by descending score, then ascending id. An
    anchor's positives are the top ``n_positives`` other rows with its label. Each positive is paired with the top
    ``n_negatives`` rows with a different label that score between ``lower_percent`` and 100 percent of its score, so a
    positive that scores below zero gets none.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Shorter vectors are
    zero-padded, and values that overflow 64 bits are clamped. Duplicate rows count separately, but rows with the
    anchor's id are never its positives. An empty input produces no triplets, and extra columns are ignored.
    """
    if min(n_positives, n_negatives, scale) < 1 or not 0 <= lower_percent <= 100:
        raise ValueError(
            "the counts and the scale must be 1 or more, and the lower limit from 0 to 100 percent"
        )
    tiles = _TiledEmbeddings.of(_quantize_embeddings(embeddings, is_anchor, scale))
    anchors = tiles.rows.filter("is_anchor")
    positives = _top_k_per_slot(
        tiles.search(
            anchors, partial(_select_positive_cells, n_positives), n_positives
        ),
        n_positives,
    )
    lower_bound = (
        F.ceil(F.col("score").cast("decimal(19,0)") * lower_percent / 100)
        .cast("bigint")
        .alias("lowest")
    )
    positives = materialize(
        positives.select(
            "anchor", (F.col("place") - 1).alias("slot"), "vec_id", "score", lower_bound
        )
    )

    upper_bounds = F.sort_array(F.collect_list("score"), asc=False).alias("limits")
    slot_bounds = positives.groupBy(F.col("anchor").alias("row")).agg(
        upper_bounds, F.min("lowest").alias("lowest")
    )
    negatives = _top_k_per_slot(
        tiles.search(
            anchors.join(slot_bounds, "row"), _select_negative_cells, n_negatives
        ),
        n_negatives,
    )
    anchor_ids = anchors.select(
        F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id")
    )
    triplets = _merge_window_candidates(positives, negatives, n_negatives).join(
        anchor_ids, "anchor"
    )
    return triplets.select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_valid = (
        F.isnotnull("vec_id")
        & F.isnotnull("label")
        & F.forall(vector, lambda x: F.abs(x) < math.inf)
    )
    return embeddings.filter(is_valid).select(
        F.col("vec_id").cast("bigint"),
        "label",
        F.transform(vector, lambda x: F.floor(x * scale)).alias("vector"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
        F.monotonically_increasing_id().alias("row"),
    )


def _top_k_per_slot(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` rows per anchor and slot, ranked in ``place``. Spark applies the limit before the shuffle too."""
    slot_window = Window.partitionBy("anchor", "slot").orderBy(
        F.desc("score"), "vec_id"
    )
    return candidates.withColumn("place", F.row_number().over(slot_window)).filter(
        F.col("place") <= k
    )


def _merge_window_candidates(
    positives: DataFrame, negatives: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` negatives per positive. Slots are disjoint and descending, so merging is just concatenation."""
    slot_negatives = F.sort_array(
        F.collect_list(F.struct("place", "vec_id", "score"))
    ).alias("own")
    slots = positives.join(
        negatives.groupBy("anchor", "slot").agg(slot_negatives),
        ["anchor", "slot"],
        "left",
    )
    suffix_window = (
        Window.partitionBy("anchor")
        .orderBy("slot")
        .rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    merged = slots.withColumn(
        "merged", F.slice(F.flatten(F.collect_list("own").over(suffix_window)), 1, k)
    )
    in_range = F.filter("merged", lambda negative: negative["score"] >= F.col("lowest"))
    return merged.select(
        "anchor", "vec_id", "score", F.posexplode(in_range).alias("place", "negative")
    ).select(
        "anchor",
        F.col("vec_id").alias("positive_id"),
        (F.col("place") + 1).alias("rank"),
        F.col("negative.vec_id").alias("negative_id"),
        F.col("score").alias("positive_score"),
        F.col("negative.score").alias("negative_score"),
    )


@dataclass(frozen=True)
class _TileScores:
    """The score matrix and label-match mask for a batch of anchors against the rows of a tile."""

    anchors: pa.Table
    rows: pa.Table
    values: np.ndarray
    same_label: np.ndarray


# Selects cells of the score matrix and returns their anchor indices, row indices and slots.
_CellSelector = Callable[[_TileScores], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class _TiledEmbeddings:
    """The materialized rows, with the number of row blocks and anchor blocks to partition them into."""

    rows: DataFrame
    n_row_blocks: int
    n_anchor_blocks: int

    @classmethod
    def of(cls, quantized: DataFrame) -> _TiledEmbeddings:
        metric_exprs = {
            "n_rows": F.count("*"),
            "n_anchors": F.count_if("is_anchor"),
            "width": F.max(F.size("vector")),
        }
        rows, metrics = persist_with_metrics(materialize, quantized, **metric_exprs)
        rows_per_block = math.ceil(VALUES_PER_BLOCK / (metrics["width"] or 1))
        n_anchor_blocks = max(
            math.ceil(metrics["n_anchors"] / min(rows_per_block, ANCHORS_PER_BLOCK)), 1
        )
        min_row_blocks = math.ceil(
            rows.sparkSession.sparkContext.defaultParallelism / n_anchor_blocks
        )
        return cls(
            rows,
            max(math.ceil(metrics["n_rows"] / rows_per_block), min_row_blocks),
            n_anchor_blocks,
        )

    def search(self, anchors: DataFrame, selector: _CellSelector, k: int) -> DataFrame:
        """Return the top ``k`` selected cells per anchor and slot from every tile."""
        grid_width = self.n_row_blocks
        grid_height = self.n_anchor_blocks
        first_tile = F.pmod(F.xxhash64("row"), F.lit(grid_height)) * grid_width
        row_block = F.pmod(F.xxhash64("row"), F.lit(grid_width))
        sides = [
            anchors.withColumn(
                "tile", F.explode(F.sequence(first_tile, first_tile + (grid_width - 1)))
            ),
            self.rows.withColumn(
                "tile",
                F.explode(
                    F.sequence(
                        row_block,
                        row_block + grid_width * (grid_height - 1),
                        F.lit(grid_width),
                    )
                ),
            ),
        ]
        # Tiles are small but compute-heavy, so set the partition count explicitly rather than by data size.
        n_tasks = min(
            grid_width * grid_height,
            64 * self.rows.sparkSession.sparkContext.defaultParallelism,
        )
        left, right = (
            side.toDF(*side.columns).repartition(n_tasks, "tile").groupBy("tile")
            for side in sides
        )

        def search_tile(anchors: pa.Table, rows: pa.Table) -> pa.Table:
            candidates = [
                np.zeros((4, 0), np.int64),
                *(
                    _select_top_k_cells(scores, selector, k)
                    for scores in _score_tile(anchors, rows)
                ),
            ]
            return pa.table(
                list(np.concatenate(candidates, axis=1)),
                names=["anchor", "slot", "vec_id", "score"],
            )

        return left.cogroup(right).applyInArrow(search_tile, _FOUND_SCHEMA)


def _score_tile(anchors: pa.Table, rows: pa.Table) -> Iterator[_TileScores]:
    """Yield the scores for each batch of anchors against the rows, which are sorted by ``vec_id``."""
    if not len(anchors) or not len(rows):
        return
    rows, labels = rows.sort_by("vec_id"), pc.unique(rows["label"])
    anchor_labels, row_labels = (
        pc.index_in(side["label"], value_set=labels).fill_null(-1).to_numpy()
        for side in (anchors, rows)
    )
    left = _to_padded_matrix(anchors["vector"], 0)
    right = _to_padded_matrix(rows["vector"], 0)
    width = min(left.shape[1], right.shape[1])
    left_doubles = left[:, :width].astype(float)
    right_doubles = right[:, :width].astype(float)
    left_norms = np.linalg.norm(left_doubles, axis=1)
    right_norms = np.linalg.norm(right_doubles, axis=1)
    batch_size = math.ceil(SCORES_PER_STEP / len(rows))
    for start in range(0, len(anchors), batch_size):
        batch = slice(start, start + batch_size)
        values = np.clip(
            left_doubles[batch] @ right_doubles.T, -_EXACT_BELOW, _EXACT_BELOW
        ).astype(np.int64)
        for i in np.flatnonzero(left_norms[batch] * right_norms.max() >= _EXACT_BELOW):
            for j in np.flatnonzero(
                left_norms[start + i] * right_norms >= _EXACT_BELOW
            ):
                exact_score = sum(
                    map(operator.mul, left[start + i].tolist(), right[j].tolist())
                )
                values[i, j] = max(-_MAX_SCORE, min(exact_score, _MAX_SCORE))
        yield _TileScores(
            anchors[batch], rows, values, anchor_labels[batch, None] == row_labels
        )


def _select_positive_cells(
    k: int, scores: _TileScores
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select each anchor's top ``k`` same-label rows, including ties and excluding its own id. All go in slot 0."""
    is_positive = scores.same_label & (
        scores.anchors["vec_id"].to_numpy()[:, None] != scores.rows["vec_id"].to_numpy()
    )
    kth = -min(k, len(scores.rows))
    threshold = np.partition(
        np.where(is_positive, scores.values, -_MAX_SCORE), kth, axis=1
    )[:, kth, None]
    anchor, row = np.nonzero(is_positive & (scores.values >= threshold))
    return anchor, row, np.zeros_like(row)


def _select_negative_cells(
    scores: _TileScores,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select different-label rows in an anchor's score range, each in the last slot whose upper bound it doesn't exceed."""
    upper_bounds = _to_padded_matrix(scores.anchors["limits"], -_MAX_SCORE - 1)
    lower_bounds = scores.anchors["lowest"].to_numpy()
    anchor, row = np.nonzero(
        ~scores.same_label
        & (scores.values >= lower_bounds[:, None])
        & (scores.values <= upper_bounds[:, :1])
    )
    values = scores.values[anchor, row]
    return anchor, row, sum(bound[anchor] >= values for bound in upper_bounds.T) - 1


def _select_top_k_cells(
    scores: _TileScores, selector: _CellSelector, k: int
) -> np.ndarray:
    """Keep the top ``k`` cells per anchor and slot. Cells are in id order and the sort is stable, so smaller ids win ties."""
    anchor, row, slot = selector(scores)
    group_key = anchor * (slot.max(initial=0) + 1) + slot
    order = np.lexsort((-scores.values[anchor, row], group_key))
    top_k = order[
        np.arange(len(order)) - np.searchsorted(group_key[order], group_key[order]) < k
    ]
    anchor, row = anchor[top_k], row[top_k]
    ids = scores.rows["vec_id"].to_numpy()
    return np.stack(
        [
            scores.anchors["row"].to_numpy()[anchor],
            slot[top_k],
            ids[row],
            scores.values[anchor, row],
        ]
    )


def _to_padded_matrix(lists: pa.ChunkedArray, fill_value: int) -> np.ndarray:
    """Convert integer lists to matrix rows, right-padded with ``fill_value``."""
    lengths = pc.list_value_length(lists).to_numpy()
    matrix = np.full((len(lengths), lengths.max()), fill_value, np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        lists
    ).to_numpy()
    return matrix

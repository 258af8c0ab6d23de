"""Matrix operations for the iterative solvers: a sparse user-by-movie matrix and tall dense matrices.

User and movie counts both grow with the data, so vectors indexed by either stay distributed. Only small
matrices, whose dimensions are component counts, are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecast.operators.joins import HotKeys, LookupTable, attach
from ratecast.schemas import PAIR_COLUMNS
from ratecast.scratch import materialize


class SparseMatrix:
    """A matrix of ``user_id``, ``movie_id`` and ``value`` cells, materialized once for repeated multiplication.

    Cells are clustered by user, except for hot users, so per-user sums are mostly computed map-side. For vectors
    too large to broadcast, a copy of the cells is partitioned by the join key and cached, so each iteration
    shuffles only the vectors. Exiting the ``with`` block unpersists these copies. A lost cached partition is
    recomputed from the materialized cells.
    """

    def __init__(self, cells: DataFrame, hot: HotKeys):
        self._hot = hot
        self._copies: dict[str, DataFrame] = {}
        self.cells = materialize(
            self._hot.cluster(cells.select(*PAIR_COLUMNS, "value"), "user_id")
        )

    def __enter__(self) -> SparseMatrix:
        return self

    def __exit__(self, *_: object) -> None:
        while self._copies:
            self._copies.popitem()[1].unpersist()

    def gather(self, lookup: LookupTable, **aggregations: Column) -> DataFrame:
        """Join the cells with a movie lookup table and aggregate per user, or vice versa."""
        cells = (
            self.cells if lookup.fits_broadcast else self._partitioned_by(lookup.key)
        )
        group_key = "user_id" if lookup.key == "movie_id" else "movie_id"
        joined_df = attach(cells, lookup, "inner", self._hot)
        return joined_df.groupBy(group_key).agg(
            *[expr.alias(name) for name, expr in aggregations.items()]
        )

    def _partitioned_by(self, key: str) -> DataFrame:
        if key not in self._copies:
            self._copies[key] = self._hot.partition_for_joins(self.cells, key).persist()
        return self._copies[key]


def sum_elementwise(terms: list[str]) -> Column:
    """Return an array with the sum of each SQL term. Each element is a plain sum, so partial aggregation applies."""
    return F.expr(f"array({', '.join(f'sum({term})' for term in terms)})")


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a matrix with one row per array."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column of row vectors. Inverse of :func:`to_matrix`."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def multiply_by_matrix(vector: Column, matrix: np.ndarray) -> Column:
    """Multiply each row's vector by a small matrix."""

    @F.arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        return to_vectors(to_matrix(vectors) @ matrix)

    return multiply(vector)


def compute_inner_products(df: DataFrame, left: Column, right: Column) -> np.ndarray:
    """Compute ``L.T @ R``, where the two array columns hold the rows of the tall matrices L and R."""
    operands_df = df.select(left.alias("left"), right.alias("right"))
    return sum_batch_matrices(
        operands_df, lambda batch: to_matrix(batch[0]).T @ to_matrix(batch[1])
    )


def sum_batch_matrices(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Apply ``batch_fn`` to each Arrow batch and sum the resulting small matrices."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(map(batch_fn, batches))
        if np.ndim(partial_sum):
            i, j = np.indices(partial_sum.shape)
            yield pa.record_batch(
                {"i": i.ravel(), "j": j.ravel(), "value": partial_sum.ravel()}
            )

    entries_df = (
        df.mapInArrow(sum_partition, "i bigint, j bigint, value double")
        .groupBy("i", "j")
        .sum("value")
    )
    i, j, value = (column.to_numpy() for column in entries_df.toArrow().columns)
    result = np.zeros((i.max() + 1, j.max() + 1))
    result[i, j] = value
    return result

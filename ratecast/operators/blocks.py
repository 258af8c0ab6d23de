"""Rating matrix cells partitioned by user, for jobs that send per-movie values to every user who rated the movie.

A join would shuffle a movie's values once per rating. Instead, users are partitioned into *blocks* of bounded size,
which stay in place, and movies into the same number of *shards*. Each shard sends each block one message with the
values of the movies that occur in it. Both sides know which movies these are, so no ids are sent. Per-user sums are
computed within a block. Per-movie partial sums are sent back the same way, so hot movies are pre-aggregated locally.

A user with more than half a block of cells is *split* across several blocks by salting. The sums for these few users
are computed in a preliminary pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratecast.operators.joins import HotKeys
from ratecast.operators.matrix import to_matrix, to_vectors
from ratecast.operators.parcels import (
    count_blocks,
    find_run_starts,
    seal,
    seal_groups,
    unseal,
)
from ratecast.schemas import PAIR_COLUMNS
from ratecast.scratch import materialize, persist_with_metrics

CELLS_PER_BLOCK = 3_000_000
ROWS_PER_BATCH = 20_000
# Sentinel for a null id inside tasks, so that ids are non-nullable integers.
NULL_ID = -(2**63)

_STORED_SCHEMA = (
    "block int, shard int, has_split boolean, users binary, movies binary, cells binary"
)
PARCEL_SCHEMA = "block int, shard int, parcel binary"


@dataclass(frozen=True)
class RatingBlock:
    """A deserialized block inside a task. Cells are sorted by movie, and each has a ``value`` and a ``user`` index."""

    number: int
    user_ids: np.ndarray
    is_split: np.ndarray
    movies_per_shard: list[int]
    cells_per_movie: np.ndarray
    user: np.ndarray
    value: np.ndarray
    labels: pa.Table

    def of_movies(self, values: np.ndarray) -> np.ndarray:
        """Expand per-movie values to one value per cell."""
        return np.repeat(values, self.cells_per_movie)

    def of_users(self, values: np.ndarray) -> np.ndarray:
        """Expand per-user values to one value per cell."""
        return values.take(self.user)

    def sum_per_user(self, terms: Iterable[np.ndarray]) -> np.ndarray:
        return np.stack([np.bincount(self.user, term) for term in terms]).T

    def sum_per_movie(self, terms: Iterable[np.ndarray]) -> list[np.ndarray]:
        starts = np.cumsum(self.cells_per_movie) - self.cells_per_movie
        return [np.add.reduceat(term, starts) for term in terms]


# Maps a block and a matrix with one row per movie (or user) to terms, each an array with one value per cell.
TermsFunction = Callable[[RatingBlock, np.ndarray], Iterable[np.ndarray]]


class UserBlocks:
    """About ``n_cells`` materialized rows of ``user_id``, ``movie_id`` and ``value``. Duplicate pairs are allowed.

    Columns named in ``labels`` are kept with the cells. Blocks are cached until the context manager exits, and a lost
    block is reloaded from shared storage. For work that needs ``weight`` times the usual memory per cell, blocks are
    smaller by that factor. With ``one_visit``, blocks are not materialized unless a user is split, because the ids
    alone determine the contents of a recomputed block.
    """

    def __init__(
        self,
        cells: DataFrame,
        n_cells: int,
        labels: Sequence[str] = (),
        weight: int = 1,
        one_visit: bool = False,
    ):
        n_cores = cells.sparkSession.sparkContext.defaultParallelism
        self._n = n_blocks = count_blocks(n_cells * weight, CELLS_PER_BLOCK, n_cores)
        self._shard = (
            F.pmod(F.xxhash64("movie_id"), F.lit(n_blocks)).cast("int").alias("shard")
        )
        cells = cells.select(*map(plain_id, PAIR_COLUMNS), "value", *labels)
        hot_keys = HotKeys(cells, slots=2 * n_blocks)
        block = (
            F.pmod(F.xxhash64("user_id") % n_blocks + F.col("_salt"), F.lit(n_blocks))
            .cast("int")
            .alias("block")
        )
        self._is_split = is_split = (hot_keys.salt_count("user_id") > 1).alias(
            "is_split"
        )
        partitioned = hot_keys.salted(cells, "user_id").select(
            block, self._shard, is_split, *cells.columns
        )
        partitioned = partitioned.mapInArrow(
            partial(seal_groups, ["block"], "movie_id"), "block int, parcel binary"
        )
        partitioned = partitioned.repartitionById(n_blocks, "block")
        packed = partitioned.mapInArrow(partial(_pack_block, n_blocks), _STORED_SCHEMA)
        if one_visit and not hot_keys.has_any("user_id"):
            self._blocks = partitioned
            self._open = partial(_assemble_block, n_blocks)
            self._has_split = False
        else:
            packed, metrics = persist_with_metrics(
                materialize, packed, has_split=F.bool_or("has_split")
            )
            self._blocks = packed.repartitionById(n_blocks, "block")
            self._open = unpack_block
            self._has_split = metrics["has_split"]
        self._routes = packed.select("shard", "block", "movies").repartitionById(
            n_blocks, "shard"
        )

    def __enter__(self) -> UserBlocks:
        # Spark only uses a cached DataFrame's partitioning once the cache is populated.
        for df in (self._blocks, self._routes):
            df.persist().count()
        return self

    def __exit__(self, *_: object) -> None:
        for df in (self._blocks, self._routes):
            df.unpersist()

    def rows_of_split_users(self, rows: DataFrame) -> DataFrame | None:
        """Filter ``rows`` to users split across blocks, or return ``None`` if no user is split."""
        if not self._has_split:
            return None
        return restore_null_ids(
            rows.withColumn("user_id", plain_id("user_id")).filter(self._is_split),
            "user_id",
        )

    def visit(
        self,
        movies: DataFrame,
        func: Callable[[RatingBlock, pa.Table], Iterator[pa.RecordBatch]],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply ``func`` to each block and its movies' rows, in block order. ``movies`` needs a row for every movie."""
        load_block = self._open

        def send(routes: pa.Table, rows: pa.Table) -> Iterator[pa.RecordBatch]:
            ids_per_block = [
                unseal(route)["movie_id"].to_numpy() for route in routes["movies"]
            ]
            indices = pc.index_in(
                np.concatenate(ids_per_block), rows["movie_id"]
            ).to_numpy()
            values = rows.drop_columns(["shard", "movie_id"]).combine_chunks()
            for block, block_indices in zip(
                routes["block"],
                np.split(indices, np.cumsum([*map(len, ids_per_block)])),
            ):
                yield build_message(
                    block.as_py(),
                    routes["shard"][0].as_py(),
                    parcel=seal(values.take(block_indices)),
                )

        def receive(stored: pa.Table, messages: pa.Table) -> Iterator[pa.RecordBatch]:
            yield from func(
                load_block(stored),
                pa.concat_tables(_deserialize_by_shard(messages, "parcel")),
            )

        sharded = movies.withColumn("movie_id", plain_id("movie_id")).select(
            self._shard, "*"
        )
        messages = self._meet(self._routes, sharded, "shard", send, PARCEL_SCHEMA)
        return self._meet(self._blocks, messages, "block", receive, schema)

    def user_sums(self, movies: DataFrame, user_terms: TermsFunction) -> DataFrame:
        """Return per-``user_id`` ``sums`` of the terms that ``user_terms`` computes from each movie's ``vector``."""
        aggregate_users = self.adding_up(movies, user_terms)

        def process_block(
            block: RatingBlock, rows: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            sums, is_primary = aggregate_users(block, rows)
            yield from _iter_sum_batches(
                "user_id", block.user_ids[is_primary], sums[is_primary]
            )

        return restore_null_ids(
            self.visit(movies, process_block, "user_id bigint, sums array<double>"),
            "user_id",
        )

    def there_and_back(
        self, movies: DataFrame, user_terms: TermsFunction, movie_terms: TermsFunction
    ) -> DataFrame:
        """Return per-``movie_id`` ``sums`` of the terms that ``movie_terms`` computes from the :meth:`user_sums`."""
        aggregate_users = self.adding_up(movies, user_terms)

        def process_block(
            block: RatingBlock, rows: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            sums = block.sum_per_movie(
                movie_terms(block, aggregate_users(block, rows)[0])
            )
            sums = pa.table(sums, names=[*map(str, range(len(sums)))])
            ends = np.cumsum(block.movies_per_shard)
            for shard, size in enumerate(block.movies_per_shard):
                yield build_message(
                    block.number,
                    shard,
                    parcel=seal(sums.slice(ends[shard] - size, size)),
                )

        def merge_partial_sums(
            routes: pa.Table, messages: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            ids_per_block = [
                unseal(route)["movie_id"].to_numpy()
                for route in routes.sort_by("block")["movies"]
            ]
            ids = np.sort(np.concatenate(ids_per_block))
            ids = ids[find_run_starts(ids)]
            sums = np.zeros((unseal(messages["parcel"][0]).num_columns, len(ids)))
            for movie_ids, row_index in zip(
                ids_per_block, np.argsort(messages["block"].to_numpy()), strict=True
            ):
                indices = np.searchsorted(ids, movie_ids)
                for acc, partial_sums in zip(
                    sums, unseal(messages["parcel"][row_index]).columns
                ):
                    acc[indices] += partial_sums.to_numpy()
            yield from _iter_sum_batches("movie_id", ids, sums.T)

        messages = self.visit(movies, process_block, PARCEL_SCHEMA)
        sums = self._meet(
            self._routes,
            messages,
            "shard",
            merge_partial_sums,
            "movie_id bigint, sums array<double>",
        )
        return restore_null_ids(sums, "movie_id")

    def adding_up(
        self, movies: DataFrame, user_terms: TermsFunction
    ) -> Callable[[RatingBlock, pa.Table], tuple[np.ndarray, ...]]:
        """Build a function that returns a block's complete per-user sums and a mask of the users it is primary for.

        A user's primary block is the lowest-numbered block that contains the user.
        """

        def compute_local_sums(block: RatingBlock, rows: pa.Table) -> np.ndarray:
            return block.sum_per_user(
                user_terms(block, to_matrix(rows["vector"].combine_chunks()))
            )

        def emit_split_user_sums(
            block: RatingBlock, rows: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            if block.is_split.any():
                for batch in _iter_sum_batches(
                    "user_id",
                    block.user_ids[block.is_split],
                    compute_local_sums(block, rows)[block.is_split],
                ):
                    yield batch.append_column(
                        "block", pa.array(np.full(len(batch), block.number, np.int32))
                    )

        split_totals: dict[int, tuple[int, np.ndarray]] = {}
        if self._has_split:
            partial_rows = self.visit(
                movies,
                emit_split_user_sums,
                "user_id bigint, sums array<double>, block int",
            ).collect()
            for user_id, partial_sums, block_id in sorted(
                partial_rows, key=lambda row: row.block
            ):
                primary_block, acc = split_totals.get(user_id, (block_id, 0.0))
                split_totals[user_id] = primary_block, acc + np.array(partial_sums)

        def aggregate_users(
            block: RatingBlock, rows: pa.Table
        ) -> tuple[np.ndarray, ...]:
            sums = compute_local_sums(block, rows)
            is_primary = ~block.is_split
            for index in np.flatnonzero(block.is_split):
                primary_block, sums[index] = split_totals[block.user_ids[index]]
                is_primary[index] = primary_block == block.number
            return sums, is_primary

        return aggregate_users

    def _meet(
        self,
        cached: DataFrame,
        incoming: DataFrame,
        key: str,
        func: Callable,
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup ``incoming`` with ``cached`` on ``key`` and apply ``func``. Unmatched incoming rows are dropped."""

        def apply(cached_rows: pa.Table, incoming_rows: pa.Table) -> pa.Table:
            batches = list(func(cached_rows, incoming_rows)) if len(cached_rows) else []
            return pa.Table.from_batches(batches) if batches else pa.table({})

        # Re-alias the columns to avoid ambiguous references when both sides derive from the same cached DataFrame.
        grouped = cached.select(
            *[F.col(name).alias(name) for name in cached.columns]
        ).groupBy(key)
        return grouped.cogroup(
            incoming.repartitionById(self._n, key).groupBy(key)
        ).applyInArrow(apply, schema)


def attach_sums(movies: DataFrame, sums: DataFrame) -> DataFrame:
    """Join the result of :meth:`UserBlocks.there_and_back` to ``movies`` with a null-safe match on ``movie_id``."""
    sums = sums.withColumnRenamed("movie_id", "_key")
    return movies.join(sums, F.col("movie_id").eqNullSafe(F.col("_key"))).drop("_key")


def restore_null_ids(rows: DataFrame, *keys: str) -> DataFrame:
    """Convert :data:`NULL_ID` back to null in the ``keys`` columns of a block's output rows."""
    return rows.withColumns(
        {key: F.when(F.col(key) != NULL_ID, F.col(key)) for key in keys}
    )


def plain_id(key: str) -> Column:
    """Cast an id column to ``bigint``, replacing null with :data:`NULL_ID`."""
    return F.coalesce(F.col(key).cast("bigint"), F.lit(NULL_ID)).alias(key)


def _pack_block(
    n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize a block as one row per shard, with that shard's movies and cells and an even slice of the user list."""
    nonempty_batches = [*filter(len, batches)]
    if not nonempty_batches:
        return
    cells = pa.concat_tables(
        unseal(payload) for batch in nonempty_batches for payload in batch["parcel"]
    ).combine_chunks()
    user_ids, first_indices, user_indices = np.unique(
        cells["user_id"].to_numpy(), return_index=True, return_inverse=True
    )
    is_split = cells["is_split"].to_numpy()[first_indices]
    order = np.lexsort((cells["movie_id"].to_numpy(), cells["shard"].to_numpy()))
    movie_ids = cells["movie_id"].to_numpy()
    cell_data = cells.drop_columns(["shard", "is_split", *PAIR_COLUMNS])
    cell_data = cell_data.append_column("user", pa.array(user_indices.astype(np.int32)))
    ends = np.cumsum(np.bincount(cells["shard"].to_numpy(), minlength=n_shards))
    user_slices = np.array_split(np.arange(len(user_ids)), n_shards)
    for shard, (cell_indices, user_slice) in enumerate(
        zip(np.split(order, ends), user_slices)
    ):
        starts = find_run_starts(movie_ids[cell_indices])
        yield build_message(
            nonempty_batches[0]["block"][0].as_py(),
            shard,
            has_split=bool(is_split[user_slice].any()),
            users=seal(
                pa.table(
                    {"user_id": user_ids[user_slice], "is_split": is_split[user_slice]}
                )
            ),
            movies=seal(
                pa.table(
                    {
                        "movie_id": movie_ids[cell_indices[starts]],
                        "n": np.diff(starts, append=len(cell_indices)),
                    }
                )
            ),
            cells=seal(cell_data.take(cell_indices)),
        )


def _assemble_block(n_shards: int, dealt: pa.Table) -> RatingBlock:
    return unpack_block(
        pa.Table.from_batches(_pack_block(n_shards, iter(dealt.to_batches())))
    )


def unpack_block(stored: pa.Table) -> RatingBlock:
    """Deserialize a block from its stored rows. Runs inside a task."""
    movies = _deserialize_by_shard(stored, "movies")
    users, cells = (
        pa.concat_tables(_deserialize_by_shard(stored, name))
        for name in ("users", "cells")
    )
    return RatingBlock(
        number=stored["block"][0].as_py(),
        user_ids=users["user_id"].to_numpy(),
        is_split=users["is_split"].to_numpy(),
        movies_per_shard=[*map(len, movies)],
        cells_per_movie=pa.concat_tables(movies)["n"].to_numpy(),
        user=cells["user"].to_numpy().astype(np.intp),
        value=cells["value"].to_numpy(),
        labels=cells.drop_columns(["user", "value"]),
    )


def _deserialize_by_shard(rows: pa.Table, column: str) -> list[pa.Table]:
    return [
        unseal(rows[column][index]) for index in np.argsort(rows["shard"].to_numpy())
    ]


def build_message(block: int, shard: int, **fields: object) -> pa.RecordBatch:
    """Build a single-row message to send between a block and a shard. Runs inside a task."""
    routing_keys = {
        "block": np.array([block], np.int32),
        "shard": np.array([shard], np.int32),
    }
    return pa.record_batch(
        routing_keys | {name: [value] for name, value in fields.items()}
    )


def _iter_sum_batches(
    key: str, ids: np.ndarray, sums: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for start in range(0, len(ids), ROWS_PER_BATCH):
        row_slice = slice(start, start + ROWS_PER_BATCH)
        yield pa.record_batch(
            {key: ids[row_slice], "sums": to_vectors(sums[row_slice])}
        )

"""Multiply a large residual matrix, partitioned into user blocks, by tall integer matrices.

Blocks store each pair's rating sum, which compresses far better than its residual, and subtract the effects on the fly.
A tall matrix has one row per movie and is stored in a *state* DataFrame with one row per movie shard:

``movies``, ``facts``  the sorted movie ids with their offsets, and each movie's :data:`MOVIE_STAT_COLUMNS`
``search``             the search vectors to send to the blocks next
``pieces``             the accumulated columns. The state matrix is the movies' ``sum`` column followed by these
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratecast.functions.metrics import double_literal
from ratecast.operators.blocks import (
    PARCEL_SCHEMA,
    ROWS_PER_BATCH,
    RatingBlock,
    UserBlocks,
    build_message,
    plain_id,
    unpack_block,
    restore_null_ids,
)
from ratecast.operators.effects import MOVIE, USER, AdditiveModel
from ratecast.operators.groups import KeyPartitioner, first_of_each
from ratecast.operators.matrix import sum_batch_matrices, to_matrix, to_vectors
from ratecast.operators.parcels import seal, serialize_matrix, unseal, unseal_matrix
from ratecast.schemas import PAIR_COLUMNS
from ratecast.scratch import materialize

# Each movie counts as this many cells when choosing the number of blocks, which bounds the movies per shard.
CELLS_PER_MOVIE = 30
MOVIE_STAT_COLUMNS = ("sum", "squares", "n_users", "n_blocks")


@dataclass(frozen=True)
class PairSums:
    """A residual matrix stored as each pair's rating count ``n`` and sum ``value``, plus the movie-only ``model``."""

    pairs: DataFrame
    model: AdditiveModel
    n_users: int
    n_movies: int

    @classmethod
    def of(cls, ratings: DataFrame, model: AdditiveModel) -> PairSums:
        rating_rows = ratings.selectExpr(
            *PAIR_COLUMNS, "double(rating) AS value", "1L AS n"
        )
        sum_by_pair = partial(
            first_of_each, keys=list(PAIR_COLUMNS), summed=["value", "n"]
        )
        pairs = materialize(
            KeyPartitioner(rating_rows, USER.key, model.n_rows).reduce(
                rating_rows, PAIR_COLUMNS, sum_by_pair
            )
        )
        return cls(
            pairs,
            model,
            pairs.select(USER.key).distinct().count(),
            model.tables[MOVIE].n_keys,
        )


class ResidualBlocks(UserBlocks):
    """User blocks that are processed against a state DataFrame. Values are residuals once :meth:`begin` has run."""

    def __init__(self, matrix: PairSums):
        super().__init__(
            matrix.pairs,
            max(matrix.model.n_rows, CELLS_PER_MOVIE * matrix.n_movies),
            ["n"],
        )
        self._model = matrix.model
        self._add_up_users = None

    def begin(self, search: Column) -> DataFrame:
        """Fit the user effects and return the initial state.

        ``search`` is an expression that builds an integer vector from ``movie_id`` and ``n``.
        """

        def serialize_shard(_: pa.Table, rows: pa.Table) -> Iterator[pa.RecordBatch]:
            if len(rows):
                rows = rows.sort_by(MOVIE.key)
                movies = rows.select([MOVIE.key, "offset"])
                vectors = to_matrix(rows["vector"].combine_chunks())
                yield _build_shard_row(
                    rows, movies=seal(movies), search=serialize_matrix(vectors.T)
                )

        offset = (double_literal(self._model.mu) + F.col(MOVIE.effect)).alias("offset")
        movies = self._model.effects(MOVIE).select(
            plain_id(MOVIE.key), offset, search.alias("vector")
        )
        schema = "shard int, movies binary, search binary"
        shards = materialize(
            self._meet(
                self._routes,
                movies.select(self._shard, "*"),
                "shard",
                serialize_shard,
                schema,
            )
        )
        self._add_up_users = self.adding_up(
            shards.drop("search"), _compute_weighted_residuals
        )
        movie_stats = self._sum_per_movie(
            shards.drop("search"), _compute_movie_stats
        ).withColumnRenamed("sums", "facts")
        return materialize(
            _join_shards(shards, movie_stats).withColumn(
                "pieces", F.array().cast("array<binary>")
            )
        )

    def visit(
        self,
        movies: DataFrame,
        func: Callable[[RatingBlock, pa.Table], Iterator[pa.RecordBatch]],
        schema: StructType | str,
    ) -> DataFrame:
        """Apply ``func`` to each block and its movie rows, whose ``vector`` holds the state's ``search`` if present."""
        sum_by_user = self._add_up_users
        penalty = self._model.penalty

        def scatter_shard(
            routes: pa.Table, shard: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            if not len(shard):
                return
            offsets = unseal(shard["movies"][0]).select(["offset"])
            has_search = "search" in shard.column_names
            search = (
                unseal_matrix(shard["search"][0])
                if has_search
                else np.zeros((1, len(offsets)), np.int8)
            )
            for block_id, indices in _get_block_movie_indices(routes)[1].items():
                payloads = {
                    "offsets": seal(offsets.take(indices)),
                    "parcel": serialize_matrix(search[:, indices]),
                }
                yield build_message(block_id, shard["shard"][0].as_py(), **payloads)

        def process_block(
            packed_block: pa.Table, messages: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            block = unpack_block(packed_block)
            messages = messages.sort_by("shard")
            rows = pa.table(
                {
                    "vector": to_vectors(
                        np.hstack([*map(unseal_matrix, messages["parcel"])]).T
                    )
                }
            )
            offsets = pa.concat_tables(map(unseal, messages["offsets"]))[
                "offset"
            ].to_numpy()
            block = replace(
                block,
                value=block.value / block.labels["n"].to_numpy()
                - block.of_movies(offsets),
            )
            if sum_by_user:
                n, residual_sums = sum_by_user(block, rows)[0].T
                block = replace(
                    block,
                    value=block.value - block.of_users(residual_sums / (n + penalty)),
                )
            yield from func(block, rows)

        message_schema = "block int, shard int, offsets binary, parcel binary"
        messages = self._meet(
            self._routes,
            movies.drop("facts", "pieces"),
            "shard",
            scatter_shard,
            message_schema,
        )
        return self._meet(self._blocks, messages, "block", process_block, schema)

    def extend(
        self, state: DataFrame, search: DataFrame, quantization_step: float, seed: int
    ) -> DataFrame:
        """Append the ``search`` vectors and their products with ``A^T A`` to the state matrix.

        The products are stored as integers in units of ``quantization_step``. Each block applies stochastic rounding
        to its partial sums, so the errors are independent and have zero mean.
        """
        sum_by_user = self.adding_up(search, to_users)

        def multiply(block: RatingBlock, rows: pa.Table) -> np.ndarray:
            rng = np.random.default_rng([seed, block.number])
            user_projections = sum_by_user(block, rows)[0].T
            product = np.empty((len(user_projections), len(rows)), np.int64)
            for quantized, column in zip(product, user_projections):
                [sums] = block.sum_per_movie([block.value * block.of_users(column)])
                quantized[:] = np.floor(
                    sums / quantization_step + rng.random(len(sums))
                )
            return product

        joined = _join_shards(
            _join_shards(state.drop("search"), search.drop("movies")),
            self._sum_per_movie(search, multiply),
        )
        return joined.withColumn(
            "pieces", F.concat("pieces", F.array("search", "sums"))
        ).drop("search", "sums")

    def _sum_per_movie(
        self,
        state: DataFrame,
        compute_partials: Callable[[RatingBlock, pa.Table], np.ndarray],
    ) -> DataFrame:
        """Aggregate the blocks' partial sums into one serialized ``sums`` matrix per shard.

        ``compute_partials`` must return one column for each movie in the block.
        """

        def emit_partials(
            block: RatingBlock, rows: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            for shard_id, partial_sums in enumerate(
                np.hsplit(
                    compute_partials(block, rows), np.cumsum(block.movies_per_shard)
                )
            ):
                if partial_sums.size:
                    yield build_message(
                        block.number, shard_id, parcel=serialize_matrix(partial_sums)
                    )

        def merge_partials(
            routes: pa.Table, messages: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            if not len(messages):
                return
            (n_movies, indices_by_block), messages = _get_block_movie_indices(
                routes
            ), messages.sort_by("block")
            first_partial = unseal_matrix(messages["parcel"][0])
            sums = np.zeros(
                (len(first_partial), n_movies),
                np.promote_types(first_partial.dtype, np.int64),
            )
            for block_id, payload in zip(
                messages["block"].to_pylist(), messages["parcel"]
            ):
                sums[:, indices_by_block[block_id]] += unseal_matrix(payload)
            yield _build_shard_row(messages, sums=serialize_matrix(sums))

        messages = self.visit(state, emit_partials, PARCEL_SCHEMA)
        return self._meet(
            self._routes, messages, "shard", merge_partials, "shard int, sums binary"
        )


def to_users(block: RatingBlock, search: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the per-cell terms of ``A @ v`` for each column ``v`` of ``search``."""
    return (block.value * block.of_movies(column) for column in search.T)


def compute_state_products(
    state: DataFrame, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute ``(Z @ left).T @ (Z @ right)``, where ``Z`` is the state matrix."""

    def compute_batch_product(batch: pa.RecordBatch) -> np.ndarray:
        return sum(
            (left.T @ columns) @ (right.T @ columns).T
            for columns in _iter_transposed_shards(batch)
        )

    return sum_batch_matrices(state.select("facts", "pieces"), compute_batch_product)


def build_search_vectors(state: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return each shard's ``movies`` and new ``search`` vectors: the state matrix times ``weights``, rounded to integers."""

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            search = [
                serialize_matrix(np.rint(weights.T @ columns).astype(np.int64))
                for columns in _iter_transposed_shards(batch)
            ]
            yield pa.record_batch(
                {"shard": batch["shard"], "movies": batch["movies"], "search": search}
            )

    return state.mapInArrow(project_batches, "shard int, movies binary, search binary")


def reset_state_to_search(state: DataFrame, search: DataFrame) -> DataFrame:
    """Replace the state's accumulated ``pieces`` with the search vectors."""
    return _join_shards(
        state.drop("pieces"), search.select("shard", F.array("search").alias("pieces"))
    )


def extract_movie_vectors(state: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return one row per ``movie_id`` with its :data:`MOVIE_STAT_COLUMNS` and ``vector``.

    ``vector`` is the movie's row of the state matrix multiplied by ``weights``.
    """

    def explode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for movies, movie_stats, columns in zip(
                batch["movies"], batch["facts"], _iter_transposed_shards(batch)
            ):
                movie_data = {
                    MOVIE.key: unseal(movies)[MOVIE.key],
                    **dict(zip(MOVIE_STAT_COLUMNS, unseal_matrix(movie_stats))),
                }
                yield from pa.table(
                    movie_data | {"vector": to_vectors(columns.T @ weights)}
                ).to_batches(ROWS_PER_BATCH)

    schema = f"movie_id bigint, {', '.join(f'{name} double' for name in MOVIE_STAT_COLUMNS)}, vector array<double>"
    movie_vectors = state.select("movies", "facts", "pieces").mapInArrow(
        explode_shards, schema
    )
    return restore_null_ids(movie_vectors, MOVIE.key).withColumn(
        "n_users", F.col("n_users").cast("bigint")
    )


def _iter_transposed_shards(shards: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield each shard's rows of the state matrix, transposed."""
    for movie_stats, column_chunks in zip(shards["facts"], shards["pieces"]):
        yield np.vstack(
            [unseal_matrix(movie_stats)[0], *map(unseal_matrix, column_chunks)]
        )


def _get_block_movie_indices(routes: pa.Table) -> tuple[int, dict[int, np.ndarray]]:
    """Return a shard's movie count and each block's movie indices within the shard, omitting blocks with none."""
    ids_per_block = [unseal(route)[MOVIE.key].to_numpy() for route in routes["movies"]]
    movie_ids = np.unique(np.concatenate(ids_per_block))
    return len(movie_ids), {
        block_id: np.searchsorted(movie_ids, ids)
        for block_id, ids in zip(routes["block"].to_pylist(), ids_per_block)
        if len(ids)
    }


def _compute_weighted_residuals(block: RatingBlock, _: np.ndarray) -> list[np.ndarray]:
    n = block.labels["n"].to_numpy()
    return [n, n * block.value]


def _compute_movie_stats(block: RatingBlock, rows: pa.Table) -> np.ndarray:
    return np.array(
        [
            *block.sum_per_movie([block.value, block.value**2]),
            block.cells_per_movie,
            np.ones(len(rows)),
        ]
    )


def _join_shards(shards: DataFrame, other: DataFrame) -> DataFrame:
    """Sort-merge join on ``shard``. Rows are few but large, so neither side should be broadcast."""
    return shards.join(other.hint("merge"), "shard")


def _build_shard_row(rows: pa.Table, **payloads: bytes) -> pa.RecordBatch:
    shard = np.array([rows["shard"][0].as_py()], np.int32)
    return pa.record_batch(
        {"shard": shard} | {name: [payload] for name, payload in payloads.items()}
    )

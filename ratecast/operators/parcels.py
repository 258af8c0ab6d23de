"""Serialize rows into compressed binary payloads (parcels) that Spark stores and shuffles without per-row overhead."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

MAX_BUFFERED_ROWS = 1_000_000
# Blocks are not split below this fraction of their maximum size just to increase parallelism.
MIN_BLOCK_FRACTION = 1 / 64


def seal(rows: pa.Table) -> bytes:
    """Serialize a table to a zstd-compressed Arrow IPC stream. Runs within a task."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_table(rows)
    return sink.getvalue().to_pybytes()


def unseal(parcel: pa.Scalar) -> pa.Table:
    """Deserialize a payload written by :func:`seal`."""
    return pa.ipc.open_stream(
        parcel.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()


def serialize_matrix(matrix: np.ndarray) -> bytes:
    """Serialize a non-empty matrix as compressed byte planes. Zigzag encoding keeps small integers to a few bits."""
    if is_integer := matrix.dtype.kind == "i":
        matrix = matrix.astype(np.int64)
        matrix = ((matrix << 1) ^ (matrix >> 63)).view(np.uint64)
    itemsize = np.min_scalar_type(matrix.max()).itemsize if is_integer else 8
    byte_planes = (
        np.ascontiguousarray(matrix, f"<u{itemsize}" if is_integer else "<f8")
        .ravel()
        .view(np.uint8)
        .reshape(-1, itemsize)
        .T
    )
    header = np.array([is_integer, itemsize, *matrix.shape], "<i8")
    return header.tobytes() + pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def unseal_matrix(parcel: pa.Scalar) -> np.ndarray:
    """Deserialize a payload written by :func:`serialize_matrix`. Integers use the narrowest dtype that fits."""
    header = np.frombuffer(parcel.as_buffer(), "<i8", 4)
    is_integer, itemsize, *shape = header.tolist()
    byte_planes = pa.decompress(
        parcel.as_buffer()[header.nbytes :], itemsize * math.prod(shape), "zstd"
    )
    raw_bytes = np.stack(
        np.frombuffer(byte_planes, np.uint8).reshape(itemsize, -1), axis=1
    ).ravel()
    if not is_integer:
        return raw_bytes.view("<f8").reshape(shape)
    zigzag = raw_bytes.view(f"<u{itemsize}").reshape(shape)
    return (zigzag >> 1).astype(f"i{itemsize}") ^ -(zigzag & 1).astype(f"i{itemsize}")


def seal_groups(
    keys: Sequence[str],
    then_by: str | None,
    batches: Iterator[pa.RecordBatch],
    wrap: Callable[..., bytes] = seal,
) -> Iterator[pa.RecordBatch]:
    """Buffer a bounded number of rows at a time and serialize them into one ``parcel`` per combination of ``keys``.

    Keys must be non-negative integers. Rows in each payload are sorted by ``then_by`` so that column compresses well.
    """

    def flush_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(buffer).combine_chunks()
        buffer.clear()
        key_arrays = [table[name].to_numpy() for name in keys]
        downcast_keys = [
            key.astype(np.min_scalar_type(key.max())) for key in key_arrays
        ]
        order = np.lexsort(
            [table[then_by].to_numpy(), *downcast_keys] if then_by else downcast_keys
        )
        run_starts = find_run_starts(*[key[order] for key in downcast_keys])
        values = table.drop_columns(keys)
        payloads = [
            wrap(values.take(indices)) for indices in np.split(order, run_starts[1:])
        ]
        return pa.record_batch(
            [*[key[order[run_starts]] for key in key_arrays], payloads],
            names=[*keys, "parcel"],
        )

    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(batch)
        n_buffered += len(batch)
        if n_buffered >= MAX_BUFFERED_ROWS:
            yield flush_buffer(buffer)
            n_buffered = 0
    if n_buffered:
        yield flush_buffer(buffer)


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal keys."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_start)


def count_blocks(n_rows: int, rows_per_block: int, n_cores: int) -> int:
    """Return the block count needed to stay within ``rows_per_block`` and, unless the input is small, use all cores."""
    min_blocks = n_rows / rows_per_block
    return math.ceil(max(min_blocks, min(n_cores, min_blocks / MIN_BLOCK_FRACTION), 1))

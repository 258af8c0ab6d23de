"""Array helpers for processing Arrow batches of text on the executors.

Ragged data is stored as a flat array plus ``offsets``: segment ``i`` is the slice ``offsets[i]:offsets[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Intermediate arrays are tens of times larger than the input text, so tasks process their batches in chunks.
CHUNK_BYTES = 2 << 20
WHITESPACE = b" \t\n\v\f\r"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets. The last offset is the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by at least one range."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(stops, minlength=size + 1)
        )[:size]
        > 0
    )


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop index of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def iter_bounded_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive segments totalling at most ``max_size``. An oversized segment gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary array. The array must not contain nulls."""
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offsets, data = values.buffers()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(
        offsets, np.int64 if is_large else np.int32, values.offset + len(values) + 1
    )
    offsets = offsets[values.offset :].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element holding the raw bytes of each segment."""
    buffers = [
        None,
        _to_int32_offsets(offsets * values.itemsize).buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(
    values: pa.Array, parent_indices: np.ndarray, n_lists: int
) -> pa.Array:
    """Group ``values`` into ``n_lists`` lists by ``parent_indices``, which must be sorted."""
    return pa.ListArray.from_arrays(
        _to_int32_offsets(np.searchsorted(parent_indices, np.arange(n_lists + 1))),
        values,
    )


def serialize_arrays(**arrays: np.ndarray | pa.Array) -> bytes:
    """Serialize flat arrays of any length into one compressed binary that Spark can handle as a single value."""
    columns = {
        name: pa.LargeListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    batch = pa.record_batch(columns)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def deserialize_arrays(payload: bytes | pa.Buffer) -> SimpleNamespace:
    """Invert :func:`serialize_arrays`. Numeric arrays are returned as NumPy arrays, all others as Arrow arrays."""
    batch = pa.ipc.open_stream(
        payload, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
    arrays = {name: batch[name].values for name in batch.column_names}
    numeric = {
        name: values.to_numpy()
        for name, values in arrays.items()
        if isinstance(values, pa.NumericArray)
    }
    return SimpleNamespace(**arrays | numeric)


def chunks(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty chunks, each with at most about ``max_bytes`` of data in ``column``."""
    for batch in batches:
        for rows in iter_bounded_slices(
            get_binary_buffers(batch[column])[1], max_bytes
        ):
            yield batch[rows]


def chunked_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_bytes: int = CHUNK_BYTES
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to a string or binary column in size-bounded chunks."""

    def apply(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(values[rows])
                for rows in iter_bounded_slices(
                    get_binary_buffers(values)[1], max_bytes
                )
            ]
        )

    apply.__name__ = func.__name__
    # Mark as nondeterministic so the optimizer does not duplicate the call in every filter and projection that uses it.
    return F.arrow_udf(apply, return_type).asNondeterministic()


class Words:
    """A batch of texts split into words on the ``separators`` bytes. Word indices run across the whole batch.

    Word ``i`` is ``data[starts[i]:stops[i]]``. Text ``t`` has ``counts[t]`` words, starting at word index
    ``offsets[t]``, and its bytes start at ``byte_offsets[t]``.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE):
        self.data, self.byte_offsets = get_binary_buffers(texts)
        is_word_byte = bytes(byte not in separators for byte in range(256))
        self._inside = np.frombuffer(self.data.tobytes().translate(is_word_byte), bool)
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = self._inside[:-1] & self._inside[1:]
        continues_word[self.byte_offsets] = False
        self.starts = np.flatnonzero(self._inside & ~continues_word[:-1])
        self.stops = np.flatnonzero(self._inside & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def values(self) -> pa.Array:
        """Return all words as an Arrow binary array."""
        return to_binary_array(
            self.data[self._inside], lengths_to_offsets(self.stops - self.starts)
        )

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        """Join the words in each non-empty range of word indices with single spaces."""
        word_ends = np.cumsum(self.stops - self.starts)
        joined = np.insert(self.data[self._inside], word_ends, ord(" ")).tobytes()
        offsets = lengths_to_offsets(self.stops - self.starts + 1)
        return map(
            joined.__getitem__,
            map(slice, offsets[starts].tolist(), (offsets[stops] - 1).tolist()),
        )


def _to_int32_offsets(offsets: np.ndarray) -> pa.Array:
    """Cast to 32-bit Arrow offsets, raising on overflow."""
    return pa.array(offsets).cast(pa.int32())

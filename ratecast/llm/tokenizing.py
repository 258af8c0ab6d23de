"""Encode texts as subword token ids, using a tokenizer file from the ``tokenizers`` library.

Most words in a corpus repeat often. Texts are therefore split into fragments at boundaries where the tokenizer
would split them anyway, and each worker caches the ids per fragment and only calls the tokenizer on cache misses.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratecast.errors import RatecastError
from ratecast.llm.batches import (
    to_binary_array,
    chunked_udf,
    lengths_to_offsets,
    concat_ranges,
    get_binary_buffers,
    iter_bounded_slices,
)

END_ID = 0
CHUNK_BYTES = 4 << 20
MAX_CACHE_BYTES = 48 << 20
BYTES_PER_CALL = 1 << 15

# Separator for concatenated fragments. Any rare word that encodes to a single token works.
_DIVIDER = " jazz"
# Splitting is disabled if the tokenizer encodes this text differently in fragments than as a whole.
_PROBE = (
    "It's  a test,\tisn't it?\n\n New line. x1 22 333 (a)b é! café   　 a_b end \n"
)


def resolve_tokenizer_path(file: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file on the driver. Executors do not need a copy."""
    path = os.path.join(folder or os.environ.get("TOKENIZER_DIR", ""), file)
    if not os.path.isfile(path):
        raise RatecastError(
            f"there is no tokenizer file {path}; give its folder or set TOKENIZER_DIR"
        )
    return path


class Vocabulary:
    """A tokenizer that is broadcast to the executors once. Special token strings are encoded as ordinary text.

    A relative ``file`` is resolved against ``folder``, which defaults to the environment variable ``TOKENIZER_DIR``.
    If words rarely repeat, pass ``remember=False`` to clear the cache after each chunk and save worker memory.
    """

    def __init__(
        self,
        spark: SparkSession,
        file: str,
        folder: str | None = None,
        remember: bool = True,
    ):
        tokenizer = Tokenizer.from_file(resolve_tokenizer_path(file, folder))
        self._remember = remember
        self.size = max(tokenizer.get_vocab().values()) + 1
        # Workers cache broadcast values across tasks, so an encoder stored in this dict is reused too.
        self._shared = spark.sparkContext.broadcast({"definition": tokenizer.to_str()})

    def narrowest_type(self, end_id: int = END_ID) -> str:
        """Return the little-endian uint16 dtype if every id fits, otherwise uint32."""
        return "<u2" if max(self.size - 1, end_id) < 1 << 16 else "<u4"

    def encode(self, text: Column, end_id: int = END_ID) -> Column:
        """Return the token ids plus ``end_id`` as little-endian uint32 binary. Null text is treated as empty."""

        def token_ids(texts: pa.Array) -> pa.Array:
            return to_binary_array(*self.encode_chunk(texts, end_id))

        return chunked_udf(token_ids, "binary", CHUNK_BYTES)(
            F.make_valid_utf8(F.coalesce(text, F.lit("")))
        )

    def encode_chunk(
        self, texts: pa.Array, end_id: int = END_ID
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`encode`, but for valid UTF-8 texts inside a task. Return flat ids and per-text offsets."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = FragmentEncoder(worker_state["definition"])
        ids, offsets = worker_state["encoder"].encode(texts)
        if not self._remember:
            worker_state["encoder"].forget()
        return np.insert(ids, offsets[1:], end_id).astype(
            "<u4", copy=False
        ), offsets + np.arange(len(offsets))


class FragmentEncoder:
    """Encodes texts exactly as the tokenizer does, using a size-bounded cache of token ids per fragment."""

    def __init__(self, definition: str):
        # Spark already runs one task per core, so tokenizer threads would oversubscribe the CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.forget()
        self._divider_ids = self._ask([_DIVIDER])[0]
        probe = " ".join(
            [
                _PROBE,
                *[
                    token.content
                    for token in self._tokenizer.get_added_tokens_decoder().values()
                ],
            ]
        )
        self._may_cut = True
        self._may_cut = (
            self.encode(pa.array([probe]))[0].tolist() == self._ask([probe])[0]
        )
        self.forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the per-text offsets."""
        if (
            self._fragments.nbytes + self._ids.nbytes + self._offsets.nbytes
            > MAX_CACHE_BYTES
        ):
            self.forget()
        data, text_offsets = get_binary_buffers(texts)
        boundaries = safe_cuts(data) if self._may_cut else np.zeros(len(data) + 1, bool)
        boundaries[text_offsets] = True
        boundaries = np.flatnonzero(boundaries)
        fragments = to_binary_array(data, boundaries).dictionary_encode()
        cache_indices = self._entries(fragments.dictionary)
        dict_indices = fragments.indices.to_numpy()
        starts = self._offsets[cache_indices]
        lengths = (self._offsets[cache_indices + 1] - starts)[dict_indices]
        return (
            self._ids[concat_ranges(starts[dict_indices], lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, text_offsets)],
        )

    def _entries(self, fragments: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``fragments``, encoding and caching any misses."""
        input_indices = (
            pc.index_in(self._fragments, value_set=fragments).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(fragments), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        is_joinable = (
            _joinable_mask(fragments.take(misses))
            & self._may_cut
            & (len(self._divider_ids) == 1)
        )
        cache_indices[np.append(misses[is_joinable], misses[~is_joinable])] = len(
            self._fragments
        ) + np.arange(len(misses))
        self._learn(
            fragments.take(misses[is_joinable]), fragments.take(misses[~is_joinable])
        )
        return cache_indices

    def _learn(self, joinable: pa.Array, non_joinable: pa.Array) -> None:
        ids, offsets = [self._ids], [self._offsets]
        for fragments, encode in (
            (joinable, self._encode_joined),
            (non_joinable, self._encode_each),
        ):
            for batch_slice in iter_bounded_slices(
                get_binary_buffers(fragments)[1], BYTES_PER_CALL
            ):
                new_ids, end_offsets = encode(
                    fragments[batch_slice]
                    .view(pa.string())
                    .to_numpy(zero_copy_only=False)
                    .tolist()
                )
                ids.append(new_ids)
                offsets.append(offsets[-1][-1] + end_offsets)
        self._fragments = pa.concat_arrays([self._fragments, joinable, non_joinable])
        self._ids, self._offsets = np.concatenate(ids), np.concatenate(offsets)

    def _encode_each(self, fragments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = self._ask(fragments)
        return np.fromiter(chain.from_iterable(id_lists), np.uint32), np.cumsum(
            list(map(len, id_lists))
        )

    def _encode_joined(self, fragments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode the fragments as one string and split on the separator id, which is much faster than one by one."""
        ids = np.array(self._ask([_DIVIDER.join([*fragments, ""])])[0], np.uint32)
        separator_indices = np.flatnonzero(ids == self._divider_ids[0])
        if len(separator_indices) != len(fragments):
            return self._encode_each(fragments)
        return np.delete(ids, separator_indices), separator_indices - np.arange(
            len(separator_indices)
        )

    def _ask(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]

    def forget(self) -> None:
        self._fragments = pa.array([], pa.binary())
        self._ids, self._offsets = np.zeros(0, np.uint32), np.zeros(1, np.int64)


def _joinable_mask(fragments: pa.Array) -> np.ndarray:
    """Return a mask of the fragments that have a token boundary at both ends when placed between separators."""
    separator = _DIVIDER.encode()
    data, offsets = get_binary_buffers(
        pc.binary_join_element_wise(separator, fragments, separator, b"")
    )
    is_boundary = safe_cuts(data)
    return (
        is_boundary[offsets[:-1] + len(separator)]
        & is_boundary[offsets[1:] - len(separator)]
    )


def safe_cuts(data: np.ndarray) -> np.ndarray:
    """Flag the bytes that must start a token: whitespace after non-whitespace, and punctuation after a letter."""
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_punctuation = (data - np.uint8(ord("!")) < 15) | (data - np.uint8(ord(":")) < 7)
    is_whitespace = (data == ord(" ")) | (data == ord("\n"))
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1, E2 or E3.
    ends_non_whitespace = data > ord(" ")
    ends_non_whitespace[1:] &= data[:-1] != 0xC2
    ends_non_whitespace[2:] &= data[:-2] - np.uint8(0xE1) > 2
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (ends_non_whitespace[:-1] & is_whitespace[1:]) | (
        is_letter[:-1] & is_punctuation[1:]
    )
    return is_boundary

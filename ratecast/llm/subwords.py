"""Tokenization for the language models: ASCII-lowercased words, their subwords, and an end-of-text token."""

from __future__ import annotations

import base64
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ratecast.llm.batches import (
    CHUNK_BYTES,
    to_binary_array,
    chunked_udf,
    lengths_to_offsets,
    get_binary_buffers,
    iter_bounded_slices,
)
from ratecast.llm.tokenizing import resolve_tokenizer_path

# Each distinct word is processed once per chunk, so chunks are larger here than elsewhere.
TOKEN_CHUNK_BYTES = 8 << 20

# Subwords stay within a run of letters, digits or other symbols. A word's first subword includes the leading space.
_PRETOKENIZE_PATTERN = r" ?\p{L}+| ?\p{N}+| ?[^ \p{L}\p{N}]+"


def dictionary_encode_tokens(texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
    """Return the dictionary of distinct tokens, and each text's words plus an end-of-text token as indices into it.

    The end-of-text token is the empty string, which cannot collide with a word.
    """
    parts = []
    for part in iter_bounded_slices(get_binary_buffers(texts)[1], CHUNK_BYTES // 8):
        trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts[part])).cast(
            pa.string()
        )
        # Splitting yields one empty token for an empty text, and one after a trailing space.
        terminated = pc.binary_join_element_wise(
            trimmed, "", pc.if_else(pc.equal(trimmed, ""), "", " ")
        )
        parts.append(pc.ascii_split_whitespace(terminated))
    encoded = (
        pa.chunked_array([part.values.view(pa.binary()) for part in parts])
        .dictionary_encode()
        .chunks
    )
    offsets = lengths_to_offsets(
        np.concatenate([part.value_lengths() for part in parts])
    )
    indices = pa.concat_arrays([part.indices for part in encoded])
    return encoded[-1].dictionary, pa.ListArray.from_arrays(offsets, indices)


def concat_token_binaries(indices: pa.ListArray, binaries: pa.Array) -> pa.Array:
    """Build one binary per text from :func:`dictionary_encode_tokens` indices and one binary per distinct token."""
    data, offsets = get_binary_buffers(binaries.take(indices.values))
    return to_binary_array(data, offsets[indices.offsets.to_numpy()])


class SubwordTokenizer:
    """BPE tokenizer that loads ranks from a ``.tiktoken`` file and broadcasts them to the executors once.

    The last id, ``size - 1``, is the end-of-text token. A relative ``file`` is resolved against ``folder``, which
    defaults to the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, spark: SparkSession, file: str, folder: str | None = None):
        lines = map(
            bytes.split,
            Path(resolve_tokenizer_path(file, folder)).read_bytes().splitlines(),
        )
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in lines}
        self.size = max(ranks.values()) + 2
        self.id_type = "<u2" if self.size <= 1 << 16 else "<u4"
        self._begins_word = np.zeros(self.size, bool)
        self._begins_word[
            [rank for piece, rank in ranks.items() if piece.startswith(b" ")]
        ] = True
        self._shared = spark.sparkContext.broadcast({"ranks": ranks})

    def encode(self, text: Column) -> Column:
        """Encode a text as token ids packed into a binary. A null or empty text gives only the end-of-text id."""

        def encode_batch(texts: pa.Array) -> pa.Array:
            words, indices = dictionary_encode_tokens(texts)
            return concat_token_binaries(indices, self.of_words(words))

        return chunked_udf(encode_batch, "binary", TOKEN_CHUNK_BYTES)(
            F.coalesce(text, F.lit(""))
        )

    def of_words(self, words: pa.Array) -> pa.Array:
        """Return the packed ids of each word or end-of-text token.

        The words are encoded together as one string, each prefixed with a space.
        """
        cache = self._shared.value
        if "encoder" not in cache:
            cache["encoder"] = tiktoken.Encoding(
                "",
                pat_str=_PRETOKENIZE_PATTERN,
                mergeable_ranks=cache["ranks"],
                special_tokens={},
            )
        data, offsets = get_binary_buffers(words)
        is_end = np.diff(offsets) == 0
        joined_text = (
            np.insert(data, offsets[:-1][~is_end], ord(" "))
            .tobytes()
            .decode(errors="replace")
        )
        ids = cache["encoder"].encode_to_numpy(joined_text).astype(self.id_type)
        bounds = np.append(np.flatnonzero(self._begins_word[ids]), len(ids))[
            lengths_to_offsets(~is_end)
        ]
        return to_binary_array(
            np.insert(ids, bounds[:-1][is_end], self.size - 1),
            bounds + lengths_to_offsets(is_end),
        )

    def unpack(self, packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, and each text's offset into it."""
        data, offsets = get_binary_buffers(packed)
        return data.view(self.id_type), offsets // np.dtype(self.id_type).itemsize

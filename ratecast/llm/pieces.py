"""SentencePiece BPE encoding, using dynamic programming over the prefixes of a text.

A sequence of pieces is the encoding of its text if and only if every adjacent pair is the encoding of that pair's
text. The encoding of a prefix is therefore the encoding of a shorter prefix plus one piece, and only one of the
pieces ending at that position can follow the preceding piece. A single pass thus encodes every prefix.

No token can span a byte pair that does not occur in any piece. Texts are split into fragments at those boundaries,
and each worker encodes only the fragments that it has not already cached.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Callable, Iterable, Mapping
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from ratecast.errors import RatecastError
from ratecast.llm.batches import to_binary_array, get_binary_buffers
from ratecast.llm.tokenizing import resolve_tokenizer_path

MAX_MEMO_BYTES = 48 << 20
MAX_REMEMBERED_PAIRS = 1 << 18

# SentencePiece's whitespace marker. It is also treated as a space when it appears in the input text.
SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# Validation text: a model that normalises its input, or that is not BPE, encodes this differently.
PROBE = (
    "  It's  an unbelievable ﬁeld,\tisn't it?\r\n\n<s> x1 22 É é 梦 \N{CLAPPER BOARD}"
    + " " * 19
)


class SentencePieceModel:
    """A ``.model`` file, broadcast to the executors. The model must use byte fallback and no normalisation.

    A relative ``file`` is resolved against ``folder``, which defaults to the environment variable ``TOKENIZER_DIR``.
    Special token strings in the input are treated as ordinary text.
    """

    def __init__(self, spark: SparkSession, file: str, folder: str | None = None):
        model = SentencePieceProcessor(model_file=resolve_tokenizer_path(file, folder))
        texts = [
            model.id_to_piece(token_id).replace(SPACE_MARK, " ")
            for token_id in range(model.vocab_size())
        ]
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        pieces = {
            text: (token_id, model.get_score(token_id))
            for token_id, text in enumerate(texts)
            if not (
                model.is_byte(token_id)
                or model.is_control(token_id)
                or model.is_unknown(token_id)
            )
        }
        self._shared = spark.sparkContext.broadcast(
            {"definition": (pieces, byte_ids), "processor": model}
        )
        expected = model.encode([PROBE[:length] for length in range(len(PROBE) + 1)])
        counts = self.encoder().prefix_counts(pa.array([PROBE]))[0].tolist()
        if (
            counts != list(map(len, expected))
            or self.ids([f" {PROBE}"]) != expected[-1:]
        ):
            raise RatecastError(
                f"{file} is not a byte-pair model with byte fallback and without normalisation"
            )

    def ids(self, fragments: Iterable[str]) -> list[list[int]]:
        """Return each fragment's token ids. A temporary leading newline absorbs the model's dummy prefix space."""
        encoded = self._shared.value["processor"].encode(
            [f"\n{fragment}" for fragment in fragments], num_threads=1
        )
        return [ids[2:] for ids in encoded]

    def token_bytes(self) -> list[bytes]:
        """Return the bytes of each token, indexed by id. Special tokens map to empty bytes."""
        pieces, byte_ids = self._shared.value["definition"]
        bytes_by_id = {
            token_id: text.encode() for text, (token_id, _) in pieces.items()
        }
        bytes_by_id |= {
            token_id: bytes([byte]) for byte, token_id in enumerate(byte_ids)
        }
        return [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ]

    def encoder(self) -> PrefixEncoder:
        """Return the worker-local encoder for use in a task. It is cached for as long as the broadcast value is."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = PrefixEncoder(
                {text: score for text, (_, score) in state["definition"][0].items()}
            )
        return state["encoder"]


class PrefixEncoder:
    """Encodes all prefixes of valid, non-null texts. ``merge_scores`` maps each piece's text to its merge score."""

    def __init__(self, merge_scores: Mapping[str, float]):
        self._scores = merge_scores
        self._longest = max(map(len, merge_scores))
        self._is_cut = np.ones((256, 256), bool)
        self._is_cut[:, 0x80:0xC0] = False
        self._is_cut[
            tuple(
                zip(
                    *{pair for text in merge_scores for pair in pairwise(text.encode())}
                )
            )
        ] = False
        self._stay_apart = lru_cache(MAX_REMEMBERED_PAIRS)(self._encodes_as_pair)
        self._memo = FragmentCache(self._steps_of)

    def safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the byte offsets that are guaranteed token boundaries, including the end of ``data``."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._is_cut.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        return is_boundary

    def prefix_counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token counts for the first 0, 1, 2, ... code points of each text, and each text's offset into them."""
        prefixed = pc.binary_join_element_wise(" ", texts.cast(pa.string()), "")
        data, text_offsets = get_binary_buffers(
            pc.replace_substring(prefixed, SPACE_MARK, " ")
        )
        boundaries = self.safe_cuts(data)
        boundaries[text_offsets] = True
        boundaries = np.flatnonzero(boundaries)
        deltas, offsets = get_binary_buffers(
            self._memo.answer(to_binary_array(data, boundaries))
        )
        offsets = offsets[np.searchsorted(boundaries, text_offsets)]
        deltas = deltas.view(np.int8)
        starts = offsets[:-1]
        counts = np.cumsum(deltas, dtype=np.int32)
        counts -= np.repeat(counts[starts] - deltas[starts], np.diff(offsets))
        counts[starts] = 0
        return counts, offsets

    def _last_pieces(self, fragment: str) -> list[str]:
        """Return the last piece of each prefix's encoding, falling back to one character if no longer piece fits."""
        last_pieces = [""]
        vocab = self._scores
        is_valid_pair = self._stay_apart
        for stop in range(1, len(fragment) + 1):
            for start in range(max(stop - self._longest, 0), stop - 1):
                if (piece := fragment[start:stop]) in vocab and is_valid_pair(
                    last_pieces[start], piece
                ):
                    break
            else:
                piece = fragment[stop - 1]
            last_pieces.append(piece)
        return last_pieces

    def _steps_of(self, fragment: str) -> bytes:
        """Return the token count delta at each character. An out-of-vocabulary character takes one token per byte."""
        counts = [0]
        for piece in self._last_pieces(fragment)[1:]:
            counts.append(
                counts[-len(piece)]
                + (1 if piece in self._scores else len(piece.encode()))
            )
        return array(
            "b", [after - before for before, after in pairwise(counts)]
        ).tobytes()

    def _encodes_as_pair(self, left: str, right: str) -> bool:
        """Check whether BPE merging (highest score first, leftmost on ties) leaves ``right`` as the last piece."""
        parts = list(left + right)
        while scores := [
            self._scores.get(first + second, -math.inf)
            for first, second in pairwise(parts)
        ]:
            if (best_score := max(scores)) == -math.inf:
                break
            merge_index = scores.index(best_score)
            parts[merge_index] += parts.pop(merge_index + 1)
        return parts[-1] == right


class FragmentCache:
    """Memoizes a function over text fragments. The cache is cleared once it exceeds ``MAX_MEMO_BYTES``."""

    def __init__(self, compute: Callable[[str], bytes]):
        self._compute = compute
        self._fragments = self._answers = pa.array([], pa.binary())

    def answer(self, fragments: pa.Array) -> pa.Array:
        if self._fragments.nbytes + self._answers.nbytes > MAX_MEMO_BYTES:
            self._fragments = self._answers = pa.array([], pa.binary())
        encoded = fragments.dictionary_encode()
        dict_indices = (
            pc.index_in(self._fragments, value_set=encoded.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(encoded.dictionary), -1)
        hits = np.flatnonzero(dict_indices >= 0)
        cache_indices[dict_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._fragments) + np.arange(len(misses))
        uncached = encoded.dictionary.take(misses)
        computed = pa.array(
            map(
                self._compute, uncached.view(pa.string()).to_numpy(zero_copy_only=False)
            ),
            pa.binary(),
        )
        self._fragments = pa.concat_arrays([self._fragments, uncached])
        self._answers = pa.concat_arrays([self._answers, computed])
        return self._answers.take(cache_indices).take(encoded.indices)

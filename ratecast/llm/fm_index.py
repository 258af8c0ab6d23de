"""An FM-index over the word symbols of one shard of documents (Ferragina and Manzini, 2000). It runs inside a task.

The *rows* of the index are the suffixes of the shard in sorted order. It keeps the symbol before each row in a
wavelet tree, and the position of only every few suffixes. Every method takes arrays, and answers for all their
elements at once.
"""

from __future__ import annotations

import numpy as np

# Ends every document. The symbols of words are larger.
SEPARATOR = 0
SAMPLE_RATE = 16


class FMIndex:
    """Counts and locates phrases in ``symbols``, which end in a ``SEPARATOR``. No phrase crosses one."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = SAMPLE_RATE):
        suffixes = build_suffix_array(symbols)
        before = symbols[suffixes - 1]
        # The start of a document is always sampled, so that locating never has to step over a separator.
        is_sampled = (suffixes % sample_rate == 0) | (before == SEPARATOR)
        self._size = len(symbols)
        self._before = WaveletTree(before)
        self._is_sampled = RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, stops: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The first row and the number of rows that begin with each phrase, found from its last symbol backwards.

        A phrase is the ``length`` symbols before a ``stop``. A word that the shard lacks is given as ``SEPARATOR``.
        Consecutive phrases share their steps for as long as they end alike.
        """
        bounds = np.tile([[0], [self._size]], len(stops))
        going = np.arange(len(stops))
        for step in range(lengths.max(initial=0)):
            going = going[
                (lengths[going] > step) & (bounds[0, going] < bounds[1, going])
            ]
            symbol = symbols[stops[going] - 1 - step]
            is_new = (np.diff(bounds[0, going], prepend=-1) != 0) | (
                np.diff(symbol, prepend=-1) != 0
            )
            ranks = self._before.sorted_rank(
                bounds[:, going[is_new]], symbol[is_new]
            ) * (symbol[is_new] != SEPARATOR)
            bounds[:, going] = ranks[:, np.cumsum(is_new) - 1]
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The position of each row's suffix: step back through the text to a sampled one, and count the steps."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            found = self._is_sampled.bit(rows)
            positions[pending[found]] = (
                self._samples[self._is_sampled.rank(rows[found])] + steps
            )
            pending = pending[~found]
            rows = self._before.sorted_rank(rows[~found])
            steps = steps + 1
        return positions


class WaveletTree:
    """A wavelet tree in the level-wise layout without pointers, the wavelet matrix.

    Each level holds one bit of every symbol, and hands the symbols with a 0 down before those with a 1. The
    lowest bit comes first, so the leaves are in sorted order.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            ones = symbols & (1 << level) > 0
            self._levels.append(
                (RankBitVector(ones), len(ones) - np.count_nonzero(ones))
            )
            symbols = np.concatenate([symbols.compress(~ones), symbols.compress(ones)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """The occurrences of a symbol before a position, plus those of all smaller symbols anywhere.

        Without ``symbols``, it is the symbol at the position itself.
        """
        for level, (bits, n_zeros) in enumerate(self._levels):
            is_one = bits.bit(positions) if symbols is None else symbols >> level & 1
            ones_before = bits.rank(positions)
            positions = np.where(is_one, n_zeros + ones_before, positions - ones_before)
        return positions


class RankBitVector:
    """Packed bits that tell in constant time how many ones come before a position."""

    def __init__(self, flags: np.ndarray):
        packed = np.packbits(flags, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        ones = np.bitwise_count(self._words)
        self._ones_before = np.cumsum(ones, dtype=np.int64) - ones

    def bit(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 > 0

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word = positions >> 6
        earlier = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word] + np.bitwise_count(self._words[word] & earlier)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """The start of each suffix in sorted order, by doubling the compared length for those that are still tied.

    Separators rank by their position, so no comparison runs past the end of a document.
    """
    size = len(symbols)
    separators = np.flatnonzero(symbols == SEPARATOR)
    ranks = symbols.astype(np.int64) + len(separators)
    ranks[separators] = np.arange(len(separators))
    order = np.arange(size)
    tied = np.arange(size)
    compared = 1
    scale = max(size, ranks.max() + 1)
    while len(tied):
        suffixes = order[tied]
        keys = (
            ranks[suffixes] * scale + ranks[np.minimum(suffixes + compared, size - 1)]
        )
        by_key = np.argsort(keys)
        order[tied] = suffixes = suffixes[by_key]
        differs = np.diff(keys[by_key], prepend=-1, append=-1) != 0
        ranks[suffixes] = np.maximum.accumulate(tied * differs[:-1])
        tied = tied[~(differs[:-1] & differs[1:])]
        compared = 2 * compared
    return order

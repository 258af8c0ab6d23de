"""Which 64-bit fingerprints differ in few bits, by bit-sliced comparison. This runs inside a task.

Fingerprints are stored vertically, in blocks of 64: word ``p`` of a block, its *plane* ``p``, holds bit ``p`` of
each of them. One XOR then compares a bit of a query with 64 fingerprints, and the 64 distances are counted in
a few more words, one per binary digit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from ratecast.llm.batches import lengths_to_offsets, concat_ranges, iter_bounded_slices

FINGERPRINT_BITS = 64
LANES = 64
COMPARISONS_PER_BATCH = 1 << 14

_ALL_LANES_MASK = np.uint64(2**LANES - 1)


def find_close_pairs(
    fingerprints: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The positions ``i < j < stops[i]`` whose fingerprints differ in at most ``radius`` bits, some at a time."""
    planes = _to_bit_planes(fingerprints)
    queries = np.flatnonzero(stops > np.arange(len(stops)) + 1)
    first_blocks = (queries + 1) // LANES
    n_blocks = (stops[queries] - 1) // LANES - first_blocks + 1
    for part in iter_bounded_slices(
        lengths_to_offsets(n_blocks), COMPARISONS_PER_BATCH
    ):
        query = np.repeat(queries[part], n_blocks[part])
        block = concat_ranges(first_blocks[part], n_blocks[part])
        lanes = _lane_masks_from(query + 1 - block * LANES) & ~_lane_masks_from(
            stops[query] - block * LANES
        )
        query, block, lanes = _filter_by_distance(
            fingerprints, planes, query, block, lanes, radius
        )
        match, lane = np.nonzero(_unpack_bits(lanes))
        yield query[match], block[match] * LANES + lane


def _filter_by_distance(
    fingerprints: np.ndarray,
    planes: np.ndarray,
    query: np.ndarray,
    block: np.ndarray,
    alive: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Clear the lanes of ``alive`` that are too far from their query, and drop the blocks that have none left.

    The counters start so high that a carry out of the top digit means a distance above the radius.
    """
    n_digits = max(radius.bit_length(), 1)
    head_start = 2**n_digits - 1 - radius
    digits = [
        np.full(
            len(query), _ALL_LANES_MASK if head_start >> digit & 1 else 0, np.uint64
        )
        for digit in range(n_digits)
    ]
    # Neighbouring bits are often equal by construction, so each pass takes eight planes from all over the word.
    for first in range(8):
        asked = fingerprints[query]
        differences = [
            planes[plane, block] ^ -(asked >> plane & 1)
            for plane in range(first, FINGERPRINT_BITS, 8)
        ]
        for one, other in zip(differences[::2], differences[1::2]):
            # A carry-save adder folds two planes into the lowest digit, and only its carry ripples on.
            odd = one ^ other
            digits[0], carry = digits[0] ^ odd, (one & other) | (digits[0] & odd)
            for digit in range(1, n_digits):
                digits[digit], carry = digits[digit] ^ carry, digits[digit] & carry
            alive = alive & ~carry
        kept = np.flatnonzero(alive)
        query, block, alive, digits = (
            query[kept],
            block[kept],
            alive[kept],
            [digit[kept] for digit in digits],
        )
    return query, block, alive


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """The vertical layout, indexed by plane and block."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    return np.packbits(
        np.ascontiguousarray(_unpack_bits(padded).T), axis=1, bitorder="little"
    ).view("<u8")


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )


def _lane_masks_from(first: np.ndarray) -> np.ndarray:
    """Masks of the lanes from ``first`` on, which may lie outside the block."""
    return np.where(
        first < LANES,
        _ALL_LANES_MASK << np.clip(first, 0, LANES - 1).astype(np.uint64),
        np.uint64(0),
    )

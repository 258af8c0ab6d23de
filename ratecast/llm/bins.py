"""Bin packing for a single size-bounded group of pieces. Runs on the executors.

A bin is a list of piece lengths. Best-fit decreasing produces an initial packing, and a local search then
exchanges pieces between underfull bins. Every exchange increases the load of the fuller bin, and therefore the sum
of squared loads. This guarantees termination and concentrates free space in fewer bins until they are empty (Loh,
Golden and Wasil, "Solving the one-dimensional bin packing problem with a weight annealing heuristic", 2008).
"""

from __future__ import annotations

import heapq
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable
from itertools import combinations

Bin = list[int]
PieceCombination = tuple[int, ...]


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Place each piece, longest first, into the fullest bin that has room for it."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        pos = bisect_left(open_bins, (length, 0))
        if pos == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_id = open_bins.pop(pos)
        bins[bin_id].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bins


def refine_bins(bins: Iterable[Bin], capacity: int) -> list[Bin]:
    """Exchange pieces until no underfull bin can be filled further from an emptier one. Return the non-empty bins."""
    bins = [list(pieces) for pieces in bins]
    while _run_exchange_pass(
        [pieces for pieces in bins if 0 < sum(pieces) < capacity], capacity
    ):
        pass
    return [pieces for pieces in bins if pieces]


def _run_exchange_pass(bins: list[Bin], capacity: int) -> bool:
    """Fill each bin, fullest first, from the bins not yet processed. Return whether any exchange was made."""
    candidates = _ExchangeCandidates(bins)
    changed = False
    pending = sorted((-sum(pieces), bin_id) for bin_id, pieces in enumerate(bins))
    while pending:
        negative_load, bin_id = heapq.heappop(pending)
        target = bins[bin_id]
        if sum(target) != -negative_load:
            heapq.heappush(pending, (-sum(target), bin_id))
            continue
        candidates.withdraw(bin_id)
        while exchange := candidates.best_exchange(target, capacity - sum(target)):
            source_id, incoming, outgoing = exchange
            _move_pieces(incoming, bins[source_id], target)
            _move_pieces(outgoing, target, bins[source_id])
            candidates.renew(source_id)
            changed = True
    return changed


class _ExchangeCandidates:
    """The single pieces and pairs available for exchange from unprocessed bins, indexed by total length."""

    def __init__(self, bins: list[Bin]):
        self._bins = bins
        self._fills: dict[int, int] = {}
        self._by_total: dict[int, list[tuple[int, int, PieceCombination]]] = {}
        self._totals: list[int] = []
        for bin_id in range(len(bins)):
            self.renew(bin_id)

    def renew(self, bin_id: int) -> None:
        """Reindex a bin. A source bin's load only decreases, so entries recorded at any other load are stale."""
        load = self._fills[bin_id] = sum(self._bins[bin_id])
        for combination in _enumerate_combinations(self._bins[bin_id]):
            if (total := sum(combination)) not in self._by_total:
                insort(self._totals, total)
            heapq.heappush(
                self._by_total.setdefault(total, []), (load, bin_id, combination)
            )

    def withdraw(self, bin_id: int) -> None:
        del self._fills[bin_id]

    def best_exchange(
        self, target: Bin, free_space: int
    ) -> tuple[int, PieceCombination, PieceCombination] | None:
        """Find the exchange that fills the most free space in ``target``, if there is one.

        Returns the source bin's index, the one or two incoming pieces, and up to two outgoing pieces.
        """
        best, best_gain = None, 0
        for outgoing in [(), *_enumerate_combinations(target)]:
            if best_gain < free_space and (
                candidate := self._largest(
                    sum(outgoing) + best_gain, sum(outgoing) + free_space
                )
            ):
                best = (*candidate, outgoing)
                best_gain = sum(candidate[1]) - sum(outgoing)
        return best

    def _largest(self, lower: int, upper: int) -> tuple[int, PieceCombination] | None:
        """Return the candidate with the largest total in ``(lower, upper]``, breaking ties by the emptiest bin."""
        while (pos := bisect_right(self._totals, upper)) and (
            total := self._totals[pos - 1]
        ) > lower:
            candidates = self._by_total[total]
            while candidates:
                load, bin_id, combination = candidates[0]
                if self._fills.get(bin_id) == load:
                    return bin_id, combination
                heapq.heappop(candidates)
            del self._totals[pos - 1], self._by_total[total]
        return None


def _enumerate_combinations(pieces: Bin) -> list[PieceCombination]:
    """Return the distinct combinations of one or two pieces."""
    counts = Counter(pieces)
    equal_pairs = [(length, length) for length, count in counts.items() if count > 1]
    return [*combinations(counts, 1), *combinations(counts, 2), *equal_pairs]


def _move_pieces(pieces: PieceCombination, source: Bin, target: Bin) -> None:
    for length in pieces:
        source.remove(length)
        target.append(length)

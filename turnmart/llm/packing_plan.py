"""Plan the bin packing of pieces into sequences using only the histogram of piece lengths.

Each step consumes all or nearly all pieces of one length, regardless of their count. Time and
memory therefore depend on the sequence capacity rather than the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from operator import itemgetter
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A layout of piece counts by length, shared by ``repeats`` sequences."""

    lengths: Counter[int]
    repeats: int


class _PieceInventory:
    """Unassigned pieces, indexed for subset-sum lookups of one, two or three lengths."""

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(counts)] = list(counts.values())
        self._indexed = np.sign(self.counts)
        self._pair_sums = np.convolve(self._indexed, self._indexed)

    def longest(self, limit: int) -> int:
        """Return the longest available length up to ``limit``, or 0 if there is none."""
        return int(np.flatnonzero(self.counts[: limit + 1]).max(initial=0))

    def consume(self, lengths: Mapping[int, int], repeats: int) -> None:
        """Permanently remove pieces, dropping exhausted lengths from the pair-sum index."""
        for length, copies in lengths.items():
            self.counts[length] -= copies * repeats
            if not self.counts[length]:
                self._indexed[length] = 0
                self._pair_sums[length : length + len(self._indexed)] -= (
                    2 * self._indexed
                )
                self._pair_sums[2 * length] -= 1

    def exact_fill(self, first_length: int, capacity: int) -> Counter[int] | None:
        """Return available pieces, starting with ``first_length``, that fill a sequence exactly.

        Greedily adds the longest piece that fits until one, two or three pieces can fill the
        remaining gap. Returns ``None`` if no exact fit is found.
        """
        selected: Counter[int] = Counter()
        gap = capacity
        next_pieces = Counter([first_length])
        while next_pieces:
            for length, copies in next_pieces.items():
                self.counts[length] -= copies
                gap -= length * copies
            selected += next_pieces
            exact_fit = self._single(gap) or self._pair(gap) or self._triple(gap)
            next_pieces = Counter(exact_fit or self._narrowing(gap))
        self.counts[list(selected)] += list(selected.values())
        return None if gap else selected

    def _narrowing(self, gap: int) -> dict[int, int]:
        length = self.longest(gap)
        return (
            {length: min(max(gap // length - 3, 1), int(self.counts[length]))}
            if length
            else {}
        )

    def _single(self, gap: int) -> list[int]:
        return [gap] if self.counts[gap] else []

    # Prefer the most balanced combination, to save short pieces for small gaps.
    def _pair(self, gap: int) -> list[int]:
        if not self._pair_sums[gap]:
            return []
        candidates = np.arange(gap // 2, 0, -1)
        candidates = candidates[
            (self.counts[candidates] > 0)
            & (self.counts[gap - candidates] > (2 * candidates == gap))
        ]
        return [int(candidates[0]), gap - int(candidates[0])] if len(candidates) else []

    def _triple(self, gap: int) -> list[int]:
        candidates = np.arange(gap // 3, 0, -1)
        for length in candidates[
            (self.counts[candidates] > 0) & (self._pair_sums[gap - candidates] > 0)
        ].tolist():
            self.counts[length] -= 1
            pair = self._pair(gap - length)
            self.counts[length] += 1
            if pair:
                return [length, *pair]
        return []


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that cover exactly ``counts``, the number of pieces per length.

    Each pattern starts with the longest remaining piece, is filled exactly, and repeats as often
    as the inventory allows. Lengths for which no exact fit is found fall back to
    ``best_fit_decreasing``.
    """
    if not all(length is not None and 0 < length <= capacity for length in counts):
        raise ValueError(f"Piece lengths must lie between 1 and {capacity}")
    inventory = _PieceInventory(counts, capacity)
    patterns = []
    residuals = {}
    while first_length := inventory.longest(capacity):
        if lengths := inventory.exact_fill(first_length, capacity):
            repeats = min(
                int(inventory.counts[length]) // n for length, n in lengths.items()
            )
            patterns.append(PackingPattern(lengths, repeats))
            inventory.consume(lengths, repeats)
        else:
            residuals[first_length] = int(inventory.counts[first_length])
            inventory.consume({first_length: 1}, residuals[first_length])
    return patterns + best_fit_decreasing(residuals, capacity)


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each piece, longest first, to the fullest sequence that has room for it."""
    patterns_by_gap: list[tuple[int, PackingPattern]] = []
    for length, n_remaining in sorted(counts.items(), reverse=True):
        while n_remaining:
            best_index = bisect_left(patterns_by_gap, length, key=itemgetter(0))
            empty_entry = (capacity, PackingPattern(Counter(), n_remaining))
            gap, (lengths, repeats) = (
                patterns_by_gap.pop(best_index)
                if best_index < len(patterns_by_gap)
                else empty_entry
            )
            copies = min(gap // length, n_remaining)
            n_sequences = min(repeats, n_remaining // copies)
            n_remaining -= n_sequences * copies
            extended_pattern = PackingPattern(
                lengths + Counter({length: copies}), n_sequences
            )
            insort(
                patterns_by_gap,
                (gap - copies * length, extended_pattern),
                key=itemgetter(0),
            )
            if lengths and n_sequences < repeats:
                insort(
                    patterns_by_gap,
                    (gap, PackingPattern(lengths, repeats - n_sequences)),
                    key=itemgetter(0),
                )
    return [pattern for _, pattern in patterns_by_gap]

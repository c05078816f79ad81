"""Plan sequence packing from a histogram of piece lengths.

Each sequence starts with the longest remaining pieces. Its remaining capacity is looked up in an index of the sums
of one, two and three available lengths, and the resulting pattern is repeated as often as the inventory allows.
Lengths with no exact fill are packed by best-fit decreasing at the end. If these residuals leave unused capacity, the
last exact patterns, which have the shortest pieces, are repacked with them when that reduces the sequence count.

Every pattern nearly exhausts at least one length, so plan size and planning time depend on the
capacity, not on the number of pieces.
"""

from __future__ import annotations

import bisect
import math
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A sequence layout with `pieces[length]` pieces of each length, repeated `times` times."""

    pieces: Counter[int]
    times: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that together pack exactly `counts[length]` pieces of each length from 1 to `capacity`."""
    inventory = PieceInventory(counts, capacity)
    exact_patterns, residuals = [], Counter()
    while max_length := inventory.longest():
        if pieces := _find_exact_fill(inventory, capacity):
            repeats = min(
                int(inventory.counts[length]) // copies
                for length, copies in pieces.items()
            )
            exact_patterns.append(PackingPattern(pieces, repeats))
            for length, copies in pieces.items():
                inventory.consume(length, copies * repeats)
        else:
            residuals[max_length] = int(inventory.counts[max_length])
            inventory.consume(max_length, residuals[max_length])

    best_plan = exact_patterns + pack_best_fit_decreasing(residuals, capacity)
    lower_bound = -(
        -sum(length * count for length, count in counts.items()) // capacity
    )
    while exact_patterns and _count_sequences(best_plan) > lower_bound:
        exact_patterns, to_repack = (
            exact_patterns[: len(exact_patterns) // 2],
            exact_patterns[len(exact_patterns) // 2 :],
        )
        for pieces, repeats in to_repack:
            residuals.update(
                {length: copies * repeats for length, copies in pieces.items()}
            )
        candidate_plan = exact_patterns + pack_best_fit_decreasing(residuals, capacity)
        if _count_sequences(candidate_plan) > _count_sequences(best_plan):
            break
        best_plan = min(best_plan, candidate_plan, key=_count_sequences)
    return best_plan


class PieceInventory:
    """Remaining piece counts, with an index of how many ways one, two or three available lengths form each sum."""

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(counts)] = list(counts.values())
        self._singles = np.sign(self.counts)
        self._pairs = np.convolve(self._singles, self._singles)[: capacity + 1]
        self._triples = np.convolve(self._pairs, self._singles)[: capacity + 1]

    def longest(self) -> int:
        """Return the longest available length, or 0 if the inventory is empty."""
        return int(np.flatnonzero(self.counts > 0).max(initial=0))

    def consume(self, length: int, count: int) -> None:
        """Permanently remove `count` pieces, dropping `length` from the sum index once it is exhausted."""
        self.counts[length] -= count
        if self.counts[length]:
            return
        self._singles[length] = 0
        unit_impulse = np.ones(1, np.int64)
        _subtract_at_offset(self._pairs, 2 * self._singles, length)
        _subtract_at_offset(self._pairs, unit_impulse, 2 * length)
        _subtract_at_offset(self._triples, 3 * self._pairs, length)
        _subtract_at_offset(self._triples, 3 * self._singles, 2 * length)
        _subtract_at_offset(self._triples, unit_impulse, 3 * length)

    def complement(self, gap: int) -> list[int] | None:
        """Return the fewest available pieces (at most three) that sum to `gap`, or None. Prefers frequent lengths."""
        if not gap:
            return []
        return [gap] if self.counts[gap] else self._pair(gap) or self._triple(gap)

    def _pair(self, gap: int) -> list[int] | None:
        if not self._pairs[gap]:
            return None
        shorter_lengths = np.arange(gap // 2, 0, -1)
        pair_counts = np.minimum(
            self.counts[shorter_lengths], self.counts[gap - shorter_lengths]
        ) >> (2 * shorter_lengths == gap)
        best_length = int(shorter_lengths[pair_counts.argmax()])
        return [gap - best_length, best_length] if pair_counts.any() else None

    def _triple(self, gap: int) -> list[int] | None:
        if not self._triples[gap]:
            return None
        candidates = np.flatnonzero(
            (self.counts[: gap + 1] > 0) & (self._pairs[gap::-1] > 0)
        )
        for length in candidates[
            np.lexsort((np.abs(3 * candidates - gap), -self.counts[candidates]))
        ].tolist():
            self.counts[length] -= 1
            pair = self._pair(gap - length)
            self.counts[length] += 1
            if pair:
                return [length, *pair]
        return None


def pack_best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack each piece, longest first, into the fullest sequence with room. Identical sequences are filled in bulk."""
    patterns_by_gap = [(capacity, PackingPattern(Counter(), math.inf))]

    def insert_pattern(gap: int, pattern: PackingPattern) -> None:
        if pattern.times:
            bisect.insort(patterns_by_gap, (gap, pattern), key=_get_remaining_capacity)

    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            gap, (pieces, repeats) = patterns_by_gap.pop(
                bisect.bisect_left(patterns_by_gap, length, key=_get_remaining_capacity)
            )
            copies = min(remaining, gap // length)
            num_filled = min(repeats, remaining // copies)
            insert_pattern(gap, PackingPattern(pieces, repeats - num_filled))
            insert_pattern(
                gap - copies * length,
                PackingPattern(pieces + Counter({length: copies}), num_filled),
            )
            remaining -= num_filled * copies
    return [pattern for _, pattern in patterns_by_gap[:-1]]


def _find_exact_fill(inventory: PieceInventory, capacity: int) -> Counter[int] | None:
    """Find an exact fill containing the longest piece, or None. Long pieces are hardest to place, so they go first."""
    prefix, gap = [], capacity
    while 0 < (length := inventory.longest()) <= gap:
        prefix.append(length)
        inventory.counts[length] -= 1
        gap -= length
    while prefix and (complement := inventory.complement(gap)) is None:
        inventory.counts[prefix[-1]] += 1
        gap += prefix.pop()
    for length in prefix:
        inventory.counts[length] += 1
    return Counter(prefix + complement) if prefix else None


def _count_sequences(patterns: list[PackingPattern]) -> int:
    return sum(pattern.times for pattern in patterns)


def _subtract_at_offset(target: np.ndarray, values: np.ndarray, offset: int) -> None:
    view = target[offset : offset + len(values)]
    view -= values[: len(view)]


def _get_remaining_capacity(entry: tuple[int, PackingPattern]) -> int:
    return entry[0]

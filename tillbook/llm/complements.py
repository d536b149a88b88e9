"""Plan sequence packing from a histogram of chunk lengths using exact complements.

Sequences with the same combination of lengths share one pattern, so runtime and plan size depend on
the sequence capacity rather than the number of chunks.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

# A complement fills the remaining capacity with one, two or three chunks.
COMPLEMENT_SIZES = (1, 2, 3)


class PackingPattern(NamedTuple):
    """A layout for ``repeats`` sequences: chunk counts by length and unused capacity (``gap``)."""

    gap: int
    pieces: Counter
    repeats: int


class SumIndex:
    """Subset-sum index over combinations of one, two or three available chunks.

    ``ways[size, total]`` counts the combinations of ``size`` lengths that sum to ``total`` without
    exceeding the available count of any length. The table is indexed directly by sum, so looking up
    a gap takes constant time.
    """

    def __init__(self, length_counts: dict[int, int], capacity: int):
        self.available = np.zeros(capacity + 1, np.int64)
        self.ways = np.zeros((len(COMPLEMENT_SIZES) + 1, capacity + 1), np.int64)
        self.ways[0, 0] = 1
        for length, count in length_counts.items():
            self.take(length, -count)

    def take(self, length: int, count: int) -> None:
        """Consume ``count`` chunks of the given length. A negative count adds chunks back."""
        old_count = min(self.available[length], len(COMPLEMENT_SIZES))
        self.available[length] -= count
        new_count = min(self.available[length], len(COMPLEMENT_SIZES))
        if old_count != new_count:
            self._count_choices(length, old_count, COMPLEMENT_SIZES, -1)
            self._count_choices(length, new_count, COMPLEMENT_SIZES[::-1], 1)

    def take_complement(self, gap: int) -> list[int]:
        """Consume the fewest chunks that fill ``gap`` exactly and return their lengths.

        Returns an empty list if no combination of up to three chunks sums to ``gap``.
        """
        size = next((size for size in COMPLEMENT_SIZES if self.ways[size, gap]), 0)
        complement = []
        for remaining in range(size, 0, -1):
            complement.append(self._take_shortest(gap - sum(complement), remaining))
        return complement

    def _take_shortest(self, total: int, size: int) -> int:
        """Consume the shortest chunk of the most balanced combination and return its length.

        Preferring balanced combinations saves short chunks for filling the final gaps.
        """
        lengths = np.arange(total // size, 0, -1)
        is_candidate = (self.available[lengths] > 0) & (
            self.ways[size - 1, total - lengths] > 0
        )
        for length in lengths[is_candidate].tolist():
            self.take(length, 1)
            if self.ways[size - 1, total - length]:
                return length
            self.take(length, -1)
        raise AssertionError(f"the index lists {size} pieces that add up to {total}")

    def _count_choices(
        self, length: int, max_uses: int, sizes: tuple[int, ...], sign: int
    ) -> None:
        """Add or subtract the combinations that use ``length`` from 1 to ``max_uses`` times."""
        for size in sizes:
            for uses in range(1, min(max_uses, size) + 1):
                shift = uses * length
                self.ways[size, shift:] += sign * self.ways[size - uses, :-shift]


def plan_patterns(length_counts: dict[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that pack exactly ``length_counts[length]`` chunks of each length.

    The longest remaining chunk starts a sequence, which is filled with an exact complement if the
    index has one. Otherwise the sequence stays open. Leftover chunks are placed by best fit: each
    goes into the smallest gap that fits it, and starts a new sequence only if there is none.
    """
    index = SumIndex(length_counts, capacity)
    patterns: list[PackingPattern] = []
    for length in sorted(length_counts, reverse=True):
        while index.available[length]:
            best_fit_idx = bisect_left(
                patterns, length, key=lambda pattern: pattern.gap
            )
            if best_fit_idx == len(patterns):
                new_patterns = [
                    _extend_pattern(
                        PackingPattern(capacity, Counter(), length_counts[length]),
                        length,
                        index,
                    )
                ]
            else:
                base = patterns.pop(best_fit_idx)
                extended = _extend_pattern(base, length, index)
                new_patterns = [
                    extended,
                    base._replace(repeats=base.repeats - extended.repeats),
                ]
            for new_pattern in new_patterns:
                if new_pattern.repeats:
                    insort(patterns, new_pattern, key=lambda pattern: pattern.gap)
    return patterns


def _extend_pattern(
    base: PackingPattern, length: int, index: SumIndex
) -> PackingPattern:
    """Add chunks of ``length`` until a complement fills the gap or no more can be added.

    The extension applies to as many repeats of ``base`` as the available chunks allow.
    """
    gap, added = base.gap, Counter()
    while gap >= length and index.available[length]:
        index.take(length, 1)
        consumed = [length, *index.take_complement(gap - length)]
        added.update(consumed)
        gap -= sum(consumed)

    extra_repeats = min(
        base.repeats - 1,
        *(int(index.available[size]) // n for size, n in added.items()),
    )
    for size, count in added.items():
        index.take(size, extra_repeats * count)
    return PackingPattern(gap, base.pieces + added, extra_repeats + 1)

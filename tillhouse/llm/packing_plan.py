"""Plan the bin packing of pieces into sequences, using only a histogram of piece lengths.

Running time and plan size depend only on the sequence length: each step applies a combination of
lengths as many times as the counts allow, which exhausts or nearly exhausts one of them.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from math import comb
from operator import itemgetter
from typing import NamedTuple

import numpy as np

_MAX_COMPLEMENT_PIECES = 3
_EXACT_PATTERN_FRACTIONS = (1, 0.9, 0.7, 0.5, 0.25)


class PackingPattern(NamedTuple):
    """A sequence layout repeated ``sequences`` times. ``pieces`` maps each length to its count per sequence."""

    pieces: Counter[int]
    sequences: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Assign all pieces to patterns: exact fits for the longest pieces first, then best fit for the remainder.

    The last exact patterns consume short pieces that the remainder may need. If the plan exceeds the lower bound
    set by the total token count, it is retried with those patterns' pieces released to the best-fit pass.
    """
    exact_patterns = _find_exact_patterns(histogram, capacity)
    lower_bound = -(
        -sum(length * count for length, count in histogram.items()) // capacity
    )
    plans = []
    for fraction in _EXACT_PATTERN_FRACTIONS:
        selected_patterns = exact_patterns[: round(fraction * len(exact_patterns))]
        remaining = Counter(histogram)
        for pieces, num_sequences in selected_patterns:
            remaining.subtract(
                {length: copies * num_sequences for length, copies in pieces.items()}
            )
        plans.append(selected_patterns + _best_fit_decreasing(remaining, capacity))
        if _count_sequences(plans[-1]) == lower_bound:
            break
    return min(plans, key=_count_sequences)


def _count_sequences(patterns: list[PackingPattern]) -> int:
    return sum(pattern.sequences for pattern in patterns)


def _find_exact_patterns(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    index = _SubsetSumIndex(histogram, capacity)
    patterns = []
    for length in sorted(histogram, reverse=True):
        while index.counts[length] and (pieces := index.full_sequence_with(length)):
            patterns.append(PackingPattern(pieces, index.consume(pieces)))
        if index.counts[length]:
            index.consume(Counter([length]))
    return patterns


class _SubsetSumIndex:
    """Counts of the available pieces, with a subset-sum table for singles, pairs and triples of their lengths.

    ``_ways[n, total]`` is the number of ways to write ``total`` as a sum of ``n`` available lengths, so
    one lookup tells whether a gap has a complement.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self._capacity = capacity
        self.counts = Counter(histogram)
        self._ways = np.zeros((_MAX_COMPLEMENT_PIECES + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length in histogram:
            self._ways += self._ways_using(length)

    def full_sequence_with(self, length: int) -> Counter[int] | None:
        """Find an exact fit with as few pieces of ``length`` as possible plus up to three more, or return None."""
        min_copies = max(1, -(-self._capacity // length) - _MAX_COMPLEMENT_PIECES)
        for copies in range(
            min_copies, min(self.counts[length], self._capacity // length) + 1
        ):
            for size in range(_MAX_COMPLEMENT_PIECES + 1):
                for complement in self._complements(
                    self._capacity - copies * length, size
                ):
                    pieces = Counter(complement) + Counter({length: copies})
                    if self._times_in_stock(pieces):
                        return pieces
        return None

    def consume(self, pieces: Counter[int]) -> int:
        """Remove a combination as many times as the counts allow, and return the number of repetitions."""
        repetitions = self._times_in_stock(pieces)
        for length, copies in pieces.items():
            self.counts[length] -= repetitions * copies
            if not self.counts[length]:
                for size in range(1, _MAX_COMPLEMENT_PIECES + 1):
                    self._ways[size] -= self._ways_using(length)[size]
        return repetitions

    def _times_in_stock(self, pieces: Counter[int]) -> int:
        return min(self.counts[length] // copies for length, copies in pieces.items())

    def _complements(self, gap: int, size: int) -> Iterator[tuple[int, ...]]:
        """Yield tuples of ``size`` lengths summing to ``gap``, most even first to save short pieces for small gaps."""
        if not self._ways[size, gap]:
            return
        if size == 0:
            yield ()
            return
        candidates = np.arange(gap // size, 0, -1)
        for length in candidates[
            self._ways[1, candidates] * self._ways[size - 1, gap - candidates] > 0
        ].tolist():
            for other_lengths in self._complements(gap - length, size - 1):
                yield length, *other_lengths

    def _ways_using(self, length: int) -> np.ndarray:
        """Count the sums that include ``length``, applying the binomial theorem to shorter sums that exclude it."""
        ways = np.zeros_like(self._ways)
        for size in range(1, _MAX_COMPLEMENT_PIECES + 1):
            for copies in range(1, min(size, self._capacity // length) + 1):
                ways[size, copies * length :] += (
                    comb(size, copies) * self._ways[size - copies, : -copies * length]
                )
        return ways


def _best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Run best-fit decreasing bin packing, processing identical sequences as a group."""
    patterns_by_gap: list[tuple[int, PackingPattern]] = [
        (capacity, PackingPattern(Counter(), sum(histogram.values())))
    ]
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            gap, (pieces, num_sequences) = patterns_by_gap.pop(
                bisect_left(patterns_by_gap, length, key=itemgetter(0))
            )
            copies = min(gap // length, remaining)
            num_extended = min(num_sequences, remaining // copies)
            remaining -= num_extended * copies
            extended_pattern = PackingPattern(
                pieces + Counter({length: copies}), num_extended
            )
            insort(
                patterns_by_gap,
                (gap - copies * length, extended_pattern),
                key=itemgetter(0),
            )
            if num_extended < num_sequences:
                insort(
                    patterns_by_gap,
                    (gap, PackingPattern(pieces, num_sequences - num_extended)),
                    key=itemgetter(0),
                )
    return [pattern for _, pattern in patterns_by_gap if pattern.pieces]

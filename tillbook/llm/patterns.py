"""Plan sequence packing from a length histogram using non-negative least squares.

See Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). Lengths are rounded
into buckets, all short patterns of buckets that fill a sequence are enumerated, and their repeat
counts are fitted to the histogram. The cost depends on the sequence length, not on the number of pieces.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from math import inf
from typing import NamedTuple

import numpy as np

N_LENGTH_BUCKETS = 128

# Maximum pieces per pattern: for any mix of length buckets, and for one repeated bucket plus a filler.
MAX_MIXED_PIECES = 4
MAX_REPEATED_PIECES = 16

# Candidate limits on the fraction of padding allowed in a sequence built from a pattern.
PADDING_LIMITS = (1, 1 / 128, 1 / 512, 0)


class Layout(NamedTuple):
    """The piece counts by length for one sequence, and the number of sequences that use them."""

    repeats: int
    pieces: Counter[int]


def plan_layouts(histogram: Mapping[int, int], capacity: int) -> list[Layout]:
    """Plan layouts that hold exactly the pieces in the length ``histogram``, without exceeding ``capacity``.

    The fitted patterns are first filled with actual lengths, up to their rounded counts. The residual pieces
    are packed longest first, filling each gap with the best-fitting piece. Sequences left with too much padding
    by rounding are repacked with the residuals, using whichever of the ``PADDING_LIMITS`` gives the fewest sequences.
    """
    n_buckets = min(capacity, N_LENGTH_BUCKETS)
    unplaced, layouts = _UnplacedPieces(histogram, capacity), []
    for pattern, repeats in fit_patterns(histogram, capacity, n_buckets):
        # Leave the last slot to best fit, which absorbs the slack from rounding the other lengths.
        max_lengths = [
            ((2 * size + 1) * capacity - 1) // (2 * n_buckets) for size in pattern[:-1]
        ]
        layouts += unplaced.fill(max_lengths, repeats)
    plans = (
        _repack_residuals(layouts, unplaced.counts, capacity, limit * capacity)
        for limit in PADDING_LIMITS
    )
    return min(plans, key=lambda plan: sum(layout.repeats for layout in plan))


def fit_patterns(
    histogram: Mapping[int, int], capacity: int, n_buckets: int
) -> list[tuple[tuple[int, ...], int]]:
    """Return the length-bucket patterns that best fit ``histogram``, longest first, with their counts rounded down."""
    bucket_counts = np.zeros(n_buckets + 1)
    for length, count in histogram.items():
        bucket_counts[(2 * length * n_buckets + capacity) // (2 * capacity)] += count
    nonempty_buckets = set(np.flatnonzero(bucket_counts).tolist())
    # The last bucket of a pattern may be empty, in which case it represents padding.
    patterns = sorted(
        {
            pattern
            for pattern in _candidate_patterns(n_buckets)
            if nonempty_buckets.issuperset(pattern[:-1])
        },
        reverse=True,
    )
    packing_matrix = np.zeros((n_buckets + 1, len(patterns)))
    column_indices = np.repeat(
        np.arange(len(patterns)), [len(pattern) for pattern in patterns]
    )
    np.add.at(
        packing_matrix,
        ([size for pattern in patterns for size in pattern], column_indices),
        1,
    )
    # Weight residuals by token count, so a surplus or shortage of short pieces matters little.
    token_weights = np.arange(n_buckets + 1)
    repeats = np.floor(
        non_negative_least_squares(
            packing_matrix * token_weights[:, None], bucket_counts * token_weights
        )
        + 1e-6
    )
    return [(patterns[i], int(repeats[i])) for i in np.flatnonzero(repeats)]


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Find the x >= 0 that minimises ``||matrix @ x - target||``, using the Lawson-Hanson active-set method."""
    norms = np.linalg.norm(matrix, axis=0)
    passive_set = np.empty(0, int)
    values = np.empty(0)
    # The method takes about one iteration per row. The limit only guards against cycling on rounding errors.
    for _ in range(30 * len(target)):
        gains = (target - matrix[:, passive_set] @ values) @ matrix / norms
        gains[passive_set] = 0
        if gains.max() <= 1e-10 * np.linalg.norm(target):
            break
        passive_set = np.append(passive_set, gains.argmax())
        values = np.append(values, 0.0)
        while (
            (solution := np.linalg.lstsq(matrix[:, passive_set], target, rcond=None)[0])
            < 0
        ).any():
            step_sizes = np.divide(
                values,
                values - solution,
                out=np.full(len(solution), inf),
                where=solution < 0,
            )
            values = values + step_sizes.min() * (solution - values)
            passive_set = np.delete(passive_set, step_sizes.argmin())
            values = np.delete(values, step_sizes.argmin())
        values = solution
    return np.bincount(passive_set, values, matrix.shape[1])


def _repack_residuals(
    layouts: list[Layout], unplaced: Counter[int], capacity: int, max_padding: float
) -> list[Layout]:
    """Keep the ``layouts`` with at most ``max_padding``, and repack the rest together with the ``unplaced`` pieces."""
    dense_layouts, residuals = [], +unplaced
    for layout in layouts:
        if capacity - sum(layout.pieces.elements()) <= max_padding:
            dense_layouts.append(layout)
        else:
            residuals.update(
                {
                    length: count * layout.repeats
                    for length, count in layout.pieces.items()
                }
            )
    return [*dense_layouts, *_UnplacedPieces(residuals, capacity).fill([], inf)]


def _candidate_patterns(size: int) -> Iterator[tuple[int, ...]]:
    yield from _integer_partitions(size, MAX_MIXED_PIECES, size)
    for repeats in range(MAX_MIXED_PIECES, MAX_REPEATED_PIECES):
        for piece_size in range(1, (size - 1) // repeats + 1):
            yield tuple(
                sorted(
                    [piece_size] * repeats + [size - repeats * piece_size], reverse=True
                )
            )


def _integer_partitions(
    total: int, max_parts: int, max_value: int
) -> Iterator[tuple[int, ...]]:
    """Yield the partitions of ``total`` into at most ``max_parts`` non-increasing parts, none above ``max_value``."""
    if total <= max_value:
        yield (total,)
    for first in range(-(-total // max_parts), min(max_value, total - 1) + 1):
        yield from (
            (first, *rest)
            for rest in _integer_partitions(total - first, max_parts - 1, first)
        )


class _UnplacedPieces:
    """Counts by length of the pieces not yet assigned to a sequence."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.counts = Counter(histogram)
        self.lengths = sorted(histogram)
        self.capacity = capacity

    def fill(
        self, max_lengths: Sequence[int], max_sequences: float
    ) -> Iterator[Layout]:
        """Fill up to ``max_sequences`` sequences, limiting the leading pieces of each to ``max_lengths``."""
        while max_sequences and self.lengths:
            pieces = self._one_sequence(max_lengths)
            extra_repeats = min(
                max_sequences - 1,
                *(self.counts[length] // count for length, count in pieces.items()),
            )
            for length, count in pieces.items():
                self._take(length, count * extra_repeats)
            max_sequences -= 1 + extra_repeats
            yield Layout(1 + extra_repeats, pieces)

    def _one_sequence(self, max_lengths: Sequence[int]) -> Counter[int]:
        pieces, free_space = Counter(), self.capacity
        for limit in max_lengths:
            if length := self._best_fit(min(limit, free_space)):
                pieces[length] += self._take(length, 1)
                free_space -= length
        while length := self._best_fit(free_space):
            count = self._take(length, min(free_space // length, self.counts[length]))
            pieces[length] += count
            free_space -= length * count
        return pieces

    def _best_fit(self, max_length: int) -> int | None:
        index = bisect_right(self.lengths, max_length)
        return self.lengths[index - 1] if index else None

    def _take(self, length: int, count: int) -> int:
        self.counts[length] -= count
        if count and not self.counts[length]:
            del self.lengths[bisect_right(self.lengths, length) - 1]
        return count

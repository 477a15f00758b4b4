"""HyperMinHash sketches for sets of 64-bit hashes.

See Yu and Weber, "HyperMinHash: MinHash in LogLog space" (2017). The prefix of a hash selects a bucket.
Each bucket's minimum hash is stored in a 16-bit register in floating-point style: the number of leading
zeros after the prefix, plus a short mantissa. A register value of 0 marks an empty bucket.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tillbook.llm.batches import GOLDEN_GAMMA, find_run_starts, splitmix64

# Number of hash bits a double can represent exactly. This also bounds the leading-zero count.
_EXACT_BITS = 53

# A pair is pruned only if its estimate is this many standard errors below the threshold.
STD_ERROR_MARGIN = 6


@dataclass(frozen=True)
class HyperMinHash:
    """Sketch configuration: ``2**bucket_bits`` registers, each with a mantissa of ``mantissa_bits`` bits.

    LSH bands are as long as possible while keeping the false negative probability at most ``max_miss`` for
    a pair exactly at the threshold. That probability drops sharply for more similar pairs.
    """

    bucket_bits: int = 8
    mantissa_bits: int = 10
    max_miss: float = 5e-6

    def __post_init__(self):
        if not (4 <= self.bucket_bits <= 12 and 0 <= self.mantissa_bits <= 10):
            raise ValueError(
                "A sketch takes 4 to 12 bucket bits and at most 10 mantissa bits."
            )

    @property
    def n_buckets(self) -> int:
        """The number of registers."""
        return 2**self.bucket_bits

    def band_rows(self, threshold: float) -> int:
        """Return the number of registers per LSH band."""
        valid_sizes = (
            n
            for n in range(1, 33)
            if (1 - threshold**n) ** (self.n_buckets // n) <= self.max_miss
        )
        return max(valid_sizes, default=1)

    def sketches(
        self, set_indices: np.ndarray, hashes: np.ndarray, n_sets: int
    ) -> np.ndarray:
        """Build one row of registers per set. Each set's ``hashes`` must be sorted in ascending order."""
        buckets = (hashes >> np.uint64(64 - self.bucket_bits)).astype(np.intp)
        min_indices = find_run_starts(set_indices, buckets)
        suffixes = hashes[min_indices] << np.uint64(self.bucket_bits) >> np.uint64(
            64 - _EXACT_BITS
        ) | np.uint64(1)
        fractions, exponents = np.frexp(suffixes.astype(np.float64))
        mantissas = ((2 * fractions - 1) * 2**self.mantissa_bits).astype(np.int32)
        registers = np.zeros((n_sets, self.n_buckets), np.uint16)
        registers[set_indices[min_indices], buckets[min_indices]] = (
            1 + _EXACT_BITS - exponents
        ) << self.mantissa_bits | mantissas
        return registers

    def band_keys(self, sketches: np.ndarray, threshold: float) -> np.ndarray:
        """Hash each LSH band of each sketch.

        Short texts would all collide on their empty buckets, so sketches are densified first: each empty bucket
        copies a non-empty bucket's register, chosen in a priority order shared by all sketches.
        """
        source_buckets = np.zeros(sketches.shape, np.intp)
        for sources, sketch in zip(source_buckets, sketches):
            if sketch.any():
                sources[:] = self._preferences[sketch != 0].min(axis=0) % self.n_buckets
        densified = (
            source_buckets << 16 | np.take_along_axis(sketches, source_buckets, axis=1)
        ).astype(np.uint64)
        n_rows = self.band_rows(threshold)
        n_bands = self.n_buckets // n_rows
        keys = splitmix64(np.arange(n_bands))
        for row in range(n_rows):
            keys = (
                keys + densified[:, row * n_bands : (row + 1) * n_bands]
            ) * GOLDEN_GAMMA
        return keys.view(np.int64)

    def estimates(
        self, sketches: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return pairwise Jaccard estimates for non-empty sets, and the number of buckets used for each estimate.

        Different hashes can produce the same register. If disjoint sets with the same union and ratio of ``sizes``
        have a bucket collision rate e, the match rate is about J + e (1 - J²), which is solved for J.
        """
        is_empty = (sketches == 0).astype(np.float32)
        n_both_empty = is_empty @ is_empty.T
        n_used = self.n_buckets - n_both_empty
        n_matching = _count_equal_registers(sketches) - n_both_empty
        sizes = sizes.astype(np.float32)
        size_balance = 4 * np.outer(sizes, sizes) / np.add.outer(sizes, sizes) ** 2
        collision_rate = (
            size_balance * self._collision_shares[n_used.astype(np.int16) - 1]
        )
        excess_match_rate = n_matching / n_used - collision_rate
        return (
            2
            * excess_match_rate
            / (1 + np.sqrt(1 - 4 * collision_rate * excess_match_rate)),
            n_used,
        )

    def may_link(
        self, sketches: np.ndarray, sizes: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Return a mask of candidate pairs whose similarity may reach ``threshold``, allowing for estimation error."""
        estimates, n_used = self.estimates(sketches, sizes)
        return (
            estimates
            >= threshold
            - STD_ERROR_MARGIN * np.sqrt(threshold * (1 - threshold) / n_used)
            - 1 / n_used
        )

    @cached_property
    def _collision_shares(self) -> np.ndarray:
        """Expected collision rates for two disjoint, equal-sized sets, by number of occupied buckets (1, 2, ...)."""
        occupancy = (np.arange(self.n_buckets) + 0.5) / self.n_buckets
        survival_probs = np.power.outer(
            np.sqrt(1 - occupancy), 0.5 ** np.arange(_EXACT_BITS + 1)
        )
        same_exponent_probs = (np.diff(survival_probs) ** 2).sum(axis=1)
        return (same_exponent_probs / 2**self.mantissa_bits / occupancy).astype(
            np.float32
        )

    @cached_property
    def _preferences(self) -> np.ndarray:
        """Random densification ranks per (source, target) bucket pair, with the source index in the low bits."""
        source_buckets = np.arange(self.n_buckets, dtype=np.uint32)
        ranks = (
            splitmix64(np.arange(self.n_buckets**2))
            .astype(np.uint32)
            .reshape(self.n_buckets, -1)
            | 1
        )
        np.fill_diagonal(ranks, 0)
        return ranks << self.bucket_bits | source_buckets[:, None]


def _count_equal_registers(sketches: np.ndarray) -> np.ndarray:
    """Count the buckets with equal registers for each pair of sketches."""
    counts = np.empty((len(sketches),) * 2, np.float32)
    for row, sketch in enumerate(sketches):
        match_flags = (sketches[row:] == sketch).view(np.uint64)
        counts[row, row:] = counts[row:, row] = np.bitwise_count(match_flags).sum(
            axis=1, dtype=np.uint16
        )
    return counts

"""Document fingerprinting with one-permutation MinHash.

Each shingle is hashed once. The hash selects a bin, and each bin keeps its minimum hash (Li, Owen and
Zhang, "One Permutation Hashing", 2012). An empty bin is filled from the first non-empty bin in its own probe
sequence (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017).
Only a few low-order bits of each bin are stored (Li and König, "b-Bit Minwise Hashing", 2010).
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from tillbook.llm.batches import map_texts, splitmix64, hash_shingles
from tillbook.llm.expressions import total

_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class MinHash:
    """MinHash configuration: ``bins`` bins of ``bits`` bits each, over shingles of ``width`` words.

    The default uses 128 bytes and estimates Jaccard similarity with a standard error of about 0.03.
    """

    bins: int = 256
    bits: int = 4
    width: int = 5

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8, 16, 32)
            or self.bins < 1
            or self.bins * self.bits % 64
        ):
            raise ValueError(
                "The bins must fill whole 64-bit words, at 1, 2, 4, 8, 16 or 32 bits each."
            )

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of the full text as an array of 64-bit words."""
        return map_texts(
            partial(_compute_fingerprints, self.bins, self.bits, self.width),
            text,
            "array<bigint>",
        )

    def similarity(self, left: str, right: str) -> Column:
        """Estimate Jaccard similarity (0 to 1) from two fingerprints, correcting for random collisions."""
        any_bit_differs = " | ".join(
            f"shiftrightunsigned(a ^ b, {bit})" for bit in range(self.bits)
        )
        low_bit_mask = np.uint64(
            sum(1 << bit for bit in range(0, 64, self.bits))
        ).astype(np.int64)
        n_mismatches = total(
            f"zip_with({left}, {right}, (a, b) -> bit_count(({any_bit_differs}) & {low_bit_mask}L))"
        )
        estimate = expr(f"1 - {n_mismatches} / {self.bins * (1 - 0.5**self.bits)}D")
        return when(estimate < 0, 0.0).otherwise(estimate)


def with_fingerprints(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``, without a shuffle.

    The fingerprint depends only on the text's shingle set, so duplicate rows get the same value and nulls in
    other columns have no effect. Null, empty and blank texts share one fingerprint. Long texts are not
    truncated, and empty input produces empty output.
    """
    return docs.withColumn("fingerprint", minhash.fingerprint("text"))


def fingerprint_to_hex(fingerprint: str) -> Column:
    """Format a fingerprint as a lowercase hexadecimal string."""
    return expr(
        f"lower(array_join(transform({fingerprint}, word -> lpad(hex(word), 16, '0')), ''))"
    )


def _compute_fingerprints(
    bins: int, bits: int, width: int, texts: pa.Array
) -> pa.Array:
    doc_indices, hashes = hash_shingles(texts, width)
    min_hashes = np.full((len(texts), bins), _EMPTY_BIN)
    np.minimum.at(
        min_hashes.reshape(-1),
        doc_indices * bins + ((hashes >> 32) * bins >> 32).astype(np.int64),
        hashes,
    )
    min_hashes[(min_hashes == _EMPTY_BIN).all(axis=1)] = 0
    # Mix in the bin index so that bins densified from the same hash do not have correlated collisions.
    low_bits = splitmix64(
        _densify(min_hashes) ^ splitmix64(np.arange(bins))
    ) & np.uint64(2**bits - 1)
    words = np.bitwise_or.reduce(
        low_bits.reshape(-1, 64 // bits) << np.arange(0, 64, bits, dtype=np.uint64),
        axis=1,
    )
    return pa.ListArray.from_arrays(
        np.arange(0, len(words) + 1, bins * bits // 64), words.view(np.int64)
    )


def _densify(min_hashes: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first originally non-empty bin in its probe sequence."""
    bins = min_hashes.shape[1]
    dense, probes = min_hashes.copy(), np.arange(bins)
    rows, cols = np.nonzero(min_hashes == _EMPTY_BIN)
    while len(rows):
        probed_hashes = min_hashes[
            rows, (splitmix64(probes) % bins).astype(np.int64)[cols]
        ]
        dense[rows, cols] = probed_hashes
        still_empty = probed_hashes == _EMPTY_BIN
        rows = rows[still_empty]
        cols = cols[still_empty]
        probes = probes + bins
    return dense

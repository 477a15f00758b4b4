"""Hilbert curve sort keys for any number of dimensions.

See Skilling, "Programming the Hilbert curve" (2004). Consecutive cells on the curve are adjacent in
space, so a contiguous key range has a small bounding box.
"""

import numpy as np


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Encode each row of coordinates, all below ``2**bits``, as a byte key that sorts in Hilbert order."""
    axes = coords.T.astype(np.uint32, order="C")
    bit_masks = [np.uint32(1 << bit) for bit in reversed(range(bits))]
    for mask in bit_masks[:-1]:
        for axis in axes:
            is_bit_set = axis & mask != 0
            swap_bits = np.where(is_bit_set, 0, (axes[0] ^ axis) & mask - 1)
            axes[0] ^= np.where(is_bit_set, mask - 1, swap_bits)
            axis ^= swap_bits
    gray_code_bits = np.vstack([axes & mask != 0 for mask in bit_masks])
    return np.packbits(np.logical_xor.accumulate(gray_code_bits).T, axis=1)

"""Hilbert curve indexing. Skilling, "Programming the Hilbert curve" (2004)."""

from __future__ import annotations

import numpy as np


def hilbert_keys(points: np.ndarray, n_bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of grid coordinates, with `n_bits` bits per axis."""
    axes = points.T.astype(np.int64, order="C")
    keys = np.zeros(len(points), np.int64)
    for level in reversed(range(n_bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            bit = axis >> level & 1
            # The bits, read level by level, are the Gray code of the key.
            keys = keys << 1 | (keys & 1) ^ bit
            # Reorient the lower bits: a 1 reflects the first axis, a 0 swaps it with this axis.
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - bit)
            axes[0] ^= swap_mask | low_mask * bit
            axis ^= swap_mask
    return keys

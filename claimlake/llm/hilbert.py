"""Hilbert curve indexing, based on Skilling, "Programming the Hilbert curve" (2004)."""

from __future__ import annotations

import numpy as np


def compute_hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each grid cell. Cells with consecutive keys are adjacent.

    Args:
        cells: One row per cell, with coordinates from 0 to ``2**bits - 1``.
        bits: Number of bits per coordinate. The total across all axes must not exceed 63.
    """
    axes = cells.T.astype(np.int64, order="C")
    if len(axes) * bits > 63:
        raise ValueError(
            f"{len(axes)} coordinates of {bits} bits do not fit into one key"
        )

    # From the highest bit down, reflect and rotate the lower bits into their block's orientation.
    for level in reversed(range(1, bits)):
        low_mask = 2**level - 1
        for axis in axes:
            in_upper_half = (axis >> level) & 1
            swap_mask = (axes[0] ^ axis) & (low_mask * (1 - in_upper_half))
            axes[0] ^= swap_mask | (low_mask * in_upper_half)
            axis ^= swap_mask

    # Interleave the bits and decode the resulting Gray code to get the key.
    keys = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = (keys << 1) | ((keys ^ (axis >> level)) & 1)
    return keys

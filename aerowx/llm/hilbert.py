"""Positions along a Hilbert curve for many points at once."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The position of each point on the Hilbert curve through its grid.

    ``cells`` has one row per point and one column per axis, each coordinate
    from 0 to ``2**bits - 1``; axes times bits may be 63 at most. Neighbours on
    the curve differ by one step along one axis. The coordinates are turned
    into Gray-coded axes from the coarsest bit to the finest (Skilling, 2004),
    then their bits interleave into one number.
    """
    axes = cells.astype(np.int64).T.copy()
    n = len(axes)
    for level in range(bits - 1, 0, -1):
        high, low = 1 << level, (1 << level) - 1
        for i in range(n):
            turned = (axes[i] & high) != 0
            swap = np.where(turned, 0, (axes[0] ^ axes[i]) & low)
            axes[0] ^= np.where(turned, low, swap)
            axes[i] ^= swap
    for i in range(1, n):
        axes[i] ^= axes[i - 1]
    flips = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] & (1 << level), (1 << level) - 1, 0)
    axes ^= flips
    keys = np.zeros_like(axes[0])
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (axis >> level & 1)
    return keys

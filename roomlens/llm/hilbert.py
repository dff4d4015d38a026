"""Position of points along a Hilbert curve through a cube of any dimension."""

from __future__ import annotations

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Curve positions of integer grid cells, one row each with coordinates below 2^bits.

    Cells that follow one another on the curve are neighbours in the grid.  Rows times
    bits may not exceed 63, so that a key fits a signed long.
    """
    axes = [column.astype(np.uint64) for column in cells.T]
    one = np.uint64(1)
    for bit in range(bits - 1, 0, -1):
        high, low = np.uint64(1 << bit), np.uint64((1 << bit) - 1)
        for k, axis in enumerate(axes):
            turned = (axis & high) != 0
            swapped = np.where(turned, np.uint64(0), (axes[0] ^ axis) & low)
            axes[0] = np.where(turned, axes[0] ^ low, axes[0] ^ swapped)
            if k:
                axes[k] = axis ^ swapped
    for k in range(1, len(axes)):
        axes[k] = axes[k] ^ axes[k - 1]
    flips = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where((axes[-1] >> np.uint64(bit)) & one == one, np.uint64((1 << bit) - 1), np.uint64(0))
    keys = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << one) | (((axis ^ flips) >> np.uint64(bit)) & one)
    return keys.astype(np.int64)

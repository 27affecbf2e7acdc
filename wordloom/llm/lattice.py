"""The E8 lattice: nearest points in eight dimensions."""

from __future__ import annotations

import numpy as np


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even sum, for each row of eight coordinates."""
    rounded = np.rint(x)
    rest = x - rounded
    worst = np.abs(rest).argmax(axis=1)[:, None]
    step = np.where(np.take_along_axis(rest, worst, 1) < 0, -1.0, 1.0)
    odd = rounded.sum(axis=1, keepdims=True) % 2
    np.put_along_axis(rounded, worst, np.take_along_axis(rounded, worst, 1) + step * odd, 1)
    return rounded


def nearest_points(x: np.ndarray) -> np.ndarray:
    """Nearest E8 points of each row: all integers or all halves of odd ones, with an even sum."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)

"""Largest eigenvalues of a covariance matrix by contour integration, none of them missed.

1. *Inertia*: the signs of the pivots of ``matrix - shift`` tell how many eigenvalues lie
   above ``shift``. Halving the range until the counts fit gives short intervals that hold a
   few eigenvalues each.
2. *Contour*: around an interval, the solutions of complex shifted systems are added up at
   the nodes of a quadrature rule. This keeps what belongs to the eigenvalues inside and
   fades out the rest.
3. *Rayleigh-Ritz*: the matrix, restricted to these solutions, has the eigenpairs of the
   interval. Their number has to match the inertia counts.

The matrix has the dimensions of an embedding, however many embeddings there are.
"""

from __future__ import annotations

import numpy as np

NODES = 8
# Eigenvalues that one contour encloses, except where they lie too close to be parted.
INSIDE = 4
_EPSILON = np.finfo(float).eps
# A pivot of two rows is taken where single ones would lose accuracy.
_SINGLE = (1 + 17**0.5) / 8


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of the symmetric ``matrix`` are greater than ``shift``."""
    left = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(left):
        size = np.abs(left)
        row, other = divmod(int(size.argmax()), len(left))
        top = int(size.diagonal().argmax())
        if not size[row, other]:
            break
        if size[top, top] >= _SINGLE * size[row, other]:
            pivot = [top]
            above += int(left[top, top] > 0)
        else:
            # One eigenvalue of such a block is positive and one is negative.
            pivot = [row, other]
            above += 1
        rest = np.delete(np.arange(len(left)), pivot)
        side = left[np.ix_(rest, pivot)]
        left = left[np.ix_(rest, rest)] - side @ np.linalg.solve(left[np.ix_(pivot, pivot)], side.T)
    return above


def intervals(matrix: np.ndarray, count: int) -> list[tuple[float, float, int]]:
    """Ranges that hold the ``count`` largest eigenvalues, with the number in each.

    The last range holds more than asked for if the eigenvalues there are equal but for rounding.
    """
    high = float(np.abs(matrix).sum(axis=1).max()) * 1.01
    narrow = 16 * _EPSILON * high
    low, below = -narrow, high
    while (held := eigenvalues_above(matrix, low)) != count and below - low > narrow:
        middle = (low + below) / 2
        if eigenvalues_above(matrix, middle) >= count:
            low = middle
        else:
            below = middle
    found, waiting = [], [(low, high, held, 0)]
    while waiting:
        low, high, over_low, over_high = waiting.pop()
        if over_low - over_high > INSIDE and high - low > narrow:
            middle = (low + high) / 2
            over_middle = eigenvalues_above(matrix, middle)
            waiting += [(low, middle, over_low, over_middle), (middle, high, over_middle, over_high)]
        elif over_low > over_high:
            found.append((low, high, over_low - over_high))
    return found


def enclosed(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """Columns that span the eigenvectors of the ``count`` eigenvalues between ``low`` and ``high``."""
    centre, radius = (low + high) / 2, (high - low) / 2
    turns = np.exp(1j * np.pi * (np.arange(NODES) + 0.5) / NODES)
    identity = np.eye(len(matrix))
    close = 64 * _EPSILON * np.abs(matrix).sum(axis=1).max()
    random = np.random.default_rng(len(matrix))
    width = min(len(matrix), 2 * count + 4)
    basis = random.normal(size=(len(matrix), width))
    while True:
        for _ in range(12):
            kept = sum((turn * np.linalg.solve((centre + radius * turn) * identity - matrix, basis)).real for turn in turns)
            basis = np.linalg.qr(kept)[0]
            values, vectors = np.linalg.eigh(basis.T @ matrix @ basis)
            basis = basis @ vectors
            inside = np.argsort(np.abs(values - centre), kind="stable")[:count]
            errors = matrix @ basis[:, inside] - basis[:, inside] * values[inside]
            if np.abs(errors).max() <= close:
                return basis[:, inside]
        if width == len(matrix):
            return basis[:, inside]
        # Many eigenvalues just outside: give them room, in the end all there is.
        width = min(len(matrix), 2 * width)
        basis = np.hstack([basis, random.normal(size=(len(matrix), width - basis.shape[1]))])


def largest_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance matrix, falling, and their unit vectors as columns.

    Eigenvalues that are zero but for rounding are left out, so there may be fewer.
    """
    matrix = (matrix + matrix.T) / 2
    scale = float(np.abs(matrix).max(initial=0))
    if not scale:
        return np.empty(0), np.empty((len(matrix), 0))
    matrix = matrix / scale
    count = min(count, eigenvalues_above(matrix, len(matrix) * 8 * _EPSILON * np.trace(matrix)))
    found = np.hstack([enclosed(matrix, *part) for part in intervals(matrix, count)])
    # Vectors of neighbouring intervals are at right angles to each other only after this.
    basis = np.linalg.qr(found)[0]
    values, vectors = np.linalg.eigh(basis.T @ matrix @ basis)
    order = np.argsort(-values, kind="stable")[:count]
    return values[order] * scale, basis @ vectors[:, order]

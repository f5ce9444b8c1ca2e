"""Largest eigenpairs of a symmetric matrix by contour integration (the FEAST method).

The spectrum is cut into intervals with a bounded number of eigenvalues. For
each, a contour round the interval turns random vectors into the subspace of
its eigenvectors: the integral of (z - A)^-1 Y, by quadrature, needs one solve
per node. Rayleigh-Ritz extracts the pairs, and both steps repeat until they
are exact. The inertia of A - s, the number of positive pivots of its
factorisation, counts the eigenvalues above s, so none is missed.
"""

from __future__ import annotations

import numpy as np

#: Quadrature nodes on the upper half of the contour, rounds before an interval is halved, and eigenvalues aimed at per interval.
NODES = 8
ROUNDS = 12
PER_INTERVAL = 24


def count_above(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues above ``shift``, by Sylvester's law of inertia.

    Symmetric elimination without exchanging rows; a pivot too small to
    divide by moves the shift by a rounding error instead.
    """
    scale = max(np.abs(matrix).max(), np.finfo(float).tiny)
    for attempt in range(1, 60):
        rest = matrix - shift * np.eye(len(matrix))
        above = 0
        for i in range(len(rest)):
            pivot = rest[i, i]
            if abs(pivot) <= 1e-13 * scale:
                break
            above += pivot > 0
            column = rest[i + 1 :, i]
            rest[i + 1 :, i + 1 :] -= np.outer(column, column / pivot)
        else:
            return above
        shift += attempt * 1e-14 * scale
    raise ArithmeticError(f"No stable factorisation near {shift}")


def _pairs_between(matrix: np.ndarray, low: float, high: float, above_low: int, above_high: int) -> tuple[np.ndarray, np.ndarray]:
    """All eigenvalues in (low, high) with their vectors, in rising order.

    ``above_low`` and ``above_high`` are the numbers of eigenvalues above the
    two ends. The contour tells eigenvalues apart by their distance in
    proportion to the interval, so one that converges slowly is halved.
    """
    size, count = len(matrix), above_low - above_high
    if not count:
        return np.zeros(0), np.zeros((size, 0))
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(0.5j * np.pi * (nodes + 1))
    width = min(size, count + max(8, count // 2))
    basis = np.random.default_rng(0).standard_normal((size, width))
    for _ in range(ROUNDS):
        projected = np.zeros((size, width))
        for turn, weight in zip(turns, weights):
            solved = np.linalg.solve((centre + radius * turn) * np.eye(size) - matrix, basis.astype(complex))
            projected += (weight / 2) * (radius * turn * solved).real
        basis = np.linalg.qr(projected)[0]
        values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ inner
        inside = (values > low) & (values < high)
        found, vectors = values[inside], basis[:, inside]
        error = np.abs(matrix @ vectors - vectors * found).max(initial=0)
        if len(found) == count and error <= 1e-13 * np.abs(matrix).max() * size:
            return found, vectors
    if not low < centre < high or radius <= 1e-14 * abs(centre):
        raise ArithmeticError(f"{len(found)} of {count} eigenvalues found between {low} and {high}")
    above = count_above(matrix, centre)
    lower, upper = _pairs_between(matrix, low, centre, above_low, above), _pairs_between(matrix, centre, high, above, above_high)
    return np.concatenate([lower[0], upper[0]]), np.concatenate([lower[1], upper[1]], axis=1)


def largest_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest positive eigenvalues in falling order, and their unit vectors as columns.

    Eigenvalues that rounding can't tell from zero are left out, so a matrix
    of low rank gives fewer. A group of equal eigenvalues stays in one interval.
    """
    size = len(matrix)
    top = np.abs(matrix).sum(axis=1).max(initial=0) * 1.01
    if not top:
        return np.zeros(0), np.zeros((size, 0))
    floor = top * 1e-12 * size
    wanted = min(count, count_above(matrix, floor))
    values, vectors = [], []
    high, done = top, 0
    while done < wanted:
        low, high_side, above_low = floor, high, count_above(matrix, floor)
        # Move the lower end up while it still leaves eigenvalues enough above it.
        target = min(wanted, done + PER_INTERVAL)
        while above_low > target and high_side - low > 1e-9 * top:
            middle = (low + high_side) / 2
            above = count_above(matrix, middle)
            if above >= target:
                low, above_low = middle, above
            else:
                high_side = middle
        found, basis = _pairs_between(matrix, low, high, above_low, done)
        values.append(found[::-1])
        vectors.append(basis[:, ::-1])
        high, done = low, above_low
    return np.concatenate(values)[:wanted], np.concatenate(vectors, axis=1)[:, :wanted]

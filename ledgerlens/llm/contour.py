"""Leading eigenvectors of a symmetric matrix by contour integration (the FEAST method).

The eigenvectors whose eigenvalues lie in an interval are what is left of a few
random vectors after projecting them with an integral of ``(zI - V)^-1`` around
the interval. A few nodes of a quadrature, each one complex linear solve, are
enough. Rayleigh-Ritz then separates the vectors. Where the eigenvalues lie is known from
the inertia of shifted matrices, so none is missed and intervals end in gaps.
"""

from __future__ import annotations

import numpy as np

GROUP = 8  # eigenvalues in one interval, unless more lie too close together
NODES = 8  # quadrature nodes on the upper half of a contour
ROUNDS = 40
PARTED = 4  # the gap below an interval's eigenvalues is at least this part of their spread


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues (Householder)."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = v @ v
        if size > 0:
            rest = a[k + 1:, k:]
            rest -= np.outer(v, 2 / size * (v @ rest))
            rest = a[k:, k + 1:]
            rest -= np.outer(rest @ v, 2 / size * v)
    return a.diagonal().copy(), a.diagonal(-1).copy()


def count_above(shift: float | np.ndarray, diagonal: np.ndarray, off: np.ndarray) -> np.ndarray:
    """Eigenvalues above each ``shift``: the positive pivots of the shifted matrix (Sylvester's law of inertia)."""
    tiny = np.finfo(float).tiny ** 0.5
    count, pivot = np.zeros(np.shape(shift), dtype=int), np.inf
    for d, o in zip(diagonal, np.concatenate(([0.0], off)), strict=True):
        pivot = d - shift - o * o / pivot
        pivot = np.where(np.abs(pivot) > tiny, pivot, -tiny)
        count += pivot > 0
    return count


def eigenvalues(diagonal: np.ndarray, off: np.ndarray, top: float) -> np.ndarray:
    """All eigenvalues, falling, each halved in from ``-top`` to ``top`` until only rounding is left."""
    place = np.arange(len(diagonal))
    low, high = np.full(len(place), -top), np.full(len(place), top)
    for _ in range(56):
        middle = (low + high) / 2
        above = count_above(middle, diagonal, off) > place
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return (low + high) / 2


def _group_end(values: np.ndarray, start: int, close: float) -> int:
    """Where the group of eigenvalues from ``start`` on ends.

    The gap after a group is wide for the group's own spread. Otherwise many
    eigenvalues just outside the contour would hardly be damped. Those less than
    ``close`` apart stay together.
    """
    gaps = np.append(values[start:-1] - values[start + 1:], np.inf)
    ends = np.flatnonzero(gaps > np.maximum(close, (values[start] - values[start:]) / PARTED)) + 1
    return start + int(max(ends[ends <= GROUP], default=ends[0]))


def eigenpairs_between(matrix: np.ndarray, low: float, high: float, count: int, known: np.ndarray
                       ) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high``, falling, and their unit vectors as columns.

    They are orthogonal to ``known``, eigenvectors of other intervals.
    """
    d = len(matrix)
    rng = np.random.default_rng(0)
    space = rng.normal(size=(d, min(d - known.shape[1], count + max(4, count // 2))))
    nodes, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(0.5j * np.pi * (nodes + 1))
    centre, radius, worst = (low + high) / 2, (high - low) / 2, np.inf
    for _ in range(ROUNDS):
        projected = np.zeros_like(space)
        for turn, weight in zip(turns, weights, strict=True):
            solved = np.linalg.solve((centre + radius * turn) * np.eye(d) - matrix, space.astype(complex))
            projected += 0.5 * weight * (radius * turn * solved).real
        basis, _ = np.linalg.qr(projected)
        basis, _ = np.linalg.qr(basis - known @ (known.T @ basis))
        values, mixed = np.linalg.eigh(basis.T @ matrix @ basis)
        space = basis @ mixed
        errors = np.linalg.norm(matrix @ space - space * values, axis=0)
        inside = (values > low) & (values <= high)
        before, worst = worst, errors[inside].max(initial=0.0)
        # Each round takes off digits of the error until only rounding is left.
        if inside.sum() == count and before / 2 <= worst <= 1e-10 * abs(matrix).max():
            return values[inside][::-1], space[:, inside][:, ::-1]
    raise ArithmeticError(f"{inside.sum()} of {count} eigenvalues found between {low} and {high}")


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest positive eigenvalues, ``count`` at most, and their unit vectors as columns.

    Eigenvalues below about ``1e-12`` of the largest count as zero.
    """
    top = float(abs(matrix).sum(axis=1).max(initial=0.0)) * 1.01  # no eigenvalue is larger
    places = eigenvalues(*tridiagonal(matrix), top) if top > 0 else np.zeros(0)
    count = min(count, int((places > 1e-12 * top).sum()))
    values, vectors, found = [np.zeros(0)], [np.zeros((len(matrix), 0))], 0
    while found < count:
        end = _group_end(places, found, 1e-11 * top)
        below = places[end] if end < len(places) else -top
        margin = (places[end - 1] - below) / 2
        e, v = eigenpairs_between(matrix, places[end - 1] - margin, places[found] + margin, end - found, np.hstack(vectors))
        values.append(e)
        vectors.append(v)
        found = end
    return np.concatenate(values)[:count], np.hstack(vectors)[:, :count]

"""Singular values and right singular vectors of a small matrix, by a bidiagonal form.

Householder reflections make the matrix bidiagonal.  The quotient-difference
algorithm with shifts (dqds, Fernando and Parlett) then finds every singular value
with a small relative error, however small the value is, and twisted
factorisations (Parlett and Dhillon) give its vector without iteration.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def reflection(x: np.ndarray) -> tuple[np.ndarray, float]:
    """Unit vector ``u`` and ``a`` such that ``x - 2 u (u . x)`` is ``a`` followed by zeros."""
    length = np.linalg.norm(x)
    if length == 0:
        return np.zeros_like(x), 0.0
    end = -np.copysign(length, x[0])
    u = x.copy()
    u[0] -= end
    return u / np.linalg.norm(u), end


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and the orthogonal ``right`` with ``matrix = U B right.T``, for a square matrix."""
    a, size = matrix.astype(float), len(matrix)
    right = np.eye(size)
    diagonal, above = np.zeros(size), np.zeros(max(0, size - 1))
    for k in range(size):
        u, diagonal[k] = reflection(a[k:, k])
        a[k:, k + 1:] -= 2 * np.outer(u, u @ a[k:, k + 1:])
        if k + 1 < size:
            u, above[k] = reflection(a[k, k + 1:])
            a[k + 1:, k + 1:] -= 2 * np.outer(a[k + 1:, k + 1:] @ u, u)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ u, u)
    return diagonal, above, right


def squared_values(q: np.ndarray, e: np.ndarray) -> np.ndarray:
    """Squares of the singular values of the bidiagonal matrix with squared entries ``q`` and ``e``, falling.

    Each sweep turns the entries into those of a matrix with the same squares less a shift, until an ``e`` vanishes
    and the matrix falls in two.  The shift is a lower bound of the least value left (Johnson); where rounding makes
    it too large, which shows as a negative entry, the sweep is done again without one.
    """
    found, work = [], [(q.tolist(), e.tolist(), 0.0)]
    while work:
        q, e, shifted = work.pop()
        cut = next((k for k, x in enumerate(e) if x <= EPS * EPS * (shifted + min(q[k], q[k + 1]))), None)
        if not e:
            found.append(q[0] + shifted)
        elif cut is not None:
            work += [(q[:cut + 1], e[:cut], shifted), (q[cut + 1:], e[cut + 1:], shifted)]
        else:
            beside = np.sqrt([0.0, *e, 0.0])
            bound = float((np.sqrt(q) - (beside[1:] + beside[:-1]) / 2).min())
            shift = bound * bound * (1 - 8 * EPS) if bound > 0 else 0.0
            swept = sweep(q, e, shift) or sweep(q, e, shift := 0.0)
            work.append((*swept, shifted + shift))
    return np.sort(found)[::-1]


def sweep(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One quotient-difference step, or None if ``shift`` exceeds the least value."""
    d, next_q, next_e = q[0] - shift, [], []
    for k, x in enumerate(e):
        if d < 0:
            return None
        total = d + x
        next_q.append(total)
        next_e.append(x * (q[k + 1] / total) if total else 0.0)
        d = d * (q[k + 1] / total) - shift if total else q[k + 1] - shift
    return None if d < 0 else ([*next_q, d], next_e)


def twisted(main: np.ndarray, side: np.ndarray, value: float) -> np.ndarray:
    """Unit eigenvector for ``value`` of the symmetric matrix with diagonal ``main`` and ``side`` beside it.

    Eliminations from the top and from the bottom meet in the row where the least is left over.
    """
    size, tiny = len(main), np.finfo(float).tiny ** 0.5
    down, up = np.empty(size), np.empty(size)
    down[0], up[-1] = main[0] - value, main[-1] - value
    for k in range(1, size):
        down[k] = main[k] - value - side[k - 1] ** 2 / (down[k - 1] or tiny)
        up[-k - 1] = main[-k - 1] - value - side[-k] ** 2 / (up[-k] or tiny)
    twist = int(np.argmin(np.abs(down + up - (main - value))))
    z = np.zeros(size)
    z[twist] = 1.0
    for k in range(twist - 1, -1, -1):
        z[k] = -side[k] * z[k + 1] / (down[k] or tiny)
    for k in range(twist + 1, size):
        z[k] = -side[k - 1] * z[k - 1] / (up[k] or tiny)
    return z / np.linalg.norm(z)


def apart(z: np.ndarray, others: np.ndarray, main: np.ndarray, side: np.ndarray, value: float) -> np.ndarray:
    """``z`` made orthogonal to the vectors of values that can't be told from ``value``, by inverse iteration."""
    shifted = np.diag(main - value * (1 + 4 * EPS)) + np.diag(side, 1) + np.diag(side, -1)
    start = np.random.default_rng(others.shape[1]).normal(size=len(z)) * 1e-3
    for extra in (start, 0.0, 0.0):
        z = z - others @ (others.T @ z) + extra
        z = np.linalg.solve(shifted, z - others @ (others.T @ z))
        z /= np.linalg.norm(z)
    z -= others @ (others.T @ z)
    return z / np.linalg.norm(z)


def right_vectors(matrix: np.ndarray, most: int, close: float = 1e-9) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` largest singular values of a square matrix and their right singular vectors, as columns.

    Values that are zero but for rounding are left out.  The bidiagonal form is cut where its superdiagonal
    vanishes, so equal values mostly fall into different blocks; those within ``close`` of each other in one
    block get orthogonal vectors that span the right space.
    """
    diagonal, above, right = bidiagonalise(matrix)
    scale = max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0))
    if not scale:
        return np.zeros(0), np.zeros((len(matrix), 0))
    diagonal, above, found = diagonal / scale, above / scale, []
    for block in np.split(np.arange(len(diagonal)), np.flatnonzero(np.abs(above) <= EPS) + 1):
        d, e = diagonal[block], above[block[:-1]]
        main, side = d**2 + np.append(0, e**2)[:len(d)], d[:-1] * e
        values, basis = squared_values(d * d, e * e), np.zeros((len(d), 0))
        for n, value in enumerate(values[values > (EPS * len(matrix)) ** 2]):
            z = twisted(main, side, value)
            near = basis[:, values[:n] - value <= close * value]
            if near.shape[1]:
                z = apart(z, near, main, side, value)
            basis = np.column_stack([basis, z])
            found.append((value, right[:, block] @ z))
    found.sort(key=lambda pair: -pair[0])
    found = [(value, z) for value, z in found if value > (EPS * len(matrix)) ** 2 * found[0][0]][:most]
    return np.sqrt([value for value, _ in found]) * scale, np.column_stack([z for _, z in found])

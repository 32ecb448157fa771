"""Leading eigenvectors of a symmetric matrix by contour integration (FEAST).

Counts of eigenvalues below a bound (inertia) cut the wanted range into intervals with few
eigenvalues each. A circle in the complex plane is drawn around an interval, and the
solutions of shifted systems at points of the circle are summed up: this leaves of any
start vectors only what lies in the interval's eigenvectors. A small eigenproblem within
these (Rayleigh-Ritz) gives the pairs, until there are as many as the inertia says.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues sought at a time, points on half a circle, and rounds before the search
#: goes on with a wider start.
PER_INTERVAL = 12
POINTS = 8
ROUNDS = 12


class Inertia:
    """How many eigenvalues of a symmetric matrix lie below a value."""

    def __init__(self, matrix: np.ndarray):
        a = matrix.copy()
        n = len(a)
        for i in range(n - 2):  # reflections leave two diagonals with the same eigenvalues
            v = a[i + 1:, i].copy()
            v[0] += np.copysign(np.linalg.norm(v), v[0])
            size = v @ v
            if size > 0:
                a[i + 1:] -= np.outer(v, (2 / size) * (v @ a[i + 1:]))
                a[:, i + 1:] -= np.outer(a[:, i + 1:] @ v, (2 / size) * v)
        self.main, self.side = a.diagonal().tolist(), (a.diagonal(1) ** 2).tolist()
        self.least = max(np.abs(matrix).max(initial=0), 1.0) * 1e-300

    def below(self, value: float) -> int:
        count, pivot = 0, 1.0
        for d, e in zip(self.main, [0.0, *self.side]):
            pivot = d - value - e / pivot
            if pivot == 0:
                pivot = -self.least
            count += pivot < 0
        return count


def _cuts(inertia: Inertia, low: float, high: float, smallest: float) -> list[tuple[float, float, int]]:
    """Intervals from high to low, each with its number of eigenvalues: few, unless they lie closer
    than ``smallest``. Each bound has a free space around it as far as it can be found."""
    n = inertia.below(high) - inertia.below(low)
    if n <= PER_INTERVAL or high - low <= smallest:
        return [(low, high, n)] if n else []
    width = high - low
    # of some places near the middle, the one farthest from any eigenvalue
    middle = max((low + width * (0.5 + i / 64) for i in range(-16, 17)),
                 key=lambda m: sum(inertia.below(m + width * g) == inertia.below(m - width * g)
                                   for g in (1e-4, 1e-3, 1e-2, 3e-2)))
    return _cuts(inertia, middle, high, smallest) + _cuts(inertia, low, middle, smallest)


def _in_interval(matrix: np.ndarray, low: float, high: float, count: int,
                 exact: float) -> tuple[np.ndarray, np.ndarray]:
    """All ``count`` eigenvalues between the bounds, and their vectors as columns."""
    n = len(matrix)
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, shares = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(0.5j * np.pi * (nodes + 1))
    rng = np.random.default_rng(0)
    size = min(n, count + max(8, count // 2))
    while True:
        basis = rng.standard_normal((n, size))
        for _ in range(ROUNDS if size < n else 1):
            if size < n:
                basis = sum(share / 2 * np.real(radius * turn * np.linalg.solve(
                    (centre + radius * turn) * np.eye(n) - matrix, basis.astype(complex)))
                    for turn, share in zip(turns, shares))
            basis = np.linalg.qr(basis)[0]
            values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
            basis = basis @ inner
            inside = (values >= low) & (values < high)
            rest = np.linalg.norm(matrix @ basis[:, inside] - basis[:, inside] * values[inside], axis=0)
            if inside.sum() == count and rest.max(initial=0) <= exact:
                return values[inside], basis[:, inside]
        if size == n:  # the small problem was the whole one: only rounding moves a value over a bound
            nearest = np.argsort(np.maximum(low - values, values - high), kind="stable")[:count]
            return values[nearest], basis[:, nearest]
        size = min(n, 2 * size)


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest positive eigenvalues of a symmetric matrix, falling, and their unit
    vectors as columns, with the largest entry positive. Values that rounding cannot tell
    from zero are left out, so there can be fewer."""
    n = len(matrix)
    size = float(np.abs(matrix).sum(axis=1).max(initial=0))
    if size == 0:
        return np.zeros(0), np.zeros((n, 0))
    inertia = Inertia(matrix)
    high, low = size * (1 + 1e-6), size * n * np.finfo(float).eps
    wanted = min(most, n - inertia.below(low))
    top = high
    for _ in range(60):  # the bound just below the last wanted value
        middle = (low + top) / 2
        low, top = (middle, top) if n - inertia.below(middle) >= wanted else (low, middle)
        if top - low <= 1e-3 * low:
            break
    found = [_in_interval(matrix, *cut, exact=size * n * 4 * np.finfo(float).eps)
             for cut in _cuts(inertia, low, high, size * 1e-9)]
    if not found:
        return np.zeros(0), np.zeros((n, 0))
    # vectors of neighbouring intervals are made orthogonal to the last digit
    basis = np.linalg.qr(np.concatenate([vectors for _, vectors in found], axis=1))[0]
    values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
    order = np.argsort(-values, kind="stable")[:wanted]
    vectors = basis @ inner[:, order]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(order))])
    return values[order], vectors * signs

"""The largest eigenvalues of a symmetric matrix by contour integration (FEAST).

Inertia counts tell how many eigenvalues lie above a number, and so divide the wanted ones into intervals of a few
each. The integral of the resolvent around an interval, taken by quadrature with one complex shifted solve per
node, projects a block of vectors onto the interval's eigenvectors; Rayleigh-Ritz steps then extract them. The
counts also verify that none is missed.
"""

from __future__ import annotations

import numpy as np

NODES = 8              # quadrature nodes on the upper half of the circle
GROUP = 4              # eigenvalues in an interval
SWEEPS = 40


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: as many as matrix - shift has positive pivots (Sylvester's law).

    A pivot is the largest number on the diagonal or, where that is small beside the others, a block of two rows,
    which has one positive and one negative eigenvalue."""
    a, positive = matrix - shift * np.eye(len(matrix)), 0
    smallest = np.finfo(float).eps * np.abs(a).max(initial=1e-300)
    while len(a):
        i = int(np.abs(a.diagonal()).argmax())
        j, k = divmod(int(np.abs(a - np.diag(a.diagonal())).argmax()), len(a))
        if abs(a[i, i]) >= 0.6 * abs(a[j, k]):
            own, positive = [i], positive + (a[i, i] > 0)
            a[i, i] = a[i, i] if abs(a[i, i]) > smallest else smallest
        else:
            own, positive = [j, k], positive + 1
        rest = np.delete(np.arange(len(a)), own)
        a = a[np.ix_(rest, rest)] - a[np.ix_(rest, own)] @ np.linalg.solve(a[np.ix_(own, own)], a[np.ix_(own, rest)])
    return positive


def _gap(matrix: np.ndarray, low: float, high: float) -> float:
    """A number between the two with no eigenvalue close by, if there is one, near their middle."""
    for part in (0.5, 0.45, 0.55, 0.4, 0.6, 0.35, 0.65, 0.3, 0.7):
        at, near = low + part * (high - low), 1e-4 * (high - low)
        if count_above(matrix, at - near) == count_above(matrix, at + near):
            return at
    return low + 0.5 * (high - low)


def intervals(matrix: np.ndarray, k: int) -> list[tuple[float, float, int]]:
    """(low, high, count) of intervals that hold the ``k`` largest eigenvalues, a few each; more than ``k``
    if several equal ones are the last."""
    top = float(np.abs(matrix).sum(axis=1).max()) * (1 + 1e-9)
    todo, found, taken = [(-top, top, len(matrix))], [], 0
    while todo and taken < k:
        low, high, n = todo.pop()                       # the highest open interval
        if n and (n > min(GROUP, k - taken)) and high - low > 1e-11 * top:
            at = _gap(matrix, low, high)
            above = count_above(matrix, at) - taken
            todo += [(low, at, n - above), (at, high, above)]
        elif n:
            found.append((low, high, n))
            taken += n
    return found


def _in_interval(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """Orthonormal eigenvectors for the ``count`` eigenvalues between ``low`` and ``high``."""
    middle, radius = (low + high) / 2, (high - low) / 2
    points, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(0.5j * np.pi * (points + 1))         # the upper half; the lower one mirrors it
    inverse = [np.linalg.inv((middle + radius * t) * np.eye(len(matrix)) - matrix) for t in turns]
    # The weighted resolvents' real part is the projector, to the precision of the quadrature.
    projector = sum((w * radius * t / 2 * r).real for w, t, r in zip(weights, turns, inverse))
    size = min(len(matrix), 2 * count + 4)
    while True:
        block, error = np.random.default_rng(0).standard_normal((len(matrix), size)), np.inf
        for _ in range(SWEEPS):
            basis = np.linalg.qr(projector @ block)[0]
            values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
            block = basis @ turned
            own = np.flatnonzero((values > low) & (values <= high))
            before, error = error, np.linalg.norm(matrix @ block[:, own] - block[:, own] * values[own]) if len(own) == count else np.inf
            if error < np.inf and error > before / 2:   # as exact as doubles allow
                break
        if error <= 1e-9 * np.abs(matrix).max():
            return block[:, own]
        if size == len(matrix):
            raise ArithmeticError(f"{count} eigenvalues between {low} and {high}, but {len(own)} found")
        size = min(len(matrix), 2 * size)


def largest(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, eigenvectors as columns), the ``k`` largest by falling eigenvalue."""
    if not k:
        return np.empty(0), np.empty((len(matrix), 0))
    basis = np.linalg.qr(np.hstack([_in_interval(matrix, *i) for i in intervals(matrix, k)]))[0]
    values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
    order = np.argsort(-values, kind="stable")[:k]
    return values[order], (basis @ turned)[:, order]

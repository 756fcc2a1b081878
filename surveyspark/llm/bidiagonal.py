"""Singular values and right singular vectors of a small matrix, to high relative accuracy."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np

EPS = np.finfo(float).eps
#: Relative distance of singular values below which their vectors are made orthogonal to each other.
CLOSE = 1e-3
#: Largest residual of an eigenvector, relative to the largest eigenvalue.
ACCURATE = 1e-12


def bidiagonalise(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, superdiagonal and right-hand reflectors of a square matrix, by Householder steps from both sides."""
    a, n, right = a.astype(float).copy(), a.shape[0], []
    for k in range(n):
        v = _reflector(a[k:, k])
        a[k:, k:] -= np.outer(2 * v, v @ a[k:, k:])
        if k < n - 2:
            v = _reflector(a[k, k + 1:])
            a[k:, k + 1:] -= np.outer(a[k:, k + 1:] @ v, 2 * v)
            right.append(v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _reflector(x: np.ndarray) -> np.ndarray:
    """Unit v for which x - 2 v (v x) has only its first entry left; zeros if x has none."""
    size = np.abs(x).max(initial=0.0)
    if size == 0:
        return np.zeros(x.size)
    v = x / size
    v[0] += np.copysign(np.linalg.norm(v), v[0])
    return v / np.linalg.norm(v)


def _qd(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One differential qd step with a shift: new q and e, and the d of each place.

    All d are at least 0 exactly if the shift is no larger than the smallest eigenvalue.
    """
    d, new_q, new_e, ds = q[0] - shift, [], [], []
    for k, coupling in enumerate(e):
        ds.append(d)
        total = d + coupling
        new_q.append(total)
        if total == 0:
            new_e.append(0.0)
            d = q[k + 1] - shift
        else:
            ratio = q[k + 1] / total
            new_e.append(coupling * ratio)
            d = d * ratio - shift
        if d < 0:
            break
    ds.append(d)
    new_q.append(d)
    return new_q, new_e, ds


def dqds(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squared singular values of an upper bidiagonal matrix, falling, by the dqds algorithm.

    Each step shifts by a proven lower bound of the smallest value, raised by halving as
    far as the step's signs allow.  No step subtracts beyond such a shift, so small
    values are as accurate as large ones.
    """
    top = float(max(np.abs(diagonal).max(initial=0.0), np.abs(above).max(initial=0.0)))
    if top == 0:
        return np.zeros(diagonal.size)
    q, e = ((diagonal / top) ** 2).tolist(), ((above / top) ** 2).tolist()
    total, found = 0.0, []
    while q:
        if len(q) == 1 or e[-1] <= (EPS * EPS) * (total + q[-1]):
            found.append(total + q.pop())
            if e:
                e.pop()
            continue
        ds = _qd(q, e, 0.0)[2]
        low = 1 / sum(1 / d for d in ds) if min(ds) > 0 else 0.0
        high = min(ds)
        for _ in range(6):
            middle = (low * high) ** 0.5
            if low < middle < high and min(_qd(q, e, middle)[2]) >= 0:
                low = middle
            else:
                high = middle
        if total + low == total:
            low = 0.0
        stepped = _qd(q, e, low)
        if min(stepped[2]) < 0:
            low, stepped = 0.0, _qd(q, e, 0.0)
        q, e, total = stepped[0], stepped[1], total + low
    return np.sort(found)[::-1] * top * top


def _twisted(q: np.ndarray, ratio: np.ndarray, value: float) -> Iterator[np.ndarray]:
    """Vectors of B'B for an eigenvalue from its twisted factorisations, likeliest first.

    B'B is L D L' with D = ``q`` and ``ratio`` below L's diagonal.  Factorising it from the
    top down to place r and from the bottom up to r leaves a remainder there; where that
    is smallest, the vector follows from r outwards by products alone.  Places whose
    remainder is too large for an eigenvector are left out.
    """
    n, tiny = q.size, EPS * EPS * max(q.max(), value)
    down, up = np.zeros(max(n - 1, 0)), np.zeros(max(n - 1, 0))
    s, p = np.zeros(n), np.zeros(n)
    s[0] = -value
    for k in range(n - 1):
        if ratio[k] != 0:
            down[k] = q[k] * ratio[k] / (q[k] + s[k] or tiny)
        s[k + 1] = down[k] * ratio[k] * s[k] - value
    p[-1] = q[-1] - value
    for k in range(n - 2, -1, -1):
        if ratio[k] == 0:
            p[k] = q[k] - value
        else:
            pivot = q[k] * ratio[k] ** 2 + p[k + 1] or tiny
            up[k] = ratio[k] * q[k] / pivot
            p[k] = p[k + 1] * q[k] / pivot - value
    left = np.abs(s + p + value)
    for r in np.argsort(left, kind="stable"):
        z = np.zeros(n)
        z[r] = 1.0
        for k in range(r - 1, -1, -1):
            z[k] = -down[k] * z[k + 1]
        for k in range(r, n - 1):
            z[k + 1] = -up[k] * z[k]
        size = np.linalg.norm(z)
        if left[r] <= ACCURATE * q.max() * size < np.inf:
            yield z / size


def right_singular(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values of a square matrix, falling, and the right singular vectors (rows) of the first ones.

    Vectors of values closer than ``CLOSE`` are made orthogonal; equal values get some
    orthogonal basis of their space.
    """
    diagonal, above, right = bidiagonalise(a)
    values = dqds(diagonal, above)
    top = np.abs(diagonal).max(initial=0.0) or 1.0
    diagonal = np.where(diagonal == 0, EPS * top, diagonal)  # a zero would hide what lies above it
    q, ratio = diagonal ** 2, above / diagonal[:-1]
    found: list[np.ndarray] = []
    for i, value in enumerate(values[:count]):
        near = [v for v, other in zip(found, values) if other - value <= CLOSE * other]
        best, rest = np.zeros(values.size), 0.0
        for z in itertools.chain(_twisted(q, ratio, value), np.eye(values.size)):
            for v in near * 2:
                z = z - (z @ v) * v
            if (size := np.linalg.norm(z)) > rest:
                best, rest = z / size, size
            if rest > 0.1:
                break
        found.append(best)
    vectors = np.array(found).reshape(len(found), values.size)
    for k in range(len(right) - 1, -1, -1):
        vectors[:, k + 1:] -= np.outer(vectors[:, k + 1:] @ right[k], 2 * right[k])
    return values, vectors

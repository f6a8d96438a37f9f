"""Right singular vectors and values of a small square matrix by the qd algorithm.

Householder reflections make the matrix bidiagonal.  Its squared singular values come from the
differential qd transform with shifts, which never subtracts what it has computed and so keeps
small values accurate.  Each vector comes from a twisted factorisation: one swept from the top,
one from the bottom, joined where the pivot is smallest.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
#: Squared singular values nearer than this share of each other may have vectors that are not orthogonal by themselves.
CLOSE = 1e-3


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal a and upper diagonal b of U' r W, and the orthogonal W."""
    r, size = np.array(r, float), len(r)
    w = np.eye(size)
    for k in range(size):
        v = _direction(r[k:, k])
        r[k:, k:] -= 2 * np.outer(v, v @ r[k:, k:])
        if k + 2 < size:
            v = _direction(r[k, k + 1 :])
            r[k:, k + 1 :] -= 2 * np.outer(r[k:, k + 1 :] @ v, v)
            w[:, k + 1 :] -= 2 * np.outer(w[:, k + 1 :] @ v, v)
    return np.diag(r).copy(), np.diag(r, 1).copy(), w


def _direction(x: np.ndarray) -> np.ndarray:
    """Unit vector of the reflection that maps ``x`` onto the first axis; zero when ``x`` is zero."""
    v, size = x.copy(), np.linalg.norm(x)
    v[0] += np.copysign(size, x[0])
    length = np.linalg.norm(v)
    return v / length if length else v


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], int]:
    """One differential qd transform; the last item is where a pivot turned negative, or -1."""
    new_q, new_e, d = [], [], q[0] - shift
    for i, off in enumerate(e):
        if d < 0:
            return new_q, new_e, i
        pivot = d + off
        share = q[i + 1] / pivot if pivot else 0.0
        new_q.append(pivot)
        new_e.append(off * share)
        d = d * share - shift if pivot else q[i + 1] - shift
    new_q.append(d)
    return new_q, new_e, len(e) if d < 0 else -1


def squared_singular_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an upper bidiagonal matrix, falling."""
    q, e, moved, found = (a**2).tolist(), (b**2).tolist(), 0.0, []
    while q:
        if len(q) == 1 or e[-1] <= EPS**2 * (moved + q[-1]):
            found.append(moved + q.pop())
            if e:
                e.pop()
            continue
        # The smaller value of the last two rows is seldom below the smallest of all; if only the last
        # pivot fails, shift plus pivot is a close lower bound.
        total, product = q[-2] + q[-1] + e[-1], q[-2] * q[-1]
        shift = 2 * product / (total + max(total * total - 4 * product, 0.0) ** 0.5) if total else 0.0
        for attempt in range(4):
            new_q, new_e, failed = _qd_step(q, e, shift)
            if failed < 0:
                break
            late = failed == len(e) and attempt == 0
            shift = max(shift + new_q[-1], 0.0) * (1 - 4 * EPS) if late else shift / 16 if attempt < 2 else 0.0
        q, e, moved = new_q, new_e, moved + shift
    return np.sort(found)[::-1]


def _twisted(a: np.ndarray, b: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multipliers from the top and from the bottom, and the pivot of every twist, of B'B - value."""
    size, tiny = len(a), EPS**2 * max(value, np.max(a**2), np.finfo(float).tiny)
    top, bottom = np.zeros(size), np.zeros(size)
    s, p = np.zeros(size), np.zeros(size)
    s[0] = -value
    for i in range(size - 1):
        pivot = s[i] + a[i] ** 2 or tiny
        top[i] = a[i] * b[i] / pivot
        s[i + 1] = s[i] * b[i] ** 2 / pivot - value
    p[-1] = a[-1] ** 2 - value
    for i in range(size - 2, -1, -1):
        pivot = p[i + 1] + b[i] ** 2 or tiny
        bottom[i] = a[i] * b[i] / pivot
        share = p[i + 1] / pivot if b[i] else 1.0
        p[i] = share * a[i] ** 2 - value
    return top, bottom, s + p + value


def right_vectors(a: np.ndarray, b: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit right singular vectors, one column for each of the falling squared ``values``."""
    size = len(a)
    vectors = np.zeros((size, len(values)))
    first = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLOSE * values[k - 1]:
            first = k
        top, bottom, pivots = _twisted(a, b, value)
        near = vectors[:, first:k]
        best, best_length = None, -1.0
        for twist in np.argsort(np.abs(pivots), kind="stable"):
            z = np.zeros(size)
            z[twist] = 1
            for i in range(twist - 1, -1, -1):
                z[i] = -top[i] * z[i + 1]
            for i in range(twist, size - 1):
                z[i + 1] = -bottom[i] * z[i]
            z /= np.linalg.norm(z)
            for _ in range(2):
                z -= near @ (near.T @ z)
            length = np.linalg.norm(z)
            if length > best_length:
                best, best_length = z / length if length else z, length
            if length > 0.1:  # else the vector lies almost wholly in those already found
                break
        vectors[:, k] = best
    return vectors


def principal_axes(r: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` largest eigenvalues of r'r, falling, with their unit eigenvectors as columns.

    Eigenvalues that are zero but for rounding are left out.
    """
    scale = np.abs(r).max(initial=0.0)
    if not scale:
        return np.zeros(0), np.zeros((len(r), 0))
    a, b, w = bidiagonal(r / scale)
    values = squared_singular_values(a, b)
    values = values[values > (len(r) * EPS) ** 2 * values[0]][:count]
    return values * scale**2, w @ right_vectors(a, b, values)

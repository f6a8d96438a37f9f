"""Row comparison that ignores order and tolerates float rounding."""

from __future__ import annotations

import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_differ(left, right) -> str | None:
    """None when both row lists hold the same rows, else a description."""
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=lambda r: [str(x) for x in r])
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=lambda r: [str(x) for x in r])
    if len(a) != len(b):
        return f"{len(a)} rows against {len(b)}"
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            return f"{x} against {y}"
    return None

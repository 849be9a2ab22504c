"""Row-set comparison helpers for tests."""

from __future__ import annotations

import datetime
import math


def _norm(v):
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, str(x)) if not isinstance(x, float) else (False, f"{x:.6g}") for x in row)


def _close(a, b, rel, abs_tol) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(got, expected, rel: float = 1e-9, abs_tol: float = 1e-6, order_matters: bool = False):
    """Compare two lists of rows as multisets, floats within tolerance."""
    g = [_norm(r) for r in got]
    e = [_norm(r) for r in expected]
    assert len(g) == len(e), f"row counts differ: {len(g)} != {len(e)}"
    if not order_matters:
        g.sort(key=_key)
        e.sort(key=_key)
    for a, b in zip(g, e):
        assert _close(a, b, rel, abs_tol), f"rows differ:\n  got      {a}\n  expected {b}"

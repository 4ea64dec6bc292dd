"""Comparison helpers for report rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def norm(value):
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def same(a, b, tol: float = 1e-9) -> bool:
    a, b = norm(a), norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(b)))
    return a == b


def _sort_key(row):
    return tuple((x is None, str(norm(x))) for x in row)


def assert_rows_equal(actual_rows, expected_rows, columns=None, tol: float = 1e-9, ordered: bool = True):
    """Compare Spark rows with expected tuples, in order unless ``ordered`` is False."""
    got = [tuple(r) for r in actual_rows]
    exp = [tuple(r) for r in expected_rows]
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}:\n{got}"
    if not ordered:
        got = sorted(got, key=_sort_key)
        exp = sorted(exp, key=_sort_key)
    for i, (g, e) in enumerate(zip(got, exp)):
        assert len(g) == len(e), f"row {i}: width {len(g)} != {len(e)}"
        for j, (x, y) in enumerate(zip(g, e)):
            name = columns[j] if columns else j
            assert same(x, y, tol), f"row {i} column {name}: got {x!r}, expected {y!r}\n got row {g}\n exp row {e}"

"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    """Order by values with floats rounded, then by the exact values to break ties."""
    rounded, exact = [], []
    for x in row:
        r = x
        if isinstance(x, float):
            r = "nan" if math.isnan(x) else round(x, 3)
            x = "nan" if math.isnan(x) else x
        rounded.append((r is None, str(type(r)), r if r is not None else 0))
        exact.append((x is None, str(type(x)), x if x is not None else 0))
    return tuple(rounded), tuple(exact)


def normalized(rows) -> list:
    """Rows as sorted tuples with times as naive UTC."""
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_sort_key)


def close(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    """Equal values, with floats (also inside tuples) compared within a tolerance."""
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_rows_match(got, want, rel: float = 1e-9) -> None:
    got, want = normalized(got), normalized(want)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert close(g, w, rel), (g, w)


def spark_rows(df) -> list:
    return [tuple(r) for r in df.collect()]

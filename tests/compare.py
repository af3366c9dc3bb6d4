"""Multiset comparison of query results, with per-column float tolerance."""

from __future__ import annotations

import math
from datetime import datetime, timezone


def _norm(value):
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    return value


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if not isinstance(v, float) else round(v, 6)) for v in row)


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, str) or isinstance(b, str):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol + 1e-9 * max(abs(a), abs(b))
    return a == b


def assert_same_rows(spark_rows, spark_columns, duck_rows, duck_columns, tolerance=None, key=None):
    """Both results hold the same rows (as multisets), columns matched by name.

    ``tolerance`` maps a column to the absolute difference allowed; ``key``
    lists columns that identify a row, used to pair rows before comparing.
    """
    tolerance = tolerance or {}
    assert list(spark_columns) == list(duck_columns), (spark_columns, duck_columns)
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(left) == len(right), f"row counts differ: spark {len(left)} duckdb {len(right)}"
    cols = list(spark_columns)
    if key:
        idx = [cols.index(k) for k in key]
        left.sort(key=lambda r: _key([r[i] for i in idx]))
        right.sort(key=lambda r: _key([r[i] for i in idx]))
    else:
        left.sort(key=_key)
        right.sort(key=_key)
    tols = [tolerance.get(c, 0.0) for c in cols]
    for a, b in zip(left, right):
        for c, x, y, t in zip(cols, a, b, tols):
            assert _close(x, y, t), f"column {c}: spark {x!r} duckdb {y!r}\nrow spark {a}\nrow duckdb {b}"

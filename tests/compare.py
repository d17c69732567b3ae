"""Row-set comparison between a Spark result and a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", float(v), v)
    if isinstance(v, float):
        return ("n", v, None)
    if isinstance(v, bool):
        return ("b", v, None)
    if isinstance(v, int):
        return ("n", float(v), Decimal(v))
    if isinstance(v, dt.datetime):
        return ("t", v.isoformat(sep=" "), None)
    if isinstance(v, dt.date):
        return ("t", v.isoformat(), None)
    if isinstance(v, dt.time):
        return ("t", v.isoformat(), None)
    if v is None:
        return ("0", "", None)
    return ("s", str(v), None)


def _sort_key(row):
    return tuple((k, round(x, 6) if isinstance(x, float) else x) for k, x, _ in map(_norm, row))


def _same(a, b, rel: float) -> bool:
    na, nb = _norm(a), _norm(b)
    if na[0] != nb[0]:
        return False
    if na[0] == "n":
        if na[2] is not None and nb[2] is not None:
            return na[2] == nb[2]
        x, y = na[1], nb[1]
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    return na[1] == nb[1]


def assert_same_rows(spark_rows, duck_rows, columns=None, rel: float = 1e-9, ordered: bool = False):
    """Assert two row lists hold the same rows (as multisets unless ``ordered``)."""
    left = [tuple(r) for r in spark_rows]
    right = [tuple(r) for r in duck_rows]
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    if not ordered:
        left = sorted(left, key=_sort_key)
        right = sorted(right, key=_sort_key)
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"row {i}: width {len(a)} != {len(b)}"
        for j, (x, y) in enumerate(zip(a, b)):
            name = columns[j] if columns else j
            assert _same(x, y, rel), f"row {i} column {name}: {x!r} != {y!r}\n spark {a}\n duck  {b}"

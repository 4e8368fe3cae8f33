"""Row normalization for comparing Spark results with DuckDB results."""

from __future__ import annotations

import math


def norm(v, places=6):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, places) + 0.0
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=key)


def _raw(v):
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def same_rows(spark_rows, duck_rows, tol=1e-9):
    """Multiset equality; floats equal within a relative tolerance."""
    def ordered(rows):
        return sorted(([_raw(v) for v in r] for r in rows), key=lambda r: key(tuple(norm(v, 4) for v in r)))

    a, b = ordered(spark_rows), ordered(duck_rows)
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        for u, w in zip(x, y):
            if isinstance(u, float) and isinstance(w, float):
                if not (math.isclose(u, w, rel_tol=tol, abs_tol=tol) or (math.isnan(u) and math.isnan(w))):
                    return False
            elif u != w:
                return False
    return True

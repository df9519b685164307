"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_of(spark_rows, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in spark_rows]


def assert_same_rows(got, want, columns, ordered: bool = False):
    """Multiset equality with float tolerance; floats are rounded for sorting."""
    def rounded(row):
        return tuple(round(v, 6) if isinstance(v, float) else v for v in row)

    if not ordered:
        got = sorted(got, key=lambda r: _sort_key(rounded(r)))
        want = sorted(want, key=lambda r: _sort_key(rounded(r)))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w)
        for c, a, b in zip(columns, g, w):
            assert _close(a, b), f"row {i} column {c}: {a!r} != {b!r}\n got {g}\nwant {w}"


def check_against_sql(spark_df, con, sql: str):
    cols = spark_df.columns
    got = rows_of(spark_df.collect(), cols)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    assert names == cols, f"columns {cols} != SQL {names}"
    want = [tuple(_norm(v) for v in row) for row in res.fetchall()]
    assert_same_rows(got, want, cols)

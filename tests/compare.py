"""Compare a Spark result with rows from DuckDB or a hand-worked list."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel=1e-9, abs_=1e-9):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _sort_key(row):
    return tuple((v is None, str(type(_norm(v))), _norm(v) if v is not None else 0) for v in row)


def assert_same_rows(spark_rows, other_rows, columns=None, rel=1e-9):
    """Order-insensitive comparison of two row lists with float tolerance."""
    a = sorted([tuple(r) for r in spark_rows], key=_sort_key)
    b = sorted([tuple(r) for r in other_rows], key=_sort_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs other {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for i, (x, y) in enumerate(zip(ra, rb)):
            name = columns[i] if columns else i
            assert _close(x, y, rel=rel), f"column {name}: {x!r} != {y!r}\n spark row {ra}\n other row {rb}"


def assert_matches_sql(df, con, sql, rel=1e-9):
    spark_rows = [tuple(r) for r in df.collect()]
    other = con.execute(sql).fetchall()
    assert_same_rows(spark_rows, other, df.columns, rel=rel)

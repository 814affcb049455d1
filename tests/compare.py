"""Helpers to compare a Spark result with a DuckDB statement of it."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same(df, con, sql, float_tol=1e-9):
    cols = df.columns
    rel = con.execute(sql)
    dcols = [d[0] for d in rel.description]
    assert cols == dcols, f"columns differ: {cols} vs {dcols}"
    a = sorted(spark_rows(df), key=_key)
    b = sorted([tuple(_norm(v) for v in r) for r in rel.fetchall()], key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    bad = []
    for ra, rb in zip(a, b):
        for name, x, y in zip(cols, ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if abs(x - y) > float_tol * max(1.0, abs(y)):
                    bad.append((name, ra, rb))
                    break
            elif x != y:
                bad.append((name, ra, rb))
                break
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"

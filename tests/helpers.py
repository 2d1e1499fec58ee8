"""Comparison of Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime
from decimal import Decimal

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``root`` as a view."""
    con = duckdb.connect()
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(root, f)}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else float(v)
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, round(v, 6)))
        elif isinstance(v, (int, bool)):
            key.append((1, float(v)))
        else:
            key.append((2, str(v)))
    return key


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def spark_rows(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    data = res.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in data]


def assert_same_rows(df, con, sql, max_show=5):
    """Assert that the Spark frame and the SQL result hold the same multiset of rows."""
    columns = df.columns
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    assert sorted(names) == sorted(columns), f"columns differ: spark={columns} sql={names}"
    a = sorted(spark_rows(df, columns), key=_sort_key)
    data = res.fetchall()
    idx = [names.index(c) for c in columns]
    b = sorted([tuple(_norm(r[i]) for i in idx) for r in data], key=_sort_key)
    assert len(a) == len(b), f"row counts differ: spark={len(a)} sql={len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:max_show]} (columns {columns})"

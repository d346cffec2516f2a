"""Result comparison helpers: Spark rows against DuckDB rows as multisets, floats with tolerance."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal


def _plain(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, (date, datetime)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "NaN" if math.isnan(v) else f"{v:.5g}" if abs(v) >= 1e-6 else "0"))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def duck_rows(sql: str, data_dir: str, tables):
    import duckdb

    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def diff(spark_rows, duck, rel: float = 1e-9, abs_tol: float = 1e-9):
    """Rows that do not pair up: (only in Spark, only in DuckDB)."""
    a = sorted((tuple(_plain(v) for v in r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(_plain(v) for v in r) for r in duck), key=_sort_key)
    only_a, only_b = [], []
    for x, y in zip(a, b):
        if not _close(x, y, rel, abs_tol):
            only_a.append(x)
            only_b.append(y)
    only_a += a[len(b):]
    only_b += b[len(a):]
    return only_a, only_b

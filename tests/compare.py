"""Multiset comparison of Spark results with DuckDB statements or other DataFrames."""

from __future__ import annotations

import datetime
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("order_log", "order_arrivals", "order_arrivals_v2")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df, drop=("created_at",)):
    cols = [c for c in df.columns if c not in drop]
    return cols, Counter(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def duck_rows(sql: str, source_dir: str, drop=("created_at",)):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    keep = [i for i, c in enumerate(cols) if c not in drop]
    out = Counter(tuple(_norm(r[i]) for i in keep) for r in cur.fetchall())
    return [cols[i] for i in keep], out


def assert_same(left_cols, left, right_cols, right, show=5):
    assert left_cols == right_cols, f"columns differ: {left_cols} vs {right_cols}"
    missing = right - left
    extra = left - right
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:show]}; extra e.g. {list(extra)[:show]}"
    )


def assert_matches_sql(df, sql: str, source_dir: str, drop=("created_at",)):
    lc, lr = rows_of(df, drop)
    rc, rr = duck_rows(sql, source_dir, drop)
    assert_same(lc, lr, rc, rr)


def assert_same_df(a, b, drop=("created_at",)):
    ac, ar = rows_of(a, drop)
    bc, br = rows_of(b, drop)
    assert_same(ac, ar, bc, br)

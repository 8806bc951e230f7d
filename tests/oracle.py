"""Comparing a Spark result with DuckDB's answer to the job's reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os

import duckdb

TABLES = ("product_catalog", "category_affinity", "raw_orders", "source_orders", "cart_requests",
          "served_lookups")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("set TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.sql(f"create view {t} as select * from read_parquet('{path}')")
    return con


def _norm(v, json_col=False):
    if json_col and isinstance(v, str):
        try:
            return _norm(json.loads(v))
        except ValueError:
            return v
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.10g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items() if x is not None))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of(records, columns, json_cols=()):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c], c in json_cols) for c in columns))
    return sorted(out, key=repr)


def compare(spark_df, con, sql: str, json_cols=("recommendations",)):
    """Assert that ``spark_df`` and the SQL result hold the same rows, in any order."""
    columns = spark_df.columns
    got = rows_of([r.asDict() for r in spark_df.collect()], columns, json_cols)
    res = con.sql(sql)
    names = res.columns
    want_rows = [dict(zip(names, r)) for r in res.fetchall()]
    missing = [c for c in columns if c not in names]
    assert not missing, f"SQL lacks columns {missing}"
    want = rows_of(want_rows, columns, json_cols)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:2]}"

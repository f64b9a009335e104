"""Compare a Spark result with reference SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["trade_lines", "feed_text", "trade_docs", "load_log", "reject_log"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, empty_is_null: bool):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.10g}")
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, str) and empty_is_null and v == "":
        return None
    return v


def rows_of(records, empty_is_null=False, drop=()):
    out = []
    for r in records:
        out.append(tuple(_norm(v, empty_is_null) for i, v in enumerate(r) if i not in drop))
    return out


def compare(spark_df, sql: str, tables_dir: str, *, empty_is_null: bool = False, ignore_cols=()):
    """Assert the Spark DataFrame and the SQL result hold the same multiset of rows and the same columns."""
    con = duck(tables_dir)
    rel = con.sql(sql)
    d_cols = list(rel.columns)
    d_rows = rel.fetchall()
    s_cols = spark_df.columns
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    drop = {i for i, c in enumerate(s_cols) if c in ignore_cols}
    s = Counter(rows_of(spark_df.collect(), empty_is_null, drop))
    d = Counter(rows_of(d_rows, empty_is_null, drop))
    missing = d - s
    extra = s - d
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}")

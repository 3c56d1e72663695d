"""Multiset comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = [
    "order_lines_raw", "order_files", "run_log", "wh_fact_sales", "wh_dim_products", "wh_dim_customers",
    "wh_dim_date", "lineitem", "orders", "part", "customer", "nation",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, str(round(x, 4) if isinstance(x, float) else x)) for x in row)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_same_rows(spark_df, con, sql: str) -> None:
    got = sorted([tuple(norm(v) for v in r) for r in spark_df.collect()], key=_sort_key)
    cur = con.execute(sql)
    cols = [c[0] for c in cur.description]
    want = sorted([tuple(norm(v) for v in r) for r in cur.fetchall()], key=_sort_key)
    assert list(spark_df.columns) == cols
    assert len(got) == len(want)
    bad = [(a, b) for a, b in zip(got, want) if not all(_close(x, y) for x, y in zip(a, b))]
    assert not bad, bad[:3]

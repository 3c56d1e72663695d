"""Scans and sinks: CSV text in a column, CSV files, warehouse files, JDBC and the run log."""

import csv
import glob
import io
import os

import duckdb

from ordermart.plans import jobs
from ordermart.schema import EXPORT_COLUMNS, EXTRA_EXPORT_COLUMNS, WAREHOUSE_TABLES
from ordermart.sources import warehouse as W
from ordermart.sources.tables import read_table


def _python_scan(files):
    """Brute-force reading of the same files with Python's csv module."""
    out = []
    for fid, content in files:
        if content.startswith("﻿"):
            content = content[1:]
        records = [r for r in csv.reader(io.StringIO(content, newline="")) if r]
        names = [h.lower().replace(" ", "_") for h in records[0]]
        for no, rec in enumerate(records[1:], start=1):
            row = [fid, no]
            for c in EXPORT_COLUMNS + EXTRA_EXPORT_COLUMNS:
                v = rec[names.index(c)] if c in names and names.index(c) < len(rec) else None
                row.append(v if v != "" else None)
            out.append(tuple(row))
    return sorted(out, key=lambda r: (r[0], r[1]))


def test_warehouse_file_sink_is_idempotent(spark, odd, tmp_dir):
    tables = {n: read_table(spark, odd, f"wh_{n}") for n in WAREHOUSE_TABLES}
    for _ in range(2):
        paths = W.write_to_warehouse(tables, tmp_dir)
        result = {r.table_name: (r.rows, r.same) for r in W.compare_stored(spark, tables, paths).collect()}
        assert result == {n: (df.count(), True) for n, df in tables.items()}


def test_versioned_table_ignores_uncommitted_copy(spark, tmp_dir):
    table = os.path.join(tmp_dir, "t")
    W.replace_versioned(spark, spark.range(3), table)
    # A job that died after writing its copy but before recording it.
    spark.range(100).write.parquet(os.path.join(table, "version=000002"))
    assert W.read_versioned(spark, table).count() == 3
    W.replace_versioned(spark, W.read_versioned(spark, table).union(spark.range(3, 5)), table)
    assert W.current_version(spark, table) == 2
    assert sorted(r.id for r in W.read_versioned(spark, table).collect()) == [0, 1, 2, 3, 4]


def test_jdbc_round_trip(spark, odd):
    tables = {n: read_table(spark, odd, f"wh_{n}") for n in WAREHOUSE_TABLES}
    url = "jdbc:derby:memory:ordermart_test;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    W.write_jdbc(tables, url, props)
    W.write_jdbc(tables, url, props, truncate=True)  # replaced, not appended
    stored = {n: W.read_jdbc(spark, url, n, props) for n in WAREHOUSE_TABLES}
    result = {r.table_name: (r.rows, r.same) for r in W.compare_stored_frames(tables, stored, cast_back=True).collect()}
    assert result == {n: (df.count(), True) for n, df in tables.items()}


def test_warehouse_sql_binds_parameters(spark, sf001):
    got = jobs.warehouse_sql(spark, sf001, "SELECT count(*) AS n FROM wh_fact_sales WHERE order_year = :y", {"y": 2022})
    want = duckdb.sql(f"SELECT count(*) FROM '{sf001}/wh_fact_sales.parquet' WHERE order_year = 2022").fetchall()[0][0]
    assert got.collect()[0].n == want


# Run records as the log writes them; the error texts are made up for the test.
LOG = [
    '{"ts":"2024-01-01T00:00:00.250000Z","pipeline":"clean","duration_sec":1.5,"rows_processed":5,"rows_detail":null,"status":"success","rows_in":11}',
    '{"ts":"2024-01-02T00:00:00Z","pipeline":"clean","duration_sec":0.5,"rows_processed":11,"rows_detail":null,"status":"failure","error":"nulls remain é"}',
    '{"ts":"2024-01-02T00:05:00Z","pipeline":"star","duration_sec":4.0,"rows_processed":15,"rows_detail":{"dim_products":4,"dim_customers":3,"dim_date":3,"fact_sales":5},"status":"success"}',
    '{"ts":"2024-01-02T00:05:00Z","pipeline":"star","duration_sec":4.0,"rows_processed":15,"rows_detail":{"dim_products":4,"dim_customers":3,"dim_date":3,"fact_sales":5},"status":"success"}',
    "   ",
    '{"ts":"2024-01-03T00:00:00Z","pipeline":"clean","durat',
    '{"ts":"2024-01-04T00:00:00Z","pipeline":7,"duration_sec":"1.0","rows_processed":2.5,"status":"success"}',
]

"""A folder of CSV exports with differing headers, from the files to the warehouse and the run log."""

import json
import os

import pytest

from ordermart.__main__ import main
from ordermart.plans import pipelines
from ordermart.sources.tables import read_order_lines


def test_folder_of_exports(spark, tmp_dir):
    # Made-up exports: other column order and case, a bad quantity, a repeated line, one file without records.
    inbox = os.path.join(tmp_dir, "inbox", "may")
    os.makedirs(inbox)
    files = {
        "a.csv": "Order ID,Product ID,Quantity,Unit Price,Order Date,Customer Age\nO1,P1,2,1.50,2024-05-01,30\nO1,P1,2,1.50,2024-05-01,30\nO2,P1,0,9,2024-05-01,30\n",
        "b.csv": "﻿unit price,ORDER DATE,order id,product id,quantity,note,customer age\r\n,02/05/2024,O3,P2,1,\"x, y\",\r\n",
        "c.csv": "Order ID,Product ID\n",
        "d.csv": "\n",
    }
    for name, text in files.items():
        with open(os.path.join(inbox, name), "w", newline="") as f:
            f.write(text)
    out = os.path.join(tmp_dir, "out")
    for _ in range(2):
        assert main(["load-exports", "--source", os.path.dirname(inbox), "--out", out]) == 0
    got = {os.path.basename(r.source_file): (r.records, r.clean_lines, r.total_revenue) for r in spark.read.json(f"{out}/files").collect()}
    # The missing price is the median of 1.50 and 1.50.
    assert got == {"a.csv": (3, 2, 6.0), "b.csv": (1, 1, 1.5), "c.csv": (0, 0, 0.0), "d.csv": (0, 0, 0.0)}
    assert spark.read.parquet(f"{out}/warehouse/fact_sales").count() == 3

    assert main(["star", "--clean", f"{out}/staging", "--out", f"{tmp_dir}/again"]) == 0
    assert spark.read.parquet(f"{tmp_dir}/again/warehouse/fact_sales").count() == 3
    assert main(["runs", "success_rate", "--log", f"{out}/run_log", "--out", f"{tmp_dir}/rates"]) == 0
    rates = {r.pipeline: (r.runs, r.success_rate) for r in spark.read.json(f"{tmp_dir}/rates").collect()}
    assert rates == {pipelines.CLEAN_PIPELINE: (2, 1.0), pipelines.STAR_PIPELINE: (2, 1.0)}


def test_a_broken_rule_or_a_stop_keeps_the_earlier_clean_lines(spark, odd, tmp_dir, monkeypatch):
    raw = read_order_lines(spark, odd)
    _, first = pipelines.run_clean_pipeline(spark, raw, f"{tmp_dir}/csv", f"{tmp_dir}/staging")
    monkeypatch.setattr(pipelines, "gate_failures", lambda measured, names: {"made_up_rule": 1})
    with pytest.raises(pipelines.StageError):
        pipelines.run_clean_pipeline(spark, raw.limit(10), f"{tmp_dir}/csv", f"{tmp_dir}/staging")
    assert pipelines.staged_lines(spark, f"{tmp_dir}/staging").count() == first.rows_processed
    monkeypatch.undo()
    _, second = pipelines.run_clean_pipeline(spark, raw.limit(10), f"{tmp_dir}/csv", f"{tmp_dir}/staging")
    assert pipelines.staged_lines(spark, f"{tmp_dir}/staging").count() == second.rows_processed < first.rows_processed


def test_full_etl_into_a_database_keeps_its_declarations(spark, odd, tmp_dir, monkeypatch):
    calls = []
    monkeypatch.setattr(pipelines, "declare_jdbc", lambda s, url, props: calls.append(("declare", url)) or 4)
    monkeypatch.setattr(pipelines, "write_jdbc", lambda t, url, props, truncate: calls.append(("write", url, truncate, sorted(t))))
    monkeypatch.setattr(pipelines, "read_jdbc", lambda s, url, name, props: s.range(3))
    raw = read_order_lines(spark, odd)
    results = pipelines.run_full_etl(spark, raw, f"{tmp_dir}/csv", f"{tmp_dir}/wh", f"{tmp_dir}/st", connection_url="jdbc:x")
    assert [r.status for r in results] == ["success"] * 3
    assert calls == [("declare", "jdbc:x"), ("write", "jdbc:x", True, ["dim_customers", "dim_date", "dim_products", "fact_sales"])]

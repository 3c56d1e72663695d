"""The command line runs a report and the full pipeline over a table folder."""

import os

from ordermart.__main__ import main
from ordermart.plans import jobs


def test_report_to_json(spark, odd, tmp_dir):
    out = os.path.join(tmp_dir, "top")
    assert main(["report", "top_customers", "--tables", odd, "--format", "json", "--out", out]) == 0
    back = spark.read.json(out)
    assert back.count() == jobs.top_customers(spark, odd).count()


def test_full_etl_command(spark, data_root, tmp_dir):
    tables = os.path.join(data_root, "sf0.001")
    assert main(["full-etl", "--tables", tables, "--out", os.path.join(tmp_dir, "run"), "--database", "cli_etl"]) == 0
    assert spark.table("cli_etl.fact_sales").count() > 0

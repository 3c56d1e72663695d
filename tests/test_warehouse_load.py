"""Loads of new export files into a live warehouse, stopped at any step, and its daily report."""

import datetime
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermart.operators.reports import sales_by_day
from ordermart.plans import warehouse_load as L
from ordermart.schema import WAREHOUSE_DDL, raw_feed_schema
from ordermart.sources.tables import read_order_lines, read_table

DDL = {n: ", ".join(f"{c} {t}" for c, t, _, _ in WAREHOUSE_DDL[n]) for n in ("fact_sales", "dim_products", "dim_customers")}


def made_up_lines(spark, rows):
    """Raw lines from (file, order, product, date, quantity, price); all made up for the test."""
    names = ["source_file", "order_id", "product_id", "order_date", "quantity", "unit_price"]
    lines = [dict(zip(names, r)) | {"customer_id": "C1", "customer_age": "30", "received_at": datetime.datetime(2024, 5, 1)} for r in rows]
    return spark.createDataFrame([tuple(x.get(f.name) for f in raw_feed_schema().fields) for x in lines], raw_feed_schema())


def made_up_warehouse(spark, folder):
    def sale(order, day, revenue):
        money = Decimal(revenue)
        known = {"order_id": order, "customer_id": "C1", "product_id": "P1", "date_key": datetime.date.fromisoformat(day), "quantity": 1,
                 "unit_price": money, "total_amount": money, "discount": Decimal(0), "total_revenue": money}
        return tuple(known.get(c) for c, _, _, _ in WAREHOUSE_DDL["fact_sales"])  # with no month, as some stored rows

    fact = spark.createDataFrame([sale("O1", "2024-01-05", "5.00"), sale("O2", "2024-01-05", "7.00"), sale("O3", "2024-02-01", "9.00"), sale("O4", "2024-03-01", "1.00")], DDL["fact_sales"])
    L.start_warehouse(spark, fact, *[spark.createDataFrame([], DDL[n]) for n in ("dim_products", "dim_customers")], folder)


FIRST = [("a", "O1", "P1", "2024-01-06", "2", "3.00"), ("a", "O5", "P1", "2024-04-01", "1", "4.00")]
SECOND = [("b", "O3", "P1", "2024-04-01", "3", "1.00"), ("b", "O6", "P2", "2024-01-05", "1", "0.50")]
# O1 moves from 5 to 6 January, O3 from February to April, so that 1 February has no sale left.
WANTED = {
    ("2024-01-05", 7.5, 2, 2, 2), ("2024-01-06", 6.0, 1, 2, 1), ("2024-03-01", 1.0, 1, 1, None), ("2024-04-01", 7.0, 2, 4, 2),
}


def report(spark, folder):
    return {tuple(r) for r in L.daily_report(spark, folder).collect()}


def test_load_stopped_at_one_step_after_another(spark, tmp_dir, monkeypatch):
    log = os.path.join(tmp_dir, "log")
    made_up_warehouse(spark, tmp_dir)
    L.load_new_files(spark, made_up_lines(spark, FIRST), tmp_dir)
    both = made_up_lines(spark, FIRST + SECOND)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    for step in ("merge_fact_months", "merge_dimension", "sales_of_days"):
        with monkeypatch.context() as m, pytest.raises(RuntimeError, match="stopped"):
            m.setattr(L, step, stop)
            L.load_new_files(spark, both, tmp_dir, log)
    assert L.load_new_files(spark, both, tmp_dir) == [2]
    assert report(spark, tmp_dir) == WANTED
    assert L.stored_fact(spark, tmp_dir).count() == 6
    assert [r.status for r in spark.read.json(log).collect()] == ["failure"] * 3


def test_report_equals_one_made_anew(spark, data_root, tmp_dir):
    tables = os.path.join(data_root, "sf0.001")
    raw = read_order_lines(spark, tables)
    L.start_warehouse(spark, *[read_table(spark, tables, f"wh_{n}") for n in DDL], tmp_dir)
    for part in (raw.where(F.crc32("source_file") % 3 == 0), raw):
        L.load_new_files(spark, part, tmp_dir)
        anew = sales_by_day(L.stored_fact(spark, tmp_dir))
        kept = L.daily_report(spark, tmp_dir).drop("last_load")
        assert kept.exceptAll(anew).isEmpty() and anew.exceptAll(kept).isEmpty()

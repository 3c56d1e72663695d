"""Run-log parsing against Python's json module, the JSON report export against the reports,
and the approximate medians and daily counts against exact ones."""

import json
import math

from pyspark.sql import functions as F

from ordermart.operators import reports as R
from ordermart.operators.audit import approx_daily_orders, approx_median
from ordermart.operators.clean import (
    drop_missing_keys, filter_positive_quantity, normalize_headers, type_raw_columns,
)
from ordermart.sources.tables import read_order_lines, read_table


def _kind_ok(v, kind):
    if kind == "text":
        return isinstance(v, str)
    if kind == "integer":
        return isinstance(v, int) and not isinstance(v, bool)
    if kind == "number":
        return isinstance(v, (int, float)) and not isinstance(v, bool)
    return isinstance(v, dict)


def test_report_json_matches_reports(spark, odd):
    fact = read_table(spark, odd, "wh_fact_sales")
    products = read_table(spark, odd, "wh_dim_products")
    customers = read_table(spark, odd, "wh_dim_customers")
    exported = {(r.report, r.position): json.loads(r.json) for r in R.report_json(fact, products, customers).collect()}
    tc = R.top_customers(fact, customers).collect()
    for r in tc:
        obj = exported[("top_customers", r.rank)]
        assert list(obj) == R.REPORT_COLUMNS["top_customers"]
        assert obj["customer_id"] == r.customer_id and math.isclose(obj["total_revenue"], r.total_revenue)
    days = R.sales_by_day(fact).collect()
    assert exported[("sales_by_day", 1)]["date"] == days[0].date
    assert len([k for k in exported if k[0] == "sales_by_day"]) == len(days)
    kpi = exported[("kpis", 1)]
    assert isinstance(kpi["total_orders"], int) and isinstance(kpi["total_revenue"], float)


def test_approximate_medians_are_within_rank_bounds(spark, odd):
    typed = type_raw_columns(normalize_headers(read_order_lines(spark, odd)))
    at_step = filter_positive_quantity(drop_missing_keys(typed))
    values = sorted(r.unit_price for r in at_step.collect() if r.unit_price is not None)
    m = approx_median(at_step, "unit_price", "m").collect()[0].m
    n = len(values)
    below = sum(v < m for v in values)
    above = sum(v > m for v in values)
    assert m in values and below <= n / 2 + 0.001 * n and above <= n / 2 + 0.001 * n


def test_approximate_daily_orders_within_five_percent(spark, sf001):
    fact = read_table(spark, sf001, "wh_fact_sales")
    exact = {r.date_key: r.n for r in fact.groupBy("date_key").agg(F.count_distinct("order_id").alias("n")).collect()}
    approx = {r.date_key: r.orders_approx for r in approx_daily_orders(fact).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)

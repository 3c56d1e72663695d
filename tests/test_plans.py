"""Plan shape: no Python on the data path, columns pruned at the scan, bounded top-k."""

import pytest

from ordermart.operators.clean import handle_missing_values, normalize_columns, type_raw_columns
from ordermart.plans import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = ["round_money", "raw_top_products", "top_products", "top_customers", "sales_by_day",
           "rejected_lines", "cleaning_funnel", "label_variants", "unparsed_dates", "csv_scan_raw", "run_log_scan"]


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_evaluation(spark, odd, name):
    plan = _plan(getattr(jobs, name)(spark, odd))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_rankings_use_bounded_top_k(spark, odd):
    for name in ("top_products", "top_customers"):
        assert "TakeOrderedAndProject" in _plan(getattr(jobs, name)(spark, odd))


def test_reports_read_only_needed_columns(spark, odd):
    plan = _plan(jobs.sales_by_day(spark, odd))
    schemas = [line for line in plan.split("\n") if "ReadSchema" in line]
    assert schemas and all("customer_id" not in s and "payment_method" not in s for s in schemas)
    plan = _plan(jobs.top_products(spark, odd))
    assert "PushedFilters: [IsNotNull(product_id)]" in plan


def test_cleaning_filters_do_not_parse_values_again(spark):
    # Two lines made up for the test; the second has no readable order date.
    lines = [("O1", "P1", "2", "1.5", " 31/01/2024 "), ("O2", "P1", "1", "2.5", "soon")]
    raw = spark.createDataFrame(lines, "order_id string, product_id string, quantity string, unit_price string, order_date string")
    clean = normalize_columns(handle_missing_values(type_raw_columns(raw)))
    filters = [line for line in clean._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Filter " in line]
    assert filters and not any("RLIKE" in f or "gettimestamp" in f for f in filters)
    assert [(r.order_id, r.quantity, r.unit_price, str(r.order_date)) for r in clean.collect()] == [("O1", 2.0, 1.5, "2024-01-31 00:00:00")]

"""Each query against its expected-result SQL in DuckDB, over the same tables, as multisets of rows."""

import pytest

from ordermart.operators import reports_sql as RS
from ordermart.plans import cleaning_sql as CS
from ordermart.plans import jobs

from ._compare import assert_same_rows, duck

CASES = [
    ("type_raw_columns", CS.TYPED_LINES_SQL),
    ("clean_order_lines", CS.CLEAN_LINES_SQL),
    ("cast_dates", CS.CAST_DATES_SQL),
    ("cleaning_funnel", CS.CLEANING_FUNNEL_SQL),
    ("cleaning_medians", CS.CLEANING_MEDIANS_SQL),
    ("rejected_lines", CS.REJECTED_LINES_SQL),
    ("unparsed_dates", CS.UNPARSED_DATES_SQL),
    ("late_line_audit", CS.LATE_LINE_AUDIT_SQL),
    ("label_variants", CS.LABEL_VARIANTS_SQL),
    ("dim_products", CS.DIM_PRODUCTS_SQL),
    ("dim_customers", CS.DIM_CUSTOMERS_SQL),
    ("dim_date", CS.DIM_DATE_SQL),
    ("fact_sales", CS.FACT_SALES_SQL),
    ("dim_products_unique", CS.DIM_PRODUCTS_UNIQUE_SQL),
    ("dim_customers_unique", CS.DIM_CUSTOMERS_UNIQUE_SQL),
    ("raw_kpis", CS.RAW_KPIS_SQL),
    ("raw_top_products", CS.RAW_TOP_PRODUCTS_SQL),
    ("kpis", RS.KPIS_SQL),
    ("sales_by_day", RS.SALES_BY_DAY_SQL),
    ("sales_by_month", RS.SALES_BY_MONTH_SQL),
    ("top_products", RS.TOP_PRODUCTS_SQL),
    ("top_customers", RS.TOP_CUSTOMERS_SQL),
    ("join_sales_products", RS.JOIN_SALES_PRODUCTS_SQL),
    ("join_sales_customers", RS.JOIN_SALES_CUSTOMERS_SQL),
    ("orphan_sales", RS.ORPHAN_SALES_SQL),
    ("report_labels", RS.REPORT_LABELS_SQL),
    ("check_primary_keys", RS.CHECK_PRIMARY_KEYS_SQL),
    ("sales_by_category", RS.SALES_BY_CATEGORY_SQL),
    ("sales_price_changes", RS.SALES_PRICE_CHANGES_SQL),
    ("stream_lapsed_customers", RS.LAPSED_CUSTOMERS_SQL),
    ("customer_lifetime", RS.CUSTOMER_LIFETIME_SQL),
    ("customer_cohorts", RS.CUSTOMER_COHORTS_SQL),
    ("products_bought_together", RS.PRODUCTS_BOUGHT_TOGETHER_SQL),
    ("delivery_lead_time", CS.DELIVERY_LEAD_TIME_SQL),
    ("dim_customers_history", CS.DIM_CUSTOMERS_HISTORY_SQL),
    ("fact_reconciliation", CS.FACT_RECONCILIATION_SQL),
]

# The raw step and report queries also run on the regular tables; the odd ones carry the dirt.
REGULAR = {"clean_order_lines", "raw_kpis", "raw_top_products", "top_customers", "check_primary_keys"}


@pytest.fixture(scope="module")
def odd_con(odd):
    return duck(odd)


@pytest.fixture(scope="module")
def regular_con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_tables(spark, odd, odd_con, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd), odd_con, sql)


@pytest.mark.parametrize("name,sql", [c for c in CASES if c[0] in REGULAR], ids=sorted(REGULAR, key=[c[0] for c in CASES].index))
def test_regular_tables(spark, sf001, regular_con, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, sf001), regular_con, sql)

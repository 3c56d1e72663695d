"""Ready-to-run jobs over a folder of input tables, one function per report or step.

Every job takes the session and the folder holding the tables (``<folder>/<table>.parquet``) and
returns a DataFrame. Jobs that store something write under a fresh folder inside the session's
shared work folder (``spark.checkpoint.dir``) and return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.dates import parse_mixed_date
from ..functions.text import null_if_missing
from ..operators import audit as A
from ..operators import clean as C
from ..operators import features as FE
from ..operators import forecast as FC
from ..operators import insights as I
from ..operators import recommend as REC
from ..operators import risk as RISK
from ..operators import segments as SEG
from ..operators import quality as Q
from ..operators import reports as R
from ..operators import star as S
from ..operators.identity import customer_identity_clusters as customer_clusters
from ..schema import TABLE_KEYS, WAREHOUSE_DDL, WAREHOUSE_TABLES, raw_feed_schema
from ..streaming import feeds as ST
from ..sources import run_log as RL
from ..sources import warehouse as W
from ..sources.csv_files import read_csv, write_csv
from ..sources.csv_text import header_fields, scan_csv_text
from ..sources.tables import new_work_dir, read_order_lines, read_table, work_root
from . import pipelines as P


# --- inputs -----------------------------------------------------------------------------------


def _raw(spark: SparkSession, d: str) -> DataFrame:
    return read_order_lines(spark, d)


def _typed(spark: SparkSession, d: str) -> DataFrame:
    return C.type_raw_columns(C.normalize_headers(_raw(spark, d)))


def _clean(spark: SparkSession, d: str) -> DataFrame:
    """Clean lines before the gate (the plan ``clean_order_lines`` stages and gates)."""
    return P.clean_lines(_raw(spark, d))


def _clean_dated(spark: SparkSession, d: str) -> DataFrame:
    return FE.cast_dates(_clean(spark, d))


def _fact(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "wh_fact_sales")


def _products(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "wh_dim_products")


def _customers(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "wh_dim_customers")


def _stored_tables(spark: SparkSession, d: str) -> dict[str, DataFrame]:
    return {
        "wh_dim_products": _products(spark, d),
        "wh_dim_customers": _customers(spark, d),
        "wh_dim_date": read_table(spark, d, "wh_dim_date"),
        "wh_fact_sales": _fact(spark, d),
    }


# --- cleaning steps ---------------------------------------------------------------------------


def type_raw_columns(spark: SparkSession, d: str) -> DataFrame:
    return _typed(spark, d)


def normalize_headers(spark: SparkSession, d: str) -> DataFrame:
    return header_fields(read_table(spark, d, "order_files"))


def drop_missing_keys(spark: SparkSession, d: str) -> DataFrame:
    return C.drop_missing_keys(_typed(spark, d))


def filter_positive_quantity(spark: SparkSession, d: str) -> DataFrame:
    return C.filter_positive_quantity(drop_missing_keys(spark, d))


def impute_price_median(spark: SparkSession, d: str) -> DataFrame:
    return C.impute_price_median(filter_positive_quantity(spark, d))


def filter_nonnegative_price(spark: SparkSession, d: str) -> DataFrame:
    return C.filter_nonnegative_price(impute_price_median(spark, d))


def impute_total_amount(spark: SparkSession, d: str) -> DataFrame:
    return C.impute_total_amount(filter_nonnegative_price(spark, d))


def impute_discount(spark: SparkSession, d: str) -> DataFrame:
    return C.impute_discount(impute_total_amount(spark, d))


def impute_age_median(spark: SparkSession, d: str) -> DataFrame:
    return C.impute_age_median(impute_discount(spark, d))


def handle_missing_values(spark: SparkSession, d: str) -> DataFrame:
    return C.handle_missing_values(_typed(spark, d))


def parse_mixed_dates(spark: SparkSession, d: str) -> DataFrame:
    return C.parse_mixed_dates(handle_missing_values(spark, d))


def drop_invalid_order_date(spark: SparkSession, d: str) -> DataFrame:
    return C.drop_invalid_order_date(parse_mixed_dates(spark, d))


def fill_delivery_date(spark: SparkSession, d: str) -> DataFrame:
    return C.fill_delivery_date(drop_invalid_order_date(spark, d))


def normalize_gender(spark: SparkSession, d: str) -> DataFrame:
    return C.normalize_gender(fill_delivery_date(spark, d))


def fill_unknown_text(spark: SparkSession, d: str) -> DataFrame:
    return C.fill_unknown_text(normalize_gender(spark, d))


def line_revenue(spark: SparkSession, d: str) -> DataFrame:
    return FE.line_revenue(fill_unknown_text(spark, d))


def order_calendar_parts(spark: SparkSession, d: str) -> DataFrame:
    return FE.order_calendar_parts(line_revenue(spark, d))


def order_year_month(spark: SparkSession, d: str) -> DataFrame:
    return FE.order_year_month(order_calendar_parts(spark, d))


def truncate_quantity(spark: SparkSession, d: str) -> DataFrame:
    return FE.truncate_quantity(order_year_month(spark, d))


def round_money(spark: SparkSession, d: str) -> DataFrame:
    return FE.round_money(truncate_quantity(spark, d))


def cast_dates(spark: SparkSession, d: str) -> DataFrame:
    return _clean_dated(spark, d)


def cleaning_medians(spark: SparkSession, d: str) -> DataFrame:
    return P.cleaning_medians(_raw(spark, d))


def cleaning_funnel(spark: SparkSession, d: str) -> DataFrame:
    return P.cleaning_funnel(_raw(spark, d))


def rejected_lines(spark: SparkSession, d: str) -> DataFrame:
    return P.rejected_lines(_raw(spark, d))


# --- quality ----------------------------------------------------------------------------------


def quality_report(spark: SparkSession, d: str) -> DataFrame:
    return Q.quality_report(_clean(spark, d))


def check_no_nulls(spark: SparkSession, d: str) -> DataFrame:
    return Q.check_no_nulls(_clean(spark, d))


def check_positive_quantity(spark: SparkSession, d: str) -> DataFrame:
    return Q.check_positive_quantity(_clean(spark, d))


def check_nonnegative_price(spark: SparkSession, d: str) -> DataFrame:
    return Q.check_nonnegative_price(_clean(spark, d))


def check_primary_keys(spark: SparkSession, d: str) -> DataFrame:
    keys = {f"wh_{n}": k for n, k in TABLE_KEYS.items()}
    return Q.check_primary_keys(_stored_tables(spark, d), keys)


def check_column_contract(spark: SparkSession, d: str) -> DataFrame:
    ddl = {f"wh_{n}": cols for n, cols in WAREHOUSE_DDL.items()}
    return Q.check_column_contract(_stored_tables(spark, d), ddl)


# --- star schema ------------------------------------------------------------------------------


def dim_products(spark: SparkSession, d: str) -> DataFrame:
    return S.dim_products(_clean_dated(spark, d))


def dim_customers(spark: SparkSession, d: str) -> DataFrame:
    return S.dim_customers(_clean_dated(spark, d))


def dim_date(spark: SparkSession, d: str) -> DataFrame:
    return S.dim_date(_clean_dated(spark, d))


def fact_sales(spark: SparkSession, d: str) -> DataFrame:
    return S.fact_sales(_clean_dated(spark, d))


def dim_products_unique(spark: SparkSession, d: str) -> DataFrame:
    return S.dim_products_unique(_clean_dated(spark, d))


def dim_customers_unique(spark: SparkSession, d: str) -> DataFrame:
    return S.dim_customers_unique(_clean_dated(spark, d))


# --- reports over the stored warehouse --------------------------------------------------------


def kpis(spark: SparkSession, d: str) -> DataFrame:
    return R.kpis(_fact(spark, d))


def sales_by_day(spark: SparkSession, d: str) -> DataFrame:
    return R.sales_by_day(_fact(spark, d))


def sales_by_month(spark: SparkSession, d: str) -> DataFrame:
    return R.sales_by_month(_fact(spark, d))


def top_products(spark: SparkSession, d: str, k: int = 10) -> DataFrame:
    return R.top_products(_fact(spark, d), _products(spark, d), k)


def top_customers(spark: SparkSession, d: str, k: int = 10) -> DataFrame:
    return R.top_customers(_fact(spark, d), _customers(spark, d), k)


def join_sales_products(spark: SparkSession, d: str) -> DataFrame:
    return R.join_sales_products(_fact(spark, d), _products(spark, d))


def join_sales_customers(spark: SparkSession, d: str) -> DataFrame:
    return R.join_sales_customers(_fact(spark, d), _customers(spark, d))


def orphan_sales(spark: SparkSession, d: str) -> DataFrame:
    return R.orphan_sales(_fact(spark, d), _products(spark, d), _customers(spark, d))


def report_json(spark: SparkSession, d: str) -> DataFrame:
    return R.report_json(_fact(spark, d), _products(spark, d), _customers(spark, d))


def report_labels(spark: SparkSession, d: str) -> DataFrame:
    return R.report_labels(top_products(spark, d), top_customers(spark, d))


def report_number_format(spark: SparkSession, d: str) -> DataFrame:
    return R.report_number_format(kpis(spark, d))


def sales_by_category(spark: SparkSession, d: str) -> DataFrame:
    return I.sales_by_category(_fact(spark, d), _products(spark, d))


def sales_price_changes(spark: SparkSession, d: str) -> DataFrame:
    return I.sales_price_changes(_fact(spark, d))


def customer_lifetime(spark: SparkSession, d: str) -> DataFrame:
    return I.customer_lifetime(_fact(spark, d))


def customer_cohorts(spark: SparkSession, d: str) -> DataFrame:
    return I.customer_cohorts(_fact(spark, d))


def products_bought_together(spark: SparkSession, d: str) -> DataFrame:
    return I.products_bought_together(_fact(spark, d))


# --- reports straight from the raw export -----------------------------------------------------


def raw_kpis(spark: SparkSession, d: str) -> DataFrame:
    return R.kpis(S.fact_sales(_clean_dated(spark, d)))


def raw_top_products(spark: SparkSession, d: str) -> DataFrame:
    # The fact and the dimension both come from the clean lines; the columns they need are
    # checkpointed once to the shared folder so the cleaning is not computed once per join side.
    work_root(spark)
    cols = ["order_id", "product_id", "product_name", "category", "subcategory", "product_brand", "quantity", "total_revenue"]
    lines = _clean_dated(spark, d).select(*cols).checkpoint()
    return R.top_products(lines, S.dim_products(lines), 10)


def delivery_lead_time(spark: SparkSession, d: str) -> DataFrame:
    # The cleaning fills missing delivery dates, so whether a line had one is noted before it.
    known = parse_mixed_date(null_if_missing("delivery_date")).isNotNull()
    lines = FE.cast_dates(P.clean_lines(_raw(spark, d).withColumn("delivery_known", known)))
    return I.delivery_lead_time(lines, "delivery_known")


def dim_customers_history(spark: SparkSession, d: str) -> DataFrame:
    return I.dim_customers_history(_clean_dated(spark, d))


def fact_reconciliation(spark: SparkSession, d: str) -> DataFrame:
    return I.fact_reconciliation(_fact(spark, d), S.fact_sales(_clean_dated(spark, d)))


# --- run log ----------------------------------------------------------------------------------


def run_log_scan(spark: SparkSession, d: str) -> DataFrame:
    return RL.parse_run_log(read_table(spark, d, "run_log"))


def run_success_rate(spark: SparkSession, d: str) -> DataFrame:
    return RL.run_success_rate(read_table(spark, d, "run_log"))


def run_outages(spark: SparkSession, d: str) -> DataFrame:
    return RL.run_outages(read_table(spark, d, "run_log"))


# --- raw CSV files ----------------------------------------------------------------------------


def csv_scan_raw(spark: SparkSession, d: str) -> DataFrame:
    return scan_csv_text(read_table(spark, d, "order_files"))


# --- audits and approximations ----------------------------------------------------------------


def unparsed_dates(spark: SparkSession, d: str) -> DataFrame:
    return A.unparsed_dates(_typed(spark, d))


def label_variants(spark: SparkSession, d: str) -> DataFrame:
    return A.label_variants(_typed(spark, d))


def late_line_audit(spark: SparkSession, d: str) -> DataFrame:
    return A.late_line_audit(C.drop_missing_keys(_typed(spark, d)))


def approx_median_price(spark: SparkSession, d: str) -> DataFrame:
    at_step = C.filter_positive_quantity(C.drop_missing_keys(_typed(spark, d)))
    return A.approx_median(at_step, "unit_price", "price_median_approx")


def approx_median_age(spark: SparkSession, d: str) -> DataFrame:
    return A.approx_median(impute_discount(spark, d), "customer_age", "age_median_approx")


def approx_daily_orders(spark: SparkSession, d: str) -> DataFrame:
    return A.approx_daily_orders(_fact(spark, d))


def customer_identity_clusters(spark: SparkSession, d: str) -> DataFrame:
    return customer_clusters(_typed(spark, d))


# --- merges into the stored warehouse ---------------------------------------------------------


def _staged(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def fact_sales_upsert(spark: SparkSession, d: str) -> DataFrame:
    stored = _fact(spark, d)
    table = f"{new_work_dir(spark, 'warehouse')}/fact_sales"
    W.replace_months(spark, stored, table)  # the warehouse starts as a copy of the stored fact
    current = W.read_months(spark, table, stored.schema)
    batch = _staged(spark, S.fact_sales(_clean_dated(spark, d)), "fact-batch")
    months = S.months_to_rewrite(current, batch).checkpoint()
    W.replace_months(spark, S.merge_fact_months(current, batch, months), table, months)
    return W.read_months(spark, table, stored.schema)


def dim_products_upsert(spark: SparkSession, d: str) -> DataFrame:
    new = _staged(spark, S.dim_products(_clean_dated(spark, d)), "products-batch")
    merged = S.merge_dimension(_products(spark, d), new, "product_id")
    table = f"{new_work_dir(spark, 'warehouse')}/dim_products"
    W.replace_versioned(spark, merged, table)
    return W.read_versioned(spark, table)


def dim_customers_upsert(spark: SparkSession, d: str) -> DataFrame:
    new = _staged(spark, S.dim_customers(_clean_dated(spark, d)), "customers-batch")
    merged = S.merge_dimension(_customers(spark, d), new, "customer_id")
    table = f"{new_work_dir(spark, 'warehouse')}/dim_customers"
    W.replace_versioned(spark, merged, table)
    return W.read_versioned(spark, table)


# --- sources and sinks ------------------------------------------------------------------------


def csv_sink(spark: SparkSession, d: str) -> DataFrame:
    raw = _raw(spark, d)
    path = new_work_dir(spark, "csv-sink")
    write_csv(raw, path)
    return read_csv(spark, path, schema=raw.schema)


def warehouse_file_sink(spark: SparkSession, d: str) -> DataFrame:
    tables = {n: read_table(spark, d, f"wh_{n}") for n in WAREHOUSE_TABLES}
    base = new_work_dir(spark, "warehouse")
    paths = W.write_to_warehouse(tables, base)
    return W.compare_stored(spark, tables, paths)


def warehouse_jdbc_sink(spark: SparkSession, d: str) -> DataFrame:
    tables = {n: read_table(spark, d, f"wh_{n}") for n in WAREHOUSE_TABLES}
    url = f"jdbc:derby:memory:{new_work_dir(spark, 'jdbc').rsplit('/', 1)[-1]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    W.write_jdbc(tables, url, props)
    stored = {n: W.read_jdbc(spark, url, n, props) for n in WAREHOUSE_TABLES}
    return W.compare_stored_frames(tables, stored, cast_back=True)


# Revenue, orders and units per quarter, product category and customer country; of one year or, if it is
# null, of all. Keys that repeat in a dimension are reduced to one row, so that no sale counts twice.
CATEGORY_SALES_SQL = """
SELECT d.year, d.quarter, p.category, c.country,
       CAST(sum(f.total_revenue) AS DOUBLE) AS total_revenue,
       count(DISTINCT f.order_id) AS total_orders,
       sum(f.quantity) AS total_quantity
FROM wh_fact_sales f
JOIN wh_dim_date d ON f.date_key = d.date_key
LEFT JOIN (SELECT product_id, max(category) AS category FROM wh_dim_products GROUP BY product_id) p ON f.product_id = p.product_id
LEFT JOIN (SELECT customer_id, max(country) AS country FROM wh_dim_customers GROUP BY customer_id) c ON f.customer_id = c.customer_id
WHERE d.year = :year OR :year IS NULL
GROUP BY d.year, d.quarter, p.category, c.country
"""


def warehouse_sql(spark: SparkSession, d: str, query: str = CATEGORY_SALES_SQL, args: dict | None = None) -> DataFrame:
    tables = _stored_tables(spark, d)
    return W.warehouse_sql(spark, tables, query, args if args is not None else {"year": None})


def csv_scan_inferred(spark: SparkSession, d: str) -> DataFrame:
    path = new_work_dir(spark, "clean-csv")
    P.run_clean_pipeline(spark, _raw(spark, d), path, new_work_dir(spark, "clean-staging"))
    return read_csv(spark, path, infer=True)


# --- pipelines --------------------------------------------------------------------------------


def clean_order_lines(spark: SparkSession, d: str) -> DataFrame:
    work = new_work_dir(spark, "clean")
    staged, _ = P.run_clean_pipeline(
        spark, _raw(spark, d), f"{work}/clean_csv", f"{work}/staging", f"{work}/run_log"
    )
    return staged


def build_star_schema(spark: SparkSession, d: str) -> DataFrame:
    work = new_work_dir(spark, "star")
    clean, _ = P.run_clean_pipeline(spark, _raw(spark, d), f"{work}/clean_csv", f"{work}/staging", f"{work}/run_log")
    _, result = P.run_star_pipeline(spark, clean, f"{work}/warehouse", f"{work}/run_log")
    return P.star_row_counts(spark, result)


def full_etl(spark: SparkSession, d: str) -> DataFrame:
    work = new_work_dir(spark, "etl")
    database = "ordermart_" + work.rsplit("-", 1)[-1][:12]
    results = P.run_full_etl(
        spark, _raw(spark, d), f"{work}/clean_csv", f"{work}/warehouse", f"{work}/staging",
        f"{work}/run_log", database,
    )
    return P.stage_results_frame(spark, results)


# --- streams ----------------------------------------------------------------------------------


def _table_stream(spark: SparkSession, d: str, name: str, schema=None) -> DataFrame:
    schema = schema or read_table(spark, d, name).schema
    # As a pattern, the path matches a single file as well as a folder of files.
    return ST.read_feed_stream(spark, f"{d.rstrip('/')}/{name}[.]parquet", schema, max_files_per_trigger=64)


def stream_typed_ingest(spark: SparkSession, d: str) -> DataFrame:
    work = new_work_dir(spark, "stream-ingest")
    stream = _table_stream(spark, d, "order_lines_raw", raw_feed_schema())
    ST.ingest_typed(stream, f"{work}/landing", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/landing")


def stream_daily_quantity(spark: SparkSession, d: str) -> DataFrame:
    work = new_work_dir(spark, "stream-daily-quantity")
    stream = _table_stream(spark, d, "order_lines_raw", raw_feed_schema())
    ST.stream_daily_quantity(stream, f"{work}/state", f"{work}/checkpoint")
    return ST.daily_quantity_result(spark, f"{work}/state")


def stream_kpis(spark: SparkSession, d: str) -> DataFrame:
    work = new_work_dir(spark, "stream-kpis")
    ST.stream_fact_kpis(_table_stream(spark, d, "wh_fact_sales"), f"{work}/state", f"{work}/checkpoint")
    return ST.fact_kpis_result(spark, f"{work}/state")


def stream_sales_by_day(spark: SparkSession, d: str) -> DataFrame:
    work = new_work_dir(spark, "stream-sales-by-day")
    ST.stream_fact_sales_by_day(_table_stream(spark, d, "wh_fact_sales"), f"{work}/state", f"{work}/checkpoint")
    return ST.fact_sales_by_day_result(spark, f"{work}/state")


def stream_lapsed_customers(spark: SparkSession, d: str) -> DataFrame:
    work = new_work_dir(spark, "stream-lapsed-customers")
    ST.stream_sale_dates(_table_stream(spark, d, "wh_fact_sales"), f"{work}/dates", f"{work}/checkpoint")
    return ST.lapsed_customers_result(spark, f"{work}/dates")


# --- customer and sales models ----------------------------------------------------------------


def customer_segments(spark: SparkSession, d: str) -> DataFrame:
    return SEG.customer_segments(_fact(spark, d), _customers(spark, d))


def product_recommendations(spark: SparkSession, d: str) -> DataFrame:
    return REC.product_recommendations(_fact(spark, d), _products(spark, d))


def return_risk_model(spark: SparkSession, d: str) -> DataFrame:
    return RISK.return_risk_model(_fact(spark, d), _products(spark, d), _customers(spark, d))


def daily_revenue_forecast(spark: SparkSession, d: str) -> DataFrame:
    return FC.forecast_daily_revenue(_fact(spark, d))

"""End-to-end jobs: raw export → clean lines → star schema, with the quality gate and run log.

``clean_lines`` is the lazy plan of the cleaning. ``run_clean_pipeline`` writes it once, to a new folder, counts
what the gate needs to know on the way, and only then records the new copy as the current one. ``run_star_pipeline`` builds and stores the four
warehouse tables from clean lines, and ``run_full_etl`` chains cleaning, schema declaration and the
star build, stopping at the first failed stage. Every stage appends one record to the run log,
success or failure.
"""

from __future__ import annotations

import time
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.clean import (
    REQUIRED_COLUMNS,
    drop_missing_keys,
    filter_positive_quantity,
    handle_missing_values,
    imputation_medians,
    median_of,
    normalize_columns,
    normalize_headers,
    require_columns,
    type_raw_columns,
)
from ..operators.features import cast_dates, feature_engineering
from ..operators.quality import QualityGateError, gate_failures, quality_measures
from ..operators.star import build_star
from ..functions.dates import parse_mixed_date
from ..functions.text import null_if_missing, text_to_double
from ..schema import TABLE_KEYS, WAREHOUSE_TABLES
from ..sources.csv_files import write_csv
from ..sources.run_log import append_run_record
from ..sources.warehouse import cast_to_declared, declare_jdbc, declare_warehouse, read_jdbc, read_versioned, replace_versioned, write_jdbc, write_to_warehouse

# Names under which the run log records the cleaning, schema-declaration and star-build stages.
CLEAN_PIPELINE = "pandas_etl"
SCHEMA_PIPELINE = "load_neon_db"
STAR_PIPELINE = "pyspark_etl"


def clean_lines(raw: DataFrame, approx_medians: bool = False) -> DataFrame:
    """Lazy plan of the cleaning: typing, filters and imputations, dates and text, derived columns.

    Output: the input columns in input order (dates as ``timestamp_ntz``, quantity as int), then
    ``total_revenue``, ``order_year``, ``order_month`` and ``order_year_month``.
    """
    df = normalize_headers(raw)
    require_columns(df, REQUIRED_COLUMNS)
    return (
        df.transform(type_raw_columns)
        .transform(handle_missing_values, approx=approx_medians)
        .transform(normalize_columns)
        .transform(feature_engineering)
    )


def cleaning_medians(raw: DataFrame) -> DataFrame:
    """One row: the price and age medians the cleaning imputes with, each over its own step's rows."""
    typed = normalize_headers(raw).transform(type_raw_columns)
    positive = typed.transform(drop_missing_keys).transform(filter_positive_quantity)
    return imputation_medians(positive)


def classify_lines(raw: DataFrame) -> DataFrame:
    """The raw lines with ``reason``: the first cleaning filter that drops the line, or null if it
    survives. Filters, in order: missing_key, quantity_not_positive, price_negative (after the
    price imputation), order_date_invalid. The raw text of every column is kept unchanged."""
    df = normalize_headers(raw)
    keyed = df.transform(type_raw_columns).transform(drop_missing_keys).transform(filter_positive_quantity)
    price_median = median_of(keyed, "unit_price").scalar()
    oid = null_if_missing(F.col("order_id"))
    pid = null_if_missing(F.col("product_id"))
    qty = text_to_double(null_if_missing(F.col("quantity")))
    price = F.coalesce(text_to_double(null_if_missing(F.col("unit_price"))), price_median)
    odate = parse_mixed_date(null_if_missing(F.col("order_date")))
    reason = (
        F.when(oid.isNull() | pid.isNull(), F.lit("missing_key"))
        .when(~F.coalesce(qty > 0, F.lit(False)), F.lit("quantity_not_positive"))
        .when(~F.coalesce(price >= 0, F.lit(False)), F.lit("price_negative"))
        .when(odate.isNull(), F.lit("order_date_invalid"))
    )
    return df.withColumn("reason", reason)


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Every raw line the cleaning drops, unchanged, with the first filter it failed."""
    return classify_lines(raw).where(F.col("reason").isNotNull())


FUNNEL_STEPS = [
    (1, "read", None),
    (2, "drop_missing_keys", "missing_key"),
    (3, "filter_positive_quantity", "quantity_not_positive"),
    (4, "filter_nonnegative_price", "price_negative"),
    (5, "drop_invalid_order_date", "order_date_invalid"),
]


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Rows left after each filtering step of the cleaning, from one aggregate pass."""
    classified = classify_lines(raw)
    aggs = [F.count(F.lit(1)).alias("_all")] + [
        F.count_if(F.col("reason") == r).alias(f"_drop{step}") for step, _, r in FUNNEL_STEPS if r
    ]
    row = classified.agg(*aggs)
    left = F.col("_all")
    entries = [F.struct(F.lit(1).alias("step"), F.lit("read").alias("step_name"), left.alias("rows"))]
    for step, name, r in FUNNEL_STEPS[1:]:
        left = left - F.col(f"_drop{step}")
        entries.append(F.struct(F.lit(step).alias("step"), F.lit(name).alias("step_name"), left.alias("rows")))
    return row.select(F.explode(F.array(*entries)).alias("s")).select(
        F.col("s.step").cast("int").alias("step"), "s.step_name", F.col("s.rows").cast("bigint").alias("rows")
    )


@dataclass
class StageResult:
    """Outcome of one pipeline stage."""

    pipeline: str
    status: str
    rows_processed: int
    rows_detail: dict[str, int] = field(default_factory=dict)
    error: str | None = None


class StageError(RuntimeError):
    """A stage failed after reading ``rows_in`` rows; the cause is chained."""

    def __init__(self, message: str, rows_in: int) -> None:
        super().__init__(message)
        self.rows_in = rows_in


def staged_lines(spark: SparkSession, staging_path: str) -> DataFrame:
    """The clean lines that the last successful cleaning stored."""
    return read_versioned(spark, staging_path)


def run_clean_pipeline(
    spark: SparkSession,
    raw: DataFrame,
    output_path: str,
    staging_path: str,
    run_log_path: str | None = None,
    approx_medians: bool = False,
) -> tuple[DataFrame, StageResult]:
    """Clean the raw lines, gate them, and replace the clean CSV output at ``output_path``.

    The clean lines are written once, as the next version of the table at ``staging_path``, and become its current
    version if every rule holds; until then, and after a stop at any point, the earlier version stays.
    :func:`staged_lines` reads the current one. ``output_path`` is only replaced after that. Any failure is logged with the input row count (0 if
    the input can't be counted) and raised as :class:`StageError`. Returns the staged clean lines and the result.
    """
    start = time.monotonic()
    rows_in = 0
    try:
        rows_in = raw.count()
        # The gate's counts are observed while the clean lines are written, so checking them costs no extra pass.
        clean = clean_lines(raw, approx_medians)
        measures, names = quality_measures(clean)
        gate = Observation("clean_gate")

        def pass_gate() -> None:
            if failures := gate_failures(gate.get, names):
                raise QualityGateError(f"quality rules broken: {failures}")

        replace_versioned(spark, clean.observe(gate, F.count(F.lit(1)).alias("_rows"), *measures), staging_path, pass_gate)
        staged = staged_lines(spark, staging_path)
        write_csv(staged, output_path)
        rows_out = int(gate.get["_rows"])
    except Exception as exc:
        if run_log_path:
            append_run_record(
                spark, run_log_path, CLEAN_PIPELINE, time.monotonic() - start, rows_in, "failure",
                rows_in=rows_in, error=str(exc),
            )
        raise StageError(str(exc), rows_in) from exc
    if run_log_path:
        append_run_record(
            spark, run_log_path, CLEAN_PIPELINE, time.monotonic() - start, rows_out, "success", rows_in=rows_in
        )
    return staged, StageResult(CLEAN_PIPELINE, "success", rows_out)


def run_star_pipeline(
    spark: SparkSession,
    clean: DataFrame,
    warehouse_path: str,
    run_log_path: str | None = None,
    declared_types: bool = False,
    connection_url: str | None = None,
    connection_properties: dict[str, str] | None = None,
    declared_fact: str | None = None,
) -> tuple[dict[str, DataFrame], StageResult]:
    """Build the star schema from clean lines and store each table, replacing earlier copies.

    Tables go to ``<warehouse_path>/<table>`` as Parquet (fact split by year and month), ordered by
    their declared key, or to a database when ``connection_url`` is given; with ``declared_types`` its
    tables keep their declaration and only their rows are replaced. Row counts are observed during
    the writes of files. ``declared_fact`` names the catalog's table over the stored fact, whose months are
    then made known to it. On failure a record with zero rows is logged and the error raised.
    """
    start = time.monotonic()
    try:
        tables = build_star(clean.transform(cast_dates))
        if declared_types:
            tables = {n: cast_to_declared(df, n) for n, df in tables.items()}
        if connection_url:
            write_jdbc({n: df.orderBy(*TABLE_KEYS[n]) for n, df in tables.items()}, connection_url, connection_properties, truncate=declared_types)
            stored = {n: read_jdbc(spark, connection_url, n, connection_properties) for n in tables}
            detail = {n: stored[n].count() for n in WAREHOUSE_TABLES}
        else:
            # Row counts are observed while the tables are written: no extra pass per table.
            detail: dict[str, int] = {}
            paths = write_to_warehouse(tables, warehouse_path, row_counts=detail)
            stored = {n: spark.read.parquet(p) for n, p in paths.items()}
            detail = {n: detail[n] for n in WAREHOUSE_TABLES}
            if declared_fact:
                spark.catalog.recoverPartitions(declared_fact)
    except Exception as exc:
        if run_log_path:
            append_run_record(
                spark, run_log_path, STAR_PIPELINE, time.monotonic() - start, 0, "failure", error=str(exc)
            )
        raise
    total = sum(detail.values())
    if run_log_path:
        append_run_record(
            spark, run_log_path, STAR_PIPELINE, time.monotonic() - start, total, "success", rows_detail=detail
        )
    return stored, StageResult(STAR_PIPELINE, "success", total, detail)


def star_row_counts(spark: SparkSession, result: StageResult) -> DataFrame:
    """Row count per stored table, plus a ``total`` row."""
    rows = [(n, int(result.rows_detail[n])) for n in WAREHOUSE_TABLES]
    rows.append(("total", int(result.rows_processed)))
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())])
    return spark.createDataFrame(rows, schema)


def run_full_etl(
    spark: SparkSession,
    raw: DataFrame,
    clean_output_path: str,
    warehouse_path: str,
    staging_path: str,
    run_log_path: str | None = None,
    database: str | None = None,
    connection_url: str | None = None,
    connection_properties: dict[str, str] | None = None,
) -> list[StageResult]:
    """Cleaning, schema declaration and star build as one job, stopping at the first failure.

    The warehouse is stored at ``warehouse_path`` and declared in catalog ``database``, or goes to the
    relational database at ``connection_url`` if one is given.

    Returns one result per stage that ran; a failed stage is the last entry and nothing later
    runs or is stored.
    """
    results: list[StageResult] = []
    try:
        clean, res = run_clean_pipeline(spark, raw, clean_output_path, staging_path, run_log_path)
        results.append(res)
    except StageError as exc:
        results.append(StageResult(CLEAN_PIPELINE, "failure", exc.rows_in, error=str(exc)))
        return results

    start = time.monotonic()
    try:
        if connection_url:
            statements = declare_jdbc(spark, connection_url, connection_properties)
        else:
            statements = declare_warehouse(spark, warehouse_path, database)
    except Exception as exc:
        if run_log_path:
            append_run_record(
                spark, run_log_path, SCHEMA_PIPELINE, time.monotonic() - start, 0, "failure", error=str(exc)
            )
        results.append(StageResult(SCHEMA_PIPELINE, "failure", 0, error=str(exc)))
        return results
    if run_log_path:
        append_run_record(
            spark, run_log_path, SCHEMA_PIPELINE, time.monotonic() - start, 0, "success", statements=statements
        )
    results.append(StageResult(SCHEMA_PIPELINE, "success", 0))

    try:
        _, res = run_star_pipeline(
            spark, clean, warehouse_path, run_log_path, declared_types=True,
            connection_url=connection_url, connection_properties=connection_properties,
            declared_fact=None if connection_url else f"{database}.fact_sales" if database else "fact_sales",
        )
        results.append(res)
    except Exception as exc:
        results.append(StageResult(STAR_PIPELINE, "failure", 0, error=str(exc)))
    return results


def stage_results_frame(spark: SparkSession, results: list[StageResult]) -> DataFrame:
    """Stage results as rows of (step, pipeline, status, rows_processed)."""
    schema = T.StructType(
        [
            T.StructField("step", T.IntegerType()),
            T.StructField("pipeline", T.StringType()),
            T.StructField("status", T.StringType()),
            T.StructField("rows_processed", T.LongType()),
        ]
    )
    rows = [(i, r.pipeline, r.status, int(r.rows_processed)) for i, r in enumerate(results, start=1)]
    return spark.createDataFrame(rows, schema)

"""Loading newly arrived export files into a live warehouse, whose daily sales report stays current.

Below the warehouse's folder: ``clean`` (clean lines, one batch per load), ``fact_sales`` (by month), ``dim_products``,
``dim_customers`` and ``sales_by_day`` (versioned), ``changes`` (the days each load touches) and ``loads``.

A load's touched days are recorded before its merge begins, as the merge removes the rows that show
some of them. Each later step gives the same result when it is done again, and ``loads`` names the load last. So
after a stop at any point, the next run finishes the load with no line lost or doubled.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.features import cast_dates
from ..operators.reports import sales_by_day
from ..operators.star import changed_days, dim_customers, dim_products, fact_sales, merge_dimension, merge_fact_months
from ..schema import WAREHOUSE_DDL
from ..sources.run_log import append_run_record
from ..sources.tables import read_if_stored
from ..sources.warehouse import cast_to_declared, current_version, read_months, read_versioned, replace_months, replace_versioned
from .incremental import clean_new_files, processed_files, read_clean_batch

LOAD_PIPELINE = "warehouse_load"
_FACT = ", ".join(f"{c} {t}" for c, t, _, _ in WAREHOUSE_DDL["fact_sales"])
_DIMENSIONS = {"dim_products": (dim_products, "product_id"), "dim_customers": (dim_customers, "customer_id")}


def start_warehouse(spark: SparkSession, fact: DataFrame, products: DataFrame, customers: DataFrame, warehouse: str) -> None:
    """Store the tables that the warehouse begins with, and the daily report over them; does nothing if that was done before."""
    if current_version(spark, f"{warehouse}/sales_by_day") is not None:
        return
    replace_months(spark, cast_to_declared(fact, "fact_sales"), f"{warehouse}/fact_sales")
    replace_versioned(spark, products, f"{warehouse}/dim_products")
    replace_versioned(spark, customers, f"{warehouse}/dim_customers")
    report = sales_by_day(stored_fact(spark, warehouse)).withColumn("last_load", F.lit(None).cast("int"))
    replace_versioned(spark, report, f"{warehouse}/sales_by_day")


def stored_fact(spark: SparkSession, warehouse: str) -> DataFrame:
    """The sales fact with all loads so far."""
    return read_months(spark, f"{warehouse}/fact_sales", _FACT)


def daily_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """The stored report: :func:`sales_by_day` of the fact, and ``last_load``, the last load that touched the date."""
    return read_versioned(spark, f"{warehouse}/sales_by_day")


def sales_of_days(fact: DataFrame, days: DataFrame) -> DataFrame:
    """The fact rows of ``days`` (``date_key``).

    The months are few and enter the scan's filter as ranges of dates, so files of other months are skipped.
    """
    months = [r[0] for r in days.select(F.trunc("date_key", "month")).distinct().collect()]
    day = F.col("date_key")
    ranges = [day.isNull() if m is None else (day >= F.lit(m)) & (day <= F.last_day(F.lit(m))) for m in months]
    rows = fact.where(reduce(lambda a, b: a | b, ranges, F.lit(False)))
    return rows.join(days.select(F.col("date_key").alias("_day")).distinct(), day.eqNullSafe(F.col("_day")), "left_semi")


def _merge(spark: SparkSession, warehouse: str, load: int) -> int:
    """Merge one cleaned batch into the fact, the dimensions and the report; returns its number of fact rows."""
    lines = cast_dates(read_clean_batch(spark, f"{warehouse}/clean", load))
    batch = cast_to_declared(fact_sales(lines), "fact_sales")
    stored = stored_fact(spark, warehouse)
    changes = f"{warehouse}/changes/load={load}"
    if current_version(spark, changes) is None:
        replace_versioned(spark, changed_days(stored, batch), changes)
    changed = read_versioned(spark, changes)

    months = changed.select("order_year", "order_month").distinct()
    replace_months(spark, merge_fact_months(stored, batch, months), f"{warehouse}/fact_sales", months)
    for name, (build, key) in _DIMENSIONS.items():
        path = f"{warehouse}/{name}"
        replace_versioned(spark, merge_dimension(read_versioned(spark, path), build(lines), key), path)

    days = changed.select("date_key").distinct()
    touched = days.select(F.date_format("date_key", "yyyy-MM-dd").alias("_date"))
    untouched = daily_report(spark, warehouse).join(touched, F.col("date").eqNullSafe(F.col("_date")), "left_anti")
    renewed = sales_by_day(sales_of_days(stored_fact(spark, warehouse), days)).withColumn("last_load", F.lit(load))
    replace_versioned(spark, untouched.unionByName(renewed).coalesce(1), f"{warehouse}/sales_by_day")  # a row per calendar day at most
    return batch.count()


def load_new_files(spark: SparkSession, raw: DataFrame, warehouse: str, run_log_path: str | None = None) -> list[int]:
    """Clean the lines of files not loaded before and merge them into a started warehouse; returns the loads done.

    A load that an earlier run left unfinished is finished as well. Without new files nothing changes. Each load
    appends a record to the run log, also if it fails; then the error is raised.
    """
    start, done = time.monotonic(), []
    try:
        clean_new_files(spark, raw, f"{warehouse}/clean")
        cleaned = processed_files(spark, f"{warehouse}/clean").select(F.col("batch").alias("load")).distinct()
        loaded = read_if_stored(spark, f"{warehouse}/loads")
        left = cleaned if loaded is None else cleaned.join(loaded, "load", "left_anti")
        for load in sorted(r[0] for r in left.collect()):
            rows = _merge(spark, warehouse, load)
            spark.createDataFrame([(load,)], "load int").coalesce(1).write.mode("append").parquet(f"{warehouse}/loads")
            if run_log_path:
                append_run_record(spark, run_log_path, LOAD_PIPELINE, time.monotonic() - start, rows, "success")
            start = time.monotonic()
            done.append(load)
    except Exception as exc:
        if run_log_path:
            append_run_record(spark, run_log_path, LOAD_PIPELINE, time.monotonic() - start, 0, "failure", error=str(exc))
        raise
    return done

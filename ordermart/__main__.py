"""Command line: run the pipelines, a report, or a stream job with spark-submit or python -m.

Examples::

    python -m ordermart full-etl --tables /data/orders --out /data/run1
    python -m ordermart load-exports --source /inbox --out /data/run1
    python -m ordermart load-new --tables /data/orders --warehouse /data/live --out /data/daily
    python -m ordermart dashboard --warehouse /data/run1/warehouse --out /data/dashboard
    python -m ordermart star --clean /data/run1/staging --out /data/run1
    python -m ordermart runs success_rate --log /data/run1/run_log --out /data/rates
    python -m ordermart report top_products --tables /data/orders --format json --out /data/top
    python -m ordermart stream-ingest --source /inbox --landing /lake/typed --checkpoint /lake/_ckpt
"""

from __future__ import annotations

import argparse
import sys

from .plans import exports, jobs, pipelines, warehouse_load
from .session import build_session
from .sources.run_log import read_run_log_files, run_outages, run_success_rate
from .sources.tables import read_order_lines, read_table
from .streaming import feeds

REPORTS = [
    "kpis", "sales_by_day", "sales_by_month", "top_products", "top_customers", "orphan_sales",
    "report_json", "report_labels", "report_number_format", "check_primary_keys",
    "check_column_contract", "cleaning_funnel", "cleaning_medians", "rejected_lines",
    "unparsed_dates", "late_line_audit", "label_variants", "customer_segments",
    "daily_revenue_forecast", "customer_identity_clusters", "sales_by_category", "customer_lifetime",
    "customer_cohorts", "products_bought_together", "delivery_lead_time", "dim_customers_history",
    "fact_reconciliation", "sales_price_changes",
]
RUN_REPORTS = {"success_rate": run_success_rate, "outages": run_outages}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="ordermart", description=__doc__.splitlines()[0])
    p.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    sub = p.add_subparsers(dest="command", required=True)

    full = sub.add_parser("full-etl", help="clean, declare the warehouse and build the star schema")
    full.add_argument("--tables", required=True, help="folder holding order_lines_raw.parquet")
    full.add_argument("--out", required=True, help="folder for clean CSV, warehouse, staging and run log")
    full.add_argument("--database", default=None, help="catalog database for the warehouse tables")
    full.add_argument("--url", default=None, help="JDBC URL of a relational database to store the warehouse in instead")

    clean = sub.add_parser("clean", help="clean the raw export, gate it and write clean CSV")
    clean.add_argument("--tables", required=True)
    clean.add_argument("--out", required=True)

    load = sub.add_parser("load-exports", help="clean a folder of CSV exports and build the star schema; writes what each file gave")
    load.add_argument("--one-line-records", action="store_true", help="no field holds a line break, so large files can be split among tasks")
    load.add_argument("--source", required=True, help="folder of CSV files")
    load.add_argument("--out", required=True, help="folder for clean CSV, warehouse, staging, run log and the file report")

    load.add_argument("--url", default=None, help="JDBC URL of a relational database to store the star tables in instead")

    new = sub.add_parser("load-new", help="merge export files not loaded before into a live warehouse and its daily sales report")
    new.add_argument("--tables", required=True, help="folder holding order_lines_raw.parquet, and the wh_ tables that the warehouse starts from")
    new.add_argument("--warehouse", required=True, help="folder of the live warehouse")
    new.add_argument("--out", required=True, help="folder for the current daily report, as JSON")

    dashboard = sub.add_parser("dashboard", help="answer the four dashboard reports from a stored warehouse")
    dashboard.add_argument("--warehouse", required=True, help="warehouse folder of an earlier run, or the JDBC URL of its database")
    dashboard.add_argument("--out", required=True, help="folder for the result, as JSON")

    star = sub.add_parser("star", help="build the star schema from stored clean lines")
    star.add_argument("--clean", required=True, help="folder of clean lines (the staging folder of an earlier run)")
    star.add_argument("--out", required=True, help="folder for warehouse and run log")

    runs = sub.add_parser("runs", help="report on the run log of earlier runs")
    runs.add_argument("name", choices=sorted(RUN_REPORTS))
    runs.add_argument("--log", required=True, help="run log folder")
    runs.add_argument("--out", required=True, help="folder for the result, as JSON")

    report = sub.add_parser("report", help="run one report or audit over a table folder")
    report.add_argument("name", choices=REPORTS)
    report.add_argument("--tables", required=True)
    report.add_argument("--out", required=True, help="folder for the result")
    report.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])

    ingest = sub.add_parser("stream-ingest", help="append newly arrived export files, typed, to a landing table")
    ingest.add_argument("--source", required=True)
    ingest.add_argument("--landing", required=True)
    ingest.add_argument("--checkpoint", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(args.master)
    if args.command == "full-etl":
        out = args.out.rstrip("/")
        results = pipelines.run_full_etl(
            spark, read_order_lines(spark, args.tables), f"{out}/clean_csv", f"{out}/warehouse",
            f"{out}/staging", f"{out}/run_log", args.database, args.url,
        )
        pipelines.stage_results_frame(spark, results).show(truncate=False)
        return 0 if all(r.status == "success" for r in results) else 1
    if args.command == "clean":
        out = args.out.rstrip("/")
        pipelines.run_clean_pipeline(
            spark, read_order_lines(spark, args.tables), f"{out}/clean_csv", f"{out}/staging", f"{out}/run_log"
        )
        return 0
    if args.command == "load-exports":
        exports.load_export_folder(spark, args.source, args.out, args.url, line_breaks=not args.one_line_records).write.mode("overwrite").json(f"{args.out.rstrip('/')}/files")
        return 0
    if args.command == "load-new":
        live = args.warehouse.rstrip("/")
        start = [read_table(spark, args.tables, f"wh_{n}") for n in ("fact_sales", "dim_products", "dim_customers")]
        warehouse_load.start_warehouse(spark, *start, live)
        warehouse_load.load_new_files(spark, read_order_lines(spark, args.tables), live, f"{live}/run_log")
        warehouse_load.daily_report(spark, live).write.mode("overwrite").json(args.out)
        return 0
    if args.command == "dashboard":
        exports.stored_reports(spark, args.warehouse).write.mode("overwrite").json(args.out)
        return 0
    if args.command == "star":
        out = args.out.rstrip("/")
        pipelines.run_star_pipeline(spark, pipelines.staged_lines(spark, args.clean), f"{out}/warehouse", f"{out}/run_log")
        return 0
    if args.command == "runs":
        RUN_REPORTS[args.name](read_run_log_files(spark, args.log)).write.mode("overwrite").json(args.out)
        return 0
    if args.command == "report":
        df = getattr(jobs, args.name)(spark, args.tables)
        writer = df.write.mode("overwrite")
        writer = writer.option("header", "true") if args.format == "csv" else writer
        writer.format(args.format).save(args.out)
        return 0
    if args.command == "stream-ingest":
        from .schema import raw_feed_schema

        feeds.ingest_typed(feeds.read_feed_stream(spark, args.source, raw_feed_schema()), args.landing, args.checkpoint)
        return 0
    return 2


if __name__ == "__main__":
    sys.exit(main())

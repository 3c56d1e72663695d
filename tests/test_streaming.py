"""Streams resume after a stop: files arrive in two rounds and the results equal the batch ones."""

import os

from pyspark.sql import functions as F
from ordermart.operators import reports as R
from ordermart.operators.clean import normalize_headers, type_raw_columns
from ordermart.schema import raw_feed_schema
from ordermart.sources.tables import read_order_lines, read_table
from ordermart.streaming import feeds as ST


def _split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` Parquet files and return their folder names in arrival order."""
    chunks = df.randomSplit([1.0] * parts, seed=3)
    names = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"part{i}")
        chunk.coalesce(1).write.parquet(path)
        names.append(path)
    return names


def _arrive(src_folder, inbox, name):
    for f in os.listdir(src_folder):
        if f.endswith(".parquet"):
            os.link(os.path.join(src_folder, f), os.path.join(inbox, f"{name}-{f}"))


def test_typed_ingest_exactly_once_across_restart(spark, odd, tmp_dir):
    raw = read_order_lines(spark, odd)
    staged = _split_into_files(raw, os.path.join(tmp_dir, "staged"), 3)
    inbox = os.path.join(tmp_dir, "inbox")
    os.makedirs(inbox)
    landing, ckpt = os.path.join(tmp_dir, "landing"), os.path.join(tmp_dir, "ckpt")
    _arrive(staged[0], inbox, "a")
    ST.ingest_typed(ST.read_feed_stream(spark, inbox, raw_feed_schema()), landing, ckpt)
    ST.ingest_typed(ST.read_feed_stream(spark, inbox, raw_feed_schema()), landing, ckpt)  # nothing new
    _arrive(staged[1], inbox, "b")
    _arrive(staged[2], inbox, "c")
    ST.ingest_typed(ST.read_feed_stream(spark, inbox, raw_feed_schema(), max_files_per_trigger=1), landing, ckpt)
    got = spark.read.parquet(landing)
    want = type_raw_columns(normalize_headers(raw))
    assert got.count() == raw.count()
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_fact_stream_reports_across_restart(spark, odd, tmp_dir):
    fact = read_table(spark, odd, "wh_fact_sales")
    staged = _split_into_files(fact, os.path.join(tmp_dir, "staged"), 2)
    inbox = os.path.join(tmp_dir, "inbox")
    os.makedirs(inbox)
    state_k, ckpt_k = os.path.join(tmp_dir, "k"), os.path.join(tmp_dir, "kc")
    state_d, ckpt_d = os.path.join(tmp_dir, "d"), os.path.join(tmp_dir, "dc")
    for i, folder in enumerate(staged):
        _arrive(folder, inbox, f"f{i}")
        ST.stream_fact_kpis(ST.read_feed_stream(spark, inbox, fact.schema), state_k, ckpt_k)
        ST.stream_fact_sales_by_day(ST.read_feed_stream(spark, inbox, fact.schema), state_d, ckpt_d)
    assert ST.fact_kpis_result(spark, state_k).collect() == R.kpis(fact).collect()
    assert ST.fact_sales_by_day_result(spark, state_d).collect() == R.sales_by_day(fact).collect()


def test_daily_quantity_counts_late_lines(spark, odd, tmp_dir):
    raw = read_order_lines(spark, odd)
    staged = _split_into_files(raw, os.path.join(tmp_dir, "staged"), 2)
    inbox = os.path.join(tmp_dir, "inbox")
    os.makedirs(inbox)
    state, ckpt = os.path.join(tmp_dir, "s"), os.path.join(tmp_dir, "c")
    for i, folder in enumerate(staged):
        _arrive(folder, inbox, f"f{i}")
        ST.stream_daily_quantity(ST.read_feed_stream(spark, inbox, raw_feed_schema()), state, ckpt)
    got = {r.order_date: (r.lines, r.orders, r.quantity) for r in ST.daily_quantity_result(spark, state).collect()}
    lines = ST.counted_feed_lines(raw)
    want = {
        r.order_date: (r.lines, r.orders, r.quantity)
        for r in lines.groupBy("order_date").agg(
            F.count("*").alias("lines"),
            F.count_distinct("order_id").alias("orders"),
            F.sum(F.col("quantity").cast("int")).alias("quantity"),
        ).collect()
    }
    assert got == want


def test_lapses_are_corrected_by_late_rows_across_restarts(spark, tmp_dir):
    inbox, out, ckpt = (os.path.join(tmp_dir, n) for n in ("inbox", "out", "ckpt"))
    rounds = [
        [("a", "2024-01-01"), ("a", "2024-01-01"), ("a", "2024-08-01"), ("b", "2024-05-03"), (None, "2024-08-02")],
        [("a", "2024-03-31"), ("b", "2024-07-31")],  # late: a's gap is 90 and 123 days now
        [("c", "2025-01-01"), ("a", None)],
    ]
    want = [
        {("a", "2024-01-01", "2024-08-01", 213), ("b", "2024-05-03", None, 91)},
        {("a", "2024-03-31", "2024-08-01", 123)},
        {("a", "2024-03-31", "2024-08-01", 123), ("a", "2024-08-01", None, 153), ("b", "2024-07-31", None, 154)},
    ]
    for rows, lapses in zip(rounds, want, strict=True):
        sales = spark.createDataFrame(rows, "customer_id string, date_key string").withColumn("date_key", F.to_date("date_key"))
        sales.coalesce(1).write.mode("append").parquet(inbox)
        ST.stream_sale_dates(ST.read_feed_stream(spark, inbox, sales.schema), out, ckpt)
        got = ST.lapsed_customers_result(spark, out).collect()
        assert {(r.customer_id, str(r.last_order_date), r.returned_on and str(r.returned_on), r.days_away) for r in got} == lapses
        assert len(got) == len(lapses)

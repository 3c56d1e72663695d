"""The end-to-end jobs: gate before write, run records, stopping at the first failure, and
incremental cleaning that resumes without losing or doubling lines."""

import os

import pytest
from pyspark.sql import functions as F
from ordermart.plans import incremental as INC
from ordermart.plans import jobs
from ordermart.plans import pipelines as P
from ordermart.sources.tables import read_order_lines


def test_full_etl_stops_at_failed_cleaning(spark, tmp_dir):
    raw = spark.createDataFrame([("O1",)], "order_id string")  # lacks the required columns
    def p(name):
        return os.path.join(tmp_dir, name)

    results = P.run_full_etl(spark, raw, p("clean"), p("wh"), p("stage"), p("log"))
    assert [(r.pipeline, r.status, r.rows_processed) for r in results] == [(P.CLEAN_PIPELINE, "failure", 1)]
    assert not os.path.exists(p("wh"))


def test_incremental_cleaning_resumes(spark, odd, tmp_dir):
    # All files arrive at the same moment here, and still none replaces another.
    raw = read_order_lines(spark, odd).withColumn("received_at", F.lit("2024-01-01").cast("timestamp"))
    files = sorted(r.source_file for r in raw.select("source_file").distinct().collect())
    first = raw.where(F.col("source_file").isin(files[: len(files) // 2]))
    rest = raw.where(~F.col("source_file").isin(files[: len(files) // 2]))
    out = os.path.join(tmp_dir, "clean")
    INC.clean_new_files(spark, first, out)
    INC.clean_new_files(spark, first, out)  # nothing new: no change
    # A stop after writing a batch but before recording its files: the rerun rewrites that batch.
    spark.range(5).write.parquet(os.path.join(out, "batch=2"))
    total = INC.clean_new_files(spark, raw, out)
    want = P.clean_lines(first).unionByName(P.clean_lines(rest))
    assert total.count() == want.count()
    assert total.exceptAll(want).isEmpty()


def test_new_files_are_counted_and_listed_in_one_pass(spark, odd, tmp_dir):
    raw = read_order_lines(spark, odd)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    INC.clean_new_files(spark, raw.mapInArrow(counted, raw.schema), tmp_dir)
    assert read.value <= 4 * raw.count()  # besides that pass, two for the medians and one for the clean lines
    files = INC.processed_files(spark, tmp_dir)
    assert {tuple(r) for r in files.collect()} == {(r[0], 1) for r in raw.select("source_file").distinct().collect()}
    assert files.count() == raw.select("source_file").distinct().count()


def test_files_that_arrive_later_are_read(spark, odd, tmp_dir):
    folder = os.path.join(tmp_dir, "order_lines_raw.parquet")
    read_order_lines(spark, odd).write.parquet(folder)
    n = read_order_lines(spark, tmp_dir).count()
    read_order_lines(spark, odd).write.mode("append").parquet(folder)
    assert read_order_lines(spark, tmp_dir).count() == 2 * n


@pytest.mark.parametrize("files", [1, 3])
def test_streams_read_tables_of_any_number_of_files(spark, odd, tmp_dir, files):
    for name in ("order_lines_raw", "wh_fact_sales"):
        spark.read.parquet(os.path.join(odd, f"{name}.parquet")).repartition(files).write.parquet(os.path.join(tmp_dir, f"{name}.parquet"))
    assert jobs.stream_typed_ingest(spark, tmp_dir).count() == read_order_lines(spark, odd).count()
    assert jobs.stream_kpis(spark, tmp_dir).collect() == jobs.stream_kpis(spark, odd).collect()

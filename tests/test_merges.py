"""Merging a new load into the stored fact and dimensions."""

import os

from pyspark.sql import functions as F

from ordermart.operators import star as S
from ordermart.operators.features import cast_dates
from ordermart.plans.pipelines import clean_lines
from ordermart.sources import warehouse as W
from ordermart.sources.tables import read_order_lines, read_table

def _same(a, b):
    return a.count() == b.count() and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_month_scoped_fact_merge_equals_whole_table_merge(spark, odd, tmp_dir):
    stored = read_table(spark, odd, "wh_fact_sales")
    batch = S.fact_sales(cast_dates(clean_lines(read_order_lines(spark, odd))))
    table = os.path.join(tmp_dir, "fact")
    W.replace_months(spark, stored, table)
    want = S.merge_fact_sales(stored, batch)
    for _ in range(2):  # the same batch merged twice gives the same table
        current = W.read_months(spark, table, stored.schema)
        W.replace_months(spark, S.merge_fact_months(current, batch), table, S.months_to_rewrite(current, batch))
        assert _same(W.read_months(spark, table, stored.schema), want)


def test_emptied_month_and_unrecorded_rows(spark, tmp_dir):
    schema = "order_id string, product_id string, quantity int, order_year smallint, order_month smallint"
    stored = spark.createDataFrame([("O1", "P1", 1, 2024, 1), ("O2", "P1", 5, 2024, 2), ("O3", "P1", 7, None, None)], schema)
    batch = spark.createDataFrame([("O1", "P1", 9, 2024, 3)], schema)
    W.replace_months(spark, stored, tmp_dir)
    before = W.read_months(spark, tmp_dir, stored.schema)
    # A merge that stopped before its record was written leaves rows that no reader sees.
    stored.withColumn("_month", F.lit("2024-1")).write.partitionBy("_month").parquet(os.path.join(tmp_dir, "rows-stopped"))
    W.replace_months(spark, S.merge_fact_months(before, batch), tmp_dir, S.months_to_rewrite(before, batch))
    after = sorted(tuple(r) for r in W.read_months(spark, tmp_dir, stored.schema).collect())
    assert after == [("O1", "P1", 9, 2024, 3), ("O2", "P1", 5, 2024, 2), ("O3", "P1", 7, None, None)]
    assert _same(before, stored)  # an earlier reader still has its rows


def test_one_month_is_written_by_several_tasks(spark, tmp_dir):
    rows = spark.range(40_000).selectExpr("cast(id AS string) order_id", "'P1' product_id", "2024 order_year", "1 order_month")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # the test's rows are few
    W.replace_months(spark, rows, tmp_dir)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(W.read_months(spark, tmp_dir, rows.schema).inputFiles()) > 1


def test_rows_of_months_are_computed_once(spark, tmp_dir):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = spark.range(1000).selectExpr(
        "if(id % 7 = 0, null, 'O' || id % 5) order_id", "if(id % 3 = 0, null, 'P1') product_id", "if(id % 10 = 0, null, 2024) order_year", "cast(id % 4 AS int) order_month"
    )
    W.replace_months(spark, rows.mapInArrow(counted, rows.schema), tmp_dir)
    assert computed.value == 1000
    assert _same(W.read_months(spark, tmp_dir, rows.schema), rows)


def test_restated_key_moves_out_of_its_old_month(spark):
    schema = "order_id string, product_id string, quantity int, order_year smallint, order_month smallint"
    stored = spark.createDataFrame(
        [("O1", "P1", 1, 2024, 1), ("O1", "P1", 1, 2024, 1), ("O2", "P1", 5, 2024, 2), ("O3", "P1", 7, None, None)], schema
    )
    batch = spark.createDataFrame([("O1", "P1", 9, 2024, 3)], schema)
    months = {tuple(r) for r in S.months_to_rewrite(stored, batch).collect()}
    assert months == {(2024, 1), (2024, 3)}
    changed = sorted(tuple(r) for r in S.merge_fact_months(stored, batch).collect())
    assert changed == [("O1", "P1", 9, 2024, 3)]
    assert _same(S.merge_fact_sales(stored, batch), spark.createDataFrame(
        [("O1", "P1", 9, 2024, 3), ("O2", "P1", 5, 2024, 2), ("O3", "P1", 7, None, None)], schema))


def test_dimension_merge_replaces_all_rows_of_a_key(spark):
    schema = "product_id string, product_name string"
    stored = spark.createDataFrame([("P1", "a"), ("P1", "b"), ("P2", "c")], schema)
    new = spark.createDataFrame([("P1", "z"), ("P3", "d")], schema)
    merged = sorted(tuple(r) for r in S.merge_dimension(stored, new, "product_id").collect())
    assert merged == [("P1", "z"), ("P2", "c"), ("P3", "d")]
    again = sorted(tuple(r) for r in S.merge_dimension(S.merge_dimension(stored, new, "product_id"), new, "product_id").collect())
    assert again == merged

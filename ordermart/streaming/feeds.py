"""Structured Streaming jobs over the raw order-line feed and the sales fact.

Sources are folders of Parquet files read with an explicit schema; each file is picked up once
and progress is kept in the query's checkpoint, so a stopped job resumes where it left off.

* Typed ingest appends every typed line to a landing table through the file sink, which commits
  each micro-batch exactly once.
* Aggregations keep their running state in Spark's state store (in the checkpoint). A keyed
  aggregation runs in update mode; each micro-batch's updated rows go to ``<output>/batch_id=N``,
  written with overwrite so that a replayed batch replaces its own output. The current value of
  a key is its row in the highest batch, since the state store emits running totals.
  Exact distinct orders come from keying the state by (date, order) and counting keys at read time,
  so no count is approximated and no order is counted twice across batches.
* No watermark is set: a line counts on its order date however late it arrives.

All jobs run with ``trigger(availableNow=True)``: they process what has arrived and stop.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import parse_mixed_date
from ..operators.clean import drop_missing_keys, filter_positive_quantity, normalize_headers, type_raw_columns
from ..schema import raw_feed_schema

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_feed_stream(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType | None = None,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of ``source_dir`` (optionally those matching ``glob``)."""
    reader = spark.readStream.schema(schema or raw_feed_schema())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, snapshotted to the checkpoint) unless the
    session already chose a state store, so state can outgrow executor memory."""
    if not spark.conf.get(_STATE_STORE, None):
        spark.conf.set(_STATE_STORE, _ROCKSDB)


def ingest_typed(stream: DataFrame, landing_path: str, checkpoint_path: str) -> None:
    """Append every line of ``stream``, typed, to the Parquet landing table; exactly once."""
    typed = type_raw_columns(normalize_headers(stream))
    query = (
        typed.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(landing_path)
    )
    query.awaitTermination()


def _batch_writer(output_path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_path}/batch_id={batch_id}")

    return write


def run_keyed_aggregation(
    stream: DataFrame,
    keys: list[str],
    aggregates: list[Column],
    output_path: str,
    checkpoint_path: str,
) -> None:
    """Maintain ``aggregates`` per ``keys`` in the state store; write each batch's updated rows."""
    use_disk_backed_state(stream.sparkSession)
    grouped = stream.groupBy(*keys) if keys else stream.groupBy()
    query = (
        grouped.agg(*aggregates)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(_batch_writer(output_path))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_state(spark: SparkSession, output_path: str, keys: list[str], values: list[str]) -> DataFrame:
    """The current running values per key: each key's row from the highest batch that updated it."""
    updates = spark.read.parquet(output_path)
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch_id")).alias("_v")
    grouped = updates.groupBy(*keys) if keys else updates.groupBy()
    return grouped.agg(latest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


# --- the feed jobs ----------------------------------------------------------------------------


def counted_feed_lines(stream: DataFrame) -> DataFrame:
    """Typed lines with keys, a positive quantity and a readable order date, with that date."""
    typed = type_raw_columns(normalize_headers(stream))
    kept = filter_positive_quantity(drop_missing_keys(typed))
    return kept.withColumn("order_date", F.to_date(parse_mixed_date(F.col("order_date")))).where(
        F.col("order_date").isNotNull()
    )


def stream_daily_quantity(stream: DataFrame, output_path: str, checkpoint_path: str) -> None:
    """Running lines and units per (order date, order) of the raw feed."""
    lines = counted_feed_lines(stream)
    run_keyed_aggregation(
        lines,
        ["order_date", "order_id"],
        [F.count(F.lit(1)).alias("lines"), F.sum(F.col("quantity").cast("int").cast("bigint")).alias("quantity")],
        output_path,
        checkpoint_path,
    )


def daily_quantity_result(spark: SparkSession, output_path: str) -> DataFrame:
    """Per order date: lines, distinct orders and units, from the running state."""
    per_order = latest_state(spark, output_path, ["order_date", "order_id"], ["lines", "quantity"])
    return per_order.groupBy("order_date").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.sum("quantity").cast("bigint").alias("quantity"),
    )


def stream_fact_kpis(stream: DataFrame, output_path: str, checkpoint_path: str) -> None:
    """Running line count, exact amount and units over a stream of fact rows."""
    run_keyed_aggregation(
        stream,
        [],
        [
            F.count(F.lit(1)).alias("total_orders"),
            F.sum(F.col("total_amount").cast("decimal(28,2)")).alias("amount"),
            F.sum(F.col("quantity").cast("bigint")).alias("total_sales"),
        ],
        output_path,
        checkpoint_path,
    )


def fact_kpis_result(spark: SparkSession, output_path: str) -> DataFrame:
    """The headline figures from the running state (all 0 before any row)."""
    row = latest_state(spark, output_path, [], ["total_orders", "amount", "total_sales"])
    revenue = F.coalesce(F.col("amount").cast("double"), F.lit(0.0))
    orders = F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint")
    return row.select(
        orders.alias("total_orders"),
        revenue.alias("total_revenue"),
        F.coalesce(F.col("total_sales"), F.lit(0)).cast("bigint").alias("total_sales"),
        F.coalesce(F.try_divide(revenue, orders.cast("double")), F.lit(0.0)).alias("average_order_value"),
    )


def stream_fact_sales_by_day(stream: DataFrame, output_path: str, checkpoint_path: str) -> None:
    """Running revenue and units per (date, order) over a stream of fact rows."""
    run_keyed_aggregation(
        stream,
        ["date_key", "order_id"],
        [
            F.sum(F.col("total_revenue").cast("decimal(28,2)")).alias("revenue"),
            F.sum(F.col("quantity").cast("bigint")).alias("quantity"),
        ],
        output_path,
        checkpoint_path,
    )


def fact_sales_by_day_result(spark: SparkSession, output_path: str) -> DataFrame:
    """The daily sales report from the running state, in date order."""
    per_order = latest_state(spark, output_path, ["date_key", "order_id"], ["revenue", "quantity"])
    return (
        per_order.groupBy("date_key")
        .agg(
            F.sum("revenue").cast("double").alias("total_revenue"),
            F.count(F.lit(1)).cast("bigint").alias("total_orders"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
        )
        .orderBy("date_key")
        .select(F.date_format("date_key", "yyyy-MM-dd").alias("date"), "total_revenue", "total_orders", "total_quantity")
    )


def stream_sale_dates(stream: DataFrame, output_path: str, checkpoint_path: str) -> None:
    """Append each customer's sale dates to ``output_path``, every date once however many rows and batches have it.

    The dates seen are kept in the state store, and the file sink commits each batch exactly once.
    """
    use_disk_backed_state(stream.sparkSession)
    query = (
        stream.select("customer_id", "date_key").where("date_key IS NOT NULL").dropDuplicates(["customer_id", "date_key"])
        .writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True).start(output_path)
    )
    query.awaitTermination()


def lapsed_customers_result(spark: SparkSession, output_path: str, days: int = 90) -> DataFrame:
    """Times when a customer didn't order for more than ``days`` days: one row per lapse.

    ``last_order_date`` is the sale date before it, ``returned_on`` the next one, or null for a customer who hasn't
    returned by the latest date of all sales; ``days_away`` runs to that date then. As the lapses are read from
    all dates so far, a row that arrives late corrects them. Rows without a customer only count for the latest date.
    """
    dates = spark.read.schema("customer_id string, date_key date").parquet(output_path)
    latest = dates.agg(F.max("date_key").alias("latest"))
    following = F.lead("date_key").over(Window.partitionBy("customer_id").orderBy("date_key"))  # at most one row per day
    return (
        dates.where("customer_id IS NOT NULL").withColumn("returned_on", following).join(F.broadcast(latest))  # one row
        .withColumn("days_away", F.date_diff(F.coalesce("returned_on", "latest"), "date_key"))
        .where(F.col("days_away") > days)
        .select("customer_id", F.col("date_key").alias("last_order_date"), "returned_on", "days_away")
    )

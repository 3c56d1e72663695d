"""Audits of the raw feed: unreadable dates, late arrivals, approximate medians and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_mixed_date
from ..functions.text import strip_ws


def _texts(typed: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Distinct non-null texts per column with their line counts, from one scan of all columns."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    return typed.select(F.inline(cells)).where("value IS NOT NULL").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("lines"))


def unparsed_dates(typed: DataFrame, columns: tuple[str, ...] = ("order_date", "delivery_date")) -> DataFrame:
    """Distinct non-null date texts the parser turns into null, per column, with their line counts.

    Grouping by the text first keeps the work proportional to the distinct values: each distinct
    text is parsed once, after partial aggregation has collapsed repeats.
    """
    return _texts(typed, columns).where(parse_mixed_date(F.col("value")).isNull())


def utc_wall_clock(c: str) -> F.Column:
    """A zoned timestamp as its UTC wall-clock time (``timestamp_ntz``), whatever the session zone."""
    return F.convert_timezone(None, F.lit("UTC"), F.col(c).cast("timestamp_ntz"))


def late_line_audit(keyed: DataFrame, allowed_days: int = 2) -> DataFrame:
    """Lines received more than ``allowed_days`` after their order date, per UTC arrival day.

    ``keyed`` holds typed lines with their keys present; the order date is parsed here and lines
    whose date cannot be read are left out.
    """
    df = keyed.select(
        parse_mixed_date(F.col("order_date")).alias("_od"), utc_wall_clock("received_at").alias("_rw")
    ).where(F.col("_od").isNotNull())
    late = df.where(F.col("_rw") > F.col("_od") + F.make_dt_interval(F.lit(allowed_days)))
    return late.groupBy(F.to_date("_rw").alias("received_day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("late_lines"),
        F.min(F.to_date("_od")).alias("oldest_order_date"),
    )


def approx_median(df: DataFrame, column: str, alias: str, accuracy: int = 10000) -> DataFrame:
    """One row: a value of ``column`` whose rank is within ``1/accuracy`` of the median's.

    ``percentile_approx`` keeps a bounded summary per partition and merges them, so memory does
    not grow with the number of distinct values. Null when the column has no value.
    """
    return df.agg(F.percentile_approx(F.col(column).cast("double"), 0.5, accuracy).alias(alias))


def approx_daily_orders(fact: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Estimated distinct orders per day from a sketch of ``2 ** log_buckets`` registers.

    The sketch is exact for small days; at 14 its standard error is below 1 % on large ones.
    """
    sketch = F.hll_sketch_agg("order_id", log_buckets)
    return fact.groupBy("date_key").agg(F.hll_sketch_estimate(sketch).cast("bigint").alias("orders_approx"))


def label_variants(
    typed: DataFrame, columns: tuple[str, ...] = ("payment_method", "order_status", "customer_gender", "category")
) -> DataFrame:
    """Spellings of each label: per column and case- and space-insensitive key, every distinct
    text with its line count and the number of spellings of that key. Keys with several
    spellings (``Card``, ``card``, `` CARD``) show where the export's labels are inconsistent."""
    out = _texts(typed, columns).select(
        "column_name", F.lower(strip_ws(F.col("value"))).alias("label_key"), F.col("value").alias("variant"), "lines"
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("column_name", "label_key"))
    return out.withColumn("variants", spellings.cast("bigint"))

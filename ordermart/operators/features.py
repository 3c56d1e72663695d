"""Derived columns of the clean order lines: revenue, calendar parts, integer quantity, cents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import round_cents

MONEY_COLUMNS = ("unit_price", "total_amount", "discount", "total_revenue")


def line_revenue(df: DataFrame) -> DataFrame:
    """Gross line revenue: quantity × unit price, before truncation and without the discount."""
    return df.withColumn("total_revenue", (F.col("quantity") * F.col("unit_price")).cast("double"))


def order_calendar_parts(df: DataFrame) -> DataFrame:
    """Calendar year and month (1 to 12) of the order date."""
    if "order_date" not in df.columns:
        return df
    return df.withColumns({"order_year": F.year("order_date"), "order_month": F.month("order_date")})


def order_year_month(df: DataFrame) -> DataFrame:
    """Year-month label ``yyyy-MM`` of the order date, such as 2024-01."""
    if "order_date" not in df.columns:
        return df
    return df.withColumn("order_year_month", F.date_format("order_date", "yyyy-MM"))


def truncate_quantity(df: DataFrame) -> DataFrame:
    """Drop the fraction of the quantity (2.9 gives 2); revenue keeps the untruncated value."""
    return df.withColumn("quantity", F.col("quantity").try_cast("int"))


def round_money(df: DataFrame, columns: tuple[str, ...] = MONEY_COLUMNS) -> DataFrame:
    """Round the money columns to cents with round-half-even on the binary product."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: round_cents(c) for c in present})


def feature_engineering(df: DataFrame) -> DataFrame:
    """Revenue, calendar parts, year-month label, integer quantity and cents, in that order."""
    return (
        df.transform(line_revenue)
        .transform(order_calendar_parts)
        .transform(order_year_month)
        .transform(truncate_quantity)
        .transform(round_money)
    )


def cast_dates(df: DataFrame) -> DataFrame:
    """Reduce the order date, and the delivery date if present, to calendar dates."""
    cols = {c: F.to_date(F.col(c)) for c in ("order_date", "delivery_date") if c in df.columns}
    return df.withColumns(cols)

"""Reports beyond the headline figures: categories, customers over time, baskets, delivery times, and
a reconciliation of two copies of the sales fact.

Money is summed exactly as decimals and becomes a double at the end. Every order status counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import exact_sum
from ..schema import CUSTOMER_COLUMNS


def sales_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Gross revenue, distinct orders and units per order year, month and product category.

    A product with n dimension rows counts its sales n times, as an inner join does. The dimension
    is reduced to a row count per product and category first, so the join multiplies numbers and not rows.
    """
    categories = products.groupBy("product_id", "category").agg(F.count(F.lit(1)).alias("_n"))
    return (
        fact.select("product_id", "order_year", "order_month", "order_id", "quantity", "total_revenue")
        .join(categories, "product_id")
        .groupBy("order_year", "order_month", "category")
        .agg(
            F.sum(F.col("total_revenue").cast("decimal(18,2)") * F.col("_n").cast("decimal(10,0)")).cast("double").alias("total_revenue"),
            F.count_distinct("order_id").alias("total_orders"),
            F.sum(F.col("quantity").cast("bigint") * F.col("_n")).alias("total_quantity"),
        )
    )


def sales_price_changes(fact: DataFrame) -> DataFrame:
    """Each sale with the price of its product on the last earlier day that it was sold, and the difference.

    Of several prices on that day the highest counts. On a product's first day the three columns are null.
    The days are put in order after each is reduced to one row, so a best-seller's sales are never
    ordered in one task, only its days.
    """
    days = fact.groupBy("product_id", "date_key").agg(F.max("unit_price").alias("price"))
    before = Window.partitionBy("product_id").orderBy("date_key")
    days = days.select(
        "product_id", "date_key", F.lag("date_key").over(before).alias("previous_date"), F.lag("price").over(before).alias("previous_price")
    )
    change = (F.col("unit_price") - F.col("previous_price")).cast("decimal(13,2)")
    return fact.join(days, ["product_id", "date_key"]).select(
        "order_id", "product_id", "date_key", "unit_price", "previous_date", "previous_price", change.alias("price_change")
    )


def customer_lifetime(fact: DataFrame) -> DataFrame:
    """First and last order date, distinct orders and gross revenue per customer ID."""
    return fact.groupBy("customer_id").agg(
        F.min("date_key").alias("first_order_date"),
        F.max("date_key").alias("last_order_date"),
        F.count_distinct("order_id").alias("total_orders"),
        exact_sum("total_revenue").alias("total_revenue"),
    )


def customer_cohorts(fact: DataFrame) -> DataFrame:
    """Retention: of the customers who first ordered in a month, those who ordered in each later month.

    The sales are reduced to one row per customer and month before the customer's first month is
    looked up, so a customer with very many sales is as cheap as any other.
    """
    months = (
        fact.where(F.col("date_key").isNotNull())
        .groupBy("customer_id", F.trunc("date_key", "month").alias("month"))
        .agg(F.sum(F.col("total_revenue").cast("decimal(28,2)")).alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    )
    since = F.months_between("month", "cohort").cast("int")
    active = months.groupBy("cohort", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").cast("double").alias("total_revenue")
    )
    # Everyone is active in the cohort's own month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_size", size).select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"),
        "months_since",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        "total_revenue",
    )


def products_bought_together(fact: DataFrame) -> DataFrame:
    """Every pair of products that an order holds together, with its lift over chance.

    A lift of 2 means that the pair occurs in twice as many orders as if the two products were
    bought independently.
    """
    baskets = fact.select("order_id", "product_id").dropna().distinct()
    orders = fact.agg(F.count_distinct("order_id")).scalar()
    single = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        baskets.withColumnRenamed("product_id", "product_a")
        .join(baskets.withColumnRenamed("product_id", "product_b"), "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    return (
        pairs.join(single.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
        .join(single.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
        .select(
            "product_a", "product_b", "orders_together", "orders_a", "orders_b",
            (F.col("orders_together").cast("double") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
        )
    )


def delivery_lead_time(dated_lines: DataFrame, delivery_known: str) -> DataFrame:
    """Days from order to delivery per order status and month of the clean lines.

    ``delivery_known`` names a boolean column: whether the line came with a readable delivery date. The
    others carry their order date instead and are only counted, as are deliveries before the order.
    """
    days = F.datediff("delivery_date", "order_date")
    known = F.col(delivery_known)
    measured = F.when(known & (days >= 0), days)
    return dated_lines.groupBy("order_status", "order_year_month").agg(
        F.count(measured).alias("measured_lines"),
        F.avg(measured).alias("average_days"),
        F.max(measured).alias("max_days"),
        F.count_if(known & (days < 0)).alias("negative_lines"),
        F.count_if(~known).alias("undated_lines"),
    )


def dim_customers_history(dated_lines: DataFrame) -> DataFrame:
    """One row per version of a customer's attributes, with the dates between which it held.

    The lines are reduced to one row per customer and order date first (the greatest attributes of
    that date, compared in column order), so what a customer's history holds is bounded by the calendar.
    """
    attributes = CUSTOMER_COLUMNS[1:]
    days = dated_lines.groupBy("customer_id", F.to_date("order_date").alias("valid_from")).agg(
        F.max(F.struct(*attributes)).alias("held")
    )
    by_date = Window.partitionBy("customer_id").orderBy("valid_from")
    starts = days.withColumn("before", F.lag(F.struct("held")).over(by_date)).where(
        F.col("before").isNull() | ~F.col("before.held").eqNullSafe(F.col("held"))
    )
    following = F.lead("valid_from").over(by_date)
    return starts.select(
        "customer_id", *[F.col(f"held.{c}").alias(c) for c in attributes],
        "valid_from", F.date_sub(following, 1).alias("valid_to"), following.isNull().alias("is_current"),
    )


def fact_reconciliation(stored: DataFrame, export: DataFrame) -> DataFrame:
    """The (order_id, product_id) keys whose lines, units or revenue differ between two sales facts.

    Both sides are stacked and grouped once, so keys that only one side has, and null keys, need
    no outer join.
    """
    def side(fact: DataFrame, name: str) -> DataFrame:
        return fact.select(
            "order_id", "product_id", F.lit(name).alias("side"),
            F.col("quantity").cast("bigint").alias("quantity"), F.col("total_revenue").cast("decimal(28,2)").alias("revenue"),
        )

    def total(name: str, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("side") == name, value)), F.lit(0))

    sums = [
        total(name, value).alias(f"{name}_{what}")
        for name in ("stored", "export")
        for what, value in [("lines", F.lit(1)), ("quantity", F.col("quantity")), ("revenue", F.col("revenue"))]
    ]
    both = side(stored, "stored").unionByName(side(export, "export")).groupBy("order_id", "product_id").agg(*sums)
    finding = (
        F.when(F.col("stored_lines") == 0, "missing_in_warehouse")
        .when(F.col("export_lines") == 0, "missing_in_export")
        .otherwise("different")
    )
    return both.where(
        "stored_lines <> export_lines OR stored_quantity <> export_quantity OR stored_revenue <> export_revenue"
    ).select(
        "order_id", "product_id", finding.alias("finding"),
        "stored_lines", "stored_quantity", F.col("stored_revenue").cast("double").alias("stored_revenue"),
        "export_lines", "export_quantity", F.col("export_revenue").cast("double").alias("export_revenue"),
    )

"""The reports over the sales fact: headline figures, daily and monthly sales, top products and
customers, and the exports and labels built from them.

Money is summed exactly as decimals and becomes a double at the end, so a result does not depend
on partitioning. Every status counts and the discount is never applied (revenue is gross).

The rankings join the fact to a dimension whose key can repeat; a product with n dimension rows
counts its sales n times. Rather than materialise that fan-out, the fact is first aggregated per
key, the dimension is reduced to its grouping columns with a row count, and the sums are multiplied
by that count. The result is the same as the join-then-group plan, without shuffling the fact
twice or multiplying hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.money import dollar_text, exact_sum, whole_number_text
from ..schema import FACT_COLUMNS

PRODUCT_GROUP = ["product_id", "product_name", "category"]
CUSTOMER_GROUP = ["customer_id", "customer_name", "country", "city"]
EM_DASH = "—"


def validate_limit(k: object, max_limit: int = 100) -> int:
    """Return ``k`` if it is an integer from 1 to ``max_limit``; otherwise raise ``ValueError``."""
    if isinstance(k, bool) or not isinstance(k, int):
        raise ValueError(f"limit must be an integer, got {k!r}")
    if not 1 <= k <= max_limit:
        raise ValueError(f"limit must be between 1 and {max_limit}, got {k}")
    return k


def _money(c: str) -> Column:
    return F.col(c).cast("decimal(28,2)")


def kpis(fact: DataFrame) -> DataFrame:
    """One row: line count, sum of ``total_amount``, units sold and mean amount per line.

    ``total_orders`` counts lines, not distinct orders, and ``total_revenue`` here sums the
    exported amount rather than the gross revenue. All four are 0 on an empty input.
    """
    agg = fact.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum(_money("total_amount")).alias("_amount"),
        F.sum(F.col("quantity").cast("bigint")).alias("_units"),
    )
    revenue = F.coalesce(F.col("_amount").cast("double"), F.lit(0.0))
    return agg.select(
        F.col("total_orders").cast("bigint").alias("total_orders"),
        revenue.alias("total_revenue"),
        F.coalesce(F.col("_units"), F.lit(0)).cast("bigint").alias("total_sales"),
        F.coalesce(F.try_divide(revenue, F.col("total_orders").cast("double")), F.lit(0.0)).alias(
            "average_order_value"
        ),
    )


def _sales_measures() -> list[Column]:
    return [
        exact_sum("total_revenue").alias("total_revenue"),
        F.count_distinct("order_id").alias("total_orders"),
        F.sum(F.col("quantity").cast("bigint")).alias("total_quantity"),
    ]


def sales_by_day(fact: DataFrame) -> DataFrame:
    """Per order date, ascending: gross revenue, distinct orders and units; ``date`` is ISO text."""
    return (
        fact.groupBy("date_key")
        .agg(*_sales_measures())
        .orderBy("date_key")
        .select(
            F.date_format("date_key", "yyyy-MM-dd").alias("date"),
            "total_revenue",
            "total_orders",
            "total_quantity",
        )
    )


def sales_by_month(fact: DataFrame) -> DataFrame:
    """Per stored order year and month: gross revenue, distinct orders and units."""
    return (
        fact.groupBy("order_year", "order_month")
        .agg(*_sales_measures())
        .orderBy("order_year", "order_month")
    )


def join_sales_products(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Each fact row paired with every product row of its product ID (inner, exact match)."""
    return fact.select(*FACT_COLUMNS).join(
        products.select("product_id", "product_name", "category", "subcategory", "product_brand"),
        on="product_id",
        how="inner",
    ).select(*FACT_COLUMNS, "product_name", "category", "subcategory", "product_brand")


def join_sales_customers(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Each fact row paired with every customer row of its customer ID; ``Unknown`` is a key too."""
    attrs = ["customer_name", "customer_gender", "customer_age", "country", "city", "customer_email"]
    return fact.select(*FACT_COLUMNS).join(
        customers.select("customer_id", *attrs), on="customer_id", how="inner"
    ).select(*FACT_COLUMNS, *attrs)


def _ranked_by_key(fact: DataFrame, dim: DataFrame, key: str, group: list[str]) -> DataFrame:
    """Revenue, units and distinct orders per dimension group, as if fact ⋈ dim were grouped."""
    per_key = fact.groupBy(key).agg(
        F.sum(_money("total_revenue")).alias("_revenue"),
        F.sum(F.col("quantity").cast("bigint")).alias("_units"),
        F.count_distinct("order_id").alias("order_count"),
    )
    dim_rows = dim.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.join(dim_rows, on=key, how="inner").select(
        *group,
        (F.col("_revenue") * F.col("_n")).cast("double").alias("total_revenue"),
        (F.col("_units") * F.col("_n")).cast("bigint").alias("total_quantity"),
        F.col("order_count").cast("bigint").alias("order_count"),
    )


def top_k(df: DataFrame, metric: str, tie_columns: list[str], k: int = 10) -> DataFrame:
    """The ``k`` rows with the highest ``metric``, ties broken by ``tie_columns`` ascending with
    nulls first, numbered by ``rank`` from 1. Plans as a bounded top-k, never a full sort."""
    k = validate_limit(k)
    order = [F.col(metric).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in tie_columns]
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *df.columns)


def top_products(fact: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Products ranked by gross revenue after the product join; the top ``k`` (1 to 100)."""
    k = validate_limit(k)
    ranked = _ranked_by_key(fact, products, "product_id", PRODUCT_GROUP)
    return top_k(ranked, "total_revenue", PRODUCT_GROUP, k).select(
        "rank", *PRODUCT_GROUP, "total_revenue", "total_quantity", "order_count"
    )


def top_customers(fact: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """Customers ranked by gross revenue after the customer join; the top ``k`` (1 to 100)."""
    k = validate_limit(k)
    ranked = _ranked_by_key(fact, customers, "customer_id", CUSTOMER_GROUP)
    return top_k(ranked, "total_revenue", CUSTOMER_GROUP, k).select(
        "rank", *CUSTOMER_GROUP, "total_revenue", "order_count", "total_quantity"
    )


def orphan_sales(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Fact key values with no row in their dimension, with the rows and revenue they carry."""

    def orphans(key: str, dim: DataFrame, name: str) -> DataFrame:
        per_key = fact.groupBy(key).agg(
            F.count(F.lit(1)).alias("fact_rows"), F.sum(_money("total_revenue")).alias("_revenue")
        )
        return per_key.join(dim.select(key).distinct(), on=key, how="left_anti").select(
            F.lit(name).alias("dimension"),
            F.col(key).alias("key_value"),
            F.col("fact_rows").cast("bigint").alias("fact_rows"),
            F.col("_revenue").cast("double").alias("total_revenue"),
        )

    return orphans("product_id", products, "products").unionByName(
        orphans("customer_id", customers, "customers")
    )


# Output columns of each report in order, as exported by report_json (rank left out).
REPORT_COLUMNS = {
    "kpis": ["total_orders", "total_revenue", "total_sales", "average_order_value"],
    "sales_by_day": ["date", "total_revenue", "total_orders", "total_quantity"],
    "top_products": ["product_id", "product_name", "category", "total_revenue", "total_quantity", "order_count"],
    "top_customers": [
        "customer_id", "customer_name", "country", "city", "total_revenue", "order_count", "total_quantity",
    ],
}


def report_json(
    fact: DataFrame, products: DataFrame, customers: DataFrame, k: int = 10
) -> DataFrame:
    """Rows of the four reports as JSON objects: float money, integer counts, ISO dates, nulls kept."""
    # Positions: daily rows are numbered in date order in one task, which is bounded by the
    # number of calendar days with sales (a few thousand), not by the number of sales.
    reports = {
        "kpis": kpis(fact).withColumn("_pos", F.lit(1)),
        "sales_by_day": sales_by_day(fact).withColumn("_pos", F.row_number().over(Window.orderBy("date"))),
        "top_products": top_products(fact, products, k).withColumn("_pos", F.col("rank")),
        "top_customers": top_customers(fact, customers, k).withColumn("_pos", F.col("rank")),
    }
    parts = []
    for name, df in reports.items():
        obj = F.struct(*[F.col(c) for c in REPORT_COLUMNS[name]])
        parts.append(
            df.select(
                F.lit(name).alias("report"),
                F.col("_pos").cast("int").alias("position"),
                F.to_json(obj, {"ignoreNullFields": "false"}).alias("json"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _label(c: Column) -> Column:
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(EM_DASH))


def report_labels(ranked_products: DataFrame, ranked_customers: DataFrame) -> DataFrame:
    """Display labels of the ranked rows; a null or empty value shows as an em dash."""
    location = F.concat_ws(", ", F.nullif(F.col("city"), F.lit("")), F.nullif(F.col("country"), F.lit("")))
    products = ranked_products.select(
        F.lit("top_products").alias("report"),
        "rank",
        _label(F.col("product_name")).alias("name_label"),
        _label(F.col("category")).alias("detail_label"),
    )
    customers = ranked_customers.select(
        F.lit("top_customers").alias("report"),
        "rank",
        _label(F.col("customer_name")).alias("name_label"),
        _label(location).alias("detail_label"),
    )
    return products.unionByName(customers)


def report_number_format(kpi_row: DataFrame) -> DataFrame:
    """Headline figures as display text: thousands separators, and ``$`` before money."""
    return kpi_row.select(
        dollar_text("total_revenue").alias("total_revenue_text"),
        whole_number_text("total_orders").alias("total_orders_text"),
        whole_number_text("total_sales").alias("total_sales_text"),
        dollar_text("average_order_value").alias("average_order_value_text"),
    )

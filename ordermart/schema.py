"""Table contracts: column names, order and types of every table the jobs read or write.

The raw export is all text. Cleaning adds four derived columns. The warehouse is a star of three
dimensions and one fact whose declared SQL types are kept in ``WAREHOUSE_DDL`` so that they can be
applied on write (see ``ordermart.sources.warehouse.declare_warehouse``) and audited afterwards
(see ``ordermart.operators.quality.check_column_contract``).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 columns of the daily order export, in export order.
EXPORT_COLUMNS = [
    "order_id", "order_date", "customer_id", "product_id", "quantity", "unit_price",
    "total_amount", "discount", "payment_method", "order_status", "customer_name",
    "customer_gender", "customer_age", "country", "city", "customer_email", "product_name",
    "category", "subcategory", "product_brand", "shipping_address", "delivery_date",
]

# Columns that arrive with each line of the feed but are not part of the export itself.
FEED_COLUMNS = ["source_file", "received_at"]

# Optional columns some export files add.
EXTRA_EXPORT_COLUMNS = ["coupon_code", "sales_channel", "warehouse"]

NUMERIC_COLUMNS = ["quantity", "unit_price", "total_amount", "discount", "customer_age"]
DATE_COLUMNS = ["order_date", "delivery_date"]

# Descriptive text columns that are trimmed and filled with "Unknown" when empty.
FILL_TEXT_COLUMNS = [
    "category", "subcategory", "product_brand", "payment_method", "order_status",
    "customer_id", "customer_name", "country", "city", "customer_email", "product_name",
    "shipping_address",
]

DERIVED_COLUMNS = ["total_revenue", "order_year", "order_month", "order_year_month"]

PRODUCT_COLUMNS = ["product_id", "product_name", "category", "subcategory", "product_brand"]
CUSTOMER_COLUMNS = [
    "customer_id", "customer_name", "customer_gender", "customer_age", "country", "city",
    "customer_email",
]
DATE_DIM_COLUMNS = ["date_key", "year", "month", "day", "week_of_year", "quarter"]
FACT_COLUMNS = [
    "order_id", "customer_id", "product_id", "date_key", "quantity", "unit_price",
    "total_amount", "discount", "total_revenue", "payment_method", "order_status",
    "order_year", "order_month",
]

# Declared key of each warehouse table.
TABLE_KEYS = {
    "dim_products": ["product_id"],
    "dim_customers": ["customer_id"],
    "dim_date": ["date_key"],
    "fact_sales": ["order_id", "product_id"],
}

WAREHOUSE_TABLES = ["dim_products", "dim_customers", "dim_date", "fact_sales"]


def raw_feed_schema() -> T.StructType:
    """All-text schema of the raw order-line feed (export columns plus feed metadata)."""
    fields = [T.StructField(c, T.StringType(), True) for c in EXPORT_COLUMNS]
    fields.append(T.StructField("source_file", T.StringType(), True))
    fields.append(T.StructField("received_at", T.TimestampType(), True))
    return T.StructType(fields)


# Declared warehouse column types: (name, Spark SQL type, nullable, max text length or None).
WAREHOUSE_DDL: dict[str, list[tuple[str, str, bool, int | None]]] = {
    "dim_products": [
        ("product_id", "string", False, 50),
        ("product_name", "string", True, 500),
        ("category", "string", True, 200),
        ("subcategory", "string", True, 200),
        ("product_brand", "string", True, 200),
    ],
    "dim_customers": [
        ("customer_id", "string", False, 50),
        ("customer_name", "string", True, 300),
        ("customer_gender", "string", True, 20),
        ("customer_age", "decimal(5,2)", True, None),
        ("country", "string", True, 100),
        ("city", "string", True, 200),
        ("customer_email", "string", True, 320),
    ],
    "dim_date": [
        ("date_key", "date", False, None),
        ("year", "smallint", False, None),
        ("month", "smallint", False, None),
        ("day", "smallint", False, None),
        ("week_of_year", "smallint", False, None),
        ("quarter", "smallint", False, None),
    ],
    "fact_sales": [
        ("order_id", "string", False, 50),
        ("customer_id", "string", False, 50),
        ("product_id", "string", False, 50),
        ("date_key", "date", False, None),
        ("quantity", "int", False, None),
        ("unit_price", "decimal(12,2)", False, None),
        ("total_amount", "decimal(12,2)", False, None),
        ("discount", "decimal(6,2)", False, None),
        ("total_revenue", "decimal(12,2)", False, None),
        ("payment_method", "string", True, 50),
        ("order_status", "string", True, 50),
        ("order_year", "smallint", True, None),
        ("order_month", "smallint", True, None),
    ],
}

"""Dimensional modelling: three dimensions and one fact built from the clean order lines.

By default the dimensions are the distinct attribute rows, so a key can repeat when a product or
customer was seen with different attributes; ``*_unique`` builds one row per key from the latest
line instead. ``merge_*`` fold a new load into a stored table, replacing the rows of every key the
new load carries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import CUSTOMER_COLUMNS, FACT_COLUMNS, PRODUCT_COLUMNS


def dim_products(lines: DataFrame) -> DataFrame:
    """Distinct rows of the five product columns; a product ID can repeat."""
    return lines.select(*PRODUCT_COLUMNS).distinct()


def dim_customers(lines: DataFrame) -> DataFrame:
    """Distinct rows of the seven customer columns; a customer ID can repeat."""
    return lines.select(*CUSTOMER_COLUMNS).distinct()


def dim_date(lines: DataFrame) -> DataFrame:
    """One row per order date that occurs, with its calendar parts.

    ``week_of_year`` is the ISO week while ``year`` is the calendar year, so 2024-12-30 has year
    2024 and week 1.
    """
    d = F.col("date_key")
    return (
        lines.select(F.to_date("order_date").alias("date_key"))
        .distinct()
        .select(
            d,
            F.year(d).alias("year"),
            F.month(d).alias("month"),
            F.dayofmonth(d).alias("day"),
            F.weekofyear(d).alias("week_of_year"),
            F.quarter(d).alias("quarter"),
        )
    )


def fact_sales(lines: DataFrame) -> DataFrame:
    """One row per clean line with keys, order date as ``date_key`` and measures; repeats stay."""
    cols = [F.to_date("order_date").alias("date_key") if c == "date_key" else F.col(c) for c in FACT_COLUMNS]
    return lines.select(*cols)


def build_dimensional_tables(lines: DataFrame, unique_keys: bool = False) -> dict[str, DataFrame]:
    """The three dimensions of the star schema.

    With ``unique_keys=True`` the product and customer dimensions hold one row per key (the
    attributes of its latest line), so joining them never multiplies sales.
    """
    return {
        "dim_products": dim_products_unique(lines) if unique_keys else dim_products(lines),
        "dim_customers": dim_customers_unique(lines) if unique_keys else dim_customers(lines),
        "dim_date": dim_date(lines),
    }


def build_star(lines: DataFrame, unique_keys: bool = False) -> dict[str, DataFrame]:
    """The four warehouse tables, keyed by table name."""
    tables = build_dimensional_tables(lines, unique_keys)
    tables["fact_sales"] = fact_sales(lines)
    return tables


def _latest_per_key(lines: DataFrame, key: str, attrs: list[str]) -> DataFrame:
    # max over a struct compares field by field: the order date first, then the attributes in
    # order, text by code point. Partial aggregation collapses hot keys before the shuffle.
    latest = F.max(F.struct(F.to_date("order_date").alias("_d"), *[F.col(a) for a in attrs])).alias("_latest")
    return lines.groupBy(key).agg(latest).select(key, *[F.col(f"_latest.{a}").alias(a) for a in attrs])


def dim_products_unique(lines: DataFrame) -> DataFrame:
    """One row per product ID, with the attributes of its latest line."""
    return _latest_per_key(lines, "product_id", PRODUCT_COLUMNS[1:])


def dim_customers_unique(lines: DataFrame) -> DataFrame:
    """One row per customer ID, with the attributes of its latest line."""
    return _latest_per_key(lines, "customer_id", CUSTOMER_COLUMNS[1:])


def _replace_keys(stored: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    kept = stored.join(new.select(*keys).distinct(), on=keys, how="left_anti").select(*stored.columns)
    return kept.unionByName(new.select(*stored.columns))


def merge_fact_sales(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored fact rows whose (order_id, product_id) the batch does not restate, plus the batch.

    The batch is cast to the stored column types first. Repeats on either side are kept, and
    merging the same batch again gives the same rows.
    """
    typed = batch.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in stored.schema.fields])
    return _replace_keys(stored, typed, ["order_id", "product_id"])


def merge_dimension(stored: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Stored dimension rows of keys absent from ``new``, plus every row of ``new``, each once."""
    typed = new.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in stored.schema.fields])
    return _replace_keys(stored, typed, [key]).distinct()


MONTH = ["order_year", "order_month"]


def _null_safe(left: DataFrame, right: DataFrame, cols: list[str]):
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def _changed(stored: DataFrame, batch: DataFrame, cols: list[str]) -> DataFrame:
    keys = batch.select("order_id", "product_id").distinct()
    restated = stored.select("order_id", "product_id", *cols).join(keys, ["order_id", "product_id"], "left_semi")
    return restated.select(*cols).unionByName(batch.select(*cols)).distinct()


def months_to_rewrite(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The (order_year, order_month) partitions a fact merge changes: those of the batch rows and
    those holding stored rows whose (order_id, product_id) the batch restates.

    Only the key and month columns of the stored fact are read, and both sides are reduced to
    distinct values before they meet.
    """
    return _changed(stored, batch, MONTH)


def changed_days(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The days (``date_key``) on which a fact merge removes or adds rows, with the months these rows are stored under."""
    return _changed(stored, batch, ["date_key", *MONTH])


def merge_fact_months(stored: DataFrame, batch: DataFrame, months: DataFrame | None = None) -> DataFrame:
    """The new content of the months a merge changes (``months``, by default :func:`months_to_rewrite`): their
    stored rows whose key the batch does not restate, plus the batch rows. Every other month is
    unchanged, so writing these months over the stored ones gives the same table as
    :func:`merge_fact_sales` without rewriting it whole."""
    typed = batch.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in stored.schema.fields])
    months = months_to_rewrite(stored, typed) if months is None else months
    affected = stored.join(months, _null_safe(stored, months, MONTH), "left_semi")
    return _replace_keys(affected, typed, ["order_id", "product_id"])

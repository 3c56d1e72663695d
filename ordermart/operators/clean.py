"""Cleaning operators for the raw order-line export.

Each operator takes and returns a DataFrame, so they chain with ``DataFrame.transform``. The fixed
order in which they run matters (see :func:`handle_missing_values` and
:func:`ordermart.plans.pipelines.clean_lines`): the price median is taken before negative prices
are removed, the age median after, and both before rows with unreadable dates are dropped.

Medians are exact by default and enter the plan as scalar subqueries, so the big table is never
collected; ``approx=True`` switches to ``percentile_approx`` for columns with very many distinct
values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_mixed_date
from ..functions.text import (
    MISSING_TOKENS,
    fill_unknown,
    header_name,
    normalize_gender as gender_expr,
    null_if_missing,
    text_to_double,
)
from ..schema import DATE_COLUMNS, EXPORT_COLUMNS, FILL_TEXT_COLUMNS, NUMERIC_COLUMNS

REQUIRED_COLUMNS = ["order_id", "product_id", "quantity", "unit_price"]


def require_columns(df: DataFrame, columns: list[str]) -> None:
    """Fail when the plan is built if any required column is absent."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")


def replace_once(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    """``df`` with the given columns replaced by ``values``, each computed once per row.

    Filters on a column made by ``withColumn`` move below it and compute its value a second time. They
    stay above an inlined row.
    """
    if not values:
        return df
    row = F.struct(*[v.alias(c) for c, v in values.items()])
    others = [c for c in df.columns if c not in values]
    return df.select(*others, F.inline(F.array(row))).select(*df.columns)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Lower-case column names and turn each space into ``_``; names that collide are rejected."""
    names = [header_name(c) for c in df.columns]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"column names collide after normalization: {dupes}")
    return df.toDF(*names)


def type_raw_columns(
    df: DataFrame,
    tokens: list[str] | None = None,
    columns: list[str] | None = None,
    numeric: list[str] | None = None,
) -> DataFrame:
    """Turn missing-value tokens into nulls in the export columns and type the numeric ones.

    ``columns`` defaults to the export columns present in ``df``; other columns pass unchanged.
    Numbers are read as doubles; text that is not a decimal number becomes null, never NaN.
    """
    tokens = MISSING_TOKENS if tokens is None else tokens
    columns = [c for c in (columns or EXPORT_COLUMNS) if c in df.columns]
    numeric = set(NUMERIC_COLUMNS if numeric is None else numeric)
    typed = {}
    for c in columns:
        e = null_if_missing(c, tokens)
        typed[c] = text_to_double(e) if c in numeric else e
    numbers = {c: typed.pop(c) for c in columns if c in numeric}
    return replace_once(df, numbers).withColumns(typed)


def drop_missing_keys(df: DataFrame, keys: tuple[str, ...] = ("order_id", "product_id")) -> DataFrame:
    """Drop rows whose order ID or product ID is null; keys are not trimmed."""
    return df.dropna(subset=list(keys))


def filter_positive_quantity(df: DataFrame, column: str = "quantity") -> DataFrame:
    """Keep rows whose quantity is above zero; a null quantity is dropped."""
    return df.where(F.col(column) > 0)


def exact_medians(df: DataFrame, columns: dict[str, Column], accuracy: int = 100000) -> DataFrame:
    """One row with the exact median of each double column (null if it has no values), from two passes.

    The first pass finds two values that certainly enclose the median, by ``percentile_approx`` with
    a margin of three times its rank error. The second moves all values outside to these two, which
    leaves the median as it is, so that the task that merges the counts per value holds about
    6 / ``accuracy`` of the distinct values only.
    """
    shares = [0.5 - 3 / accuracy, 0.5 + 3 / accuracy]
    bounds = df.agg(*[F.percentile_approx(c, shares, accuracy).alias(n) for n, c in columns.items()])
    around = bounds.select(F.struct(*columns)).scalar()
    near = [
        F.when(c.isNotNull(), F.greatest(F.least(c, around[n][1]), around[n][0])).alias(n) for n, c in columns.items()
    ]
    return df.select(*near).agg(*[F.median(n).alias(n) for n in columns])


def median_of(df: DataFrame, column: str, approx: bool = False, accuracy: int = 100000) -> DataFrame:
    """One-row frame holding the median of ``column`` over every row of ``df``.

    With ``approx=True`` it is ``percentile_approx`` with the given accuracy (rank error 1/accuracy).
    """
    c = F.col(column).cast("double")
    if approx:
        return df.select(F.percentile_approx(c, 0.5, accuracy).alias(column))
    return exact_medians(df, {column: c}, accuracy)


def _impute_median(df: DataFrame, column: str, approx: bool, value: Column | None) -> DataFrame:
    m: Column = value if value is not None else median_of(df, column, approx).scalar()
    return df.withColumn(column, F.coalesce(F.col(column), m))


def impute_price_median(
    df: DataFrame, column: str = "unit_price", approx: bool = False, value: Column | None = None
) -> DataFrame:
    """Fill null prices with the median of the non-null prices of ``df``, negatives included.

    ``value`` supplies a median computed beforehand (see :func:`imputation_medians`).
    """
    return _impute_median(df, column, approx, value)


def filter_nonnegative_price(df: DataFrame, column: str = "unit_price") -> DataFrame:
    """Keep rows whose price is zero or more; a null price is dropped."""
    return df.where(F.col(column) >= 0)


def impute_total_amount(df: DataFrame) -> DataFrame:
    """Fill a null line amount with quantity × unit price; given amounts stay, even negative ones."""
    if "total_amount" not in df.columns:
        return df
    return df.withColumn(
        "total_amount", F.coalesce(F.col("total_amount"), F.col("quantity") * F.col("unit_price"))
    )


def impute_discount(df: DataFrame, fill: float = 0.0) -> DataFrame:
    """Fill a null discount with ``fill``."""
    if "discount" not in df.columns:
        return df
    return df.withColumn("discount", F.coalesce(F.col("discount"), F.lit(fill)))


def impute_age_median(
    df: DataFrame, column: str = "customer_age", approx: bool = False, value: Column | None = None
) -> DataFrame:
    """Fill null ages with the median over the lines of ``df`` (a customer counts once per line).

    ``value`` supplies a median computed beforehand (see :func:`imputation_medians`).
    """
    if column not in df.columns:
        return df
    return _impute_median(df, column, approx, value)


def imputation_medians(positive: DataFrame, approx: bool = False, accuracy: int = 100000) -> DataFrame:
    """One row with both medians the cleaning imputes with.

    ``positive`` holds the lines left after the key and quantity filters. The price median is
    taken over them. The age median is taken over the lines that survive the price filter after
    imputation: those with a price of at least 0, plus those without a price when the price
    median itself is at least 0 (they receive it). Both candidate age medians are computed along with
    the price median, which picks one, so the result equals running the steps in order.
    """
    price = F.col("unit_price").cast("double")
    age = F.col("customer_age").cast("double") if "customer_age" in positive.columns else F.lit(None).cast("double")
    columns = {
        "price_median": price,
        "_age_if_filled": F.when((price >= 0) | price.isNull(), age),
        "_age_if_dropped": F.when(price >= 0, age),
    }
    if approx:
        row = positive.agg(*[F.percentile_approx(c, 0.5, accuracy).alias(n) for n, c in columns.items()])
    else:
        row = exact_medians(positive, columns, accuracy)
    return row.select(
        "price_median",
        F.when(F.col("price_median") >= 0, F.col("_age_if_filled")).otherwise(F.col("_age_if_dropped")).alias("age_median"),
    )


def handle_missing_values(df: DataFrame, approx: bool = False) -> DataFrame:
    """Key, quantity and price filters and the four imputations, in their fixed order.

    Both medians come from one aggregate over the lines left by the key and quantity filters
    (:func:`imputation_medians`), a scalar subquery that Spark runs once and reuses.
    """
    require_columns(df, REQUIRED_COLUMNS)
    positive = df.transform(drop_missing_keys).transform(filter_positive_quantity)
    medians = imputation_medians(positive, approx).select(F.struct("price_median", "age_median")).scalar()
    return (
        positive.transform(impute_price_median, value=medians.getField("price_median"))
        .transform(filter_nonnegative_price)
        .transform(impute_total_amount)
        .transform(impute_discount)
        .transform(impute_age_median, value=medians.getField("age_median"))
    )


def parse_mixed_dates(df: DataFrame, columns: tuple[str, ...] = tuple(DATE_COLUMNS)) -> DataFrame:
    """Parse the date columns present in ``df`` to ``timestamp_ntz``; unreadable values give null."""
    present = [c for c in columns if c in df.columns]
    return replace_once(df, {c: parse_mixed_date(c) for c in present})


def drop_invalid_order_date(df: DataFrame) -> DataFrame:
    """Drop rows whose order date could not be read."""
    return df.where(F.col("order_date").isNotNull())


def fill_delivery_date(df: DataFrame) -> DataFrame:
    """A missing or unreadable delivery date becomes the order date, time of day included."""
    if "delivery_date" not in df.columns or "order_date" not in df.columns:
        return df
    return df.withColumn("delivery_date", F.coalesce(F.col("delivery_date"), F.col("order_date")))


def normalize_gender(df: DataFrame, column: str = "customer_gender") -> DataFrame:
    """Map the gender column to Male, Female or Other."""
    if column not in df.columns:
        return df
    return df.withColumn(column, gender_expr(column))


def fill_unknown_text(df: DataFrame, columns: tuple[str, ...] = tuple(FILL_TEXT_COLUMNS), fill: str = "Unknown") -> DataFrame:
    """Trim the descriptive text columns; null or empty values become ``fill``."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: fill_unknown(c, fill) for c in present})


def normalize_columns(df: DataFrame) -> DataFrame:
    """Date parsing, the order-date filter, delivery fill, gender and text normalization, in order."""
    return (
        df.transform(parse_mixed_dates)
        .transform(drop_invalid_order_date)
        .transform(fill_delivery_date)
        .transform(normalize_gender)
        .transform(fill_unknown_text)
    )

"""Money expressions: rounding to cents, exact sums and display formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_cents(c: str | Column) -> Column:
    """Round a double to cents as ``rint(x * 100) / 100``: the product is a binary double and
    exact halves go to the even integer, so 1.015 gives 1.01 and 1.245 gives 1.25."""
    return F.rint(_col(c) * F.lit(100.0)) / F.lit(100.0)


def exact_sum(c: str | Column, precision: int = 38, scale: int = 2) -> Column:
    """Sum money exactly to the cent and return a double.

    Each value is read as a decimal with ``scale`` places before summing, so the result does not
    depend on row order or partitioning the way a floating-point sum does.
    """
    return F.sum(_col(c).cast(f"decimal({precision - 10},{scale})")).cast("double")


def whole_number_text(c: str | Column) -> Column:
    """Round to a whole number (exact halves away from zero) and group digits by thousands."""
    return F.format_number(F.round(_col(c), 0), 0)


def dollar_text(c: str | Column) -> Column:
    """``$`` followed by :func:`whole_number_text`; a negative value shows as ``$-1,235``."""
    return F.concat(F.lit("$"), whole_number_text(c))

"""Column expressions for raw text: missing-value tokens, white space and numbers written as text.

All of them are built from Spark SQL functions, so no row passes through Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that a CSV export uses for "no value" (the default missing-value markers of common CSV
# readers). Matching is exact: case-sensitive and without trimming.
MISSING_TOKENS = [
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# White space removed around values: the Unicode White_Space characters (tab, line breaks, space,
# next-line, no-break space, ogham mark, en quad to hair space, line and paragraph separators,
# narrow no-break, medium mathematical and ideographic space) plus the ASCII information
# separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it.

    A column used inside a lambda is otherwise computed again for each array element.
    """
    return F.transform(F.array(value), body)[0]


def null_if_missing(c: str | Column, tokens: list[str] | None = None) -> Column:
    """Null when the text is exactly one of the missing-value tokens, else the text unchanged."""
    c = _col(c)
    return F.when(c.isin(tokens if tokens is not None else MISSING_TOKENS), F.lit(None)).otherwise(c)


def strip_ws(c: str | Column) -> Column:
    """Remove surrounding white space of any kind (spaces, tabs, line breaks, no-break spaces).

    ``btrim`` with an explicit character set works on code points without a regular expression.
    """
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def blank_to_null(c: str | Column) -> Column:
    """Strip surrounding white space; an empty result becomes null."""
    return F.nullif(strip_ws(c), F.lit(""))


def text_to_double(c: str | Column) -> Column:
    """Read a decimal number written as text; any other text gives null, never NaN.

    White space is only removed where the text as it is isn't a number, as looking for it takes longer than reading one.
    """
    text, stripped = _col(c), strip_ws(c)
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double")).when(stripped.rlike(_NUMBER_PATTERN), stripped.try_cast("double"))


def fill_unknown(c: str | Column, fill: str = "Unknown") -> Column:
    """Strip the text; a null or empty value becomes ``fill``. Case and inner spaces are kept."""
    return F.coalesce(blank_to_null(c), F.lit(fill))


def normalize_gender(c: str | Column) -> Column:
    """Map free-text gender to Male, Female or Other (null and anything unknown give Other)."""
    key = F.lower(strip_ws(c))
    return (
        F.when(key.isin("m", "male"), F.lit("Male"))
        .when(key.isin("f", "female"), F.lit("Female"))
        .otherwise(F.lit("Other"))
    )


def normalize_header_name(c: str | Column) -> Column:
    """Lower-case a header name and turn every single space into an underscore, without trimming."""
    return F.replace(F.lower(_col(c)), F.lit(" "), F.lit("_"))


def header_name(name: str) -> str:
    """Python form of :func:`normalize_header_name`, for names known when the plan is built."""
    return name.lower().replace(" ", "_")

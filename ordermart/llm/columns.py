"""Column helpers that the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import let as let

# A run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
# A run of ASCII letters, digits and anything beyond ASCII, before lower-casing.
ALNUM_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column, pattern: str = WORD) -> Column:
    """The words of a text in order; none for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0))


def word_count(text: Column, pattern: str = WORD) -> Column:
    """Number of words of a text; 0 for null."""
    return F.size(words(text, pattern)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, UPPER, UPPER.lower())


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with leading underscores until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def in_bitmap(rows: DataFrame, value: Column, keys: DataFrame, bits: int = 22) -> DataFrame:
    """The rows whose 64-bit ``value`` is among the column ``key`` of ``keys``, and by chance a few more.

    Both are reduced to ``bits`` bits and looked up in a bitmap of that many places. Its size is fixed (at
    most 2 ** (bits - 6) rows of 64 places), so it is broadcast whatever the number of keys; use it
    before a join on the same key, to shuffle few rows that find no partner.
    """
    slot, held = free_name(rows, "bitmap_slot"), free_name(rows, "bitmap_bits")
    low = F.col("key").bitwiseAND(F.lit((1 << bits) - 1))
    bitmap = keys.groupBy(F.shiftright(low, 6).alias(slot)).agg(F.bit_or(F.expr("shiftleft(1L, cast(key & 63 AS int))")).alias(held))
    mine = value.bitwiseAND(F.lit((1 << bits) - 1))
    return (
        rows.withColumn(slot, F.shiftright(mine, 6))
        .join(F.broadcast(bitmap), slot)
        .where(F.getbit(F.col(held), value.bitwiseAND(F.lit(63)).cast("int")) == 1)
        .select(*rows.columns)
    )

"""Parsing of dates written in many formats, as built-in column expressions.

A cheap anchored pattern recognises the shape of each value and a ``CASE`` hands it to the one
format (or, for day-first dates, the two formats) that can read that shape. Failed parses are
costly, so no value is tried against formats that cannot fit it. Parsing is strict, so a date that
does not exist (31/02/2024) gives null instead of rolling over.

Formats, first match wins:

1. year first: ``yyyy-M-d``, ``yyyy/M/d``, ``yyyyMMdd``;
2. day first: ``d/M/yyyy``, ``d-M-yyyy``, ``d.M.yyyy``, ``d/M/yy``; when the day-first reading is
   not a real date, the same digits are read month first (``M/d/yyyy``, ``M-d-yyyy``,
   ``M.d.yyyy``);
3. English month names: ``d-MMM-yyyy``, ``d MMM yyyy``, ``d MMMM yyyy``, ``MMM d, yyyy``,
   ``MMMM d, yyyy``.

Any of them may carry a time ``H:mm`` or ``H:mm:ss`` after a space or ``T``, seconds with an
optional fraction, and a trailing ``Z`` that is dropped without shifting. A two-digit year ``yy``
means ``20yy``; surrounding white space is ignored; a missing time means midnight. The result is a
``timestamp_ntz`` holding the written wall-clock time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import let, strip_ws

# Optional time of day accepted after any date format.
TIME_SUFFIX = "[ H:mm[:ss[.SSSSSSSSS]]]['T'H:mm[:ss[.SSSSSSSSS]]]['Z']"
_TIME_SHAPE = r"(?:[ T][0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,9})?)?Z?)?$"

# (shape of the date part, formats tried in order) — the first shape that matches decides.
DATE_FORMATS: list[tuple[str, list[str]]] = [
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", ["yyyy-M-d"]),
    (r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}", ["yyyy/M/d"]),
    (r"^[0-9]{8}", ["yyyyMMdd"]),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", ["d/M/yyyy", "M/d/yyyy"]),
    (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}", ["d-M-yyyy", "M-d-yyyy"]),
    (r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}", ["d.M.yyyy", "M.d.yyyy"]),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}", ["d/M/yy"]),
    (r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}", ["d-MMM-yyyy"]),
    (r"^[0-9]{1,2} [A-Za-z]{3,9} [0-9]{4}", ["d MMM yyyy", "d MMMM yyyy"]),
    (r"^[A-Za-z]{3,9} [0-9]{1,2}, [0-9]{4}", ["MMM d, yyyy", "MMMM d, yyyy"]),
]


_EPOCH = "1970-01-01 00:00:00"


def _parse(s: Column, fmt: str) -> Column:
    # The text is read with an explicit +0000 offset and the instant is turned back into a
    # wall-clock time by counting microseconds from the epoch, so the result is the written time
    # whatever the session time zone (a local time inside a daylight-saving gap stays as written).
    instant = F.try_to_timestamp(F.concat(s, F.lit(" +0000")), F.lit(fmt + TIME_SUFFIX + " xx"))
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit(_EPOCH).cast("timestamp_ntz"))


def parse_mixed_date(c: str | Column, formats: list[tuple[str, list[str]]] | None = None) -> Column:
    """Parse a date text in any supported format to ``timestamp_ntz``; anything else gives null."""

    def first_match(s: Column) -> Column:
        result = None
        for shape, fmts in formats or DATE_FORMATS:
            value = F.coalesce(*[_parse(s, f) for f in fmts]) if len(fmts) > 1 else _parse(s, fmts[0])
            cond = s.rlike(shape + _TIME_SHAPE)
            result = F.when(cond, value) if result is None else result.when(cond, value)
        return result

    return let(strip_ws(F.col(c) if isinstance(c, str) else c), first_match)

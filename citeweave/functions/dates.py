"""Date parsing for delimited sources."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_date(col: Column | str, fmt: str = "M/d/yyyy") -> Column:
    """Date from text in ``fmt``; text that does not parse gives null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(c, F.lit(fmt)).cast("date")


def year_of(col: Column | str) -> Column:
    """Year from the first four characters of a date text (null unless they are digits)."""
    c = F.col(col) if isinstance(col, str) else col
    head = F.substring(c, 1, 4)
    return F.when(head.rlike("^[0-9]{4}$"), head.cast("int"))

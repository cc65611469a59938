"""Identifier clean-up: URL prefixes, DOIs, missing-value tests and composite ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def bare_id(col: Column | str) -> Column:
    """Everything after the last '/' of a URL-form id (the whole text when there is none)."""
    return F.regexp_extract(_c(col), r"([^/]*)$", 1)


def bare_ids(col: Column | str) -> Column:
    return F.transform(_c(col), lambda x: bare_id(x))


def bare_doi(col: Column | str) -> Column:
    """DOI without a leading http(s) scheme and host, lower-cased."""
    return F.lower(F.regexp_replace(_c(col), r"^https?://[^/]*/", ""))


def clean_doi(col: Column | str) -> Column:
    """Trimmed, lower-cased DOI with '' as null."""
    v = F.lower(F.trim(_c(col)))
    return F.when(v != "", v)


def comparable_doi(col: Column | str) -> Column:
    """DOI in the form used to compare sources: bare, trimmed, lower-cased, '' as null."""
    v = F.trim(F.lower(F.regexp_replace(F.trim(_c(col)), r"^https?://[^/]*/", "")))
    return F.when(v != "", v)


def digits_to_long(col: Column | str) -> Column:
    """Whole number of an all-digit text; anything else gives null."""
    c = _c(col)
    return F.when(c.rlike("^[0-9]+$"), c.try_cast(T.LongType()))


def is_present(col: Column | str, data_type: T.DataType | None = None) -> Column:
    """Type-aware presence test: strings must be non-empty, numbers non-zero."""
    c = _c(col)
    if isinstance(data_type, T.StringType):
        return c.isNotNull() & (F.trim(c) != "")
    if isinstance(data_type, T.NumericType):
        return c.isNotNull() & (c != 0)
    return c.isNotNull()


def is_missing(col: Column | str, data_type: T.DataType | None = None) -> Column:
    return ~is_present(col, data_type)


def prefer(a: Column | str, b: Column | str, data_type: T.DataType | None = None) -> Column:
    """First present value, field by field."""
    return F.when(is_present(a, data_type), _c(a)).otherwise(_c(b))


def composite_id(*parts: Column | str) -> Column:
    """Underscore-joined id with empty slots for missing parts (``mag_grid_ringgold``)."""
    return F.concat_ws("_", *[F.coalesce(_c(p).cast("string"), F.lit("")) for p in parts])

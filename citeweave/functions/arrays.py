"""Row-level array algebra: overlaps, delimited lists and nested field picks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def empty_if_null(col: Column | str, element_type: str = "string") -> Column:
    return F.coalesce(_c(col), F.array().cast(f"array<{element_type}>"))


def jaccard(a: Column | str, b: Column | str, empty_value=None) -> Column:
    """|a ∩ b| / |a ∪ b| over distinct elements; ``empty_value`` when both are empty or null."""
    ca, cb = _c(a), _c(b)
    union = F.array_union(F.coalesce(ca, F.array_except(cb, cb)), F.coalesce(cb, F.array_except(ca, ca)))
    inter = F.array_intersect(ca, cb)
    n_union = F.coalesce(F.size(union), F.lit(0))
    n_inter = F.coalesce(F.size(inter), F.lit(0))
    value = F.when(n_union > 0, n_inter / n_union)
    if empty_value is not None:
        value = F.coalesce(value, F.lit(float(empty_value)))
    return value


def jaccard_typed(a: Column | str, b: Column | str, element_type: str, empty_value=None) -> Column:
    """Jaccard with nulls treated as empty arrays of ``element_type``."""
    ca = empty_if_null(a, element_type)
    cb = empty_if_null(b, element_type)
    n_union = F.size(F.array_union(ca, cb))
    value = F.when(n_union > 0, F.size(F.array_intersect(ca, cb)) / n_union)
    if empty_value is not None:
        value = F.coalesce(value, F.lit(float(empty_value)))
    return value


def set_overlap(a: Column | str, b: Column | str, element_type: str, removed: Column | None = None) -> Column:
    """Struct (inter, union) of the sizes of two arrays that already hold distinct elements.

    |a ∪ b| is |a| + |b| - |a ∩ b|, so no union array is built.  Elements of
    the small array ``removed`` are treated as absent from both sides without
    rewriting the (possibly long) input arrays.  Project this struct as its own
    column and derive the ratio from it with ``overlap_ratio``: keeping the
    intersection in one place lets it be computed once per row.
    """
    ca = empty_if_null(a, element_type)
    cb = empty_if_null(b, element_type)
    inter = F.size(F.array_intersect(ca, cb))
    na = F.size(ca)
    nb = F.size(cb)
    if removed is not None:
        r = F.array_distinct(removed)
        ra = F.array_intersect(r, ca)
        na = na - F.size(ra)
        nb = nb - F.size(F.array_intersect(r, cb))
        inter = inter - F.size(F.array_intersect(ra, cb))
    return F.struct(inter.alias("inter"), (na + nb).alias("total"))


def overlap_ratio(overlap: Column | str) -> Column:
    """Jaccard from a ``set_overlap`` struct; null when both sets are empty."""
    o = _c(overlap)
    union = o["total"] - o["inter"]
    return F.when(union > 0, o["inter"] / union)


def overlap_count(a: Column | str, b: Column | str) -> Column:
    return F.size(F.array_intersect(_c(a), _c(b)))


def split_list(col: Column | str, sep: str = "||") -> Column:
    """Split a delimited list into an array; null or '' gives [], empty pieces are dropped."""
    pieces = F.split(F.coalesce(_c(col), F.lit("")), _regex_quote(sep), -1)
    return F.filter(pieces, lambda x: x != "")


def join_list(col: Column | str, sep: str = "|") -> Column:
    return F.array_join(_c(col), sep)


def url_keys(col: Column | str, sep: str = "||") -> Column:
    """Web addresses without scheme and slashes, one key per listed URL."""
    pieces = F.split(F.coalesce(_c(col), F.lit("")), _regex_quote(sep), -1)
    keys = F.transform(pieces, lambda u: F.replace(F.regexp_replace(u, r"^https?://", ""), F.lit("/"), F.lit("")))
    return F.filter(keys, lambda x: x != "")


def pluck(array_col: Column | str, field: str, where=None) -> Column:
    """Project ``field`` of each struct in an array, optionally keeping only structs matching ``where``."""
    arr = _c(array_col)
    if where is not None:
        arr = F.filter(arr, where)
    return F.transform(arr, lambda x: x[field])


def _regex_quote(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)

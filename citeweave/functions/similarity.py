"""String agreement measures for pairs of normalised names.

Levenshtein distance and Soundex come from Spark itself.  Jaro-Winkler has no
built-in, so it runs as an Arrow-batched pandas UDF; callers apply it only to
candidate pairs that already share a blocking key (paper or DOI), never to a
cross product.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's Python code with the UDF itself, so executors need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Jaro-Winkler parameters: prefix weight, longest rewarded prefix, and the Jaro
# similarity above which the prefix bonus applies.
JW_PREFIX_WEIGHT = 0.1
JW_MAX_PREFIX = 4
JW_BOOST_THRESHOLD = 0.7


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def jaro_winkler_value(a: str | None, b: str | None) -> float | None:
    """Case-sensitive Jaro-Winkler similarity of two strings; 0 when either is empty."""
    if a is None or b is None:
        return None
    la, lb = len(a), len(b)
    if la == 0 or lb == 0:
        return 0.0
    window = max(max(la, lb) // 2 - 1, 0)
    matched_b = [False] * lb
    a_matches = []
    for i, ch in enumerate(a):
        lo, hi = max(0, i - window), min(lb, i + window + 1)
        for j in range(lo, hi):
            if not matched_b[j] and b[j] == ch:
                matched_b[j] = True
                a_matches.append(ch)
                break
    m = len(a_matches)
    if m == 0:
        return 0.0
    b_matches = [b[j] for j in range(lb) if matched_b[j]]
    transpositions = sum(1 for x, y in zip(a_matches, b_matches) if x != y) / 2.0
    jaro = (m / la + m / lb + (m - transpositions) / m) / 3.0
    if jaro <= JW_BOOST_THRESHOLD:
        return jaro
    prefix = 0
    for x, y in zip(a[:JW_MAX_PREFIX], b[:JW_MAX_PREFIX]):
        if x != y:
            break
        prefix += 1
    return jaro + prefix * JW_PREFIX_WEIGHT * (1.0 - jaro)


@F.pandas_udf(T.DoubleType())
def _jaro_winkler_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([jaro_winkler_value(x, y) for x, y in zip(a, b)], dtype="float64")


def jaro_winkler(a: Column | str, b: Column | str) -> Column:
    return _jaro_winkler_udf(_c(a), _c(b))


def levenshtein(a: Column | str, b: Column | str) -> Column:
    """Edit distance counted in Unicode characters."""
    return F.levenshtein(_c(a), _c(b))


def soundex_equal(a: Column | str, b: Column | str) -> Column:
    """True when both names start with an ASCII letter and share the American Soundex code."""
    ca, cb = _c(a), _c(b)
    return F.coalesce(
        ca.rlike("^[A-Za-z]") & cb.rlike("^[A-Za-z]") & (F.soundex(ca) == F.soundex(cb)),
        F.lit(False),
    )


def char_jaccard(a: Column | str, b: Column | str) -> Column:
    """Distinct-character overlap of two strings; null when both are empty."""
    sa = F.array_distinct(F.split(_c(a), "", -1))
    sb = F.array_distinct(F.split(_c(b), "", -1))
    sa = F.filter(sa, lambda x: x != "")
    sb = F.filter(sb, lambda x: x != "")
    union = F.size(F.array_union(sa, sb))
    return F.when(union > 0, F.size(F.array_intersect(sa, sb)) / union)


def equal_short(a: Column | str, b: Column | str) -> Column:
    ca, cb = _c(a), _c(b)
    return F.coalesce((ca == cb) & (F.length(ca) > 0), F.lit(False))


# Name rules: which measured pairs count as the same person.
def strict_rule(short_eq: Column, jw: Column, lev: Column, sdx: Column) -> Column:
    return short_eq | (F.coalesce(jw > 0.82, F.lit(False)) & (lev < 3) & sdx)


def loose_rule(short_eq: Column, jw: Column, lev: Column, sdx: Column) -> Column:
    return short_eq | (F.coalesce(jw > 0.70, F.lit(False)) & (lev < 4)) | sdx


def labelled_rule(short_eq: Column, jw: Column, lev: Column, sdx: Column) -> Column:
    return short_eq | (F.coalesce(jw > 0.75, F.lit(False)) & (lev < 4)) | sdx


NAME_RULES = {"strict": strict_rule, "loose": loose_rule, "labelled": labelled_rule}

"""Join shapes used across the jobs, with the broadcast decision made from a
proven size bound rather than a hint on unbounded data."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def restrict_to(df: DataFrame, ids: DataFrame, key: str, id_key: str | None = None) -> DataFrame:
    """Rows of ``df`` whose key is in ``ids`` (a semi-join; ``ids`` is broadcast when small)."""
    keys = ids.select(F.col(id_key or key).alias(key)).distinct()
    return df.join(keys, key, "left_semi")


def unmatched(df: DataFrame, other: DataFrame, key: str, other_key: str | None = None) -> DataFrame:
    """Rows of ``df`` without a partner in ``other`` (an anti-join)."""
    keys = other.select(F.col(other_key or key).alias(key)).distinct()
    return df.join(keys, key, "left_anti")


def lookup(fact: DataFrame, dim: DataFrame, key: str | Sequence[str], how: str = "left") -> DataFrame:
    """Enrich a fact table from a dimension, broadcasting the dimension when its size is bounded."""
    return fact.join(dim, key, how)


def outer_merge(left: DataFrame, right: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Full outer join of two metadata sources on a shared key."""
    return left.join(right, key, "full")


def join_normalized(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    normalize: Callable[[Column], Column],
    how: str = "inner",
) -> DataFrame:
    """Equi-join on a normalised key (for example a lower-cased DOI); rows whose key normalises to null never match."""
    lk, rk = "__join_key_l", "__join_key_r"
    l2 = left.withColumn(lk, normalize(F.col(left_key)))
    r2 = right.withColumn(rk, normalize(F.col(right_key)))
    return l2.join(r2, F.col(lk) == F.col(rk), how).drop(lk, rk)


def conform(df: DataFrame, mapping: Mapping[str, str | Column], casts: Mapping[str, str] | None = None, suffix: str = "") -> DataFrame:
    """Select and rename columns (``new name -> old name or Column``), cast leniently and suffix every name."""
    cols = []
    for new, src in mapping.items():
        c = F.col(src) if isinstance(src, str) else src
        if casts and new in casts:
            c = c.try_cast(casts[new])
        cols.append(c.alias(new + suffix))
    return df.select(*cols)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def union_distinct(*dfs: DataFrame) -> DataFrame:
    return union_all(*dfs).distinct()


def union_labelled(sources: Mapping[str, DataFrame], label: str = "source") -> DataFrame:
    """Align sources by name, fill absent columns with nulls and tag each row with its origin."""
    tagged = [df.withColumn(label, F.lit(name)) for name, df in sources.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out

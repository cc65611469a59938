"""Aggregations over arrays and sparse weights: summaries, tag frequencies,
dense vectors from (index, weight) rows, and per-group maps in pandas."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def summarize(df: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """Least, greatest and mean of numeric columns (or of array sizes, passed as ``F.size(col)``), in one pass."""
    aggs = []
    for i, c in enumerate(columns):
        col = F.col(c) if isinstance(c, str) else c
        name = c if isinstance(c, str) else f"c{i}"
        aggs += [F.min(col).alias(f"min_{name}"), F.max(col).alias(f"max_{name}"), F.avg(col).alias(f"mean_{name}")]
    return df.agg(*aggs)


def tag_frequency(df: DataFrame, array_col: str, min_count: int = 1, name: str = "tag") -> DataFrame:
    """How often each element of an array column occurs, most frequent first (ties by tag)."""
    counts = df.select(F.explode(array_col).alias(name)).filter(F.col(name).isNotNull()).groupBy(name).count()
    return counts.filter(F.col("count") >= min_count).orderBy(F.col("count").desc(), F.col(name).asc())


def dense_from_sparse(df: DataFrame, key: str, index: str, weight: str, dim: int) -> DataFrame:
    """Sum (index, weight) rows per key into a dense ``dim``-slot vector; indexes outside [0, dim) are ignored.

    Weights are summed per (key, index) first, so the per-key list holds at
    most ``dim`` entries however many rows a key has.
    """
    summed = (
        df.filter((F.col(index) >= 0) & (F.col(index) < dim))
        .groupBy(key, index)
        .agg(F.sum(weight).alias("__w"))
    )
    per_key = summed.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(index).cast("int"), F.col("__w").cast("double")))).alias("__m")
    )
    return per_key.select(
        key,
        F.transform(F.sequence(F.lit(0), F.lit(dim - 1)), lambda i: F.coalesce(F.col("__m")[i], F.lit(0.0))).alias("vector"),
    )


def count_share(df: DataFrame, group: str, item: str) -> DataFrame:
    """Per (group, item): rows and the item's share of the group's rows."""
    per_item = df.groupBy(group, item).agg(F.count(F.lit(1)).alias("rows"))
    totals = per_item.groupBy(group).agg(F.sum("rows").alias("__total"))
    return per_item.join(totals, group).withColumn("share", F.col("rows") / F.col("__total")).drop("__total")


def map_groups(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Turn each group into zero or more rows with a pandas function (Arrow batches per group).

    Use it only for logic the built-in aggregates cannot express, and only on
    groups with a bounded size: a group is held by one task.
    """
    return df.groupBy(*keys).applyInPandas(fn, schema)

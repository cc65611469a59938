"""Operators over ordered rows within a group: consecutive runs.

Runs are found with equi-joins on (group, position) instead of a per-group
``lag`` window, so a group that holds a large share of all rows is spread over
many tasks (positions come from ``ordered_positions``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeweave.operators.relational import ordered_positions


def rollup_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    label: str,
    first_value: str,
    compare: Column | None = None,
) -> DataFrame:
    """Collapse consecutive rows with an equal label into runs.

    ``compare`` is the comparison form of the label (default: the label
    lower-cased).  Returns keys, ``run_index`` (1-based), the run's first label
    spelling, its row count and the ``first_value`` of its first and last rows
    (as ``first_<v>`` and ``last_<v>``).
    """
    keys = list(keys)
    cmp = F.lower(F.col(label)) if compare is None else compare
    rows = ordered_positions(df.withColumn("__cmp", cmp), keys, order, name="__pos")
    previous = rows.select(*keys, (F.col("__pos") + 1).alias("__pos"), F.col("__cmp").alias("__prev"))
    starts = (
        rows.join(previous, [*keys, "__pos"], "left")
        .filter(F.col("__prev").isNull() | (F.col("__prev") != F.col("__cmp")))
        .select(*keys, "__pos", F.col(label).alias("__label"), F.col(first_value).alias("__first_value"))
    )
    starts = ordered_positions(starts, keys, [F.col("__pos").asc()], name="run_index")
    following = starts.select(
        *keys, (F.col("run_index") - 1).alias("run_index"), (F.col("__pos") - 1).alias("__end")
    )
    sizes = rows.groupBy(*keys).agg(F.max("__pos").alias("__n"))
    runs = (
        starts.join(following, [*keys, "run_index"], "left")
        .join(sizes, keys)
        .withColumn("__end", F.coalesce(F.col("__end"), F.col("__n")))
    )
    ends = rows.select(*keys, F.col("__pos").alias("__end"), F.col(first_value).alias("__last_value"))
    return runs.join(ends, [*keys, "__end"]).select(
        *keys,
        F.col("run_index").cast("int").alias("run_index"),
        F.col("__label").alias(label),
        (F.col("__end") - F.col("__pos") + 1).cast("bigint").alias("rows"),
        F.col("__first_value").alias(f"first_{first_value}"),
        F.col("__last_value").alias(f"last_{first_value}"),
    )

"""Row numbers without gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeweave.session import cut_lineage

# ``monotonically_increasing_id`` holds the number of the task above these bits, the place in it below.
PLACE_BITS = 33


def with_row_id(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Add a column that numbers the rows from 1 to their count, each number once.

    Tasks number their own rows as they write them.  The rows are then counted by task,
    and each task's numbers are moved up by the rows of the tasks before it, so rows are
    never sorted or shuffled.  Which row gets which number is open.
    """
    placed = cut_lineage(df.withColumn("__place", F.monotonically_increasing_id()))
    task = F.shiftright("__place", PLACE_BITS)
    counts = placed.groupBy(task.alias("__task")).agg(F.count(F.lit(1)).alias("rows"))
    # one row for each task that wrote rows, so this table is small at any size of the input
    before = F.coalesce(F.sum("rows").over(Window.orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = F.broadcast(counts.select("__task", before.alias("__before")))
    number = F.col("__before") + F.col("__place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)) + 1
    return placed.withColumn("__task", task).join(offsets, "__task").select(*df.columns, number.alias(name))

"""Table operators shared by the jobs: de-duplication, best-per-key, ranking
within groups, shares, histograms and profiles.

Design notes for large inputs:

* "One row per key" uses ``min_by``/``max_by`` aggregates rather than a
  ``row_number`` window: aggregates combine map-side, so a key holding a third
  of all rows is reduced before the shuffle instead of landing in one task.
* Positions and running totals within a group are taken over range partitions
  with per-range offsets, so a group of any size spreads over many tasks.
* Joins carry no broadcast hints for tables that may grow: Spark broadcasts a
  side when its measured size allows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeweave.session import cut_lineage



def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def dedupe(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Whole-row de-duplication, or one arbitrary row per key."""
    return df.dropDuplicates(list(keys)) if keys else df.distinct()


def best_per_key(df: DataFrame, keys: Sequence[str], order: Column, pick: str = "min") -> DataFrame:
    """One row per key: the row whose ``order`` struct is least (``pick='min'``) or greatest.

    ``order`` must be a struct that is unique within a key for a deterministic
    result.  Implemented as a combining aggregate, so it is safe for skewed keys.
    """
    value_cols = [c for c in df.columns if c not in keys]
    payload = F.struct(*[F.col(c) for c in value_cols])
    agg = F.min_by(payload, order) if pick == "min" else F.max_by(payload, order)
    return df.groupBy(*keys).agg(agg.alias("__best")).select(*keys, *[F.col("__best")[c].alias(c) for c in value_cols])


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[Column], totals: dict[str, Column]) -> DataFrame:
    """Add, for each ``name: value`` of ``totals``, the sum of ``value`` over a row and the rows before it in its group.

    ``order`` must be a total order inside a group (end it with a unique
    column).  Rows are range-partitioned on (keys, order), so a group of any size
    spreads over many tasks, and written once: range boundaries come from a
    sample, so the table is planned a single time.  Each range sums its own rows;
    a table with one row per range and group carries the sums on.
    """
    keys = list(keys)
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    summed = {f"__value_{i}": value for i, value in enumerate(totals.values())}
    ranges = cut_lineage(
        df.withColumns(summed)
        .repartitionByRange(parts, *[F.col(k).asc() for k in keys], *order)
        .withColumn("__range", F.spark_partition_id())
    )
    before = Window.partitionBy(*keys).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    spans = ranges.groupBy("__range", *keys).agg(*[F.sum(v).alias(v) for v in summed])
    offsets = spans.select(
        F.col("__range").alias("__r"),
        *[F.col(k).alias(f"__key_{i}") for i, k in enumerate(keys)],
        *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"{v}_before") for v in summed],
    )
    here = Window.partitionBy("__range", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    same_group = F.col("__range") == F.col("__r")
    for i, k in enumerate(keys):
        same_group &= F.col(k).eqNullSafe(F.col(f"__key_{i}"))
    local = ranges.withColumns({f"{v}_here": F.sum(v).over(here) for v in summed})
    return local.join(offsets, same_group).select(
        *df.columns, *[(F.col(f"{v}_here") + F.col(f"{v}_before")).alias(name) for name, v in zip(totals, summed)]
    )


def ordered_positions(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add the 1-based position (a long) of each row within its key group under ``order`` (see ``running_totals``)."""
    return running_totals(df, keys, order, {name: F.lit(1).cast("long")})


def top_fraction(
    df: DataFrame,
    group: str,
    orders: Sequence[Sequence[Column]],
    fraction: float = 0.2,
) -> DataFrame:
    """Keep a row when its position under any of ``orders`` is <= ``fraction`` × group size.

    Rows with a null group are dropped.  A group of n rows keeps rows at
    positions up to floor(fraction·n), so small groups may keep nothing.
    """
    base = df.filter(F.col(group).isNotNull())
    sizes = base.groupBy(group).agg(F.count(F.lit(1)).alias("__group_size"))
    ranked = base
    position_cols = []
    for i, order in enumerate(orders):
        col_name = f"__pos{i}"
        ranked = ordered_positions(ranked, [group], order, name=col_name)
        position_cols.append(col_name)
    ranked = ranked.join(sizes, group)
    limit = F.col("__group_size") * F.lit(fraction)
    keep = None
    for c in position_cols:
        cond = F.col(c) <= limit
        keep = cond if keep is None else (keep | cond)
    return ranked.filter(keep).drop("__group_size", *position_cols)


def score_share(df: DataFrame, group: str, item: str, score: Column | None = None) -> DataFrame:
    """Per (group, item): row count, score sum and the item's share of the group's score."""
    score_col = F.lit(1.0) if score is None else score.cast("double")
    per_item = df.groupBy(group, item).agg(
        F.count(F.lit(1)).alias("papers"), F.sum(score_col).alias("score_sum")
    )
    totals = per_item.groupBy(group).agg(F.sum("score_sum").alias("__total"))
    return per_item.join(totals, group).withColumn("share", F.col("score_sum") / F.col("__total")).drop("__total")


def histogram(df: DataFrame, value: str, edges: Sequence[float], label: str = "count") -> DataFrame:
    """Counts over buckets [edges[i], edges[i+1]); the last bucket is closed.  Empty buckets are kept."""
    edges = [float(e) for e in edges]
    n = len(edges) - 1
    v = F.col(value).cast("double")
    bucket = None
    for i in range(n):
        lo, hi = edges[i], edges[i + 1]
        cond = (v >= lo) & ((v < hi) if i < n - 1 else (v <= hi))
        bucket = F.when(cond, F.lit(i)) if bucket is None else bucket.when(cond, F.lit(i))
    counted = df.select(bucket.alias("__bucket")).filter(F.col("__bucket").isNotNull()).groupBy("__bucket").count()
    spark = df.sparkSession
    frame = spark.createDataFrame(
        [(i, edges[i], edges[i + 1]) for i in range(n)], "__bucket int, `from` double, `to` double"
    )
    return (
        frame.join(F.broadcast(counted), "__bucket", "left")
        .select("from", "to", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias(label))
    )


def duplicate_keys(df: DataFrame, key: str, source: str) -> DataFrame:
    """Keys whose non-null, non-empty value occurs in more than one row."""
    k = F.col(key).cast("string")
    return (
        df.select(k.alias("key"))
        .filter(F.col("key").isNotNull() & (F.col("key") != ""))
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(F.lit(source).alias("source"), "key", "occurrences")
    )


# Whole numbers are counted in bitmaps if their range is at most so many times the number of rows.
BITMAP_RANGE = 64


def distinct_profile(df: DataFrame, columns: dict[str, str], approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """One row: total ``rows`` plus the distinct non-null count of each column.

    Exact counts read each column by itself, so no row is copied for another column.
    Ids that lie close enough together are marked in bitmaps, one bit for each
    possible id, which tasks merge before and after the shuffle; other values are
    shuffled once each.
    """
    if approximate:
        return df.agg(F.count(F.lit(1)).alias("rows"), *[F.approx_count_distinct(c, rsd).alias(out) for out, c in columns.items()])
    whole = [out for out, c in columns.items() if dict(df.dtypes)[c] in ("tinyint", "smallint", "int", "bigint")]
    ends = [f(columns[out]).alias(f"{side} {out}") for out in whole for side, f in (("least", F.min), ("greatest", F.max))]
    known = df.agg(F.count(F.lit(1)).alias("rows"), *ends).first()

    def distinct(out: str, column: str) -> DataFrame:
        values = df.select(F.col(column).alias("value")).filter("value is not null")
        if out in whole and known[f"least {out}"] is not None and known[f"greatest {out}"] - known[f"least {out}"] <= BITMAP_RANGE * known["rows"]:
            marked = values.groupBy(F.bitmap_bucket_number("value")).agg(F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("value"))).alias("n"))
            return marked.agg(F.lit(out).alias("column"), F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
        return values.distinct().agg(F.lit(out).alias("column"), F.count(F.lit(1)).alias("n"))

    counts = reduce(DataFrame.unionByName, [distinct(out, column) for out, column in columns.items()])
    return counts.agg(F.lit(known["rows"]).cast("bigint").alias("rows"), *[F.max(F.when(F.col("column") == out, F.col("n"))).alias(out) for out in columns])


def count_by(df: DataFrame, *keys: str, label: str = "count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(label))


def top_k(df: DataFrame, order: Sequence[Column], k: int, position: str | None = None) -> DataFrame:
    """The first k rows under ``order`` (partial top-k per partition, then a merge)."""
    head = df.orderBy(*order).limit(k)
    if position is None:
        return head
    # numbering the at most k rows left after the limit in one partition is bounded by k
    return head.withColumn(position, F.row_number().over(Window.orderBy(*order)))

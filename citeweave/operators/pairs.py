"""All pairs within blocks, with hot blocks split into tiles.

Pairing a block of n rows yields n(n-1)/2 pairs, and every pair is kept.  A
plain self-join on the block key would put a huge block into one task, so a
block larger than ``tile_rows`` is cut into T = ceil(n / tile_rows) buckets
and the triangle of bucket pairs (i <= j) becomes T(T+1)/2 independent join
keys.  Each row is copied once per tile it takes part in (about T times), and
each unordered pair is produced in exactly one tile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows per bucket: a tile of two buckets yields at most about 250,000 pairs.
DEFAULT_TILE_ROWS = 500
# Pairs one task should produce when the pair join is spread over tasks.
DEFAULT_PAIRS_PER_TASK = 2_000_000


def block_sizes_of(df: DataFrame, block: str) -> DataFrame:
    return df.groupBy(block).agg(F.count(F.lit(1)).alias("block_size"))


def blocked_pairs(
    df: DataFrame,
    block: str,
    id_cols: Sequence[str],
    carry: Sequence[str] = (),
    tile_rows: int = DEFAULT_TILE_ROWS,
    pairs_per_task: int = DEFAULT_PAIRS_PER_TASK,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Every unordered pair of rows sharing ``block``, written with the smaller id first.

    Output columns: ``block``, then ``<id>_a``/``<id>_b`` for each id column and
    ``<c>_a``/``<c>_b`` for each carried column.  ``sizes`` (block, block_size)
    may be passed when already computed.
    """
    id_cols = list(id_cols)
    carry = list(carry)
    if sizes is None:
        sizes = block_sizes_of(df, block)
    # spread the work over tasks explicitly: with a broadcast build side the probe side would
    # otherwise stay in its (few, block-clustered) input splits; the task count grows with the
    # number of pairs to produce (read from the small per-block size table)
    spark = df.sparkSession
    pairs = sizes.agg(F.sum(F.col("block_size") * (F.col("block_size") - 1) / 2)).first()[0]
    parts = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
        -(-int(pairs or 0) // pairs_per_task),
    )
    key = F.struct(*[F.col(c) for c in id_cols])
    tiles = sizes.select(block, F.greatest(F.lit(1), F.ceil(F.col("block_size") / F.lit(tile_rows))).cast("int").alias("__t"))
    rows = df.join(tiles, block)
    rows = rows.withColumn("__key", key).withColumn("__bucket", F.pmod(F.xxhash64(key), F.col("__t")).cast("int"))
    # left copies: tiles (bucket, j) for j >= bucket; right copies: tiles (i, bucket) for i <= bucket
    left = rows.select(
        block,
        "__key",
        F.col("__bucket").alias("__ti"),
        F.explode(F.sequence(F.col("__bucket"), F.col("__t") - 1)).alias("__tj"),
        *[F.col(c).alias(f"{c}__l") for c in id_cols + carry],
    )
    right = rows.select(
        block,
        F.col("__key").alias("__key_r"),
        F.explode(F.sequence(F.lit(0), F.col("__bucket"))).alias("__ti"),
        F.col("__bucket").alias("__tj"),
        *[F.col(c).alias(f"{c}__r") for c in id_cols + carry],
    )
    left = left.repartition(parts, block, "__ti", "__tj")
    joined = left.join(right, [block, "__ti", "__tj"])
    same_tile = F.col("__ti") == F.col("__tj")
    joined = joined.filter((same_tile & (F.col("__key") < F.col("__key_r"))) | (~same_tile & (F.col("__key") != F.col("__key_r"))))
    first_is_left = F.col("__key") < F.col("__key_r")
    cols = [F.col(block)]
    for c in id_cols + carry:
        cols.append(F.when(first_is_left, F.col(f"{c}__l")).otherwise(F.col(f"{c}__r")).alias(f"{c}_a"))
        cols.append(F.when(first_is_left, F.col(f"{c}__r")).otherwise(F.col(f"{c}__l")).alias(f"{c}_b"))
    return joined.select(*cols)

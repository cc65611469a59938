"""Groups of similar rows, found in lists of candidates without forming the pairs within a group.

Rows of one list are compared with a function of the caller.  Rows that are already in
the same group, through whatever chain of others, are not compared.

* Short lists are merged whole, each in one place.
* Long lists are first cut into parts, twice and differently, so that large groups find
  together in a time that grows with the length of the list.
* Then all rows outside the largest group of a long list are compared with every row of
  it.  This finds what the parts have missed, so the groups are those of all pairs.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.operators.graph import connected_components
from citeweave.session import cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows of one list that are merged in one place.
TILE = 1000

Matches = Callable[[list], Callable[[int], np.ndarray]]


def shared_elements(sets: list[np.ndarray]) -> Callable[[int], np.ndarray]:
    """A function that counts the elements that one of the ``sets`` shares with each of them."""
    sizes = np.array([len(s) for s in sets], np.int64)
    _, lists = np.unique(np.concatenate(sets), return_inverse=True)
    posted = np.repeat(np.arange(len(sizes)), sizes)[np.argsort(lists, kind="stable")]
    counts = np.bincount(lists)
    ends, first = np.cumsum(counts), np.cumsum(sizes) - sizes
    starts = ends - counts

    def shared(i: int) -> np.ndarray:
        own = lists[first[i] : first[i] + sizes[i]]
        lengths = counts[own]
        places = np.arange(lengths.sum()) + np.repeat(starts[own] - np.cumsum(lengths) + lengths, lengths)
        return np.bincount(posted[places], minlength=len(sizes))

    return shared


def merged_lists(
    rows: DataFrame, key: str, content: str, matches: Matches, id_col: str = "set", tile_rows: int = TILE, sizes: DataFrame | None = None
) -> DataFrame:
    """Links ``src``, ``dst`` that join the rows of each ``key`` into groups of directly or indirectly matching ones.

    ``matches`` takes the contents of some rows and returns a function that tells for one
    of them which of the others it matches.  ``sizes`` (``key``, ``size``) may be passed
    when already known.
    """
    if sizes is None:
        sizes = rows.groupBy(key).agg(F.count(F.lit(1)).alias("size"))
    sizes = cut_lineage(sizes.filter("size > 1"))
    rows = rows.select(key, F.col(id_col).alias("id"), F.col(content).alias("content"))
    # powers of two, so that lists of about one length are cut alike
    parts = F.pow(F.lit(2), F.greatest(F.lit(0), F.ceil(F.log2(F.col("size") / tile_rows)))).cast("int")
    orders = F.when(parts > 1, F.array(*[F.pmod(F.xxhash64("id", F.lit(i)), parts).cast("int") * 2 + i + 1 for i in (0, 1)]))
    placed = rows.join(sizes, key).withColumn("tile", F.explode(F.coalesce(orders, F.array(F.lit(0)))))
    links = cut_lineage(_merged_tiles(placed.withColumns({"group": F.lit(None).cast(rows.schema["id"].dataType), "visits": F.lit(True)}), key, matches))

    long = sizes.filter(F.col("size") > tile_rows)
    if long.isEmpty():
        return links.select("src", "dst")
    groups = connected_components(links.filter("tile > 0").select("src", "dst")).select(F.col("v").alias("id"), F.col("label").alias("group"))
    links = links.filter("tile = 0").select("src", "dst").unionByName(groups.filter("id != group").select(F.col("id").alias("src"), F.col("group").alias("dst")))
    grouped = rows.select(key, "id").join(F.broadcast(long), key).join(groups, "id", "left").withColumn("group", F.coalesce("group", "id"))
    grouped = cut_lineage(grouped)
    counts = grouped.groupBy(key, "size", "group").agg(F.count(F.lit(1)).alias("rows"))
    largest = counts.groupBy(key, "size").agg(F.max(F.struct("rows", "group")).alias("largest"))
    half = tile_rows / 2
    largest = largest.filter("largest.rows < size").select(
        key,
        F.col("largest.group").alias("main"),
        F.ceil(F.col("size") / half).cast("int").alias("parts"),
        F.ceil((F.col("size") - F.col("largest.rows")) / half).cast("int").alias("visits_of"),
    )
    largest = cut_lineage(largest)
    if largest.isEmpty():
        return links
    # a tile has one part of the list and one part of the rows outside its largest group
    stay = F.transform(F.sequence(F.lit(0), F.col("visits_of") - 1), lambda v: F.struct((F.pmod(F.xxhash64("id"), "parts") * F.col("visits_of") + v).cast("int").alias("tile"), F.lit(False).alias("visits")))
    visit = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.struct((p * F.col("visits_of") + F.pmod(F.xxhash64("id", F.lit(2)), "visits_of")).cast("int").alias("tile"), F.lit(True).alias("visits")))
    places = F.when(F.col("group") == F.col("main"), stay).otherwise(F.concat(stay, visit))
    outside = rows.join(F.broadcast(largest), key).join(grouped.drop("size"), [key, "id"]).withColumn("place", F.explode(places)).select("*", "place.*")
    return links.unionByName(_merged_tiles(outside, key, matches).select("src", "dst"))


def _merged_tiles(rows: DataFrame, key: str, matches: Matches) -> DataFrame:
    """Links between the groups of each ``tile`` of each key; rows that visit are compared with all, others only with those."""
    kind = rows.schema["id"].dataType.simpleString()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, tile), (ids, contents, groups, visits) in _tiles(batches, [key, "tile"], ["id", "content", "group", "visits"]):
            numbers: dict = {}
            group = np.array([numbers.setdefault(i if g is None else g, len(numbers)) for i, g in zip(ids, groups)])
            if len(numbers) < 2:
                continue
            matching, joined = matches(contents), group.copy()
            for i in np.flatnonzero(visits):
                others = joined != joined[i]
                if others.any():
                    for j in np.flatnonzero(matching(i) & others):
                        if joined[j] != joined[i]:
                            joined[joined == joined[j]] = joined[i]
            # all link to the least of them, so groups that meet in many lists mostly get the same links in each
            names, least = list(numbers), {}
            ends = dict(zip(group.tolist(), joined.tolist()))
            for g, end in ends.items():
                least[end] = min(names[g], least.get(end, names[g]))
            links = [(names[g], least[end]) for g, end in ends.items() if names[g] != least[end]]
            if links:
                src, dst = map(pa.array, zip(*links))
                yield pa.RecordBatch.from_arrays([src, dst, pa.array([tile] * len(links), pa.int32())], ["src", "dst", "tile"])

    # comparing takes much longer than reading, so small tables are spread as well
    spark = rows.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    tiles = rows.select(key, "tile", "id", "content", "group", "visits")
    return tiles.repartition(parts, key, "tile").sortWithinPartitions(key, "tile", "id").mapInArrow(merge, f"src {kind}, dst {kind}, tile int")


def _tiles(batches: Iterator[pa.RecordBatch], keys: list[str], columns: list[str]) -> Iterator[tuple[tuple, list[list]]]:
    """Each run of equal ``keys``, which may go on into the next batch, with its values of ``columns``."""
    current, held = None, [[] for _ in columns]
    for batch in batches:
        names = list(zip(*(batch.column(k).to_pylist() for k in keys)))
        values = [batch.column(c).to_pylist() for c in columns]
        start = 0
        while start < len(names):
            end = start + 1
            while end < len(names) and names[end] == names[start]:
                end += 1
            if names[start] != current and held[0]:
                yield current, held
                held = [[] for _ in columns]
            current = names[start]
            for h, v in zip(held, values):
                h += v[start:end]
            start = end
    if held[0]:
        yield current, held

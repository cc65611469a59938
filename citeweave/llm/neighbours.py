"""Nearest vectors by multiprobe hashing with 2-stable (Gaussian) projections.

A vector of unit length, extended so that the greatest inner product becomes the
least distance, is projected on random Gaussian directions, and the projections are
cut into cells of equal width; a table's bucket is one cell of each direction.  A
query visits the bucket that it falls into and then perturbed buckets, in order of
the estimated chance that its neighbours lie there, until the chances add up to the
wanted success.  The candidates of all tables are merged and ranked by their exact
inner product.

The chance depends on how near a query's neighbours are, and they need not be alike: a
few can be near-copies of the query and the others far from it.  A query's own buckets
and a bounded sample of the rows therefore give first matches, and buckets are visited
for the nearness of the best, of the last and of one between, and for near-copies.  The last of them is never
nearer than the last true neighbour, so no neighbour lies farther out than expected.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeweave.session import cut_lineage
from citeweave.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TABLES = 2
CELL_WIDTH = 1.5
# Chance, within each table, that a neighbour's bucket is visited; two tables miss about 2 % together.
TABLE_SUCCESS = 0.86
# Near-copies of a query lie together and are found or missed together; where that takes few buckets, the chance is raised to this.
COPIES_SUCCESS = 0.98
# Looked for around every query, also where the first matches show no near-copy.
COPIES_NEARNESS = 0.95
SAMPLE_ROWS = 2000
# Vectors and queries that meet in one group at most.
BLOCK_ROWS = 16384
BLOCK_QUERIES = 2048
# Projections beyond this fall into the outermost cells.
REACH = 3


def usable(vector: Column) -> Column:
    """True for vectors with finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _normal(x: np.ndarray) -> np.ndarray:
    """The normal distribution function, to about 1e-7."""
    t = 1 / (1 + 0.2316419 * np.abs(x))
    tail = np.exp(-x * x / 2) / np.sqrt(2 * np.pi) * t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    return np.where(x >= 0, 1 - tail, tail)


class Projections:
    """The hash functions of all tables, and where they look for the neighbours of a query."""

    def __init__(self, dimensions: int, functions: int, longest: float, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.longest = longest
        self.directions = rng.standard_normal((TABLES, functions, dimensions + 1))
        self.shifts = rng.uniform(0, CELL_WIDTH, (TABLES, functions))

    def _projected(self, vectors: np.ndarray, queries: bool) -> np.ndarray:
        scale = np.linalg.norm(vectors, axis=1, keepdims=True) if queries else self.longest
        unit = vectors / scale
        rest = np.zeros((len(unit), 1)) if queries else np.sqrt(np.clip(1 - (unit * unit).sum(axis=1, keepdims=True), 0, None))
        return np.einsum("nd,tfd->ntf", np.hstack([unit, rest]), self.directions) + self.shifts

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table."""
        return self._numbered(self._projected(vectors, False))

    def _numbered(self, projected: np.ndarray) -> np.ndarray:
        cells = np.clip(np.floor(projected / CELL_WIDTH), -REACH, REACH).astype(np.int64) + REACH
        return cells @ (2 * REACH + 1) ** np.arange(cells.shape[2])

    def own_buckets(self, queries: np.ndarray) -> np.ndarray:
        """The bucket that each query itself falls into, in each table."""
        return self._numbered(self._projected(queries, True))

    def probes(self, queries: np.ndarray, nearness: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """(query, table, buckets) to visit besides the query's own, for a chance of TABLE_SUCCESS at each nearness.

        ``nearness`` has a row of expected cosines of each query and its neighbours: given
        the query's projection t, a neighbour's is normal with mean t * cosine.
        """
        at = self._projected(queries, True) - self.shifts
        own = self.own_buckets(queries)
        edges = np.concatenate([[-np.inf], np.arange(-REACH + 1, REACH + 1) * CELL_WIDTH, [np.inf]])
        for table in range(TABLES):
            for q in range(len(queries)):
                visited = np.zeros((2 * REACH + 1) ** at.shape[2], dtype=bool)
                few = 0
                for cosine in np.unique(np.clip([*nearness[q], COPIES_NEARNESS], 0.0, 0.999)):
                    z = (edges - self.shifts[table, :, None] - at[q, table, :, None] * cosine) / np.sqrt(1 - cosine * cosine)
                    chances = np.ones(1)
                    for cells in np.diff(_normal(np.clip(z, -30, 30)), axis=1):
                        chances = (cells[:, None] * chances[None, :]).ravel()
                    order = np.argsort(-chances)
                    enough, ample = np.searchsorted(np.cumsum(chances[order]), [TABLE_SUCCESS, COPIES_SUCCESS]) + 1
                    visited[order[: max(enough, min(ample, few))]] = True
                    few = few or enough // 4
                visited[own[q, table]] = False
                if visited.any():
                    yield q, table, np.flatnonzero(visited)


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), dtype=np.float64)


def best_matches(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int, least: np.ndarray) -> pd.DataFrame:
    """The k greatest inner products of each query that reach ``least``; ties go to the smaller id.

    Scores are summed alike for every row, so equal vectors tie exactly.
    """
    found = []
    for start in range(0, len(queries), 256):
        block = queries[start : start + 256]
        products = block @ vectors.T
        products[query_ids[start : start + 256, None] == ids[None, :]] = -np.inf
        bar = least[start : start + 256]
        if len(ids) > k:
            bar = np.maximum(bar, np.partition(products, len(ids) - k, axis=1)[:, len(ids) - k])
        for i, limit in enumerate(bar):
            near = np.flatnonzero((products[i] >= limit - 1e-9) & (products[i] > -np.inf))
            scores = (vectors[near] * block[i]).sum(axis=1)
            order = np.lexsort((ids[near], -scores))[:k]
            found.append(pd.DataFrame({"query_id": query_ids[start + i], "vec_id": ids[near][order], "score": scores[order]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


MATCHES = "query_id long, vec_id long, score double"


def nearest_vectors(rows: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k rows of greatest inner product found for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` (long) and ``embedding``; a row is no candidate for the
    query of its own id.  Null and zero vectors, and those with null or infinite
    components or another length than most, take no part.  Rows that repeat an id count once.
    """
    spark = rows.sparkSession

    def valid(df: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        return df.select("vec_id", vector.alias("v")).filter(F.col("vec_id").isNotNull() & usable(vector))

    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    stats = valid(rows).groupBy(F.size("v").alias("length")).agg(F.count(F.lit(1)).alias("n"), F.max(norm).alias("longest")).orderBy(F.desc("n"), "length").first()
    if stats is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, queries = (valid(x).filter(F.size("v") == stats["length"]) for x in (rows, queries))
    drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).collect()
    sample_ids, at = np.unique([r.vec_id for r in drawn], return_index=True)
    sample = np.array([drawn[i].v for i in at], dtype=np.float64)
    hashes = Projections(stats["length"], -(-int(stats["n"]).bit_length() // 4), stats["longest"])

    def indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                buckets = hashes.buckets(_matrix(batch["v"]))
                for table in range(TABLES):
                    yield pd.DataFrame({"table": table, "bucket": buckets[:, table], "vec_id": batch["vec_id"], "v": batch["v"]})

    def entered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                own = hashes.own_buckets(_matrix(batch["v"]))
                for table in range(TABLES):
                    yield pd.DataFrame({"table": table, "bucket": own[:, table], "vec_id": batch["vec_id"], "v": batch["v"], "least": -np.inf})

    def probed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 128):
                part = batch.iloc[start : start + 128]
                vectors = _matrix(part["v"])
                lengths = np.linalg.norm(vectors, axis=1) * stats["longest"]
                nearness = part[["best", "middle", "bar"]].fillna(0.0).to_numpy() / lengths[:, None]
                for q, table, buckets in hashes.probes(vectors, nearness):
                    row = part.iloc[q]
                    yield pd.DataFrame({"table": table, "bucket": buckets, "vec_id": row["vec_id"], "v": [row["v"]] * len(buckets), "least": row["bar"]})

    def sampled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield best_matches(batch["vec_id"].to_numpy(), _matrix(batch["v"]), sample_ids, sample, k, np.full(len(batch), -np.inf))

    def compared(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(rows):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return best_matches(queries["vec_id"].to_numpy(), _matrix(queries["v"]), rows["vec_id"].to_numpy(), _matrix(rows["v"]), k, queries["least"].to_numpy())

    queries = queries.dropDuplicates(["vec_id"])
    index = cut_lineage(rows.mapInPandas(indexed, "table int, bucket long, vec_id long, v array<double>"))
    visit = "table int, bucket long, vec_id long, v array<double>, least double"
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def ranked(matches: DataFrame) -> DataFrame:
        merged = matches.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        return merged.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    # a query's own buckets come first: later ones only return what beats the k-th match so far
    early = _met(index, cut_lineage(queries.mapInPandas(entered, visit)), compared)
    early = cut_lineage(ranked(early.unionByName(queries.mapInPandas(sampled, MATCHES))))
    places = {"best": 1, "middle": max(1, k // 4), "bar": k}
    reached = early.groupBy(F.col("query_id").alias("vec_id")).agg(*[F.max(F.when(F.col("rank") == at, F.col("score"))).alias(name) for name, at in places.items()])
    known = queries.join(reached, "vec_id", "left").withColumn("bar", F.coalesce("bar", F.lit(float("-inf"))))
    late = _met(index, cut_lineage(known.mapInPandas(probed, visit)), compared)
    return ranked(late.unionByName(early.select("query_id", "vec_id", "score"))).select("query_id", "rank", "vec_id", "score")


def _met(index: DataFrame, visits: DataFrame, compared: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """Matches of the visitors of each bucket among its rows.

    Crowded buckets are cut into blocks of rows, and their visitors into blocks of
    queries; each pair of blocks is a group of its own.
    """
    bucket = ["table", "bucket"]
    blocks = index.groupBy(*bucket).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("row_blocks"))
    visited = visits.groupBy(*bucket).agg(F.ceil(F.count(F.lit(1)) / BLOCK_QUERIES).cast("int").alias("query_blocks"))
    sizes = blocks.join(visited, bucket)
    group = [*bucket, "row_block", "query_block"]
    rows = index.join(sizes, bucket).select(
        *bucket, "vec_id", "v", F.pmod(F.xxhash64("vec_id"), "row_blocks").cast("int").alias("row_block"), F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1)).alias("query_block")
    )
    queries = visits.join(sizes, bucket).select(
        *bucket, "vec_id", "v", "least", F.pmod(F.xxhash64("vec_id"), "query_blocks").cast("int").alias("query_block"), F.explode(F.sequence(F.lit(0), F.col("row_blocks") - 1)).alias("row_block")
    )
    return queries.groupBy(*group).cogroup(rows.groupBy(*group)).applyInPandas(compared, MATCHES)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    rows = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(rows, rows.filter(F.col("vec_id") % 20 == 0))

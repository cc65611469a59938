"""A graph of nearest neighbours among vectors of unit length, found through cells around centres.

Comparing every vector with every other does not scale.  Here each vector lives in the
cell of its nearest centre and is first compared with the vectors of this cell.  Then it
visits the next nearest cells.  It takes along how near its last neighbour is so far, so
cells that cannot hold a nearer one are left out, and the others return only what is
nearer.  A vector is thus shuffled a bounded number of times, whatever the size of the
table.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeweave.functions.vectors import to_vector
from citeweave.session import cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 5000
# Cells of a large table, and how many of them a vector is compared with, its own included.
# Among random directions in 16 dimensions, the hardest case, this finds 97% of the neighbours.
CELLS = 128
VISITED = 16
# Vectors per cell that the centres are fitted on; every vector is placed and compared.
FITTED_ROWS = 200
# Vectors that are compared at a time with so many others, which keeps the similarities in the processor's cache.
QUERIES = 1024
TILE = 256
# Vectors of a cell that tell how near the last neighbour is at least.
FIRST_SEEN = 2048


def _centres(vectors: DataFrame, rows: int, cells: int) -> np.ndarray:
    """Centres of unit length, fitted on a sample drawn by a hash of the ids."""
    share = min(1.0, FITTED_ROWS * cells / rows)
    sample = vectors.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000).select(to_vector("vector").alias("features"))
    model = KMeans(k=cells, maxIter=8, seed=1, initMode="random", distanceMeasure="cosine").fit(cut_lineage(sample))
    centres = np.array(model.clusterCenters())
    return centres / np.linalg.norm(centres, axis=1, keepdims=True)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _best(queries: np.ndarray, last: np.ndarray, block: np.ndarray, k: int, own: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Rows of ``queries`` and ``block`` and their similarity: the ``k`` best of each query that reach its ``last``.

    ``own`` has the row of ``block`` that is the query itself.
    """
    # the first comparison is in single precision, with room for its error
    rough, columns = queries.astype(np.float32), np.ascontiguousarray(block.T, np.float32)
    least = last.astype(np.float32)
    some = np.flatnonzero(np.isneginf(least))
    seen = min(FIRST_SEEN, len(block))
    if len(some) and seen > k:
        first = rough[some] @ columns[:, :seen]
        if own is not None:
            among = np.flatnonzero(own[some] < seen)
            first[among, own[some][among]] = -np.inf
        least[some] = np.partition(first, -k, axis=1)[:, -k]
    least = least[:, None] - np.float32(1e-5)
    hits = []
    for start in range(0, len(block), TILE):
        tile = rough @ columns[:, start : start + TILE]
        at = np.flatnonzero(tile >= least)
        hits.append(np.stack((at // tile.shape[1], at % tile.shape[1] + start)))
    row, other = np.concatenate(hits, axis=1)
    if own is not None:
        row, other = row[own[row] != other], other[own[row] != other]
    similarity = np.einsum("ij,ij->i", queries[row], block[other])
    order = np.lexsort((-similarity, row))
    row, other, similarity = row[order], other[order], similarity[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    kept = (place < k) & (similarity >= last[row])
    return row[kept], other[kept], similarity[kept]


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Parts of the batches that belong to one cell."""
    for batch in batches:
        cell = batch.column("cell").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(cell)) + 1), len(cell)]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield int(cell[start]), batch.slice(start, end - start)


def _at_home(placed: DataFrame, centres: np.ndarray, k: int) -> DataFrame:
    """Each row of ``placed`` with its nearest ``links`` in its cell, its ``last`` similarity and the cells it ``visits``."""
    gaps = np.linalg.norm(centres[:, None] - centres[None], axis=2)
    np.fill_diagonal(gaps, 1)

    def compared(cell: int, parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
        ids, block = rows.column("id").to_numpy(), _matrix(rows.column("vector"))
        for start in range(0, len(ids), QUERIES):
            part = rows.slice(start, QUERIES)
            own = np.arange(start, start + len(part))
            row, other, similarity = _best(block[own], np.full(len(own), -np.inf), block, k, own)
            found = np.bincount(row, minlength=len(own))
            ends = np.cumsum(found)
            last = np.full(len(own), -np.inf)
            last[found == k] = similarity[ends[found == k] - 1]
            # a vector beyond the border to a cell is at most as near as the border itself
            near = block[own] @ centres.T
            border = np.maximum(near[:, [cell]] - near, 0) / gaps[cell]
            near[np.sqrt(np.maximum(1 - border**2, 0)) < last[:, None] - 1e-9] = -np.inf
            near[:, cell] = -np.inf
            order = np.argsort(-near, axis=1)[:, : VISITED - 1]
            open_cells = np.take_along_axis(near, order, axis=1) > -np.inf
            links = pa.StructArray.from_arrays([pa.array(ids[other]), pa.array(similarity)], ["other", "similarity"])
            columns = [
                part.column("cell"),
                part.column("id"),
                part.column("vector"),
                pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), links),
                pa.array(last),
                pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(open_cells.sum(axis=1)))), pa.int32()), pa.array(order[open_cells], pa.int32())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["cell", "id", "vector", "links", "last", "visits"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, []
        for cell, part in _cells(batches):
            if cell != current and held:
                yield from compared(current, held)
                held = []
            current = cell
            held.append(part)
        if held:
            yield from compared(current, held)

    schema = "cell int, id long, vector array<double>, links array<struct<other: long, similarity: double>>, last double, visits array<int>"
    return placed.repartitionById(len(centres), F.col("cell")).sortWithinPartitions("cell").mapInArrow(compare, schema)


def _on_visits(home: DataFrame, cells: int, k: int) -> DataFrame:
    """Links from vectors to those of the cells they visit that are at least as near as their last link."""
    stay = home.select("cell", F.lit(False).alias("visits"), "id", "vector", "last")
    visitors = home.select(F.explode("visits").alias("cell"), F.lit(True).alias("visits"), "id", "vector", "last")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, ids, block = None, [], None, None
        for cell, part in _cells(batches):
            if cell != current:
                current, held, block = cell, [], None
            visits = part.column("visits").to_numpy(zero_copy_only=False)
            at = int(np.count_nonzero(~visits))
            if at:
                held.append(part.slice(0, at))
            if at == len(part) or not held:
                continue
            if block is None:
                ids = np.concatenate([p.column("id").to_numpy() for p in held])
                block = np.concatenate([_matrix(p.column("vector")) for p in held])
            guests = part.slice(at)
            names, vectors, last = guests.column("id").to_numpy(), _matrix(guests.column("vector")), guests.column("last").to_numpy()
            for start in range(0, len(names), QUERIES):
                row, other, similarity = _best(vectors[start : start + QUERIES], last[start : start + QUERIES], block, k)
                yield pa.RecordBatch.from_arrays([pa.array(names[start + row]), pa.array(ids[other]), pa.array(similarity)], ["id", "other", "similarity"])

    rows = stay.unionByName(visitors).repartitionById(cells, F.col("cell")).sortWithinPartitions("cell", "visits")
    return rows.mapInArrow(compare, "id long, other long, similarity double")


def nearest_neighbour_graph(vectors: DataFrame, k: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``id``, ``other``, ``similarity``: for each vector the ``k`` others with the greatest inner product, nearly all found.

    ``vectors`` has a distinct long ``id`` and an array ``vector`` of one length, scaled to
    unit length.  Up to ``VISITED`` times ``block_rows`` vectors, the graph is exact.
    """
    vectors = cut_lineage(vectors.select("id", "vector"))
    rows = vectors.count()
    if rows < 2:
        return vectors.sparkSession.createDataFrame([], "id long, other long, similarity double")
    cells = min(CELLS, -(-rows // block_rows))
    centres = _centres(vectors, rows, cells) if cells > 1 else np.ones((1, len(vectors.select("vector").first()[0])))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cell = (_matrix(batch.column("vector")) @ centres.T).argmax(axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(cell, pa.int32()), *batch.columns], ["cell", "id", "vector"])

    home = cut_lineage(_at_home(vectors.mapInArrow(place, "cell int, id long, vector array<double>"), centres, k))
    links = home.select("id", F.explode("links").alias("link")).select("id", "link.*")
    if len(centres) == 1:
        return links
    nearest = Window.partitionBy("id").orderBy(F.desc("similarity"), "other")
    links = links.unionByName(_on_visits(home, len(centres), k)).withColumn("place", F.row_number().over(nearest))
    return cut_lineage(links.filter(F.col("place") <= k).drop("place"))

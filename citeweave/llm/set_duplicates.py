"""Near-duplicate documents by MinHash signatures and an inverted index over their coordinates.

A document is the set of its word shingles.  Coordinate i of its signature is the
least value of the i-th hash function over the set, so two documents agree in a
coordinate with a probability equal to the Jaccard similarity of their sets.  Every
document is posted under the values of its coordinates.  Documents are compared only if
they share a list, and a pair stays if enough coordinates collide.

* Bands: pairs with m of k equal coordinates differ in k - m at most, so of k - m + 1
  bands of coordinates they share one as a whole.  Documents are posted under their
  bands, whose lists are much shorter than those of single coordinates: a shingle that
  many documents have in common brings few of them together.
* Skip: documents that are already linked to each other are not compared, and only links
  that join two groups leave the task.  A list of n copies thus gives few more than n
  rows, not n * n / 2.

The signature only finds candidates.  Groups of candidates are then compared by their
full sets, again by merging inverted lists, here those of their shingles.  Documents
with equal sets go through all this as one.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm.words import mix, utf8, word_hashes
from citeweave.operators.graph import connected_components
from citeweave.operators.merging import merged_lists, shared_elements
from citeweave.session import cut_lineage
from citeweave.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS = 3
MIN_PERCENT = 85
COORDINATES = 64
# Share of the pairs right at the least similarity that may agree in too few coordinates.
MISSED = 1e-5
# Documents of one list that are merged in one place.
TILE = 1000

FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def shingles(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles of ``text``.

    A-Z count as a-z and words are parted by ASCII white space.  A text with fewer
    words is one shingle, a text without words has none.
    """
    hashes = word_hashes(LOWER[utf8(text)])[2]
    size = min(words, len(hashes))
    if not size:
        return hashes
    out = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(hashes) - size + 1 + i])
    return np.unique(out)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The least value of each of the ``COORDINATES`` hash functions over a set of hashes."""
    least = np.full(COORDINATES, ~np.uint64(0))
    for start in range(0, len(hashes), 1 << 12):
        values = hashes[start : start + (1 << 12), None] * FACTORS
        np.minimum(least, (values ^ (values >> np.uint64(32))).min(axis=0), out=least)
    return mix(least)


def least_matches(min_percent: int) -> int:
    """How many coordinates agree for all but ``MISSED`` of the pairs with this similarity (at 85%: 41 of 64)."""
    p, below = min_percent / 100, 0.0
    for equal in range(COORDINATES + 1):
        below += math.comb(COORDINATES, equal) * p**equal * (1 - p) ** (COORDINATES - equal)
        if below > MISSED:
            return max(equal, 1)
    return COORDINATES


def bands(least: int) -> list[range]:
    """Bands of coordinates, one of which is equal as a whole wherever ``least`` coordinates are equal."""
    count = COORDINATES - least + 1
    edges = [i * COORDINATES // count for i in range(count + 1)]
    return [range(a, b) for a, b in zip(edges, edges[1:])]


def _described(docs: DataFrame, words: int) -> DataFrame:
    """``id``, ``text_hash``, ``n_shingles``, ``set`` (equal for equal sets) and ``signature`` of each row."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t.as_py(), words) for t in batch.column("text")]
            columns = [
                batch.column("id"),
                batch.column("text_hash"),
                pa.array(map(len, sets), pa.int64()),
                pa.array((xxhash.xxh3_128_digest(s.tobytes()) for s in sets), pa.binary()),
                pa.array((signature(s).tobytes() for s in sets), pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "text_hash", "n_shingles", "set", "signature"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(describe, f"id {kind}, text_hash long, n_shingles long, set binary, signature binary")


def _equal_coordinates(least: int) -> Callable[[list[bytes]], Callable[[int], np.ndarray]]:
    """Documents match if ``least`` coordinates collide, as told by one byte of each."""

    def matches(digits: list[bytes]) -> Callable[[int], np.ndarray]:
        table = np.frombuffer(b"".join(digits), np.uint8).reshape(-1, COORDINATES)
        return lambda i: (table == table[i]).sum(axis=1) >= least

    return matches


def similar_sets(min_percent: int) -> Callable[[list[bytes]], Callable[[int], np.ndarray]]:
    """Documents match if their full sets, packed as 64-bit hashes, have this similarity."""

    def matches(contents: list[bytes]) -> Callable[[int], np.ndarray]:
        sets = [np.frombuffer(c, np.uint64) for c in contents]
        sizes, shared = np.array([len(s) for s in sets]), shared_elements(sets)

        def similar(i: int) -> np.ndarray:
            common = shared(i)
            return 100 * common >= min_percent * (sizes + sizes[i] - common)

        return similar

    return matches


def _similar_texts(min_percent: int, words: int) -> Callable[[list[str]], Callable[[int], np.ndarray]]:
    """Documents match if the sets of their shingles have this similarity."""
    similar = similar_sets(min_percent)
    return lambda texts: similar([shingles(t, words).tobytes() for t in texts])


def near_duplicate_sets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """One row for each row of ``docs``: its id, ``n_shingles`` and ``component_id``.

    Documents link if the sets of their word shingles have a Jaccard similarity of at
    least ``min_percent``, and ``component_id`` is the least id that links
    reach, the row's own included.  Documents without words link with nothing.  Rows
    with a null id belong to their group but never name it.  Repeated rows stay.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))
    described = cut_lineage(_described(docs, shingle_words))
    distinct = described.filter("n_shingles > 0").groupBy("set").agg(
        F.min("id").alias("least_id"), F.min("signature").alias("signature"), F.min(F.struct("id", "text_hash")).alias("source")
    )
    distinct = cut_lineage(distinct)

    # one list for each value of a band; a byte of each coordinate tells whether it collides
    least = least_matches(min_percent)
    digits = [F.substring("signature", 8 * i + 1, 1) for i in range(COORDINATES)]
    values = F.array(*[F.xxhash64(F.lit(b.start), F.substring("signature", 8 * b.start + 1, 8 * len(b))) for b in bands(least)])
    postings = distinct.select("set", F.concat(*digits).alias("digits"), F.explode(values).alias("list"))
    candidates = connected_components(merged_lists(postings, "list", "digits", _equal_coordinates(least), tile_rows=TILE))

    # the texts of candidates are read again, one for each set, and compared in full
    chosen = distinct.join(candidates.select(F.col("v").alias("set"), F.col("label").alias("candidates")), "set").select("source", "set", "candidates")
    same = (F.col("text_hash") == F.col("source.text_hash")) & F.col("id").eqNullSafe(F.col("source.id"))
    texts = cut_lineage(docs.join(chosen, same).select("candidates", "set", "text").dropDuplicates(["set"]))
    links = merged_lists(texts, "candidates", "text", _similar_texts(min_percent, shingle_words), tile_rows=TILE)
    groups = connected_components(links)

    grouped = distinct.select("set", "least_id").join(groups.select(F.col("v").alias("set"), "label"), "set", "left")
    grouped = grouped.select("set", "least_id", F.coalesce("label", "set").alias("label"))
    named = grouped.groupBy("label").agg(F.min("least_id").alias("component_id"))
    components = grouped.join(named, "label").select("set", "component_id")
    alone = F.col("n_shingles") == 0
    return described.join(components, "set", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.when(alone, F.col("id")).otherwise(F.col("component_id")).alias("component_id")
    )


def document_set_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Size of the shingle set and near-duplicate group of every document; the first of each group is kept."""
    groups = near_duplicate_sets(read_table(spark, folder, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))

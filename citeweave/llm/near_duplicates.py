"""Near-duplicate documents by SimHash and an inverted index over the bytes of the fingerprints.

A fingerprint has 64 bits in 8 bytes.  Two fingerprints that differ in at most d
bits share at least 8 - d bytes, each in its place.  Lists of the fingerprints
that hold one byte in one place would each contain a 256th of the corpus, so the
index keeps lists for combinations of four places.  Fourteen combinations are
enough for d = 3, as any five places hold one of them.  Pairs from the lists have
their shared bytes tallied, those that reach the least count have their differing
bits counted, and groups are the connected components of the pairs that remain.
Long lists are paired in tiles, so none of them is the work of one task.

Equal fingerprints are collapsed before the index is built, so any number of
copies costs one entry.
"""

from __future__ import annotations

import itertools
import sys

import numpy as np
import pandas as pd
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.operators.graph import connected_components
from citeweave.operators.pairs import block_sizes_of, blocked_pairs
from citeweave.session import cut_lineage
from citeweave.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BYTES = 8
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42


def simhash_value(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash (as a signed integer) of the word shingles of ``text``, repeats included.

    A-Z are lower-cased and words are parted by ASCII white space.  A text with
    fewer words than a shingle has is one shingle; a text without words gives 0.
    A bit is set when more than half of the shingle hashes have it.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*[words[i:] for i in range(size)]))
    count = len(words) - size + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), "<u8", count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 1 << 16):
        part = hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, BYTES)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a long."""

    @F.pandas_udf("long")
    def values(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash_value(t, shingle_words) for t in texts], dtype="int64")

    return values(text)


def shared_bytes(left: Column, right: Column) -> Column:
    """How many of their 8 bytes two fingerprints have in common, place by place."""
    differing = left.bitwiseXOR(right)
    return sum(
        (F.when(differing.bitwiseAND(F.lit(_mask([i]))) == 0, 1).otherwise(0) for i in range(BYTES)), start=F.lit(0)
    )


def _mask(places) -> int:
    value = sum(0xFF << (8 * i) for i in places)
    return value - (1 << 64) if value >= 1 << 63 else value


def indexed_places(least: int) -> list[tuple[int, ...]]:
    """Combinations of places of which any ``least`` places hold at least one."""
    if least < 5:
        return list(itertools.combinations(range(BYTES), least))
    return [p for p in itertools.combinations(range(BYTES), 4) if p[0] ^ p[1] ^ p[2] ^ p[3] == 0]


def linked_fingerprints(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``src`` < ``dst`` of distinct values of ``fingerprint`` that differ in at most ``max_distance`` bits."""
    least = BYTES - max_distance
    masks = [_mask(places) for places in indexed_places(least)]
    held = F.array(*[F.struct(F.lit(i).alias("places"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("held")) for i, m in enumerate(masks)])
    postings = fingerprints.select("fingerprint").distinct().select("fingerprint", F.explode(held).alias("list"))
    crowded = cut_lineage(block_sizes_of(postings, "list").filter("block_size > 1"))
    src, dst = F.col("fingerprint_a"), F.col("fingerprint_b")
    tallied = blocked_pairs(postings, "list", ["fingerprint"], sizes=crowded).filter(shared_bytes(src, dst) >= least)
    return tallied.filter(F.bit_count(src.bitwiseXOR(dst)) <= max_distance).select(src.alias("src"), dst.alias("dst")).distinct()


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """One row for each row of ``docs``: its id, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the least id that links of at most ``max_distance`` bits
    reach, the row's own included.  Null and empty texts have fingerprint 0 and
    link like any other.  Rows with a null id belong to their group but never name
    it; a group of such rows alone has a null component.  Repeated rows stay.
    """
    marked = cut_lineage(docs.select(F.col(id_col).alias("id"), simhash(F.col(text_col), shingle_words).alias("fingerprint")))
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("least_id"))
    labels = connected_components(linked_fingerprints(distinct, max_distance))
    grouped = distinct.join(labels, F.col("fingerprint") == F.col("v"), "left").select(
        "fingerprint", "least_id", F.coalesce("label", "fingerprint").alias("label")
    )
    named = grouped.groupBy("label").agg(F.min("least_id").alias("component_id"))
    components = grouped.join(named, "label").select("fingerprint", "component_id")
    return marked.join(components, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the least id.

    Of rows that repeat an id, one row with the group's least text hash stays.
    Rows with a null id are kept only where their group has no other.
    """
    text_hash = F.xxhash64(text_col)
    keyed = docs.select(F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), text_hash.alias("text")).alias("row"), text_col)
    groups = near_duplicate_groups(keyed, "row", text_col)
    kept = groups.select(F.col("component_id").alias("__kept")).distinct()
    same = (
        F.col(id_col).eqNullSafe(F.col("__kept.id")) & (text_hash == F.col("__kept.text"))
    )
    return docs.join(kept, same, "left_semi").dropDuplicates([id_col, text_col])

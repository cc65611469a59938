"""Document fingerprints: a homomorphic hash of a text's multiset of paragraphs.

Every paragraph is hashed to a wide vector, and a document's fingerprint is the
sum of the vectors of its paragraphs, lane by lane, modulo a power of two.  The
sum does not depend on the order of the paragraphs, and a paragraph is inserted
or deleted by adding or subtracting its vector, without the rest of the text.

The vector has two parts:

* ``EXACT_LANES`` lanes of 64 bits from a cryptographic hash of the paragraph,
  summed modulo 2^64, which tell whether two multisets are equal;
* ``LIKENESS_LANES`` lanes of 24 bits, summed modulo 2^24, to which each pair of
  neighbouring words adds +1 or -1.  They estimate how much two texts share.

A null text counts as an empty one, which holds one empty paragraph.
"""

from __future__ import annotations

import hashlib
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citeweave.llm.words import mix, utf8, word_hashes
from citeweave.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

EXACT_LANES = 8
LIKENESS_LANES = 170
EXACT_BYTES = EXACT_LANES * 8


def _packed(lanes: np.ndarray) -> bytes:
    """Whole numbers modulo 2^24, in three bytes each."""
    return np.ascontiguousarray(lanes.astype("<i4").view(np.uint8).reshape(-1, 4)[:, :3]).tobytes()


def _unpacked(raw: np.ndarray) -> np.ndarray:
    """The signed numbers of rows of packed lanes."""
    wide = np.zeros((*raw.shape[:-1], raw.shape[-1] // 3, 4), np.uint8)
    wide[..., 1:] = raw.reshape(*raw.shape[:-1], -1, 3)
    return wide.view("<i4")[..., 0] >> 8


def paragraphs_vector(text: str | None) -> bytes:
    """The fingerprint of ``text``: the summed vectors of its lines."""
    raw = (text or "").encode("utf-8", "replace")
    digests = b"".join(hashlib.blake2b(line, digest_size=EXACT_BYTES).digest() for line in raw.split(b"\n"))
    exact = np.frombuffer(digests, "<u8").reshape(-1, EXACT_LANES).sum(axis=0, dtype=np.uint64)
    data = utf8(text)
    starts, _, words = word_hashes(data)
    line = np.searchsorted(np.flatnonzero(data == 10), starts)
    previous = np.zeros_like(words)
    previous[1:] = np.where(line[1:] == line[:-1], words[:-1], np.uint64(0))
    pairs = mix(words * np.uint64(3) + previous)
    signs = (pairs >> np.uint64(32) & np.uint64(1)).astype(np.float64) * 2 - 1
    likeness = np.bincount((pairs % np.uint64(LIKENESS_LANES)).astype(np.int64), signs, LIKENESS_LANES)
    return exact.astype("<u8").tobytes() + _packed(likeness.astype(np.int64))


def combine(left: bytes, right: bytes, sign: int = 1) -> bytes:
    """The fingerprint of both paragraph multisets together, or of ``left`` without ``right`` when ``sign`` is -1."""
    a, b = (np.frombuffer(x[:EXACT_BYTES], "<u8") for x in (left, right))
    c, d = (_unpacked(np.frombuffer(x[EXACT_BYTES:], np.uint8)) for x in (left, right))
    return (a + b if sign > 0 else a - b).tobytes() + _packed(c + d if sign > 0 else c - d)


@F.pandas_udf(T.BinaryType())
def _fingerprint(texts: pd.Series) -> pd.Series:
    return pd.Series([paragraphs_vector(t) for t in texts], dtype=object)


@F.pandas_udf(T.DoubleType())
def _likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    if not len(left):
        return pd.Series([], dtype="float64")
    a, b = (
        _unpacked(np.frombuffer(b"".join(x), np.uint8).reshape(len(x), -1)[:, EXACT_BYTES:]).astype(np.float64)
        for x in (left, right)
    )
    energy = (a * a).sum(axis=1) + (b * b).sum(axis=1)
    shared = 2 * (a * b).sum(axis=1) / np.maximum(energy, 1)
    return pd.Series(np.where(left.to_numpy() == right.to_numpy(), 1.0, np.clip(shared, 0, 1)))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column, as binary."""
    return _fingerprint(text)


def likeness(left: Column, right: Column) -> Column:
    """Estimated share of neighbouring word pairs that two fingerprinted texts have in common, 0 to 1."""
    return _likeness(left, right)


def with_following(docs: DataFrame, id_col: str, columns: dict[str, str]) -> DataFrame:
    """Add to each row the values that ``columns`` (new name: column) have in the row with the next greater id.

    The row after the last is the first.  Ids are cut at quantiles into ranges,
    four for each shuffle partition (doubles are exact enough for the cuts, not for the order), and the first row of each range is also sent
    to the range before it, so every range finds its rows' successors by itself.
    Null ids come first; rows with equal ids follow each other in an order that
    depends on the values of ``columns`` alone.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.withColumn("__key", F.coalesce(F.col(id_col).cast("double"), F.lit(float("-inf"))))
    cuts = keyed.approxQuantile("__key", [i / parts for i in range(1, parts)], 1 / (4 * parts))
    splits = [float("-inf"), *sorted(set(cuts) - {float("-inf")} or {0.0}), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="__key", outputCol="__range").transform(keyed)
    # one row for each range: which id is its first, and which range comes before it
    firsts = ranged.groupBy("__range").agg(F.min("__key").alias("first")).orderBy("__range").collect()
    before = [(x["first"], y["__range"]) for x, y in zip(firsts, [*firsts[-1:], *firsts[:-1]])]
    also = docs.sparkSession.createDataFrame(before, "__key double, __before double")
    copied = ranged.join(F.broadcast(also), "__key", "left").withColumn(
        "__copy", F.explode(F.when(F.col("__before").isNull(), F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1))))
    )
    place = F.when(F.col("__copy") == 1, F.col("__before")).otherwise(F.col("__range"))
    window = Window.partitionBy("__place").orderBy("__copy", id_col, F.xxhash64(*columns.values()))
    followed = copied.withColumn("__place", place).withColumns({k: F.lead(v).over(window) for k, v in columns.items()})
    return followed.filter("__copy = 0").select(*docs.columns, *columns)


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of an edited form of each, with the likeness that the fingerprints show.

    The edited text is the document with its last quarter of characters replaced
    by the beginning of the next document in order of ``doc_id``.  Null ids come first,
    and rows with equal ids follow each other in a fixed order.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marked = docs.withColumn("own", fingerprint(F.col("text")))
    pairs = with_following(marked, "doc_id", {"next_text": "text", "next_own": "own"})
    n_chars = F.char_length("text")
    quarter = F.floor(n_chars / 4).cast("int")
    edited = F.concat(F.left("text", n_chars - quarter), F.left("next_text", quarter))
    texts = pairs.select("doc_id", n_chars.cast("long").alias("n_chars"), edited.alias("edited"), "own", "next_own")
    compared = texts.select("*", fingerprint(F.col("edited")).alias("changed"))
    return compared.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        F.lower(F.hex("own")).alias("fingerprint"),
        F.lower(F.hex("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next_own")).alias("near_next"),
    )

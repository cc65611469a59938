"""Passages that repeat across documents, also where they stand in the middle of other text.

A passage inside a longer paragraph hardly changes the similarity of that paragraph
to others, so the paragraphs compared here are not lines: they begin wherever the text
itself says so.  Every stretch of ``STRETCH`` words is represented by its MinHash, the
least hash of the three-word shingles in it, and a paragraph of ``PARAGRAPH_WORDS``
words lies around each shingle that represents a stretch.  It holds every stretch that
the shingle can represent, so its own words alone decide that it is a paragraph: all
copies of it are found, whatever stands around them, and two texts that share
``3 * STRETCH`` words always share a whole paragraph.

These paragraphs collide on a hash of all their words, and a second hash verifies the
collision.  Whole lines of ``LINE_WORDS`` words or more are paragraphs as well, and
they may differ: the MinHash signature of their five-word shingles is cut into bands,
lines that collide in a band are compared by their full sets of shingles, and lines
with a Jaccard similarity of ``MIN_PERCENT`` or more form connected components.

Overlapping paragraphs of a document join to passages, and passages that share a
paragraph form connected components.  What can be removed is decided for each paragraph
by itself: its first occurrence stays whole, and text covered only by later occurrences
can go.  A line can go only if it is similar to the first line of its component, not
just to some line between them, so near everything removed a copy stays.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeweave.llm.set_duplicates import similar_sets
from citeweave.llm.words import BASE, INVERSE, mix, utf8, word_hashes
from citeweave.operators.graph import connected_components
from citeweave.operators.merging import merged_lists
from citeweave.session import cut_lineage
from citeweave.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

STRETCH = 15
ANCHOR_WORDS = 3
PARAGRAPH_WORDS = 2 * (STRETCH - 1) + ANCHOR_WORDS

LINE_WORDS = 20
SHINGLE_WORDS = 5
MIN_PERCENT = 80
# Lines with a similarity of 0.8 share one of the bands in 99.7% of all cases, those with 0.85 in 99.9%.
BANDS, BAND_ROWS = 8, 3
FACTORS = np.random.default_rng(11).integers(1, 1 << 63, BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _runs(words: np.ndarray, at: np.ndarray, length: int | np.ndarray, factor: int) -> np.ndarray:
    """Hash of the ``length`` words from each place ``at``, equal for equal words wherever they stand."""
    up = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(words) - 1, factor, np.uint64)]))
    down = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(len(words) - 1, pow(factor, -1, 1 << 64), np.uint64)]))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words * up, dtype=np.uint64)])
    return mix((sums[at + length] - sums[at]) * down[at])


def paragraphs_of(text: str | None) -> tuple[np.ndarray, ...]:
    """Start and end (characters), key and check hash of the paragraphs of ``text``."""
    data = utf8(text)
    starts, ends, words = word_hashes(data)
    last = len(words) - PARAGRAPH_WORDS
    if last < 0:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    shingles = _runs(words, np.arange(len(words) - ANCHOR_WORDS + 1), ANCHOR_WORDS, BASE)
    stretches = np.lib.stride_tricks.sliding_window_view(shingles, STRETCH)
    at = np.unique(stretches.argmin(axis=1) + np.arange(len(stretches))) - (STRETCH - 1)
    at = at[(at >= 0) & (at <= last)]
    characters = np.cumsum((data & 0xC0) != 0x80)
    keys, checks = (_runs(words, at, PARAGRAPH_WORDS, f).view(np.int64) for f in (BASE, INVERSE))
    return characters[starts[at]] - 1, characters[ends[at + PARAGRAPH_WORDS - 1] - 1], keys, checks


def lines_of(text: str | None) -> tuple[np.ndarray, ...]:
    """Start and end (characters), two hashes, first shingle and number of shingles of the long lines of ``text``, and all shingles."""
    data = utf8(text)
    starts, ends, words = word_hashes(data)
    if len(words) < LINE_WORDS:
        return (*(np.zeros(0, np.int64) for _ in range(6)), np.zeros(0, np.uint64))
    first = np.flatnonzero(np.diff(np.cumsum(data == 10)[starts], prepend=-1))
    sizes = np.diff(first, append=len(words))
    first, sizes = first[sizes >= LINE_WORDS], sizes[sizes >= LINE_WORDS]
    characters = np.cumsum((data & 0xC0) != 0x80)
    hashes = (_runs(words, first, sizes, f) for f in (BASE, INVERSE))
    shingles = _runs(words, np.arange(len(words) - SHINGLE_WORDS + 1), SHINGLE_WORDS, BASE)
    return characters[starts[first]] - 1, characters[ends[first + sizes - 1] - 1], *hashes, first, sizes - SHINGLE_WORDS + 1, shingles


def line_names(keys: np.ndarray, checks: np.ndarray) -> list[bytes]:
    """Sixteen bytes for each line, equal for lines of equal words."""
    packed = np.stack([keys, checks], axis=1).astype("<u8").tobytes()
    return [packed[i : i + 16] for i in range(0, len(packed), 16)]


def bands_of(shingles: np.ndarray, first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The bands of the MinHash signature of each run of ``counts`` shingles from ``first``, a row for each run."""
    bands = np.zeros((len(first), BANDS), np.uint64)
    # runs and the gaps between them take turns; a last shingle closes the last run
    edges = np.stack([first, first + counts], axis=1).ravel()
    for i, factor in enumerate(FACTORS):
        values = np.append(shingles * factor, np.uint64(0))
        least = np.minimum.reduceat(values ^ (values >> np.uint64(32)), edges)[::2]
        bands[:, i // BAND_ROWS] = mix(bands[:, i // BAND_ROWS] + least + np.uint64(i + 1))
    return bands


def _long_lines(texts: DataFrame) -> DataFrame:
    """``id``, ``start``, ``end``, ``line`` (its name) and ``bands`` of every long line."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [lines_of(t) for t in batch["text"]]
            if not sum(len(x[0]) for x in found):
                continue
            start, end, keys, checks, first, counts, shingles = (np.concatenate(x) for x in zip(*found))
            lines = [len(x[0]) for x in found]
            offsets = np.cumsum([0, *(len(x[6]) for x in found[:-1])])
            bands = bands_of(shingles, first + np.repeat(offsets, lines), counts)
            ids = np.repeat(batch["id"].to_numpy(), lines)
            yield pd.DataFrame({"id": ids, "start": start, "end": end, "line": line_names(keys, checks), "bands": list(bands.view(np.int64))})

    return texts.mapInPandas(cut, "id long, start int, end int, line binary, bands array<long>")


def _line_shingles(texts: DataFrame) -> DataFrame:
    """``candidates``, ``set`` and ``shingles`` (sorted, packed) of the lines listed in ``wanted``."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, wanted in zip(batch["text"], batch["wanted"]):
                groups = {w["line"]: w["candidates"] for w in wanted}
                _, _, keys, checks, first, counts, shingles = lines_of(text)
                rows = [
                    (groups.pop(name), name, np.unique(shingles[at : at + n]).tobytes())
                    for name, at, n in zip(line_names(keys, checks), first, counts)
                    if name in groups
                ]
                yield pd.DataFrame(rows, columns=["candidates", "set", "shingles"])

    return texts.mapInPandas(cut, "candidates long, set binary, shingles binary")


def _similar(left: Column, right: Column) -> Column:
    """Whether two packed sets of shingles have the least similarity."""

    def similar(a: bytes, b: bytes) -> bool:
        shared = len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True))
        return 100 * shared >= MIN_PERCENT * ((len(a) + len(b)) // 8 - shared)

    @F.pandas_udf("boolean")
    def values(lefts: pd.Series, rights: pd.Series) -> pd.Series:
        return pd.Series([similar(a, b) for a, b in zip(lefts, rights)], dtype=bool)

    return values(left, right)


def repeated_lines(texts: DataFrame) -> DataFrame:
    """Long lines that several documents hold, word for word or nearly.

    ``texts`` has ``id`` and ``text``.  Columns: ``id``, ``start``, ``end``, ``key`` (equal within a
    component) and ``kept``, 0 where a copy or near copy stays elsewhere.
    """
    lines = cut_lineage(_long_lines(texts))
    # lines that collide in a band are linked to the least of them, not to each other
    name = F.xxhash64("line").alias("name")
    posted = lines.select(name, F.explode("bands").alias("band"))
    crowded = cut_lineage(posted.groupBy("band").agg(F.min("name").alias("dst"), F.max("name").alias("last")).filter("dst < last").drop("last"))
    candidates = connected_components(posted.join(crowded, "band").select(F.col("name").alias("src"), "dst"))

    # one text is read again for each distinct line, and full sets of shingles are compared
    distinct = cut_lineage(lines.groupBy("line").agg(F.min(F.struct("id", "start")).alias("own"), F.max("id").alias("last_id")))
    chosen = distinct.join(candidates, F.xxhash64("line") == F.col("v"))
    wanted = chosen.groupBy(F.col("own.id").alias("id")).agg(F.collect_list(F.struct("line", F.col("label").alias("candidates"))).alias("wanted"))
    wanted = cut_lineage(wanted)  # once its size is known, Spark need not shuffle the texts for a small one
    sets = cut_lineage(_line_shingles(texts.join(wanted, "id").select("text", "wanted")).dropDuplicates(["set"]))
    groups = connected_components(merged_lists(sets, "candidates", "shingles", similar_sets(MIN_PERCENT)))

    grouped = distinct.join(groups.withColumnRenamed("v", "line"), "line", "left").withColumn("label", F.coalesce("label", "line"))
    firsts = grouped.groupBy("label").agg(F.min(F.struct("own", "line")).alias("first"), F.max("last_id").alias("last_id")).filter("first.own.id < last_id")
    repeated = cut_lineage(grouped.drop("last_id").join(firsts.drop("last_id"), "label"))
    own, first = sets.select(F.col("set").alias("line"), "shingles"), sets.select(F.col("set").alias("first_line"), F.col("shingles").alias("first_shingles"))
    edited = repeated.filter(F.col("line") != F.col("first.line")).select("line", F.col("first.line").alias("first_line"))
    near = edited.join(own, "line").join(first, "first_line").filter(_similar(F.col("shingles"), F.col("first_shingles"))).select("line", F.lit(True).alias("near"))
    stays = repeated.join(near, "line", "left").select(
        "line", F.xxhash64("label").alias("key"), F.when(F.col("near"), F.col("first.own")).otherwise(F.col("own")).alias("stays")
    )
    kept = (F.col("id") == F.col("stays.id")) & (F.col("start") == F.col("stays.start"))
    return lines.drop("bands").join(stays, "line").select("id", "start", "end", "key", kept.cast("int").alias("kept"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each stretch of text that occurs in several documents, or nearly so if it is a whole line.

    Columns: the id, ``start`` and ``end`` (characters, end exclusive), ``group_id`` and
    ``group_start`` (the first passage of its component, by id and place) and
    ``removable``, true where every paragraph also stands in a stretch that is not
    removable.  Null, empty and short texts have no
    passages, rows without an id are left out, and rows that repeat an id count as one
    document.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [paragraphs_of(t) for t in batch["text"]]
            if found:
                columns = [np.concatenate(x) for x in zip(*found)]
                ids = np.repeat(batch["id"].to_numpy(), [len(x[0]) for x in found])
                yield pd.DataFrame({"id": ids, **dict(zip(("start", "end", "key", "check"), columns))})

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    paragraphs = cut_lineage(texts.mapInPandas(cut, "id long, start int, end int, key long, check long"))
    # the first occurrence of a paragraph is the copy that stays
    firsts = paragraphs.groupBy("key", "check").agg(F.min(F.struct("id", "start")).alias("first"), F.max("id").alias("last_id"))
    shared = cut_lineage(firsts.filter("first.id < last_id").drop("last_id"))
    kept = (F.col("id") == F.col("first.id")) & (F.col("start") == F.col("first.start"))
    repeats = paragraphs.join(shared, ["key", "check"]).select("id", "start", "end", "key", kept.cast("int").alias("kept"))
    repeats = repeats.unionByName(repeated_lines(texts)).distinct()
    # a passage begins where a repeated paragraph does not touch the ones before it
    before = Window.partitionBy("id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.coalesce(F.col("start") > F.max("end").over(before), F.lit(True))
    upto = Window.partitionBy("id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    placed = repeats.withColumn("begin", F.when(begins, F.col("start"))).withColumn("begin", F.max("begin").over(upto))
    placed = cut_lineage(placed.select("id", "begin", "start", "end", "key", "kept", F.xxhash64("id", "begin").alias("passage")))
    # each passage is linked to one passage that shares the paragraph, not to all
    links = placed.select("key", F.col("passage").alias("src")).join(placed.groupBy("key").agg(F.min("passage").alias("dst")), "key")
    groups = _stretches(placed).join(connected_components(links), F.col("passage") == F.col("v"))
    first = groups.groupBy("label").agg(F.min(F.struct("id", "begin")).alias("first"))
    return groups.join(first, "label").select(
        F.col("id").alias(id_col),
        "start",
        "end",
        F.col("first.id").alias("group_id"),
        F.col("first.begin").alias("group_start"),
        "removable",
    )


def _stretches(placed: DataFrame) -> DataFrame:
    """The passages, cut where text that stays meets text that can go.

    Text stays where any paragraph with ``kept`` covers it, so each such paragraph stays whole.
    """
    edges = F.array(
        F.struct(F.col("start").alias("at"), F.col("kept"), F.lit(1).alias("open")),
        F.struct(F.col("end").alias("at"), (-F.col("kept")).alias("kept"), F.lit(-1).alias("open")),
    )
    steps = placed.select("passage", "id", "begin", F.inline(edges)).groupBy("passage", "id", "begin", "at").agg(F.sum("kept").alias("kept"), F.sum("open").alias("open"))
    along = Window.partitionBy("passage", "id", "begin").orderBy("at")
    removable = F.when(F.sum("kept").over(along) > 0, False).when(F.sum("open").over(along) > 0, True)
    states = steps.select("passage", "id", "begin", F.col("at").alias("start"), removable.alias("removable"))
    turns = states.withColumn("last", F.lag("removable").over(along.orderBy("start"))).filter(~F.col("removable").eqNullSafe(F.col("last")))
    return turns.withColumn("end", F.lead("start").over(along.orderBy("start"))).filter("removable is not null").drop("last")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of the documents that other documents repeat."""
    return repeated_passages(read_table(spark, folder, "documents"))

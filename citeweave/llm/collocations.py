"""Collocations of each language by dynamic itemset counting.

The corpus is written once in a few shards, and the shards are scanned in a cycle.
Words are counted from the first shard on.  A longer phrase joins the counting as
soon as both of its shorter parts (all words but the last, all but the first) have
reached the least count, and leaves it after one full cycle, when every shard has
been counted once.  Lengths are thus counted side by side, and phrases with a rare
part never are.

During the cycles a phrase is counted in one slot of a table of fixed size.  Phrases
may share a slot, which can only let in too many of them.  The phrases whose slots
reached the least count are then counted exactly, by their text, in one last scan.
All that the driver and the tasks exchange in a cycle is that table, whatever the
size of the corpus.  It travels and is kept in compressed blocks, of which the driver
opens one at a time.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeweave.llm.words import mix, word_hashes
from citeweave.session import work_dir
from citeweave.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHARDS = 3
SLOT_BITS = 24
BLOCK_BITS = 16
NEVER = 255
# Bytes of text that are counted at a time.
CHUNK = 4 << 20
# Slots noted before they are added to the table.
PENDING = 1 << 22
# Parts of the corpus that one task of the last scan counts together, so that it sends a phrase once for all of them.
JOINED_PARTS = 4
# Parts of a language whose best phrases are found side by side.
RANKING_PARTS = 64

# Marks that part pieces become line feeds and tabs become spaces.
MARKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", b"\n" * 10 + b" ")


def pieces_of(text: str | None) -> bytes:
    """UTF-8 text with A-Z in lower case, a line feed between pieces and one space between words."""
    data = (text or "").encode("utf-8", "replace").lower().translate(MARKS)
    while b"  " in data:
        data = data.replace(b"  ", b" ")
    return data


def _sharded(docs: DataFrame, lang_col: str, text_col: str, shards: int) -> DataFrame:
    """``docs`` as ``lang`` and ``pieces``, written in ``shards`` folders of a table."""

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = pa.array(map(pieces_of, batch.column("text").to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pieces, batch.column("shard")], ["lang", "pieces", "shard"])

    path = work_dir(docs.sparkSession, "shards")
    rows = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
        F.col(text_col).alias("text"),
        F.pmod(F.xxhash64(text_col), F.lit(shards)).cast("int").alias("shard"),
    )
    rows.mapInArrow(clean, "lang string, pieces binary, shard int").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema("lang string, pieces binary, shard int").parquet(path)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray]]:
    """Texts of one language, joined and cut between pieces into chunks of about ``CHUNK`` bytes."""
    for batch in batches:
        by_lang: dict[str, list[bytes]] = {}
        for lang, pieces in zip(batch.column("lang").to_pylist(), batch.column("pieces").to_pylist()):
            by_lang.setdefault(lang, []).append(pieces)
        for lang, texts in by_lang.items():
            data, start = b"\n".join(texts), 0
            while start < len(data):
                end = data.rfind(b"\n", start, start + CHUNK) + 1 if start + CHUNK < len(data) else len(data)
                end = end or data.find(b"\n", start + CHUNK) + 1 or len(data)
                yield lang, np.frombuffer(data, np.uint8, end - start, start)
                start = end


def _packed(block: np.ndarray) -> bytes:
    """A block of slots as it is kept and sent: long runs of one value take no room."""
    return zlib.compress(block, 1)


def _unpacked(block: bytes) -> np.ndarray:
    return np.frombuffer(bytearray(zlib.decompress(block)), np.uint8)


def _tables(packed: list[list[bytes]]) -> list[np.ndarray]:
    """The whole table of slots of each length, from its packed blocks."""
    return [np.concatenate([_unpacked(block) for block in blocks]) for blocks in packed]


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


class Phrases:
    """The phrases of a chunk, length by length: ``hashes``, and ``whole`` where a phrase lies within one piece."""

    def __init__(self, lang: str, data: np.ndarray):
        self.starts, self.ends, words = word_hashes(data)
        gap = self.ends[:-1]
        self.follows = (self.starts[1:] - gap == 1) & (data[gap] == 32)
        self.words = 1
        self.hashes = mix(words ^ np.uint64(xxhash.xxh64_intdigest(lang)))
        self.first = self.hashes
        self.whole = np.ones(len(words), bool)

    def lengthen(self) -> None:
        """Go on to the phrases with one word more."""
        self.words += 1
        self.hashes = mix(self.hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + self.first[self.words - 1 :])
        self.whole = self.whole[:-1] & self.follows[self.words - 2 :]


def _counting_starts(phrases: Phrases, ready: list[np.ndarray]) -> np.ndarray:
    """Go on to the next length and return from which scan on each phrase is counted."""
    parts = ready[phrases.words - 1][_slots(phrases.hashes)]
    phrases.lengthen()
    return np.where(phrases.whole, np.maximum(parts[:-1], parts[1:]), NEVER)


def _scan(shard: DataFrame, scan: int, shards: int, ready: list[list[bytes]], max_words: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Count the phrases that are due in this scan: pieces (length, block, counts up to 255) of the table of slots."""
    shared = shard.sparkSession.sparkContext.broadcast(ready)
    blocks, size = 1 << (SLOT_BITS - BLOCK_BITS), 1 << BLOCK_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = _tables(shared.value)
        tables: dict[int, np.ndarray] = {}
        noted: dict[int, list[np.ndarray]] = {}

        def add(length: int) -> None:
            table = tables.setdefault(length, np.zeros(1 << SLOT_BITS, np.uint8))
            slots, counts = np.unique(np.concatenate(noted.pop(length)), return_counts=True)
            table[slots] = np.minimum(table[slots] + counts, 255)

        for lang, data in _chunks(batches):
            phrases = Phrases(lang, data)
            for length in range(1, max_words + 1):
                if length == 1:
                    due = np.full(len(phrases.hashes), scan < shards)
                elif len(phrases.hashes):
                    starts = _counting_starts(phrases, ready).astype(np.int16)
                    due = (starts <= scan) & (scan < starts + shards)
                if due.any():
                    noted.setdefault(length, []).append(_slots(phrases.hashes[due]).astype(np.int32))
                    if sum(map(len, noted[length])) > PENDING:
                        add(length)
        for length in list(noted):
            add(length)
        for length, table in tables.items():
            parts = table.reshape(blocks, size)
            used = np.flatnonzero(parts.any(axis=1))
            for some in np.array_split(used, -(-len(used) // 32) or 1):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([length] * len(some), pa.int32()), pa.array(some, pa.int32()), pa.array([parts[b].tobytes() for b in some], pa.binary())],
                    ["length", "block", "counts"],
                )

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for length, block, counts in zip(*(c.to_pylist() for c in batch.columns)):
                total = sums.setdefault((length, block), np.zeros(size, np.uint8))
                np.minimum(total.astype(np.uint16) + np.frombuffer(counts, np.uint8), 255, out=total, casting="unsafe")
        for (length, block), total in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([length], pa.int32()), pa.array([block], pa.int32()), pa.array([_packed(total)], pa.binary())], ["length", "block", "counts"]
            )

    schema = "length int, block int, counts binary"
    for row in shard.mapInArrow(count, schema).repartition("length", "block").mapInArrow(add_up, schema).toLocalIterator():
        yield row.length, row.block, _unpacked(row.counts)
    shared.destroy()


def _due_slots(table: DataFrame, min_count: int, max_words: int, shards: int) -> list[list[bytes]]:
    """For each length, the scan after which each slot had reached ``min_count`` (``NEVER``: not in its full cycle), in packed blocks."""
    blocks, size = 1 << (SLOT_BITS - BLOCK_BITS), 1 << BLOCK_BITS
    counts = [[_packed(np.zeros(size, np.uint8))] * blocks for _ in range(max_words)]
    ready = [[_packed(np.full(size, NEVER, np.uint8))] * blocks for _ in range(max_words)]
    latest = 0
    for scan in range(shards * max_words):
        if scan >= latest + shards:
            break
        for length, block, more in _scan(table.filter(F.col("shard") == scan % shards), scan, shards, ready[:-1], max_words):
            total = np.minimum(_unpacked(counts[length - 1][block]).astype(np.uint16) + more, 255).astype(np.uint8)
            counts[length - 1][block] = _packed(total)
            starts = _unpacked(ready[length - 1][block])
            reached = (starts == NEVER) & (total >= min(min_count, 255))
            if reached.any():
                starts[reached] = scan + 1
                ready[length - 1][block] = _packed(starts)
                if length < max_words:
                    latest = scan + 1
    return ready


def _texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum(ends - starts)))
    places = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[places]))


def _joined(table: DataFrame) -> DataFrame:
    """``table`` in fewer, larger parts, but enough of them for all cores."""
    return table.coalesce(max(table.sparkSession.sparkContext.defaultParallelism, -(-table.rdd.getNumPartitions() // JOINED_PARTS)))


def phrase_counts(
    docs: DataFrame, min_count: int = 10, max_words: int = 3, lang_col: str = "lang", text_col: str = "text", shards: int = SHARDS
) -> DataFrame:
    """Exact counts ``n`` of every ``phrase`` of 1 to ``max_words`` words that occurs ``min_count`` times in its ``lang``.

    ``words`` is the length.  A row with ``words`` 0 has the number of all words of
    the language.  Phrases lie within pieces of text parted by ``. , ; : ! ?`` or a
    line end; words are parted by spaces and tabs, and A-Z count as a-z.  Null texts
    are empty, a null language is ``und``, and repeated rows count each time.
    """
    table = _sharded(docs, lang_col, text_col, shards)
    shared = docs.sparkSession.sparkContext.broadcast(_due_slots(table, min_count, max_words, shards))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = _tables(shared.value)
        for lang, data in _chunks(batches):
            phrases = Phrases(lang, data)
            due = np.ones(len(phrases.hashes), bool)
            found = [(0, pa.array([""]), np.array([len(due)]))]
            for length in range(1, max_words + 1):
                if length > 1 and len(phrases.hashes):
                    due = _counting_starts(phrases, ready) != NEVER
                at = np.flatnonzero(due & (ready[length - 1][_slots(phrases.hashes)] != NEVER))
                if len(at):
                    _, first, n = np.unique(phrases.hashes[at], return_index=True, return_counts=True)
                    found.append((length, _texts(data, phrases.starts[at[first]], phrases.ends[at[first] + length - 1]), n))
            for length, texts, n in found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(n)), pa.array(np.full(len(n), length, np.int32)), texts, pa.array(n.astype(np.int64))],
                    ["lang", "words", "phrase", "n"],
                )

    found = _joined(table).mapInArrow(count, "lang string, words int, phrase string, n long")
    return found.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n")).filter((F.col("words") == 0) | (F.col("n") >= min_count))


def cut_score(a: str, l: str, r: str) -> Column:
    """floor(1,000,000 * a * a / (l * r)) of long columns, exact beyond 64 bits."""
    whole = [F.col(c).cast("decimal(15,0)") for c in (a, a)]
    squares = (F.lit(1_000_000).cast("decimal(7,0)") * whole[0] * whole[1]).cast("decimal(38,0)")
    return F.call_function("div", squares, F.col(l).cast("decimal(19,0)") * F.col(r).cast("decimal(19,0)")).cast("long")


def collocations(
    docs: DataFrame,
    min_count: int = 10,
    cover_percent: int = 50,
    top: int = 2000,
    max_words: int = 3,
    lang_col: str = "lang",
    text_col: str = "text",
) -> DataFrame:
    """The ``top`` phrases of 2 to ``max_words`` words of each language whose parts keep together most.

    A phrase that occurs ``a`` times is cut in two where ``score`` =
    floor(1,000,000 * a * a / (l * r)) is least, with ``l`` and ``r`` the counts of
    its parts; of equal cuts the first counts.  Phrases inside a longer one that
    accounts for ``cover_percent`` of their occurrences are left out.  ``n`` is the
    number of words of the language.  Ties rank by ``a``, then by phrase.
    """
    counts = phrase_counts(docs, min_count, max_words, lang_col, text_col)
    path = work_dir(docs.sparkSession, "phrases")
    counts.write.parquet(path)
    counts = docs.sparkSession.read.parquet(path)

    def part(words, start, length):
        return F.array_join(F.slice(words, start, length), " ")

    parts = counts.filter("words > 0")
    phrases = counts.filter("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "lang", "phrase", "a", "k", part("w", F.lit(1), F.col("k")).alias("left"), part("w", F.col("k") + 1, F.col("words") - F.col("k")).alias("right")
    )
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    scored = cuts.withColumn("score", cut_score("a", "l", "r")).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    spans = F.flatten(
        F.transform(
            F.sequence(F.lit(2), F.col("words") - 1),
            lambda length: F.transform(F.sequence(F.lit(1), F.col("words") - length + 1), lambda start: part(F.col("w"), start, length)),
        )
    )
    inside = phrases.filter("words > 2").select("lang", F.explode(spans).alias("phrase"), F.col("a").alias("longer"))
    inside = inside.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    free = scored.join(inside, ["lang", "phrase"], "left").filter(F.col("longer").isNull() | (100 * F.col("longer") < cover_percent * F.col("a")))

    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    in_part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))).orderBy(*order)
    best = free.withColumn("rank", F.row_number().over(in_part)).filter(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= top)
    totals = counts.filter("words = 0").select("lang", "n")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 closest phrases of two and three words of each language of the documents."""
    return collocations(read_table(spark, folder, "documents"))

"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a share of the mix by its weight, but no more than a given number
of passes over itself; what a source cannot take is shared out again by weight.
A source's target is met by complete passes over its documents first.  The rest is
filled by Efraimidis-Spirakis sampling: every document draws an exponential key
divided by its quality weight, and documents are taken in order of their keys until
their sizes add up to the rest.  Keys depend on the document alone, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.operators.relational import ordered_positions, running_totals
from citeweave.session import cut_lineage
from citeweave.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MOST_PASSES = 2.0


def word_count(text: Column) -> Column:
    """Number of words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_weight(text: Column) -> Column:
    """A document's quality weight in sampling: its share of letters and spaces, at least 0.05."""
    letters = F.char_length(F.regexp_replace(text, r"[^\p{L} ]+", ""))
    return F.greatest(F.lit(0.05), F.coalesce(letters / F.greatest(F.char_length(text), F.lit(1)), F.lit(0.0)))


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    total_share: float = TOTAL_SHARE,
    most_passes: float = MOST_PASSES,
) -> DataFrame:
    """Add ``target`` to a table of sources with their ``source_size``.

    Sources in code point order, null last, weigh ``weights`` in turn.  The targets
    add up to ``total_share`` of all sizes, as far as ``most_passes`` allows.
    """
    placed = ordered_positions(sizes, [], [F.col("source").asc_nulls_last()], name="place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    most = F.col("source_size") * most_passes
    table = cut_lineage(placed.withColumn("weight", weight))
    goal = float(table.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]) * total_share
    # the level grows while sources above it are held at their most, and is right once their set stays the same
    level, held = 0.0, -1
    while True:
        full = F.col("weight") * level >= most
        row = table.agg(
            F.coalesce(F.sum(F.when(full, most)), F.lit(0.0)).alias("taken"),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)).alias("open"),
            F.count_if(full).alias("held"),
        ).first()
        if row.held == held or not row.open:
            break
        held, level = row.held, (goal - row.taken) / row.open
    return table.withColumn("target", F.when(F.col("weight") * level >= most, most).otherwise(F.col("weight") * level)).drop("place", "weight")


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    weights: Sequence[float] = SOURCE_WEIGHTS,
    total_share: float = TOTAL_SHARE,
    most_passes: float = MOST_PASSES,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document: one row for each row of ``docs``.

    Columns: the id, ``size`` (words), ``source_size``, ``target`` (both of its
    source) and ``copies``.  The document at the edge of a target is taken when at
    least half of it fits.  Empty documents have size 0 and count with the pass that
    they fall into.  A null source is a source of its own.  Rows with equal ids draw
    the same key and are taken one after the other.
    """
    text = F.col(text_col)
    narrow = cut_lineage(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(text).alias("size"), text_weight(text).alias("quality"))
    )
    sizes = narrow.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, total_share, most_passes).select(F.col("source").alias("of"), "source_size", "target")
    uniform = (F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    keyed = narrow.withColumn("key", -F.log(uniform) / F.col("quality"))
    summed = running_totals(keyed, ["source"], [F.col("key").asc(), F.col("id").asc(), F.col("size").asc()], {"reached": F.col("size")})
    passes = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    rest = F.col("target") - passes * F.col("source_size")
    taken = F.col("reached") - F.col("size") / 2 <= rest
    return summed.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_col), "size", "source_size", "target", (passes + F.when(taken & (rest > 0), 1).otherwise(0)).cast("int").alias("copies")
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all documents takes from each, at 150 % of their size and two passes at most."""
    mixed = mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def sampled_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: each document as many times as it is taken.

    Rows that repeat an id and its text are all taken as often as the one taken most.
    """
    text_hash = F.xxhash64("text")
    row = F.struct(F.col("doc_id").alias("id"), text_hash.alias("text"))
    mixed = mix_sources(docs.select(row.alias("row"), "source", "text"), "row")
    taken = mixed.groupBy("row").agg(F.max("copies").alias("__copies")).filter("__copies > 0")
    same = F.col("doc_id").eqNullSafe(F.col("__row.id")) & (text_hash == F.col("__row.text"))
    repeated = docs.join(taken.withColumnRenamed("row", "__row"), same)
    return repeated.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select(*docs.columns)

"""Pairs of names of one record that are a few edits apart, without comparing all names of the record.

A name that is cut into one piece more than there are edits keeps at least one piece
whole.  So one side is posted under its pieces, the other under the stretches of its
own name where such a piece can lie, and only names that meet are measured.  How far a
piece can have moved is bounded by the edits before it and after it, which leaves at
most eight stretches for each length of the other name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _end_of_piece(place: Column, length: Column, pieces: int) -> Column:
    """Where the piece at ``place`` (from 1) of a name of this length ends, in characters."""
    return F.floor(place * length / F.lit(pieces)).cast("int")


def name_pieces(name: Column, max_edits: int) -> Column:
    """The pieces of ``name``: place, length of the whole name, text.  Names too short to cut have none."""
    length, pieces = F.length(name), max_edits + 1
    cut = F.transform(
        F.sequence(F.lit(1), F.lit(pieces)),
        lambda i: F.struct(
            i.alias("place"),
            length.alias("whole"),
            F.substring(name, _end_of_piece(i - 1, length, pieces) + 1, _end_of_piece(i, length, pieces) - _end_of_piece(i - 1, length, pieces)).alias("text"),
        ),
    )
    return F.when(length >= pieces, cut).otherwise(F.filter(cut, lambda _: F.lit(False)))


def name_stretches(name: Column, max_edits: int) -> Column:
    """All stretches of ``name`` that equal the piece of a name within ``max_edits`` edits, if there is one."""
    length, pieces = F.length(name), max_edits + 1

    def of_piece(whole: Column, i: Column) -> Column:
        start, moved = _end_of_piece(i - 1, whole, pieces) + 1, length - whole
        size = _end_of_piece(i, whole, pieces) - start + 1
        # i - 1 edits at most before the piece, max_edits + 1 - i at most behind it
        low = F.greatest(F.lit(1), start - (i - 1), start + moved - (pieces - i))
        high = F.least(length - size + 1, start + (i - 1), start + moved + (pieces - i))
        places = F.when(high >= low, F.sequence(low, high)).otherwise(F.array().cast("array<int>"))
        return F.transform(places, lambda at: F.struct(i.alias("place"), whole.alias("whole"), F.substring(name, at, size).alias("text")))

    wholes = F.sequence(F.greatest(F.lit(pieces), length - max_edits), F.greatest(F.lit(pieces), length + max_edits))
    places = F.sequence(F.lit(1), F.lit(pieces))
    found = F.flatten(F.transform(wholes, lambda whole: F.flatten(F.transform(places, lambda i: of_piece(whole, i)))))
    return F.array_distinct(found)


def name_characters(name: Column) -> Column:
    """The distinct characters of ``name`` in the form of its pieces."""
    characters = F.filter(F.array_distinct(F.split(name, "")), lambda c: c != "")
    return F.transform(characters, lambda c: F.struct(F.lit(0).alias("place"), F.lit(0).alias("whole"), c.alias("text")))


def close_names(left: DataFrame, right: DataFrame, left_key: str, right_key: str, a: str, b: str, max_edits: int) -> DataFrame:
    """Rows of ``left`` and ``right`` with equal keys whose names ``a`` and ``b`` are at most ``max_edits`` edits apart.

    Names with no character in common are left out, which matters only if one of them
    has at most ``max_edits`` characters.  Such short names meet by their characters.
    Each pair of different rows comes once; null names are close to nothing.
    """
    short = F.length(a) <= max_edits
    posted = left.withColumn("__piece", F.explode(F.when(short, name_characters(F.col(a))).otherwise(name_pieces(F.col(a), max_edits))))
    # a name can only be close to a short one if it is not much longer
    with_short = F.when(F.length(b) <= 2 * max_edits, name_characters(F.col(b))).otherwise(F.filter(name_characters(F.col(b)), lambda _: F.lit(False)))
    probes = right.withColumn("__stretch", F.explode(F.concat(name_stretches(F.col(b), max_edits), with_short)))
    met = posted.join(probes, (F.col(left_key) == F.col(right_key)) & (F.col("__piece") == F.col("__stretch"))).drop("__piece", "__stretch")
    return met.filter(F.levenshtein(F.col(a), F.col(b), max_edits) >= 0).distinct()

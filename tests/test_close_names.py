"""Joins of close names against comparing all names of a record."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from test_linkage import lev, loose

from citeweave.functions.names import with_name_keys
from citeweave.operators.close_names import close_names, name_pieces
from citeweave.plans import linkage


def made_up_names(rnd, count):
    """Made-up names, many of them a few edits from another."""
    names = []
    for _ in range(count):
        if names and rnd.random() < 0.6:
            name = list(rnd.choice(names))
            for _ in range(rnd.randint(1, 4)):
                at = rnd.randint(0, len(name))
                name[at : at + rnd.randint(0, 1)] = rnd.choice(["", "a", "k", "é", "王"])
            names.append("".join(name))
        else:
            names.append("".join(rnd.choices("abckmé王小", k=rnd.choice([0, 1, 2, 3, 4, 5, 8, 12, 20]))))
    return names


def test_close_names_equal_all_pairs(spark):
    rnd = random.Random(6)
    names = made_up_names(rnd, 500)
    a = [(i, rnd.randint(0, 1), n) for i, n in enumerate(names[:250])] + [(900, 0, None)]
    b = [(i, rnd.randint(0, 1), n) for i, n in enumerate(names[250:])] + [(901, None, "abc")]
    left, right = spark.createDataFrame(a, "i long, x long, a string"), spark.createDataFrame(b, "j long, y long, b string")
    for edits in (1, 2, 3):
        got = [(r.i, r.j) for r in close_names(left, right, "x", "y", "a", "b", edits).collect()]
        want = {(i, j) for i, x, n in a for j, y, m in b if x == y and n is not None and lev(n, m) <= edits and set(n) & set(m)}
        assert len(got) == len(set(got)) and set(got) == want and len(want) > 50


def test_large_records_give_the_same_pairs(spark):
    rnd = random.Random(7)
    first, last = ["ann", "bo", "carl", "dora", "王"], ["karvel", "karvil", "smith", "smyth", "schmidt", "li", "lee", "小明"]
    names = [f"{rnd.choice(first)}{rnd.choice('abc') * rnd.randint(0, 1)} {rnd.choice(last)}{rnd.choice('xyz') * rnd.randint(0, 1)}" for _ in range(160)]
    left = with_name_keys(spark.createDataFrame([(i, i % 3, n) for i, n in enumerate(names[:80])], "i long, p long, name string"), "name", "o_norm", "o_short")
    right = with_name_keys(spark.createDataFrame([(i, i % 3, n) for i, n in enumerate(names[80:])], "j long, q long, name2 string"), "name2", "s_norm", "s_short")
    accepted = []
    for most in (10**9, 0):
        pairs = linkage.candidate_pairs(left, right, "p", "q", "o", "s", plain_pairs=most)
        rows = linkage.scored_candidates(pairs, "o_norm", "s_norm", "o_short", "s_short", "loose").collect()
        accepted.append(sorted((r.i, r.j) for r in rows))
    want = sorted((a.i, b.j) for a in left.collect() for b in right.collect() if a.p == b.q and loose(a.o_norm, a.o_short, b.s_norm, b.s_short))
    assert accepted == [want, want] and want


def test_record_with_3000_authors_spreads(spark):
    # a made-up paper with 3,000 authors
    rnd = random.Random(1)
    syllables = "ka ro mi ten va sul be dor in el po sha wu lin".split()
    names = ["".join(rnd.choices(syllables, k=rnd.randint(3, 7))) for _ in range(3000)]
    left = spark.createDataFrame(list(enumerate(names)), "i long, a string").withColumn("p", F.lit(1))
    keys = left.select("p", F.explode(name_pieces(F.col("a"), 3)).alias("piece")).groupBy("p", "piece").count()
    assert keys.agg(F.max("count")).first()[0] < 0.05 * 4 * 3000
    right = left.select(F.col("i").alias("j"), F.concat("a", F.lit("x")).alias("b"), F.col("p").alias("q"))
    found = close_names(left, right, "p", "q", "a", "b", 3)
    assert found.filter("i = j").count() == 3000

"""Phrases against plain counting of every phrase."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter, defaultdict

from citeweave.llm import collocations as co


def plain_phrases(rows, min_count=10, cover=50, top=2000):
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in (1, 2, 3):
                f[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = set()
    for lang, counts in f.items():
        found = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        kept = []
        for p, a in found.items():
            longer = [b for q, b in found.items() if len(q) > len(p) and p in (q[:2], q[1:])]
            if any(100 * b >= cover * a for b in longer):
                continue
            score, k = min((1_000_000 * a * a // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out |= {(lang, i + 1, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:top])}
    return out


def made_up_rows(count=900):
    """Made-up chatter with set phrases, odd marks and spaces."""
    rnd = random.Random(3)
    words = "the of and Ünal data set new york times a b c model état 日本 I'm".split()
    fixed = ["New York Times", "data set", "a b c", "of the", "état\tmodel", "日本 data"]
    rows = []
    for i in range(count):
        parts = [rnd.choice(fixed) if rnd.random() < 0.3 else rnd.choice(words) + str(rnd.randint(0, 9)) * (rnd.random() < 0.4) for _ in range(rnd.randint(1, 30))]
        rows.append((rnd.choice(["en", "en", "de", None]), "".join(p + rnd.choice([" ", " ", "  ", ", ", "\t", ".\r\n", " \x0b"]) for p in parts)))
    return rows


def result(df):
    return {tuple(r[c] for c in ("lang", "rank", "phrase", "a", "l", "r", "n", "score")) for r in df.collect()}


def test_equals_plain_counting(spark):
    rows = made_up_rows() + [("en", None), ("en", ""), (None, " . ,"), ("de", "x " * 30_000), ("und", "a b c " * 12)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, phrase int").repartition(5)
    got = result(co.collocations(docs))
    assert got == plain_phrases(rows) and len(got) > 50
    assert result(co.collocations(docs, top=3)) == {r for r in got if r[1] <= 3}


def test_phrases_that_turn_frequent_late(spark):
    # made-up words spread so thinly that most reach the least count only in the last shard
    rows = [("en", f"one{i % 40} two{i % 40} three{i % 40} tail{i}") for i in range(480)]
    got = result(co.collocations(spark.createDataFrame(rows, "lang string, text string")))
    assert got == plain_phrases(rows)
    assert {r[2] for r in got} == {f"one{i} two{i} three{i}" for i in range(40)}


def test_odd_documents(odd_documents, no_documents):
    assert result(co.collocations(odd_documents)) == plain_phrases([(r.lang, r.text) for r in odd_documents.collect()])
    assert co.collocations(no_documents).isEmpty()


def test_scores_beyond_64_bits(spark):
    counts = [(3_000_000_001, 3_000_000_007, 3_000_000_011), (10, 10, 10), (10, 3_000_000_000, 7)]
    rows = spark.createDataFrame(counts, "a long, l long, r long").select("a", "l", "r", co.cut_score("a", "l", "r").alias("score")).collect()
    assert [r.score for r in rows] == [1_000_000 * r.a**2 // (r.l * r.r) for r in rows]


def test_driver_opens_no_whole_table_of_slots(spark):
    docs = spark.createDataFrame(made_up_rows(), "lang string, text string")
    shards = co._sharded(docs, "lang", "text", co.SHARDS)
    tracemalloc.start()
    try:
        co._due_slots(shards, 10, 3, co.SHARDS)
        assert tracemalloc.get_traced_memory()[1] < 1 << co.SLOT_BITS
    finally:
        tracemalloc.stop()


def test_last_scan_counts_parts_together(spark):
    cores = spark.sparkContext.defaultParallelism
    docs = spark.createDataFrame([("en", "data set")] * 400, "lang string, text string").repartition(cores * 12)
    counts = co.phrase_counts(docs.coalesce(1))
    assert {(r.phrase, r.n) for r in counts.collect()} == {("", 800), ("data", 400), ("set", 400), ("data set", 400)}
    assert co._joined(docs).rdd.getNumPartitions() == cores * 3
    assert co._joined(spark.range(0, 100, 1, cores * 2)).rdd.getNumPartitions() == cores

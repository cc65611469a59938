"""Mixing: targets by water filling, taken words near their targets, quality weights and reruns."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from citeweave.llm import mixing


def plain_targets(sizes):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    rest, target, open_ = 1.5 * sum(sizes.values()), {}, set(names)
    while open_:
        level = rest / sum(weight[s] for s in open_)
        over = {s for s in open_ if weight[s] * level >= 2 * sizes[s]}
        if not over:
            return target | {s: weight[s] * level for s in open_}
        for s in over:
            target[s] = 2.0 * sizes[s]
            rest -= target[s]
        open_ -= over
    return target


def check_mix(docs):
    rows = docs.collect()
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows)
    sizes, largest = {}, {}
    for r in rows:
        n = len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        sizes[r.source] = sizes.get(r.source, 0) + n
        largest[r.source] = max(largest.get(r.source, 0), n)
    targets = plain_targets(sizes)
    assert sorted((x.source_size, round(x.target, 3)) for x in got) == sorted((sizes[r.source], round(targets[r.source], 3)) for r in rows)
    assert all(0 <= r.copies <= 2 for r in got)
    taken = {}
    for r in got:
        taken[r.target] = taken.get(r.target, 0) + r.copies * r["size"]
    slack = max(largest.values()) / 2 + 1
    assert all(abs(v - t * round(sum(1 for s in targets.values() if s == t))) <= slack for t, v in taken.items())
    return got


def test_mix_of_documents(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    first = check_mix(docs)
    assert sorted(first) == sorted(mixing.mix_sources(docs.repartition(5)).collect())


def test_odd_and_empty_documents(odd_documents, no_documents):
    got = mixing.mix_sources(odd_documents).collect()
    assert len(got) == odd_documents.count()
    assert mixing.mix_sources(no_documents).isEmpty()
    assert mixing.mix_sources(odd_documents.filter("text is null")).filter("size > 0").isEmpty()


def test_better_documents_are_taken_more_often(spark):
    # made-up source: half of the documents are mostly signs
    rows = [(i, "word " * 10 if i % 2 else "w #### " * 10, "s" if i < 2000 else "t") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs, weights=(1.0,), total_share=0.4)
    counts = {bool(r.odd): r.n for r in mixed.groupBy((F.col("doc_id") % 2 == 1).alias("odd")).agg(F.sum("copies").alias("n")).collect()}
    assert counts[True] > 1.4 * counts[False]
    assert sum(counts.values()) == pytest.approx(0.4 * 4000, rel=0.3)

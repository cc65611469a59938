"""Fingerprints: order-independent equality, insertion and deletion, likeness, and successors by id."""

from __future__ import annotations

import hashlib
import random

from llm.invented import invented_text
from pyspark.sql import functions as F

from citeweave.llm import fingerprints as fp


def test_paragraph_order_insertion_and_deletion():
    lines = ["one two three", "four five", "", "six seven eight nine", "four five"]
    whole = fp.paragraphs_vector("\n".join(lines))
    assert fp.paragraphs_vector("\n".join(reversed(lines))) == whole
    assert fp.combine(fp.paragraphs_vector("\n".join(lines[:3])), fp.paragraphs_vector("\n".join(lines[3:]))) == whole
    assert fp.combine(whole, fp.paragraphs_vector("four five"), -1) == fp.paragraphs_vector("\n".join(lines[:4]))
    assert fp.paragraphs_vector("\n".join(lines[:4])) != whole
    assert fp.paragraphs_vector(None) == fp.paragraphs_vector("") != fp.paragraphs_vector("\n")


def test_likeness_follows_the_shared_part(spark):
    rnd = random.Random(3)
    a, b = invented_text(rnd, 800), invented_text(rnd, 800)
    rows = [(share, a, a[: int(len(a) * share)] + b[int(len(b) * share) :]) for share in (0.0, 0.5, 0.75, 1.0)]
    df = spark.createDataFrame(rows, "share double, a string, b string")
    got = df.select("share", fp.likeness(fp.fingerprint(F.col("a")), fp.fingerprint(F.col("b"))).alias("near")).collect()
    assert all(abs(r.near - r.share) < 0.2 for r in got)
    assert [r.near for r in got if r.share == 1.0] == [1.0]


def test_likeness_of_long_repetitive_texts(spark):
    # a made-up text that repeats one line 40,000 times, and the same with the last quarter replaced
    line, other = "all work and no play\n", "something else to do\n"
    df = spark.createDataFrame([(line * 40_000, line * 30_000 + other * 10_000)], "a string, b string")
    near = df.select(fp.likeness(fp.fingerprint(F.col("a")), fp.fingerprint(F.col("b"))).alias("near")).first().near
    assert 0.75 < near < 1


def test_following_rows_of_large_ids(spark):
    ids = [2**60 + i for i in range(200)] + [2**62 + 3 * i for i in range(50)] + [-(2**61) - i for i in range(50)]
    random.Random(1).shuffle(ids)
    got = {r.doc_id: r.next for r in fp.with_following(spark.createDataFrame([(i,) for i in ids], "doc_id long"), "doc_id", {"next": "doc_id"}).collect()}
    order = sorted(ids)
    assert got == dict(zip(order, order[1:] + order[:1]))


def test_following_rows(spark, odd_documents, no_documents):
    ids = [5, 9, -3, 700, 12, 13, 40, 41, 2]
    df = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")
    got = {r.doc_id: r.next for r in fp.with_following(df, "doc_id", {"next": "text"}).collect()}
    order = sorted(ids)
    assert got == {a: f"t{b}" for a, b in zip(order, order[1:] + order[:1])}
    odd = fp.with_following(odd_documents, "doc_id", {"next": "text"})
    assert odd.columns == [*odd_documents.columns, "next"]
    assert odd.drop("next").exceptAll(odd_documents).isEmpty() and odd.count() == odd_documents.count()
    assert fp.with_following(no_documents, "doc_id", {"next": "text"}).isEmpty()


def test_edited_fingerprints(spark, small_dir):
    docs = sorted((r.doc_id, r.text or "") for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect())
    got = {r.doc_id: r for r in fp.edited_fingerprints(spark, small_dir).collect()}
    assert len(got) == len(docs)
    for (i, text), (_, following) in zip(docs, docs[1:] + docs[:1]):
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + following[:quarter]
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].fingerprint == fp.paragraphs_vector(text).hex()
        assert got[i].edited_fingerprint == fp.paragraphs_vector(edited).hex()
        assert 0 <= got[i].near_next <= 1 and 0 <= got[i].near_edited <= 1

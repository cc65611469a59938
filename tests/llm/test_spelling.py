"""Spelling variants against comparing all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from citeweave.llm import spelling as sp


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts, ratio=2):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best is not None and counts[best] >= ratio * counts[w] else None
    out = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return out


def result(df):
    return {(r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in df.collect()}


def made_up_vocabulary(seed=4):
    rnd = random.Random(seed)
    words = {"".join(rnd.choices("abcé", k=rnd.randint(1, 9))) for _ in range(400)}
    long = ["acgt" * 30, "acgt" * 29 + "act", "acgt" * 15 + "t" + "acgt" * 15, "x" * 70, "x" * 71, "x" * 72]
    return {w: rnd.choice([1, 1, 2, 3, 5, 9, 40, 300]) for w in [*sorted(words), *long]}


def test_equals_all_pairs(spark, monkeypatch):
    counts = made_up_vocabulary()
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    want = plain_variants(counts)
    assert result(sp.spelling_variants(words)) == want
    monkeypatch.setattr(sp, "PART_WORDS", 12)  # most parts are halved again
    assert result(sp.spelling_variants(words)) == want


def test_acceptor_shares_states():
    words = [a + b for a in ("walk", "talk", "balk") for b in ("", "s", "ed", "ing")]
    acceptor = sp.Acceptor(words)
    assert len(acceptor.arcs) < 12  # one chain "alk" and one set of endings for all twelve words
    pairs = {frozenset(p) for p in acceptor.one_edit_pairs()}
    assert pairs == {frozenset((a, b)) for a in words for b in words if one_edit(a, b)}


def test_vocabulary_of_odd_documents(spark, odd_documents, no_documents):
    counts = Counter()
    for r in odd_documents.collect():
        counts.update(re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")))
    got = {(r.word, r.n) for r in sp.vocabulary(odd_documents).collect()}
    assert got == {(w, n) for w, n in counts.items() if len(w) >= 5 and n >= 3}
    assert result(sp.document_spellings(odd_documents)) == plain_variants(dict(got))
    assert sp.document_spellings(no_documents).isEmpty()


def test_null_and_repeated_words(spark):
    words = spark.createDataFrame([("colour", 3), ("colour", 3), ("color", 2), (None, 9), ("", 4)], "word string, n long")
    assert result(sp.spelling_variants(words)) == {("colour", None, "colour", 6, 1, None), ("color", "colour", "colour", 2, 1, 6), ("", None, "", 4, 0, None)}

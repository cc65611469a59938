"""SimHash fingerprints and groups against plain Python over all pairs."""

from __future__ import annotations

import itertools
import random

import xxhash
from llm.invented import invented_text

from citeweave.llm import near_duplicates as nd


def plain_simhash(text):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").translate({c: 32 for c in range(9, 14)}).split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(rows, distance=3):
    """Least id reachable over links of few differing bits, for (id, fingerprint) rows."""
    group = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if (a ^ b).bit_count() <= distance and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    ids = [[i for (i, _), g in zip(rows, group) if g == own and i is not None] for own in group]
    return [min(x) if x else None for x in ids]


def key(row):
    return tuple((x is None, x or 0) for x in row)


def test_groups_of_odd_documents(odd_documents, no_documents):
    rows = [(r.doc_id, plain_simhash(r.text)) for r in odd_documents.collect()]
    want = sorted(((i, f, c) for (i, f), c in zip(rows, plain_groups(rows))), key=key)
    got = sorted(((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in nd.near_duplicate_groups(odd_documents).collect()), key=key)
    assert got == want
    assert nd.near_duplicate_groups(no_documents).isEmpty()


def test_every_choice_of_places_has_a_list():
    for least in range(1, 9):
        indexed = [set(p) for p in nd.indexed_places(least)]
        assert all(any(p <= set(places) for p in indexed) for places in itertools.combinations(range(8), least))


def test_links_equal_all_pairs(spark):
    rnd = random.Random(11)
    values = {0, (1 << 64) - 1}
    for _ in range(40):
        start = rnd.getrandbits(64)
        values.add(start)
        for _ in range(12):
            start ^= sum(1 << b for b in rnd.sample(range(64), rnd.randint(1, 4)))
            values.add(start)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    got = {(r.src, r.dst) for r in nd.linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()}
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 3}
    assert got == want and want


def test_one_document_of_each_group_stays(spark, odd_documents, no_documents):
    kept = nd.one_per_group(odd_documents)
    assert kept.columns == odd_documents.columns
    rows = [(r.doc_id, plain_simhash(r.text)) for r in odd_documents.collect()]
    names = {(f, c) for (_, f), c in zip(rows, plain_groups(rows))}
    assert sorted(r.doc_id for r in kept.collect()) == sorted({c for _, c in names})
    assert nd.one_per_group(no_documents).isEmpty()
    # made-up copies: long texts with one changed word fall into one group
    text = invented_text(random.Random(1), 3000)
    copies = spark.createDataFrame([(i, text.replace("ba", "bo", i), "s") for i in range(4)], "doc_id long, text string, source string")
    assert nd.one_per_group(copies).count() < 4

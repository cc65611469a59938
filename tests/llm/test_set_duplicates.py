"""Near-duplicate groups by shingle sets against comparing all pairs of documents."""

from __future__ import annotations

import random

from llm.invented import invented_text

from citeweave.llm import set_duplicates as sd


def plain_set(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").translate({c: 32 for c in range(9, 14)}).split(" ")
    words = [w for w in words if w]
    return {tuple(words[i : i + 3]) for i in range(len(words) - 2)} or ({tuple(words)} if words else set())


def plain_groups(rows, percent=85):
    """(id, set size, least id reachable) of (id, text) rows."""
    sets = [plain_set(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and group[i] != group[j] and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for (i, _), g in zip(rows, group):
        least[g] = min((x for x in (i, least.get(g)) if x is not None), default=None)
    return [(i, len(s), least[g]) for (i, _), s, g in zip(rows, sets, group)]


def key(row):
    return tuple((x is None, x or 0) for x in row)


def result(df):
    return sorted(((r.doc_id, r.n_shingles, r.component_id) for r in df.collect()), key=key)


def made_up_copies(rnd, text, count, most):
    """Made-up near copies: up to ``most`` words of the text are replaced in each."""
    out = []
    for _ in range(count):
        words = text.split(" ")
        for at in rnd.sample(range(len(words)), rnd.randint(0, most)):
            words[at] = f"new{rnd.random()}"
        out.append(" ".join(words))
    return out


def test_groups_equal_all_pairs(spark, monkeypatch):
    rnd = random.Random(8)
    texts = [invented_text(rnd, rnd.choice([5, 30, 80, 150])) for _ in range(60)]
    # one large group: few copies are close to all others, most are only close to those few
    texts += made_up_copies(rnd, invented_text(rnd, 150), 250, 9)
    for text in texts[:40]:
        texts += made_up_copies(rnd, text, 3, 4)
    # texts that share half of their words are no near-duplicates
    shared = invented_text(rnd, 100)
    texts += [shared + " " + invented_text(rnd, 100) for _ in range(40)]
    rows = list(enumerate(texts))
    rnd.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    want = sorted(plain_groups(rows), key=key)
    assert len({c for _, _, c in want}) < len(rows) * 0.6
    assert result(sd.near_duplicate_sets(docs)) == want
    monkeypatch.setattr(sd, "TILE", 40)  # lists of the large group are cut into many tiles
    assert result(sd.near_duplicate_sets(docs)) == want


def test_odd_documents(odd_documents, no_documents):
    rows = [(r.doc_id, r.text) for r in odd_documents.collect()]
    assert result(sd.near_duplicate_sets(odd_documents)) == sorted(plain_groups(rows), key=key)
    assert sd.near_duplicate_sets(no_documents).isEmpty()


def test_lower_similarity(spark):
    rnd = random.Random(2)
    text = invented_text(rnd, 120)
    rows = list(enumerate([text, *made_up_copies(rnd, text, 20, 20), invented_text(rnd, 120)]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert result(sd.near_duplicate_sets(docs, min_percent=60)) == sorted(plain_groups(rows, 60), key=key)


def test_documents_meet_by_several_equal_coordinates():
    rnd = random.Random(5)
    least = sd.least_matches(85)
    bands = sd.bands(least)
    assert sorted(i for b in bands for i in b) == list(range(sd.COORDINATES)) and min(map(len, bands)) >= 2
    for _ in range(500):
        equal = set(rnd.sample(range(sd.COORDINATES), least))
        assert any(equal.issuperset(b) for b in bands)

"""Repeated passages: planted ones are found whole, other documents are left alone."""

from __future__ import annotations

import random

from llm.invented import invented_text

from citeweave.llm import passages


def test_planted_passages(spark):
    rnd = random.Random(21)
    shared = {n: " ".join(invented_text(rnd, n).split()) for n in (51, 51, 70, 120)}
    rows, holders = [], {}
    for i in range(120):
        text = invented_text(rnd, rnd.randint(30, 300))
        if i % 3 == 0:
            words = text.split(" ")
            n = list(shared)[i // 3 % len(shared)]
            at = rnd.randint(0, len(words))
            text = " ".join([*words[:at], shared[n], *words[at:]])
            holders[i] = n
        rows.append((i, text + "\nA short line that many documents have in common."))
    got = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in got} == set(holders)
    for r in got:
        assert " ".join(rows[r.doc_id][1][r.start : r.end].split()) in shared[holders[r.doc_id]]
    for n in shared:
        members = [r for r in got if holders[r.doc_id] == n]
        assert {r.group_id for r in members} == {min(i for i, m in holders.items() if m == n)}
        assert sum(not r.removable for r in members) == 1


def test_odd_documents(spark, odd_documents, no_documents):
    got = passages.repeated_passages(odd_documents).collect()
    texts = {r.doc_id: r.text for r in odd_documents.collect()}
    same = [i for i, t in texts.items() if t and t.startswith(texts[11])]
    assert len(same) == 3 and {r.doc_id for r in got} >= set(same)
    assert passages.repeated_passages(no_documents).isEmpty()


def test_every_shared_run_of_51_words_shares_a_paragraph():
    rnd = random.Random(4)
    for _ in range(300):
        shared = invented_text(rnd, 51).split()
        a, b = ([*invented_text(rnd, rnd.randint(1, 60)).split(), *shared, *invented_text(rnd, rnd.randint(1, 60)).split()] for _ in range(2))
        keys = [set(passages.paragraphs_of(" ".join(x))[2].tolist()) for x in (a, b)]
        assert keys[0] & keys[1]


def test_every_repeated_run_keeps_a_copy(spark):
    rnd = random.Random(8)
    whole = invented_text(rnd, 400).split()
    # an excerpt, two full copies, a text that overlaps their end, and a later copy of that
    texts = [whole[100:170], whole, whole, [*whole[300:], *invented_text(rnd, 90).split()]]
    texts.append(texts[3])
    rows = [(i, " ".join([*invented_text(rnd, 20).split(), *t])) for i, t in enumerate(texts)]
    left = {i: t for i, t in rows}
    removed = [r for r in passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect() if r.removable]
    for r in sorted(removed, key=lambda r: -r.start):
        left[r.doc_id] = left[r.doc_id][: r.start] + " | " + left[r.doc_id][r.end :]

    def runs(words):
        return {tuple(words[i : i + 8]) for i in range(len(words) - 7)}

    remaining = set().union(*(runs(t.split()) for t in left.values()))
    assert all(runs(t) <= remaining for t in texts)
    assert sum(len(t.split()) for t in left.values()) < 0.7 * sum(len(t.split()) for _, t in rows)


def test_near_copies_of_lines_equal_brute_force(spark):
    rnd = random.Random(31)
    rows, texts = [], []
    for i in range(150):
        words = invented_text(rnd, rnd.choice((20, 30, 63, 63, 110))).split()
        edited = list(words)
        if i % 3:
            edited[rnd.randrange(len(edited))] = "edited"
        texts += [words, edited]
    order = rnd.sample(range(len(texts)), len(texts))
    for doc, i in enumerate(order):
        rows.append((doc, f"Heading {doc}\n" + " ".join(texts[i]) + "\n" + invented_text(rnd, 15).replace("\n", " ")))

    def shingles(words):
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    place = {i: doc for doc, i in enumerate(order)}
    similar = []
    for i in range(0, len(texts), 2):
        a, b = shingles(texts[i]), shingles(texts[i + 1])
        if len(a & b) >= 0.8 * len(a | b):
            similar.append(sorted((place[i], place[i + 1])))
    got = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    whole = {r.doc_id: r for r in got if r.end - r.start == len(rows[r.doc_id][1].split("\n")[1])}
    found = [p for p in similar if p[0] in whole and p[1] in whole and whole[p[1]].group_id == p[0]]
    assert len(similar) > 100 and len(found) >= 0.98 * len(similar)
    assert all(not whole[a].removable and whole[b].removable for a, b in found)


def test_a_line_goes_only_if_the_first_of_its_group_is_similar(spark):
    words = invented_text(random.Random(3), 100).split()
    # each line differs from the one before it in two more words, so the last is far from the first
    lines = [[f"new{i}" if i % 12 == 5 and i < 24 * n else w for i, w in enumerate(words)] for n in range(5)]
    rows = [(i, " ".join(x)) for i, x in enumerate(lines)]
    removed = {r.doc_id for r in passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect() if r.removable and r.end - r.start == len(rows[r.doc_id][1])}

    def similarity(a, b):
        a, b = ({tuple(x[i : i + 5]) for i in range(96)} for x in (a, b))
        return len(a & b) / len(a | b)

    assert removed <= {i for i in range(1, 5) if similarity(lines[0], lines[i]) >= 0.8}

"""Personal data against plain regular expressions, labels from votes, and masking.  All data is made up for the tests."""

from __future__ import annotations

import random
import re

from citeweave.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(x - 9 if x > 9 else x for x in doubled) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {
        "email": True,
        "ip": all(int(x) <= 255 for x in value.split(".")) if kind == "ip" else None,
        "card": 13 <= len(digits) <= 19 and luhn(digits),
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def plain_spans(text):
    return [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if valid(k, m.group())]


def made_up_texts():
    rnd = random.Random(9)
    pieces = [
        "ann@example.test", "a.b%c@x-y.example.test", "@", "a@b", "x@y.z@w.v", "..@-.-", "10.0.0.1", "1.2.3.4.5.6.7.8", "256.1.1.1", "001.02.3.255",
        "4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111112", "0000 0000 0000 0", "+1 (017) 555-7713", "+44 20 7946 0000.", "+12", "+1()2+3",
        "é", "日本", "🙂", " ", "\n", ".", "-", "7", "12", "word", "+",
    ]
    return ["".join(rnd.choices(pieces, k=rnd.randint(1, 25))) for _ in range(600)] + ["7" * 20_000, "a" * 20_000 + "@", "1." * 9000, None, ""]


def test_base_spans_equal_plain_patterns(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = personal_data.find_personal_data(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert [(s.kind, s.start, s.end) for s in r.base] == plain_spans(texts[r.doc_id])


def test_secrets_are_added_and_masked(spark):
    rnd = random.Random(2)
    rows = []
    for i in range(200):
        key = "".join(rnd.choices("0123456789abcdef", k=40))
        rows.append((i, [f'some words token = "{key}" more', "a-very-long-hyphenated-compound-word", "mail ann@example.test or +1 (017) 555-7713 now", "plain"][i % 4], "en", "s", 5))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    added = {r.doc_id: [s.kind for s in r.added] for r in personal_data.find_personal_data(docs).collect()}
    assert all(kinds == (["secret"] if i % 4 == 0 else []) for i, kinds in added.items())
    masked = {r.doc_id: r for r in personal_data.masked_documents(docs).collect()}
    assert masked[0].text == 'some words token = "[secret]" more' and masked[0].n_chars == len(masked[0].text)
    assert masked[2].text == "mail [email] or [phone] now"
    assert masked[3].text == "plain"


def test_secrets_of_letters_need_no_digit_elsewhere(spark):
    rnd = random.Random(6)
    rows = []
    for i in range(100):
        # made-up keys, half of them without a digit in the whole text
        key = "AKIA" + "".join(rnd.choices("ABCDEFGHJKLMNPQRSTUVWXYZ", k=16))
        rows.append((i, f"the secret key: {key} is old" + (" since 2011" if i % 2 else "")))
    rows += [(100 + i, "an internationalization of words" + (" since 2011" if i % 2 else "")) for i in range(100)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found if r.added} == set(range(100))


def test_odd_documents(odd_documents, no_documents):
    assert personal_data.find_personal_data(odd_documents).count() == odd_documents.count()
    masked = personal_data.masked_documents(odd_documents)
    assert masked.schema.simpleString() == odd_documents.schema.simpleString() and masked.count() == odd_documents.count()
    assert personal_data.find_personal_data(no_documents).isEmpty() and personal_data.masked_documents(no_documents).isEmpty()


def test_reliable_labelers_outweigh_others():
    # two labelers agree on most candidates, the third votes at random
    counts = {(1, 1, 1): 40, (1, 1, -1): 40, (-1, -1, 1): 40, (-1, -1, -1): 40, (1, -1, 1): 2, (-1, 1, -1): 2}
    right = personal_data.vote_likelihoods(counts)
    assert right[(1, 1, -1)] > 0.9 and right[(-1, -1, 1)] < 0.1

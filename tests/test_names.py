"""Name keys and name-agreement measures: worked examples, a brute-force check
against Python's Unicode tables, and the ranked name pairs."""

from __future__ import annotations

import unicodedata

import pytest
from pyspark.sql import functions as F

from citeweave.functions.names import clean_name, norm_name, short_name
from citeweave.functions.similarity import char_jaccard, jaro_winkler, jaro_winkler_value, soundex_equal
from citeweave.plans import signatures

DELETED = set("<>:´,’./'\";(){}!@#$%^&+‐–*\\-")
FOLDS = {"ß": "ss", "ð": "d", "æ": "ae", "ø": "o", "þ": "th", "œ": "oe", "ƒ": "f"}


def python_clean(name: str) -> str:
    s = name.lower()
    s = "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c)).replace("ł", "l")
    s = "".join(c for c in s if c not in DELETED)
    for k, v in FOLDS.items():
        s = s.replace(k, v)
    return s.strip()


def python_keys(name: str) -> tuple[str, str]:
    clean = python_clean(name)
    norm = "".join(clean.split())
    tokens = clean.split(" ")
    short = clean if len(tokens) == 1 else clean[:1] + tokens[-1]
    return norm, short


EXAMPLES = [
    ("C. E. Pankhurst", "cepankhurst", "cpankhurst"),
    ("Tong-Bou Chang", "tongbouchang", "tchang"),
    ("Tong Bou Chang", "tongbouchang", "tchang"),
    ("合阪 幸三", "合阪幸三", "合幸三"),
    ("Søren Weiß", "sorenweiss", "sweiss"),
    ("  ÉMILE  Zola ", "emilezola", "ezola"),
    ("Łukasz Żółw", "lukaszzolw", "lzolw"),
    ("O'Brien", "obrien", "obrien"),
]


def test_name_key_examples(spark):
    df = spark.createDataFrame([(n,) for n, _, _ in EXAMPLES], "name string")
    got = {r.name: (r.n, r.s) for r in df.select("name", norm_name("name").alias("n"), short_name("name").alias("s")).collect()}
    for name, norm, short in EXAMPLES:
        assert got[name] == (norm, short), name


def test_null_name_gives_null(spark):
    df = spark.createDataFrame([(None,)], "name string")
    row = df.select(norm_name("name").alias("n"), short_name("name").alias("s"), clean_name("name").alias("c")).first()
    assert row.n is None and row.s is None and row.c is None


def test_name_keys_match_python_unicode_rules(spark, medium_dir, odd_dir):
    for folder in (medium_dir, odd_dir):
        rows = signatures.name_keys(spark, folder).collect()
        assert rows
        for r in rows:
            assert (r.norm_name, r.short_name) == python_keys(r.name), r.name


def test_name_keys_ignore_case_and_accents(spark):
    df = spark.createDataFrame([("José Núñez",), ("JOSE NUNEZ",), ("jose nunez",)], "name string")
    keys = {(r.n, r.s) for r in df.select(norm_name("name").alias("n"), short_name("name").alias("s")).collect()}
    assert keys == {("josenunez", "jnunez")}


# Name pairs with their saved Levenshtein distance, 1 - Jaro-Winkler and Soundex agreement.
RANKED_PAIRS = [
    ("James", "Jamis", 1, 0.093333, True),
    ("James", "james", 1, 0.133333, True),
    ("James", "James11", 2, 0.057143, True),
    ("James", "Jameson", 2, 0.057143, False),
    ("James", "Jamie", 2, 0.093333, False),
    ("maria", "maria1", 1, 0.033333, True),
    ("maria", "moria", 1, 0.120000, True),
    ("maria", "Maria", 1, 0.133333, True),
    ("maria", "Marianna", 4, 0.233333, False),
]


def test_ranked_pair_measures(spark):
    df = spark.createDataFrame([(a, b) for a, b, *_ in RANKED_PAIRS], "a string, b string")
    rows = df.select(
        "a", "b", F.levenshtein("a", "b").alias("lev"), jaro_winkler("a", "b").alias("jw"), soundex_equal("a", "b").alias("sdx")
    ).collect()
    got = {(r.a, r.b): r for r in rows}
    for a, b, lev, one_minus_jw, sdx in RANKED_PAIRS:
        r = got[(a, b)]
        assert r.lev == lev
        assert r.jw == pytest.approx(1 - one_minus_jw, abs=1e-6)
        assert r.sdx == sdx


def test_jaro_winkler_edge_cases():
    assert jaro_winkler_value("", "") == 0.0
    assert jaro_winkler_value("abc", "") == 0.0
    assert jaro_winkler_value(None, "x") is None
    assert jaro_winkler_value("same", "same") == pytest.approx(1.0)
    # below the 0.7 Jaro threshold the prefix bonus is not applied
    assert jaro_winkler_value("ab", "ax") == pytest.approx(2 / 3)


def test_soundex_needs_ascii_letters(spark):
    df = spark.createDataFrame([("", ""), ("1abc", "1abc"), ("合", "合"), ("robert", "rupert")], "a string, b string")
    got = [r.s for r in df.select(soundex_equal("a", "b").alias("s")).collect()]
    assert got == [False, False, False, True]


def test_char_jaccard(spark):
    df = spark.createDataFrame([("abc", "abd"), ("", ""), ("aab", "ab")], "a string, b string")
    got = [r.j for r in df.select(char_jaccard("a", "b").alias("j")).collect()]
    assert got[0] == pytest.approx(0.5)
    assert got[1] is None
    assert got[2] == pytest.approx(1.0)


def test_name_pair_metrics_brute_force(spark, medium_dir):
    rows = signatures.name_pair_metrics(spark, medium_dir).collect()
    assert rows
    for r in rows[:500]:
        na, _ = python_keys(r.mag_name)
        nb, _ = python_keys(r.s2_name)
        assert r.jw == pytest.approx(jaro_winkler_value(na, nb))
        sa, sb = set(na), set(nb)
        expected = len(sa & sb) / len(sa | sb) if (sa | sb) else None
        assert r.jaccard == (pytest.approx(expected) if expected is not None else None)

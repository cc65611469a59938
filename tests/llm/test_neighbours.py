"""Vector search against brute force: recall, exact scores, ties and vectors that take no part."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from citeweave.llm import neighbours

SCHEMA = "vec_id long, embedding array<double>, label string"


def brute_force(vectors, queries, k):
    out = {}
    for q in queries:
        scores = [(-float(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q]
        out[q] = sorted((round(s, 9), i) for s, i in scores)[:k]
    return out


def search(spark, rows, k=20):
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    got = {}
    for r in neighbours.nearest_vectors(df, df.filter("vec_id % 20 = 0"), k).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((round(-r.score, 9), r.vec_id))
    return got


def test_recall_and_scores(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((30, 16))
    vectors = {i: centres[i % 30] * rng.uniform(0.5, 3) + 0.4 * rng.standard_normal(16) for i in range(5000)}
    got = search(spark, [(i, v.tolist()) for i, v in vectors.items()])
    want = brute_force(vectors, [i for i in vectors if i % 20 == 0], 20)
    assert got.keys() == want.keys() and all(len(v) == 20 for v in got.values())
    assert np.mean([len(set(got[q]) & set(want[q])) / 20 for q in want]) >= 0.95


def test_ties_and_unusable_vectors(spark):
    good = {i: [1.0, 0.5, -0.25] for i in range(60)} | {100 + i: [float(i % 7), 1.0, 2.0] for i in range(40)}
    bad = [(201, None), (202, [0.0, 0.0, 0.0]), (220, [1.0, None, 2.0]), (204, [float("nan"), 1.0, 1.0]), (240, [float("inf"), 1.0, 1.0]), (206, [1.0]), (207, [])]
    got = search(spark, [*good.items(), *bad])
    vectors = {i: np.array(v) for i, v in good.items()}
    assert got == brute_force(vectors, [i for i in vectors if i % 20 == 0], 20)
    few = search(spark, [(0, [1.0, 2.0]), (1, [2.0, 1.0]), (2, [-1.0, 0.0])])
    assert few == {0: [(-4.0, 1), (1.0, 2)]}
    assert search(spark, []) == {} and search(spark, [(0, None)]) == {}


@pytest.mark.parametrize("copies", [5, 10])
def test_recall_beside_near_copies(spark, copies):
    rng = np.random.default_rng(11)
    vectors = np.repeat(rng.standard_normal((40_000 // copies, 64)), copies, axis=0) + 0.1 * rng.standard_normal((40_000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = spark.createDataFrame(pa.table({"vec_id": np.arange(40_000), "embedding": list(vectors)}))
    got = neighbours.nearest_vectors(rows, rows.filter("vec_id % 400 = 0")).groupBy("query_id").agg({"vec_id": "collect_set"}).collect()
    assert len(got) == 100
    shares = []
    for query, found in got:
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        shares.append(len(set(found) & set(np.argsort(-scores)[:20].tolist())) / 20)
    assert np.mean(shares) >= 0.95

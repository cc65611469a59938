"""Similar papers against comparing all embeddings."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from citeweave.operators import neighbour_graph
from citeweave.plans import recommendations


def all_pairs(ids, vectors, k):
    similarity = np.round(vectors @ vectors.T, 12)
    np.fill_diagonal(similarity, -np.inf)
    out = {}
    for i, row in zip(ids, similarity):
        best = np.lexsort((ids, -row))[: min(k, len(ids) - 1)]
        out[int(i)] = [(int(ids[j]), row[j]) for j in best]
    return out


def check(rows, want, recall):
    got = {}
    for r in sorted(rows, key=lambda r: (r.paper_id, r.position)):
        got.setdefault(r.paper_id, []).append((r.similar_id, r.cosine))
        assert r.position == len(got[r.paper_id])
    assert {i: len(v) for i, v in got.items()} == {i: len(v) for i, v in want.items()}
    hits = sum(len({j for j, _ in got[i]} & {j for j, _ in v}) for i, v in want.items())
    assert hits >= recall * sum(map(len, want.values()))
    return got


def test_many_blocks(spark):
    # made-up vectors in loose clusters, with one vector shared by 300 papers
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(60, 16))[rng.integers(0, 60, 4000)] + 0.7 * rng.normal(size=(4000, 16))
    vectors[:300] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = rng.permutation(10**6)[:4000]
    df = spark.createDataFrame([(int(i), v.tolist()) for i, v in zip(ids, vectors)], "paper_id long, embedding array<double>")
    want = all_pairs(ids, vectors, 10)
    got = check(recommendations.similar_papers_of(df, block_rows=400).collect(), want, 0.95)
    copies = sorted(int(i) for i in ids[:300])
    assert [j for j, _ in got[copies[-1]]] == copies[:10]
    for i, found in list(got.items())[:200]:
        place = {int(x): n for n, x in enumerate(ids)}
        assert all(abs(vectors[place[i]] @ vectors[place[j]] - c) < 1e-9 for j, c in found)


def test_each_vector_meets_a_bounded_share_of_the_others(spark, monkeypatch):
    # made-up random directions, so that no cell holds all neighbours
    monkeypatch.setattr(neighbour_graph, "CELLS", 24)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(6000, 8))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    centres = vectors[:24]
    placed = df.withColumn("cell", F.pmod("id", F.lit(24)).cast("int")).select("cell", "id", "vector")
    visits = neighbour_graph._at_home(placed, centres, 10).agg(F.max(F.size("visits"))).first()[0]
    assert visits == neighbour_graph.VISITED - 1
    links = neighbour_graph.nearest_neighbour_graph(df, 10, block_rows=100).collect()
    want = all_pairs(np.arange(6000), vectors, 10)
    assert len({(r.id, r.other) for r in links}) == len(links) == 60_000
    assert sum(r.other in {j for j, _ in want[r.id]} for r in links) >= 0.95 * 60_000


def test_few_papers(spark):
    schema = "paper_id long, embedding array<double>"
    assert recommendations.similar_papers_of(spark.createDataFrame([], schema)).isEmpty()
    assert recommendations.similar_papers_of(spark.createDataFrame([(1, [1.0])], schema)).isEmpty()
    three = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [1.0, 0.0])], schema)
    rows = {(r.paper_id, r.similar_id, r.position) for r in recommendations.similar_papers_of(three).collect()}
    assert rows == {(1, 3, 1), (1, 2, 2), (2, 1, 1), (2, 3, 2), (3, 1, 1), (3, 2, 2)}

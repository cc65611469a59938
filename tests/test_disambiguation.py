"""Pair features, clusters and pair scoring against brute-force Python versions."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from citeweave.operators.pairs import blocked_pairs


def test_tiled_pairs_are_exactly_all_pairs(spark):
    # made-up rows: one hot block of 300 rows, a block of 7 and a single row
    rows = [("hot", i) for i in range(300)] + [("small", i) for i in range(7)] + [("single", 0)]
    df = spark.createDataFrame(rows, "block string, id long")
    want = {(b, i, j) for b in ("hot", "small") for i in range(300 if b == "hot" else 7) for j in range(i + 1, 300 if b == "hot" else 7)}
    for tile_rows in (1000, 40, 7):
        got = blocked_pairs(df, "block", ["id"], tile_rows=tile_rows).select("block", "id_a", "id_b").collect()
        assert len(got) == len(want)
        assert {(r.block, r.id_a, r.id_b) for r in got} == want


def jac(a, b):
    a, b = set(a or []), set(b or [])
    return len(a & b) / len(a | b) if (a | b) else None


def made_up_signatures(spark, count=240):
    """Made-up signatures of three names; some lack ids, vectors or sets, some list themselves as co-author."""
    rnd = random.Random(8)
    some = lambda n: rnd.choice([None, [], rnd.sample(range(n), 1), rnd.sample(range(n), 3)])
    rows = []
    for i in range(count):
        vector = rnd.choice([None, [rnd.random() for _ in range(4)], [rnd.random() for _ in range(3)]])
        name = "akarvel" if i % 3 else rnd.choice(["bkarvel", "ckarvel"]) + str(i % 5)
        rows.append((i // 2, rnd.choice([None, *range(9)]), name, some(5), some(4), some(9), some(9), vector))
    return spark.createDataFrame(
        rows,
        "paper_id long, author_id long, short_name string, affiliation_ids array<long>, fos_level0 array<long>, fos_level1 array<long>, coauthor_ids array<long>, unit_vector array<double>",
    )


def union_find_clusters(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in vertices:
        groups[find(v)].append(v)
    return {v: (min(g), len(g)) for g in groups.values() for v in g}


def test_components_on_a_long_chain(spark):
    from citeweave.operators.graph import connected_components

    # made-up chain 0-1-2-...-99 plus an isolated vertex
    vertices = spark.createDataFrame([(i,) for i in range(101)], "v long")
    edges = spark.createDataFrame([(i, i + 1) for i in range(99)], "src long, dst long")
    got = {r.v: r.label for r in connected_components(edges, vertices).collect()}
    assert got == {**{i: 0 for i in range(100)}, 100: 100}

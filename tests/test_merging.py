"""Groups found by merging lists against comparing all pairs of each list."""

from __future__ import annotations

import random

import numpy as np

from citeweave.operators.graph import connected_components
from citeweave.operators.merging import merged_lists


def at_most_one_apart():
    def matches(values):
        values = np.array(values)
        return lambda i: abs(values - values[i]) <= 1

    return matches


def plain_groups(rows):
    """Least id reachable of each linked id of (list, id, value) rows."""
    group = {i: i for _, i, _ in rows}
    for a, i, x in rows:
        for b, j, y in rows:
            if a == b and abs(x - y) <= 1 and group[i] != group[j]:
                old, new = sorted((group[i], group[j]), reverse=True)
                group = {k: new if g == old else g for k, g in group.items()}
    return group


def test_long_and_short_lists_equal_all_pairs(spark):
    rnd = random.Random(3)
    values = [rnd.choice([0, 0, 0, 1, 2, *range(10, 400)]) for _ in range(240)]
    rows = [(rnd.choice([1, 1, 1, 2, 3 + i % 20]), i, v) for i, v in enumerate(values)]
    links = merged_lists(spark.createDataFrame(rows, "list int, id long, value int"), "list", "value", at_most_one_apart(), id_col="id", tile_rows=30)
    found = {r.v: r.label for r in connected_components(links).collect()}
    assert {i: found.get(i, i) for _, i, _ in rows} == plain_groups(rows)


def test_links_grow_with_the_list_and_not_with_its_pairs(spark):
    rows = spark.range(2000).selectExpr("1 AS list", "id", "0 AS value")
    links = merged_lists(rows, "list", "value", at_most_one_apart(), id_col="id", tile_rows=50)
    assert links.count() < 2 * 2000
    assert connected_components(links).filter("label = 0").count() == 2000


def test_lists_with_mostly_the_same_rows_give_mostly_the_same_links(spark):
    rnd = random.Random(4)
    values = [rnd.randrange(12) for _ in range(300)]
    rows = [(at, i, v) for at in range(20) for i, v in enumerate(values) if rnd.random() < 0.8]
    links = merged_lists(spark.createDataFrame(rows, "list int, id long, value int"), "list", "value", at_most_one_apart(), id_col="id", tile_rows=60)
    assert links.distinct().count() < 2 * len(values)
    assert connected_components(links).filter("label = 0").count() == len(values)

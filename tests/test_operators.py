"""Shared operators: positions equal those of a plain window; runs, shares and
histograms on small built rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from citeweave.operators.relational import distinct_profile, histogram, ordered_positions, score_share, top_fraction
from citeweave.operators.sequences import rollup_runs


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(7)
    # made-up rows: key 0 holds most rows, with repeated values and nulls in the ordering column
    rows = [(0 if rnd.random() < 0.6 else rnd.randint(1, 20), rnd.choice([None, 1, 2, 3, 4, 5]), i) for i in range(3000)]
    return spark.createDataFrame(rows, "k long, v int, id long")


def test_hot_positions_equal_window_positions(skewed):
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    want = {r.id: r.p for r in skewed.withColumn("p", F.row_number().over(Window.partitionBy("k").orderBy(*order))).collect()}
    got = {r.id: r.p for r in ordered_positions(skewed, ["k"], order, name="p").collect()}
    assert got == want


def test_positions_of_one_large_group_with_carried_columns(spark):
    # made-up rows: one group of 400,000 rows over several range partitions, with a column that is only carried
    rows = spark.range(400_000).select(
        F.when(F.col("id") % 1000 == 0, F.lit(None)).otherwise(F.lit(1)).alias("k"),
        F.xxhash64("id").alias("v"),
        "id",
        F.repeat(F.lit("x"), 20).alias("carried"),
    )
    order = [F.col("v").asc(), F.col("id").asc()]
    plain = rows.withColumn("want", F.row_number().over(Window.partitionBy("k").orderBy(*order))).select("id", "want")
    got = ordered_positions(rows, ["k"], order, name="got")
    both = got.join(plain, "id")
    assert both.count() == 400_000
    assert both.filter(F.col("got") != F.col("want")).isEmpty()
    kept = top_fraction(rows.filter("k = 1"), "k", [order], 0.25).select("id")
    want = plain.join(rows, "id").filter("k = 1 and want <= 0.25 * 399600").select("id")
    assert kept.count() == want.count() == 99_900
    assert kept.exceptAll(want).isEmpty()


def test_top_fraction_of_two_orders(skewed):
    orders = [[F.col("v").asc_nulls_last(), F.col("id").asc()], [F.col("id").desc()]]
    got = {r.id for r in top_fraction(skewed, "k", orders, 0.2).collect()}
    groups = {}
    for r in skewed.collect():
        groups.setdefault(r.k, []).append((r.v is None, r.v or 0, r.id))
    want = set()
    for rows in groups.values():
        n = int(0.2 * len(rows))
        want |= {i for *_, i in sorted(rows)[:n]} | set(sorted((i for *_, i in rows), reverse=True)[:n])
    assert got == want


def test_runs_example(spark):
    # made-up rows: labels in order H, h, L, H give runs H (2 rows), L, H
    df = spark.createDataFrame([(1, 1, "H", 1), (1, 2, "h", 2), (1, 3, "L", 4), (1, 4, "H", 8)], "g long, t long, label string, v long")
    runs = rollup_runs(df, ["g"], [F.col("t").asc()], "label", "t").orderBy("run_index").collect()
    assert [(r.run_index, r.label, r.rows, r.first_t, r.last_t) for r in runs] == [(1, "H", 2, 1, 2), (2, "L", 1, 3, 3), (3, "H", 1, 4, 4)]


def test_runs_preserve_row_counts(skewed):
    rows = skewed.withColumn("label", (F.col("id") % 3).cast("string"))
    runs = rollup_runs(rows, ["k"], [F.col("id").asc()], "label", "id")
    per_key = {r.k: r.n for r in runs.groupBy("k").agg(F.sum("rows").alias("n")).collect()}
    assert per_key == {r.k: r["count"] for r in skewed.groupBy("k").count().collect()}


def test_score_share_example(spark):
    # made-up journal with topic sets {1,2,3}, {1,2,4}, {1,5}
    links = [(1, 1), (1, 2), (1, 3), (1, 1), (1, 2), (1, 4), (1, 1), (1, 5)]
    df = spark.createDataFrame(links, "journal long, topic long")
    got = {r.topic: r.share for r in score_share(df, "journal", "topic").collect()}
    assert got == pytest.approx({1: 3 / 8, 2: 2 / 8, 3: 1 / 8, 4: 1 / 8, 5: 1 / 8})


def test_histogram_keeps_empty_buckets_and_edges(spark):
    df = spark.createDataFrame([(0.5,), (1.0,), (2.0,), (9.99,), (10.0,)], "x double")
    got = [(r["from"], r["to"], r.n) for r in histogram(df, "x", [0, 1, 2, 5, 10], label="n").orderBy("from").collect()]
    assert got == [(0.0, 1.0, 1), (1.0, 2.0, 1), (2.0, 5.0, 1), (5.0, 10.0, 2)]


def test_distinct_profile_without_copies_of_rows(spark):
    # made-up ids: close together around zero, far apart, and text
    rows = [(i % 700 - 350 if i % 9 else None, (i % 50) * 10**15, f"n{i % 13}") for i in range(3000)]
    df = spark.createDataFrame(rows, "near long, far long, name string")
    profile = distinct_profile(df, {"a": "near", "b": "far", "c": "name"})
    plan = profile._jdf.queryExecution().executedPlan().toString()
    assert profile.collect() == [(3000, len({r[0] for r in rows} - {None}), 50, 13)]
    assert "Expand" not in plan and "bitmap_construct_agg" in plan
    assert distinct_profile(df.limit(0), {"a": "near", "c": "name"}).collect() == [(0, 0, 0)]

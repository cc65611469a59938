"""The exported network against links read in plain Python, and row numbers."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F
from test_linkage import load

from citeweave.operators.numbering import with_row_id
from citeweave.plans import network


def test_row_ids_have_no_gaps(spark):
    # made-up rows over 40 tasks, many of them without rows
    df = spark.range(0, 5000, numPartitions=40).filter("id % 1000 < 300")
    numbered = with_row_id(df)
    assert sorted(r.row_id for r in numbered.collect()) == list(range(1, 1501))
    assert numbered.select("id").distinct().count() == 1500
    assert "hashpartitioning(id" not in numbered._jdf.queryExecution().executedPlan().toString()
    assert with_row_id(df.limit(0), "n").columns == ["id", "n"] and with_row_id(df.limit(0)).isEmpty()


def test_exported_network(spark, medium_dir, odd_dir, scratch_dir):
    for i, folder in enumerate((medium_dir, odd_dir)):
        edges = {(("paper", r["paper_id"]), ("paper", r["paper_reference_id"])) for r in load(folder, "paper_refs") if r["paper_id"] != r["paper_reference_id"]}
        edges |= {(("paper", r["paper_id"]), ("author", r["author_id"])) for r in load(folder, "paper_authors")}
        edges |= {(("paper", r["paper_id"]), ("topic", r["field_of_study_id"])) for r in load(folder, "paper_topics")}
        edges = {e for e in edges if None not in (e[0][1], e[1][1])}
        degree = Counter(end for e in edges for end in e)
        out = f"{scratch_dir}/network{i}"
        nodes = network.write_network(spark, folder, out).collect()
        assert {(r.kind, r.id): r.degree for r in nodes} == degree
        assert sorted(r.node for r in nodes) == list(range(1, len(degree) + 1))
        name = {r.node: (r.kind, r.id) for r in nodes}
        lines = [r.value.split("\t") for r in spark.read.text(f"{out}/edges").collect()]
        assert len(lines) == len(edges) and {(name[int(a)], name[int(b)]) for a, b in lines} == edges


def test_partitioned_json_keeps_its_partition_columns(spark, scratch_dir):
    from citeweave.sources import files

    out = f"{scratch_dir}/partitioned"
    spark.range(20).select("id", F.concat(F.lit("2024-01-0"), F.col("id") % 3 + 1).alias("updated")).write.partitionBy("updated").option("compression", "gzip").json(out)
    spark.range(1).write.json(f"{out}/updated=2024-01-01/other")
    spark.createDataFrame([(1,)], "id long").write.json(f"{scratch_dir}/sample")
    got = files.read_json_like(spark, out, f"{scratch_dir}/sample", "*.gz")
    assert sorted((r.id, str(r.updated)) for r in got.collect()) == [(i, f"2024-01-0{i % 3 + 1}") for i in range(20)]


def test_types_of_delimited_files(spark, scratch_dir):
    from citeweave.sources import files

    spark.createDataFrame([(1, 0.5, "x"), (2, None, "7a")], "a long, b double, c string").write.option("header", True).csv(f"{scratch_dir}/typed")
    assert dict(files.read_delimited(spark, f"{scratch_dir}/typed", infer=True).dtypes) == {"a": "int", "b": "double", "c": "string"}
    assert set(dict(files.read_delimited(spark, f"{scratch_dir}/typed").dtypes).values()) == {"string"}

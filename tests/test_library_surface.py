"""Sources and sinks round trips, join and aggregate helpers, SQL-callable functions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citeweave.functions.dates import parse_date, year_of
from citeweave.functions.names import norm_name, short_name
from citeweave.functions.sql import register_functions
from citeweave.operators import aggregates, joins
from citeweave.sources import files

SCHEMA = T.StructType([T.StructField("paper_id", T.LongType()), T.StructField("title", T.StringType())])


def test_headerless_tab_files_round_trip(spark, scratch_dir):
    # made-up rows, one with a bare quote character as dumps carry them
    df = spark.createDataFrame([(1, 'A "quoted" title'), (2, "Plain"), (3, None)], SCHEMA)
    path = os.path.join(scratch_dir, "tsv")
    df.write.option("sep", "\t").option("quote", "").option("header", False).csv(path)
    back = files.read_table_files(spark, path, SCHEMA)
    assert sorted(back.collect(), key=lambda r: r.paper_id) == sorted(df.collect(), key=lambda r: r.paper_id)


def test_json_and_parquet_round_trips(spark, scratch_dir):
    df = spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA)
    files.write_json(df, os.path.join(scratch_dir, "j"), partition_by=["title"])
    assert sorted(r.paper_id for r in files.read_json_lines(spark, os.path.join(scratch_dir, "j")).collect()) == [1, 2]
    files.write_parquet(df, os.path.join(scratch_dir, "p"), n_files=1)
    assert files.read_parquet(spark, os.path.join(scratch_dir, "p")).count() == 2
    files.write_delimited(df, os.path.join(scratch_dir, "c"), sep=";", single_file=True)
    assert files.read_delimited(spark, os.path.join(scratch_dir, "c"), sep=";").count() == 2
    typed = files.read_json_typed(spark, os.path.join(scratch_dir, "j"), SCHEMA.json())
    assert typed.schema["paper_id"].dataType == T.LongType()


def test_id_list_and_snapshot_conversion(spark, scratch_dir):
    ids = os.path.join(scratch_dir, "ids.txt")
    with open(ids, "w") as fh:
        fh.write("10\n\n 11 \nnot-a-number\n")
    assert sorted(r.id for r in files.read_id_list(spark, ids).collect()) == [10, 11]
    src = os.path.join(scratch_dir, "snap")
    os.makedirs(src)
    with open(os.path.join(src, "part.json"), "w") as fh:
        fh.write('{"id": "W1", "x": 1}\n{"id": "W1", "x": 1}\n{"id": "W2", "x": 2}\n')
    out = files.convert_snapshot(spark, src, os.path.join(scratch_dir, "snap.parquet"), columns=["id"], dedupe_on=["id"])
    assert sorted(r.id for r in out.collect()) == ["W1", "W2"]


def test_join_helpers(spark):
    left = spark.createDataFrame([(1, "x"), (2, "y"), (3, "z")], "k long, v string")
    right = spark.createDataFrame([(1, "X"), (4, "W")], "k long, w string")
    assert sorted(r.k for r in joins.restrict_to(left, right, "k").collect()) == [1]
    assert sorted(r.k for r in joins.unmatched(left, right, "k").collect()) == [2, 3]
    assert joins.outer_merge(left, right, "k").count() == 4
    assert joins.lookup(left, right, "k").filter("w IS NOT NULL").count() == 1
    dois = spark.createDataFrame([(" 10.1/AB ",)], "d string")
    other = spark.createDataFrame([("10.1/ab",)], "e string")
    assert joins.join_normalized(dois, other, "d", "e", lambda c: F.lower(F.trim(c))).count() == 1
    labelled = joins.union_labelled({"a": left, "b": right})
    assert set(labelled.columns) == {"k", "v", "w", "source"} and labelled.count() == 5
    assert joins.union_distinct(left, left).count() == 3
    conformed = joins.conform(left, {"key": "k", "text": "v"}, casts={"key": "string"}, suffix="_x")
    assert conformed.columns == ["key_x", "text_x"]


def test_aggregate_helpers(spark):
    df = spark.createDataFrame([(1, ["a", "b"]), (2, ["a"]), (3, [])], "id long, tags array<string>")
    assert [(r.tag, r["count"]) for r in aggregates.tag_frequency(df, "tags").collect()] == [("a", 2), ("b", 1)]
    s = aggregates.summarize(df, ["id", F.size("tags")]).first()
    assert s.min_id == 1 and s.max_id == 3 and s.mean_id == 2.0
    sparse = spark.createDataFrame([(1, 0, 0.5), (1, 2, 1.0), (1, 2, 1.0), (1, 9, 3.0), (2, 1, 1.0)], "doc long, i int, w double")
    got = {r.doc: r.vector for r in aggregates.dense_from_sparse(sparse, "doc", "i", "w", 3).collect()}
    assert got == {1: [0.5, 0.0, 2.0], 2: [0.0, 1.0, 0.0]}
    shares = {r.item: r.share for r in aggregates.count_share(spark.createDataFrame([(1, "x"), (1, "x"), (1, "y")], "g long, item string"), "g", "item").collect()}
    assert shares == pytest.approx({"x": 2 / 3, "y": 1 / 3})


def test_dates(spark):
    df = spark.createDataFrame([("3/7/2019",), ("bad",), ("2021-05-01",)], "d string")
    got = [(r.p, r.y) for r in df.select(parse_date("d").alias("p"), year_of("d").alias("y")).collect()]
    assert str(got[0][0]) == "2019-03-07" and got[1] == (None, None) and got[2][1] == 2021


def test_sql_functions_match_column_functions(spark):
    register_functions(spark)
    # made-up names with accents, punctuation and CJK characters
    names_df = spark.createDataFrame([("C. E. Pankhurst",), ("Søren Weiß",), ("合阪 幸三",), ("O'Brien-Ü",), (None,)], "n string")
    names_df.createOrReplaceTempView("made_up_names")
    via_sql = spark.sql("SELECT n, norm_name(n) AS a, short_name(n) AS b FROM made_up_names").collect()
    via_cols = names_df.select("n", norm_name("n").alias("a"), short_name("n").alias("b")).collect()
    assert sorted(via_sql, key=repr) == sorted(via_cols, key=repr)
    row = spark.sql(
        "SELECT jaro_winkler('james', 'jamis') AS jw, bare_id('https://works.test/W1') AS b, clean_label(' \"X\" ') AS l, "
        "text_from_inverted('{\"to\":[0,4],\"be\":[1,5],\"or\":[2],\"not\":[3]}') AS t, cosine(array(1D, 0D), array(1D, 1D)) AS c"
    ).first()
    assert row.jw == pytest.approx(0.906667, abs=1e-6) and row.b == "W1" and row.l == "x"
    assert row.t == "to be or not to be" and row.c == pytest.approx(2 ** -0.5)


def test_knowledge_base_dump_from_text(spark, scratch_dir):
    from citeweave.sources.knowledge_base import load_knowledge_base_dump

    # made-up dump: framing lines, a blank line, trailing commas and one repeated entity line
    item = '{"snaktype":"value","property":"P31","datavalue":{"value":{"entity-type":"item","id":"Q5"},"type":"wikibase-entityid"}}'
    text = '{"snaktype":"value","property":"P1476","datavalue":{"value":{"text":"A Title","language":"en"},"type":"monolingualtext"}}'
    plain = '{"snaktype":"value","property":"P236","datavalue":{"value":"1234-5678","type":"string"}}'
    none = '{"snaktype":"somevalue","property":"P236"}'
    e1 = (
        '{"id":"Q1","type":"item","labels":{"en":{"language":"en","value":"One"}},"aliases":{"en":[{"language":"en","value":"Uno"}]},'
        f'"claims":{{"P31":[{{"mainsnak":{item},"rank":"normal"}}],"P1476":[{{"mainsnak":{text}}}],'
        f'"P236":[{{"mainsnak":{plain}}},{{"mainsnak":{none}}}]}},"sitelinks":{{}}}}'
    )
    e2 = '{"id":"Q2","type":"item","labels":{},"claims":{}}'
    path = os.path.join(scratch_dir, "dump.json")
    with open(path, "w") as fh:
        fh.write("[\n" + e1 + ",\n\n" + e1 + ",\n" + e2 + "\n]\n")
    ents = {r.id: r for r in load_knowledge_base_dump(spark, path).collect()}
    assert set(ents) == {"Q1", "Q2"}
    q1 = ents["Q1"]
    assert q1.labels == {"en": "One"} and q1.aliases == {"en": ["Uno"]}
    assert q1.claim_values["P31"] == ["Q5"] and q1.claim_values["P1476"] == ["A Title"]
    assert q1.claim_values["P236"] == ["1234-5678"]
    assert len(q1.claims) == 4


def test_bucketed_table(spark, scratch_dir):
    df = spark.createDataFrame([(i, f"t{i}") for i in range(20)], SCHEMA)
    files.write_bucketed(df, "made_up_bucketed_papers", 4, "paper_id", sort=["paper_id"], path=os.path.join(scratch_dir, "b"))
    table = spark.table("made_up_bucketed_papers")
    assert table.count() == 20
    plan = table.join(spark.table("made_up_bucketed_papers").withColumnRenamed("title", "t2"), "paper_id")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan or "BroadcastHashJoin" in plan


def test_joins_leave_bucketed_rows_where_they_are(spark):
    refs = spark.range(4000).selectExpr("id % 500 as paper_id", "id % 7 as paper_reference_id")
    with files.bucketed(refs, "paper_id") as table:
        some = spark.range(0, 500, 3).withColumnRenamed("id", "paper_id").hint("merge")
        found = table.distinct().join(some, "paper_id", "left_semi")
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange ") == 1 and "SortMergeJoin" in plan  # only the other side moves
        assert found.count() == refs.distinct().join(some, "paper_id", "left_semi").count() > 0
        name = [t.name for t in spark.catalog.listTables() if t.name.startswith("buckets_")]
    assert len(name) == 1 and not spark.catalog.tableExists(name[0])

"""Author profiles, the paper catalogue, corpus side tables and the delivered graph files."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq
import pytest
from conftest import assert_matches_sql

from citeweave.plans import authors, catalogue
from citeweave.sources import files


@pytest.fixture(scope="module", params=["medium", "odd"])
def folder(request, medium_dir, odd_dir):
    return medium_dir if request.param == "medium" else odd_dir


def load(folder, name, columns=None):
    return pq.read_table(os.path.join(folder, f"{name}.parquet"), columns=columns).to_pylist()


def test_author_profiles_match_sql(spark, folder):
    assert_matches_sql(authors.author_profiles(spark, folder), authors.AUTHOR_PROFILES_SQL, folder)


def test_h_index_of_tied_and_uncited_papers(spark):
    rows = [(1, c) for c in (5, 3, 3, 3, 0)] + [(2, 0)] + [(3, 100)] + [(4, 2)] * 7
    got = authors.h_indexes(spark.createDataFrame(rows, "author_id long, citations long")).collect()
    assert {r.author_id: r.h_index for r in got} == {1: 3, 2: 0, 3: 1, 4: 2}


def bare_doi(doi):
    doi = re.sub(r"^https?://[^/]*/", "", (doi or "").strip()).strip().lower()
    return doi or None


def test_catalogue_matches_plain_union_find(spark, folder):
    records = [(0, r["paper_id"], r["paper_id"], r["doi"], r["title"], r["pub_year"]) for r in load(folder, "papers")]
    newest = {}
    for r in load(folder, "works", ["id", "updated_date", "ids", "doi", "title", "publication_year"]):
        if r["id"] not in newest or newest[r["id"]]["updated_date"] < r["updated_date"]:
            newest[r["id"]] = r
    records += [(1, w.rsplit("/", 1)[-1], r["ids"]["mag"], r["doi"], r["title"], r["publication_year"]) for w, r in newest.items()]
    s2 = {r["corpusid"]: r for r in load(folder, "s2_papers", ["corpusid", "externalids", "title", "year"])}
    for i, r in s2.items():
        mag = r["externalids"]["MAG"]
        records.append((2, i, int(mag) if re.fullmatch("[0-9]+", mag or "") else None, r["externalids"]["DOI"], r["title"], r["year"]))

    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for source, i, mag, doi, _, _ in records:
        for key in (mag, bare_doi(doi)):
            if key is not None:
                parent[find(("key", key))] = find((source, i))
        find((source, i))
    groups = {}
    for r in records:
        groups.setdefault(find(r[:2]), []).append(r)
    want = []
    for rows in groups.values():
        rows.sort(key=lambda r: r[:2])
        ids = [tuple(r[1] for r in rows if r[0] == source) for source in range(3)]
        dois = tuple(sorted({bare_doi(r[3]) for r in rows} - {None}))
        title = next((r[4] for r in rows if (r[4] or "").strip(" ")), None)
        want.append((*ids, dois, title, next((r[5] for r in rows if r[5] is not None), None)))
    got = [tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in catalogue.unify_papers(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert any(len(ids) > 1 for r in got for ids in r[:3])


def test_chained_ids_unite_records(spark):
    rows = [(0, 1, None, None, 1, "d1", None, 2001), (1, None, "W1", None, None, "d1", "b", None), (1, None, "W2", None, 1, "d2", "c", None),
            (2, None, None, 7, None, "d2", "e", 2002), (2, None, None, 8, None, None, "f", None)]
    df = spark.createDataFrame(rows, "source int, paper_id long, work_id string, corpusid long, mag_id long, doi string, title string, pub_year long")
    got = {tuple(r.corpusids): (r.paper_ids, r.work_ids, r.dois, r.title, r.pub_year) for r in catalogue.united_records(df).collect()}
    assert got == {(7,): ([1], ["W1", "W2"], ["d1", "d2"], "b", 2001), (8,): ([], [], [], "f", None)}


def test_escaped_text_keeps_every_character(spark, scratch_dir):
    # made-up texts with the characters that the format uses itself
    texts = ["a\tb", "line\nfeed", "cr\r\n", "back\\slash", "\\t", "\\\\t\\", '"quoted"', " é\u2028 ", "\\\n", None, "", "\x00"]
    schema = "id int, text string, score double, day date"
    df = spark.createDataFrame([(i, t, i / 3, None) for i, t in enumerate(texts)] + [(None, None, None, None)], schema)
    files.write_escaped_text(df, os.path.join(scratch_dir, "text"))
    got = files.read_escaped_text(spark, os.path.join(scratch_dir, "text"), schema).collect()
    assert sorted(map(tuple, got), key=repr) == sorted([(i, t or None, i / 3, None) for i, t in enumerate(texts)] + [(None,) * 4], key=repr)

"""Works snapshot, abstracts and second-source projections checked against plain
Python re-implementations over the same rows."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest

from citeweave.plans import works


def load(folder: str, name: str):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def current(rows):
    best = {}
    for r in rows:
        if r["id"] not in best or r["updated_date"] > best[r["id"]]["updated_date"]:
            best[r["id"]] = r
    return best


def rebuild(index_text, length_prefixed=False):
    try:
        data = json.loads(index_text) if index_text else None
    except (ValueError, TypeError):
        return "", 0
    if not isinstance(data, dict):
        return "", 0
    index = data.get("InvertedIndex") if length_prefixed else data
    if not isinstance(index, dict):
        return "", 0
    pairs = sorted((p, t) for t, ps in index.items() for p in (ps or []) if p is not None)
    return " ".join(t for _, t in pairs), len(pairs)


def bare(url):
    return None if url is None else url.rsplit("/", 1)[-1]


@pytest.fixture(scope="module", params=["medium", "odd"])
def folder(request, medium_dir, odd_dir):
    return medium_dir if request.param == "medium" else odd_dir


def test_convert_works_snapshot(spark, folder):
    got = {r.work_id: r for r in works.convert_works_snapshot(spark, folder).collect()}
    want = current(load(folder, "works"))
    assert len(got) == len(want)
    for wid, w in want.items():
        r = got[bare(wid)]
        text, n = rebuild(w["abstract_inverted_index"])
        assert r.abstract == text
        if n:
            assert len(r.abstract.split(" ")) == n
        assert r.updated_date == w["updated_date"]
        assert r.mag_id == (w["ids"] or {}).get("mag")
        if w["doi"] is None:
            assert r.doi is None
        else:
            assert r.doi == w["doi"].split("://", 1)[-1].split("/", 1)[-1].lower() if "://" in w["doi"] else w["doi"].lower()


def test_abstract_phrase_search(spark, folder):
    phrases = works.SEARCH_PHRASES
    got = {r.work_id: (list(r.phrases), r.in_title) for r in works.abstract_phrase_search(spark, folder).collect()}
    want = {}
    for wid, w in current(load(folder, "works")).items():
        title = (w["title"] or "").lower()
        text = rebuild(w["abstract_inverted_index"])[0].lower()
        hits = sorted({p for p in phrases if p in title or p in text})
        if hits:
            want[bare(wid)] = (hits, any(p in title for p in phrases))
    assert got == want


def test_works_with_multiple_ids(spark, folder):
    got = {r.work_id: (r.id_count, list(r.schemes)) for r in works.works_with_multiple_ids(spark, folder).collect()}
    want = {}
    for wid, w in current(load(folder, "works")).items():
        ids = w["ids"] or {}
        schemes = [s for s in ("doi", "pmid", "pmcid") if ids.get(s) not in (None, "")]
        if ids.get("mag") is not None:
            schemes.append("mag")
        if len(schemes) >= 2 and "doi" in schemes:
            want[bare(wid)] = (len(schemes), schemes)
    assert got == want


def test_convert_s2_snapshot(spark, folder):
    got = {r.corpusid: r for r in works.convert_s2_snapshot(spark, folder).collect()}
    rows = load(folder, "s2_papers")
    assert set(got) == {r["corpusid"] for r in rows}
    for r in rows:
        g = got[r["corpusid"]]
        mag = (r["externalids"] or {}).get("MAG")
        assert g.mag_id == (int(mag) if mag and mag.isdigit() else None)
        doi = ((r["externalids"] or {}).get("DOI") or "").strip().lower()
        assert g.doi == (doi or None)
        emb = r["embedding"]
        assert g.has_embedding == bool(emb is not None and any(x != 0 for x in emb))
        assert list(g.fields) == sorted({f["category"] for f in (r["s2fieldsofstudy"] or []) if f["category"] is not None})


def test_scans_read_only_what_a_job_returns(spark, small_dir):
    def read_schema(df):
        return " ".join(x for x in df._jdf.queryExecution().executedPlan().toString().splitlines() if "ReadSchema" in x)

    from citeweave.plans import signatures

    assert "embedding" not in read_schema(signatures.s2_signatures(spark, small_dir))
    flat = read_schema(works.convert_works_snapshot(spark, small_dir))
    assert flat and "authorships" not in flat and "concepts" not in flat


def test_publisher_works(spark, medium_dir):
    latest = {}
    for r in works.read_works(spark, medium_dir).select("id", "updated_date", "host_venue.publisher", "abstract_inverted_index").collect():
        if r.id not in latest or r.updated_date > latest[r.id].updated_date:
            latest[r.id] = r
    want = {
        (i.rsplit("/", 1)[1], r.publisher, r.abstract_inverted_index not in (None, "{}"))
        for i, r in latest.items()
        if (r.publisher or "").strip().lower().startswith(works.PUBLISHER_PREFIXES)
    }
    got = [tuple(r) for r in works.publisher_works(spark, medium_dir).collect()]
    assert set(got) == want and len(got) == len(want) > 0

"""Knowledge-base extraction checked against a plain-JSON reading of the dump,
and parent-chain roots against a step-by-step walk."""

from __future__ import annotations

import json
import os
import re

import pyarrow.parquet as pq
import pytest

from citeweave.plans import knowledge_base as kb
from citeweave.sources.knowledge_base import entity_properties, parse_entities
from citeweave.sources.tables import read_table


def entities(folder: str) -> dict:
    out = {}
    for row in pq.read_table(os.path.join(folder, "wiki_lines.parquet")).to_pylist():
        line = row["line"].strip().rstrip(",")
        if not line.startswith("{"):
            continue
        e = json.loads(line)
        out.setdefault(e["id"], e)
    return out


def values(e: dict, prop: str) -> list[str]:
    out = []
    for claim in (e.get("claims") or {}).get(prop, []) or []:
        snak = claim.get("mainsnak") or {}
        if snak.get("snaktype") != "value":
            continue
        dv = snak.get("datavalue") or {}
        v = dv.get("value")
        if dv.get("type") == "wikibase-entityid":
            out.append(v.get("id"))
        elif dv.get("type") == "monolingualtext":
            out.append(v.get("text"))
        else:
            out.append(v if isinstance(v, str) else json.dumps(v))
    return out


def label(e: dict, lang: str):
    v = ((e.get("labels") or {}).get(lang) or {}).get("value")
    return None if v is None else v.lower().replace('"', "").strip(" ")


@pytest.fixture(scope="module", params=["medium", "odd"])
def folder(request, medium_dir, odd_dir):
    return medium_dir if request.param == "medium" else odd_dir


def expected_countries(ents):
    return {
        i: (((e.get("labels") or {}).get("en") or {}).get("value"), (values(e, "P297") or [None])[0], (values(e, "P298") or [None])[0])
        for i, e in ents.items()
        if "Q6256" in values(e, "P31")
    }


def test_extract_countries(spark, folder):
    got = {r.id: (r.label, r.iso2, r.iso3) for r in kb.extract_countries(spark, folder).collect()}
    assert got == expected_countries(entities(folder))


def test_single_properties_are_those_of_whole_entities(spark, folder):
    lines = read_table(spark, folder, "wiki_lines")
    properties, languages = ["P31", "P17", "P236", "P297", "P749", "P856", "P1476", "P9999"], ["en", "fr"]
    whole = {r.id: r for r in parse_entities(lines).collect()}
    some = entity_properties(lines, properties, languages, ["en"]).collect()
    assert len(some) == len(whole) > 20
    for r in some:
        e = whole[r.id]
        assert r.labels == {k: v for k, v in (e.labels or {}).items() if k in languages and v is not None}
        assert r.aliases == {k: v for k, v in (e.aliases or {}).items() if k == "en"}
        assert r.claim_values == {k: v for k, v in (e.claim_values or {}).items() if k in properties}


def test_countries_shuffle_only_their_own_columns(spark, folder, capsys):
    kb.extract_countries(spark, folder).explain("formatted")
    (kept,) = re.findall(r"Functions \[1\]: \[partial_min_by\(struct\((.*)\), version", capsys.readouterr().out)
    assert {c.split("#")[0] for c in kept.split(", ") if "#" in c} == {"version", "labels", "claim_values"}


def test_extract_organizations(spark, folder):
    ents = entities(folder)
    countries = expected_countries(ents)
    want = {}
    for i, e in ents.items():
        p31 = values(e, "P31")
        if not i.startswith("Q") or "Q6256" in p31 or "Q13442814" in p31:
            continue
        if not any(values(e, p) for p in ("P2427", "P3500", "P6782")):
            continue
        iso = next((countries[c][1] for c in values(e, "P17") if c in countries), None)
        aliases = [a["value"].lower().replace('"', "").strip(" ") for a in ((e.get("aliases") or {}).get("en") or [])]
        want[i] = (
            label(e, "en"), label(e, "fr"), label(e, "de"), label(e, "es"), aliases,
            values(e, "P2427"), values(e, "P749"), values(e, "P856"), iso,
        )
    got = {
        r.id: (r.label_en, r.label_fr, r.label_de, r.label_es, list(r.aliases_en), list(r.grid_ids), list(r.parent_ids),
               list(r.websites), r.country_iso2)
        for r in kb.extract_organizations(spark, folder).collect()
    }
    assert got == want


def test_extract_journals_and_conferences(spark, folder):
    ents = entities(folder)
    journal_classes = set(kb.JOURNAL_CLASSES)
    want_j = {
        i: (label(e, "en"), values(e, "P236"), values(e, "P123"), (values(e, "P1476") or [None])[0])
        for i, e in ents.items()
        if journal_classes & set(values(e, "P31")) or any(values(e, p) for p in kb.JOURNAL_ID_PROPERTIES)
    }
    got_j = {r.id: (r.label_en, list(r.issns), list(r.publisher_ids), r.title) for r in kb.extract_journals(spark, folder).collect()}
    assert got_j == want_j
    want_c = {
        i: (label(e, "en"), values(e, "P5127"), (values(e, "P1813") or [None])[0])
        for i, e in ents.items()
        if set(kb.CONFERENCE_CLASSES) & set(values(e, "P31"))
    }
    got_c = {r.id: (r.label_en, list(r.wikicfp_ids), r.short_name) for r in kb.extract_conferences(spark, folder).collect()}
    assert got_c == want_c


def walk_roots(parent: dict) -> dict:
    out = {}
    for start in parent:
        path, seen, node = [start], {start: 0}, start
        while parent.get(node) is not None:
            node = parent[node]
            if node in seen:
                cycle = path[seen[node]:]
                root = min(cycle)
                out[start] = (root, path.index(root))
                break
            seen[node] = len(path)
            path.append(node)
        else:
            out[start] = (node, len(path) - 1)
    return out


def test_roots_with_chains_and_cycles(spark):
    # made-up parent links: a chain, a 2-cycle with a tail, a 3-cycle and a lone root
    parent = {"a": "b", "b": "c", "c": None, "d": "e", "e": "d", "f": "d", "g": "h", "h": "i", "i": "g", "z": None}
    df = spark.createDataFrame(list(parent.items()), "id string, parent string")
    got = {r.id: (r.root_id, r.depth) for r in kb.roots_of(df).collect()}
    assert got == walk_roots(parent)


def test_organization_roots(spark, folder):
    orgs = {r.id: list(r.parent_ids) for r in kb.extract_organizations(spark, folder).collect()}
    parent = {i: min([p for p in ps if p in orgs and p != i], default=None) for i, ps in orgs.items()}
    got = {r.id: (r.root_id, r.depth) for r in kb.organization_roots(spark, folder).collect()}
    assert got == walk_roots(parent)


def test_link_venue_publishers(spark, folder):
    rows = kb.link_venue_publishers(spark, folder).collect()
    pubs = {r.id: r.label_en for r in kb.extract_publishers(spark, folder).collect()}
    orgs = {r.id for r in kb.extract_organizations(spark, folder).collect()}
    for r in rows:
        assert r.publisher_label == pubs.get(r.publisher_id)
        assert r.in_organizations == (r.publisher_id in orgs)
    journals = kb.extract_journals(spark, folder).collect()
    confs = kb.extract_conferences(spark, folder).collect()
    expected = {(j.id, "journal", p) for j in journals for p in j.publisher_ids} | {
        (c.id, "conference", p) for c in confs for p in c.publisher_ids
    }
    assert {(r.venue_id, r.kind, r.publisher_id) for r in rows} == expected

"""Institution registry jobs against plain Python versions and merge invariants."""

from __future__ import annotations

import os
import re

import pyarrow.parquet as pq
import pytest

from citeweave.plans import institutions as inst


def load(folder: str):
    return pq.read_table(os.path.join(folder, "institutions.parquet")).to_pylist()


def split(v):
    return [p for p in (v or "").split("||") if p != ""]


def url_keys(v):
    return [k for k in (re.sub(r"^https?://", "", p).replace("/", "") for p in (v or "").split("||")) if k != ""]


@pytest.fixture(scope="module", params=["medium", "odd"])
def folder(request, medium_dir, odd_dir):
    return medium_dir if request.param == "medium" else odd_dir


def test_ingest(spark, folder):
    got = {r.aff_id: r for r in inst.ingest_institution_registry(spark, folder).collect()}
    rows = load(folder)
    assert len(got) == len(rows)
    for r in rows:
        g = got[r["aff_id"]]
        assert list(g.names) == split(r["normalized_names"])
        assert list(g.url_keys) == url_keys(r["urls"])
        assert list(g.wiki_pages) == split(r["wiki_page_urls"])
        assert list(g.parent_ringgold_ids) == [p for p in split(r["parent_ringgold_ids"]) if p != "null"]
        assert g.latitude == (None if r["latitude"] == 0.0 else r["latitude"])


def jac(a, b):
    a, b = set(a), set(b)
    return len(a & b) / len(a | b) if (a | b) else 0.0


def test_candidate_pairs(spark, folder):
    rows = inst.ingest_institution_registry(spark, folder).collect()
    keyed = []
    for r in rows:
        names = {x.strip().lower() for x in list(r.names) + [r.name] if x is not None}
        keyed.append((r.aff_id, r.country_code, names, set(r.url_keys), {w.lower() for w in r.wiki_pages}))
    want = {}
    for a in keyed:
        for b in keyed:
            if a[0] < b[0] and a[1] is not None and a[1] == b[1] and a[2] & b[2] and (a[3] & b[3] or a[4] & b[4]):
                u, w, n = jac(a[3], b[3]), jac(a[4], b[4]), jac(a[2], b[2])
                want[(a[0], b[0])] = (u, w, n, u + w + n)
    got = {(r.aff_a, r.aff_b): (r.url_jaccard, r.wiki_jaccard, r.name_jaccard, r.score) for r in inst.institution_candidate_pairs(spark, folder).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v)


def test_watchlist(spark, folder):
    got = {r.aff_id: list(r.reasons) for r in inst.institution_watchlist(spark, folder).collect()}
    want = {}
    for r in load(folder):
        reasons = []
        if r["ringgold_id"] in inst.WATCH_IDS or r["grid_id"] in inst.WATCH_IDS:
            reasons.append("id")
        if set(split(r["acronyms"])) & set(inst.WATCH_ALIASES):
            reasons.append("alias")
        if any(f in (r["name"] or "").lower() for f in inst.WATCH_FRAGMENTS):
            reasons.append("fragment")
        if reasons:
            want[r["aff_id"]] = reasons
    assert got == want


def test_merge_keeps_every_record_exactly_once(spark, folder):
    merged = inst.merge_institutions(spark, folder).collect()
    sources = [s for r in merged for s in r.source_aff_ids]
    assert sorted(sources) == sorted(r["aff_id"] for r in load(folder))
    assert len({r.aff_id for r in merged if len(r.source_aff_ids) > 1}) == sum(1 for r in merged if len(r.source_aff_ids) > 1)


def merge_counts(rows):
    """Plain version of the two merge passes; returns the counts of each and the groups of source ids."""

    def missing(v):
        return v in (None, "", 0)

    table = {}
    for r in rows:
        names = {x.strip().lower() for x in [*r.names, r.name] if x is not None}
        table[r.aff_id] = {
            "ids": [r.mag_id, r.grid_id, r.ringgold_id], "country": r.country_code, "names": names,
            "urls": set(r.url_keys), "wikis": {w.lower() for w in r.wiki_pages}, "sources": {r.aff_id},
        }
    rules = [
        (lambda m, g, r: not missing(g) and missing(r), lambda m, g, r: missing(g), False),
        (lambda m, g, r: not missing(m) and missing(g) and missing(r), lambda m, g, r: missing(m), True),
    ]
    reports = []
    for preferred, other, wiki in rules:
        before, merged, first = len(table), {k: 1 for k in table}, None
        while True:
            pairs = []
            for p, x in table.items():
                for o, y in table.items():
                    linked = x["urls"] & y["urls"] or (wiki and x["wikis"] & y["wikis"])
                    if p != o and preferred(*x["ids"]) and other(*y["ids"]) and x["country"] is not None and x["country"] == y["country"] and x["names"] & y["names"] and linked:
                        pairs.append((round(sum(jac(x[k], y[k]) for k in ("urls", "wikis", "names")), 9), p, o))
            best_p = {p: min((-s, o) for s, q, o in pairs if q == p)[1] for _, p, _ in pairs}
            best_o = {o: min((-s, p) for s, p, q in pairs if q == o)[1] for _, _, o in pairs}
            mutual = [(p, o) for p, o in best_p.items() if best_o[o] == p]
            first = first or (len(pairs), len(mutual))
            if not mutual:
                break
            for p, o in mutual:
                x, y = table.pop(p), table.pop(o)
                row = {k: x[k] | y[k] for k in ("names", "urls", "wikis", "sources")}
                table[min(p, o)] = row | {"country": x["country"], "ids": [b if missing(a) else a for a, b in zip(x["ids"], y["ids"])]}
                merged[min(p, o)] = merged.pop(p) + merged.pop(o)
        reports.append((*first, before, sum(n for n in merged.values() if n > 1), len(table)))
    return reports, {frozenset(r["sources"]) for r in table.values()}


def test_merge_and_its_report_match_plain_version(spark, folder):
    reports, groups = merge_counts(inst.ingest_institution_registry(spark, folder).collect())
    got = inst.institution_merge_report(spark, folder).orderBy("pass").collect()
    assert [tuple(r)[1:] for r in got] == reports
    merged = inst.merge_institutions(spark, folder).collect()
    assert {frozenset(r.source_aff_ids) for r in merged} == groups
    ids = {r["aff_id"]: r for r in load(folder)}
    for r in merged:
        for column in inst.ID_LISTS:
            assert set(r[column]) == {x for source in r.source_aff_ids for x in split(ids[source][column])}


REGISTRY_ROW = (
    "aff_id string, mag_id bigint, grid_id string, ringgold_id string, name string, names array<string>, "
    "acronyms array<string>, url_keys array<string>, wiki_pages array<string>, country_code string, "
    "longitude double, latitude double, parent_ringgold_ids array<string>"
)


def test_a_row_whose_best_partner_is_taken_merges_with_the_next(spark):
    # made-up registry rows: two GRID rows compete for one Ringgold row, and a second one is free
    def row(aff_id, grid, ring, urls):
        return (aff_id, None, grid, ring, "Uni", ["uni"], [], urls, [], "XA", None, None, [])

    rows = spark.createDataFrame(
        [row("a", "g1", None, ["u1", "u2"]), row("b", "g2", None, ["u1", "u3"]), row("c", None, "r1", ["u1"]), row("d", None, "r2", ["u3", "u4", "u5"])],
        REGISTRY_ROW,
    )
    assert {tuple(r.source_aff_ids) for r in inst.merge_institutions_of(rows).collect()} == {("a", "c"), ("b", "d")}


def test_external_ids_match_plain_version(spark, folder):
    kinds = {"grid_ids": "grid_id", "ringgold_ids": "ringgold_id", "ror_ids": "ror_ids", "mag_ids": "mag_id", "isni_ids": "isni_ids", "funder_ids": "fundref_ids"}

    def clean(values, kind):
        values = ["".join(v.split()) if kind == "isni_ids" else v.strip() for v in values if v is not None]
        return {v for v in values if v not in ("", "0")}

    orgs = [({"wiki_ids": {o.id}} | {k: clean(o[k] or [], k) for k in kinds}) for o in inst.extract_organizations(spark, folder).collect()]
    got = {r.aff_id: r for r in inst.enrich_institution_ids(spark, folder).collect()}
    rows = load(folder)
    assert len(got) == len(rows)
    gained = 0
    for r in rows:
        own = {k: clean(split(None if r[c] is None else str(r[c])), k) for k, c in (kinds | {"wiki_ids": "wiki_ids"}).items()}
        want = {k: set(v) for k, v in own.items()}
        for org in orgs:
            if any(own[k] & org[k] for k in ("wiki_ids", "grid_ids", "ringgold_ids", "ror_ids", "mag_ids")):
                want = {k: v | org[k] for k, v in want.items()}
        gained += want != own
        assert {k: list(got[r["aff_id"]][k]) for k in want} == {k: sorted(v) for k, v in want.items()}
    assert gained


def test_resolved_affiliations_match_plain_version(spark, folder):
    from collections import Counter

    names = {}
    for r in inst.ingest_institution_registry(spark, folder).collect():
        for name in {x.strip(" ").lower() for x in [*r.names, r.name] if x}:
            names.setdefault(name, set()).add(r.aff_id)
    names.pop("", None)
    rows = pq.read_table(os.path.join(folder, "paper_authors.parquet")).to_pylist()
    texts = Counter(r["original_affiliation"] for r in rows if r["affiliation_id"] is None and (r["original_affiliation"] or "").strip(" "))
    want = {}
    for text, n in texts.items():
        pieces = {p.strip(" ").lower() for p in [text, *re.split("[,;]", text)]}
        want[text] = (n, sorted(set().union(*[names.get(p, set()) for p in pieces])))
    got = {r.original_affiliation: (r.authorships, list(r.aff_ids)) for r in inst.resolve_affiliations(spark, folder).collect()}
    assert got == want and any(ids for _, ids in want.values())


def test_merge_prefers_the_preferred_side(spark):
    # made-up registry rows: a GRID-only row and a Ringgold-only row of one organisation, and a bystander
    rows = spark.createDataFrame(
        [
            ("_g1_", None, "g1", None, "Uni A", ["uni a"], ["UA"], ["uni-a.test"], [], "XA", 1.0, 2.0, []),
            ("__r1", None, None, "r1", "University A", ["uni a"], [], ["uni-a.test"], [], "XA", None, None, ["p9"]),
            ("__r2", None, None, "r2", "Other", ["other"], [], ["other.test"], [], "XA", None, None, []),
        ],
        REGISTRY_ROW,
    )
    got = {r.aff_id: r for r in inst.merge_institutions_of(rows).collect()}
    assert set(got) == {"_g1_r1", "__r2"}
    m = got["_g1_r1"]
    assert m.name == "Uni A" and m.grid_id == "g1" and m.ringgold_id == "r1"
    assert sorted(m.source_aff_ids) == ["__r1", "_g1_"] and list(m.parent_ringgold_ids) == ["p9"]


def test_evaluate_resolution_counts(spark):
    # made-up resolver answers: a top hit, a lower hit, a parent-level answer, a wrong answer and no answer
    results = spark.createDataFrame(
        [
            ("q1", "r1", ["r1"], 0, "a1"),
            ("q2", "r2", ["r9", "r2"], 1, "a2"),
            ("q3", "r3", ["r4"], -1, "a3"),
            ("q4", "r5", ["r6"], -1, "a4"),
            ("q5", "r7", [], -2, None),
        ],
        "input_id string, expected_id string, found_ids array<string>, match_position int, match_id string",
    )
    registry = spark.createDataFrame(
        [("r1", "r1", []), ("r2", "r2", []), ("r3", "r3", ["p1"]), ("r4", "r4", ["p1"]), ("r5", "r5", []), ("r6", "r6", [])],
        "ringgold_id string, current_id string, parent_ids array<string>",
    )
    row = inst.evaluate_resolution_of(results, registry).first().asDict()
    assert row == {
        "rows": 5, "exact_or_top": 2, "parent_match": 1, "any_match": 3, "lower_hit": 1, "any_hit": 2,
        "wrong_answer": 2, "wrong_even_by_parent": 1, "no_answer": 1,
    }

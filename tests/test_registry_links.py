"""ORCID attachment, publisher author links and the ORCID crosswalk against
plain Python versions of the same rules."""

from __future__ import annotations

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from test_linkage import graph_signatures, lev, sdx_equal, strict
from test_names import python_keys

from citeweave.functions.similarity import jaro_winkler_value
from citeweave.plans import linkage, signatures


def load(folder: str, name: str):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def clean(doi):
    d = (doi or "").strip().lower()
    return d or None


@pytest.fixture(scope="module", params=["medium", "odd"])
def folder(request, medium_dir, odd_dir):
    return medium_dir if request.param == "medium" else odd_dir


def test_attach_orcid(spark, folder):
    papers, names = graph_signatures(folder)
    claims = defaultdict(list)
    for c in load(folder, "orcid_claims"):
        if c["source"] == "orcid" and c["orcid"] is not None and clean(c["doi"]):
            claims[clean(c["doi"])].append((c["orcid"].strip(), python_keys(c["full_name"])))
    s2_dois = defaultdict(set)
    for p in load(folder, "s2_papers"):
        mag = (p["externalids"] or {}).get("MAG")
        d = clean((p["externalids"] or {}).get("DOI"))
        if mag and mag.isdigit() and d:
            s2_dois[int(mag)].add(d)

    def match(keys, doi):
        na, sa = keys
        return {o for o, (nb, sb) in claims.get(doi, []) if strict(na, sa, nb, sb)}

    want = {}
    for (pid, aid), name in names.items():
        keys = python_keys(name)
        own = clean(papers[pid]["doi"])
        found, via = set(), None
        if own:
            found = match(keys, own)
            via = "doi" if found else None
            if not found:
                for d in s2_dois.get(pid, ()):
                    if d != own:
                        found |= match(keys, d)
                via = "s2_doi" if found else None
        want[(pid, aid)] = (next(iter(found)) if len(found) == 1 else None, len(found) > 1, via)
    got = {(r.paper_id, r.author_id): (r.orcid, r.ambiguous, r.via) for r in linkage.attach_orcid(spark, folder).collect()}
    assert got == want


def test_link_publisher_authors(spark, folder):
    sigs = signatures.openalex_signatures(spark, folder).collect()
    by_doi = defaultdict(list)
    for s in sigs:
        if clean(s.doi):
            by_doi[clean(s.doi)].append(s)
    want = {}
    for c in load(folder, "orcid_claims"):
        if c["source"] != "publisher":
            continue
        na, sa = python_keys(f"{c['given_name']} {c['family_name']}")
        best = None
        for s in by_doi.get(clean(c["doi"]), []) if clean(c["doi"]) else []:
            orcid_eq = c["orcid"] is not None and s.orcid is not None and c["orcid"].strip() == s.orcid.strip()
            jw = jaro_winkler_value(na, s.norm_name)
            d = lev(na, s.norm_name)
            sdx = sdx_equal(na, s.norm_name)
            short = sa == s.short_name and sa != ""
            if orcid_eq or short or (jw > 0.75 and d < 4) or sdx:
                key = (not orcid_eq, d, not sdx, -jw, s.work_id, s.author_position_index)
                if best is None or key < best[0]:
                    best = (key, (True, s.work_id, s.author_position_index, s.author_id, orcid_eq))
        want[c["record_id"]] = best[1] if best else (False, None, None, None, None)
    got = {
        r.record_id: (r.matched, r.work_id, r.author_position_index, r.author_id, r.orcid_equal)
        for r in linkage.link_publisher_authors(spark, folder).collect()
    }
    assert got == want


def test_person_id_crosswalk(spark, folder):
    sigs = signatures.openalex_signatures(spark, folder).collect()
    oa = defaultdict(list)
    for s in sigs:
        if s.orcid is not None and s.orcid.strip():
            oa[s.orcid.strip()].append(s.author_id)
    claims = defaultdict(list)
    for c in load(folder, "orcid_claims"):
        if c["orcid"] is not None and c["orcid"].strip():
            claims[c["orcid"].strip().rsplit("/", 1)[-1]].append(c["doi"])
    want = {}
    for o in set(oa) | set(claims):
        ids = sorted({a.strip() for a in oa.get(o, []) if a is not None})
        dois = sorted({d.strip().lower() for d in claims.get(o, []) if d is not None})
        want[o] = (ids, len(oa.get(o, [])), dois, len(claims.get(o, [])))
    got = {r.orcid: (list(r.oa_author_ids), r.n_signatures, list(r.claim_dois), r.n_claims) for r in linkage.person_id_crosswalk(spark, folder).collect()}
    assert got == want

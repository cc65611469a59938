"""Signatures and links checked against plain Python versions of the same rules."""

from __future__ import annotations

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from test_names import python_keys

from citeweave.functions.similarity import jaro_winkler_value
from citeweave.plans import linkage, signatures


def load(folder: str, name: str):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def lev(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


SOUNDEX = {c: d for d, letters in {"1": "bfpv", "2": "cgjkqsxz", "3": "dt", "4": "l", "5": "mn", "6": "r"}.items() for c in letters}


def soundex(s: str) -> str:
    s = s.upper()
    out, last = s[0], SOUNDEX.get(s[0].lower(), "")
    for ch in s[1:]:
        code = SOUNDEX.get(ch.lower(), "")
        if code and code != last:
            out += code
        if ch.lower() not in "hw":
            last = code
    return (out + "000")[:4]


def sdx_equal(a: str, b: str) -> bool:
    ok = a[:1].isascii() and a[:1].isalpha() and b[:1].isascii() and b[:1].isalpha()
    return ok and soundex(a) == soundex(b)


def strict(na, sa, nb, sb):
    short = sa == sb and sa != ""
    return short or (jaro_winkler_value(na, nb) > 0.82 and lev(na, nb) < 3 and sdx_equal(na, nb))


def loose(na, sa, nb, sb):
    short = sa == sb and sa != ""
    return short or (jaro_winkler_value(na, nb) > 0.70 and lev(na, nb) < 4) or sdx_equal(na, nb)


@pytest.fixture(scope="module", params=["medium", "odd"])
def folder(request, medium_dir, odd_dir):
    return medium_dir if request.param == "medium" else odd_dir


def graph_signatures(folder):
    papers = {p["paper_id"]: p for p in load(folder, "papers")}
    names = defaultdict(list)
    for r in load(folder, "paper_authors"):
        if r["paper_id"] in papers:
            names[(r["paper_id"], r["author_id"])].append(r["original_author"])
    return papers, {k: min(v) for k, v in names.items()}


def test_mag_signatures(spark, folder):
    papers, names = graph_signatures(folder)
    got = {(r.paper_id, r.author_id): r for r in signatures.mag_signatures(spark, folder).collect()}
    assert set(got) == set(names)
    authors = defaultdict(set)
    affs = defaultdict(set)
    for r in load(folder, "paper_authors"):
        authors[r["paper_id"]].add(r["author_id"])
        if r["affiliation_id"] is not None:
            affs[(r["paper_id"], r["author_id"])].add(r["affiliation_id"])
    for key, r in got.items():
        assert r.name == names[key]
        assert (r.norm_name, r.short_name) == python_keys(r.name)
        assert list(r.coauthor_ids) == sorted(authors[key[0]] - {key[1]})
        assert list(r.affiliation_ids) == sorted(affs[key])


def s2_rows(folder):
    out = []
    seen = set()
    for p in load(folder, "s2_papers"):
        if p["corpusid"] in seen:
            continue
        seen.add(p["corpusid"])
        mag = (p["externalids"] or {}).get("MAG")
        mag = int(mag) if mag and mag.isdigit() else None
        for i, a in enumerate(p["authors"] or []):
            out.append((p["corpusid"], i, a["authorId"], a["name"], mag))
    return out


def test_link_mag_s2(spark, folder):
    _, names = graph_signatures(folder)
    by_paper = defaultdict(list)
    for corpusid, idx, aid, name, mag in s2_rows(folder):
        if mag is not None and name is not None:
            by_paper[mag].append((corpusid, idx, aid, name))
    want = set()
    for (pid, aid), name in names.items():
        na, sa = python_keys(name)
        cands = []
        for corpusid, idx, s2id, s2name in by_paper.get(pid, []):
            nb, sb = python_keys(s2name)
            if strict(na, sa, nb, sb):
                cands.append((corpusid, idx, nb))
        if len(cands) > 1:
            cands = [c for c in cands if c[2] == na]
        if cands:
            want |= {(pid, aid, True, c[0], c[1]) for c in cands}
        else:
            want.add((pid, aid, False, None, None))
    got = {(r.paper_id, r.author_id, r.matched, r.corpusid, r.author_index) for r in linkage.link_mag_s2(spark, folder).collect()}
    assert got == want


def test_link_openalex_s2(spark, folder):
    sigs = signatures.openalex_signatures(spark, folder).collect()
    s2 = [(c, i, a, python_keys(n), m) for c, i, a, n, m in s2_rows(folder) if n is not None]
    s2_doi = {}
    for p in load(folder, "s2_papers"):
        d = ((p["externalids"] or {}).get("DOI") or "").strip().lower()
        s2_doi[p["corpusid"]] = d or None
    by_mag, by_doi = defaultdict(list), defaultdict(list)
    for c, i, a, keys, m in s2:
        if m is not None:
            by_mag[m].append((c, i, a, keys))
        if s2_doi.get(c):
            by_doi[s2_doi[c]].append((c, i, a, keys))

    def best(sig, cands):
        scored = []
        for c, i, a, (nb, sb) in cands:
            if loose(sig.norm_name, sig.short_name, nb, sb):
                scored.append(((lev(sig.norm_name, nb), not sdx_equal(sig.norm_name, nb), -jaro_winkler_value(sig.norm_name, nb), c, i), c, i))
        return min(scored)[1:] if scored else None

    want = {}
    for sig in sigs:
        pick, via = None, None
        if sig.mag_id is not None:
            pick = best(sig, by_mag.get(sig.mag_id, []))
            via = "mag" if pick else None
        if pick is None and sig.doi:
            pick = best(sig, by_doi.get(sig.doi, []))
            via = "doi" if pick else None
        want[(sig.work_id, sig.author_position_index)] = (pick, via)
    got = {
        (r.work_id, r.author_position_index): ((r.corpusid, r.author_index) if r.corpusid is not None else None, r.via)
        for r in linkage.link_openalex_s2(spark, folder).collect()
    }
    assert got == want


def test_coauthor_pairs_law(spark, medium_dir):
    edges = signatures.coauthor_edges(spark, medium_dir)
    total = edges.groupBy().sum("shared_papers").first()[0]
    per_paper = defaultdict(set)
    for r in load(medium_dir, "paper_authors"):
        per_paper[r["paper_id"]].add(r["author_id"])
    assert total == sum(len(a) * (len(a) - 1) // 2 for a in per_paper.values())


def test_strict_matches_equal_all_pairs_checked(spark):
    # made-up names: initials, spelling slips, equal sounds, empty and null names
    names = ["ana karvel", "anna karvel", "ana karvell", "a karvel", "bo lind", "bo lynd", "bo", "", None, "élan or", "ana karvel"]
    rows = [(1, i, n, n and n[0] + n.split()[-1]) for i, n in enumerate(names)] + [(2, 99, "ana karvel", "akarvel")]
    left = spark.createDataFrame(rows, "r1 long, i long, a string, a_short string")
    right = spark.createDataFrame(rows, "r2 long, j long, b string, b_short string")
    got = linkage.strict_matches(left, right, F.col("r1") == F.col("r2"), "a", "b", "a_short", "b_short").select("r1", "i", "j").collect()
    pairs = linkage.scored_candidates(left.join(right, F.col("r1") == F.col("r2")), "a", "b", "a_short", "b_short", "strict")
    want = pairs.select("r1", "i", "j").collect()
    assert sorted(got) == sorted(want) and len(want) > len(names)

"""Person and paper linkage across the graph, the second paper source, the works
snapshot and the id registry.

Every link is an equi-join on a blocking key (paper id, MAG id or DOI)
followed by a name rule.  Cheap native measures (short-name equality,
Levenshtein, Soundex) run first and discard pairs that no rule can accept,
so the Jaro-Winkler UDF only sees surviving candidates.  Left links are built
as inner join + filter, then the unmatched rows are added back with an
anti-join, because a Python UDF cannot sit inside an outer-join condition.
Best matches are picked with ``min_by`` aggregates keyed by the signature.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeweave.functions.ids import bare_id, clean_doi, digits_to_long
from citeweave.functions.names import full_name, with_name_keys
from citeweave.functions.similarity import (
    NAME_RULES,
    equal_short,
    jaro_winkler,
    levenshtein,
    soundex_equal,
)
from citeweave.operators.close_names import close_names
from citeweave.plans.signatures import mag_signatures_of, openalex_signatures, s2_signatures
from citeweave.plans.works import current_works, read_works, s2_records
from citeweave.session import cut_lineage
from citeweave.sources.tables import read_table

# The loose and the labelled name rule accept no more edits than these.
LOOSE_EDITS = 3
# All authors of a record are paired with each other up to this number of pairs.
PLAIN_PAIRS = 10_000


def graph_signature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Graph signatures (without topics), materialised: links read them more than once."""
    return cut_lineage(mag_signatures_of(spark, folder, with_topics=False))


def s2_signature_table(spark: SparkSession, folder: str) -> DataFrame:
    return cut_lineage(s2_signatures(spark, folder))


def works_signature_table(spark: SparkSession, folder: str) -> DataFrame:
    return cut_lineage(openalex_signatures(spark, folder))


def strict_matches(left: DataFrame, right: DataFrame, same_record: Column, a_norm: str, b_norm: str, a_short: str, b_short: str) -> DataFrame:
    """Rows of ``left`` and ``right`` of the same record whose names agree by the strict rule.

    Equal short names match at once; names that only sound alike are measured.  Both
    are equi-joins on record and name, so the authors of a large paper spread over
    tasks and are not paired with each other.
    """
    same_short = equal_short(a_short, b_short)
    equal = left.join(right, same_record & (F.col(a_short) == F.col(b_short)) & same_short)
    alike = left.join(right, same_record & (F.soundex(a_norm) == F.soundex(b_norm)) & soundex_equal(a_norm, b_norm) & ~same_short)
    near = alike.withColumn("lev", levenshtein(a_norm, b_norm)).filter("lev < 3").withColumn("jw", jaro_winkler(a_norm, b_norm))
    near = near.filter(NAME_RULES["strict"](F.lit(False), F.col("jw"), F.col("lev"), F.lit(True)))
    return equal.unionByName(near.drop("lev", "jw"))


def candidate_pairs(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    a: str,
    b: str,
    equal: Sequence[tuple[str, str]] = (),
    plain_pairs: int = PLAIN_PAIRS,
) -> DataFrame:
    """Rows of ``left`` and ``right`` of one record that the loose and the labelled name rule can accept.

    ``a`` and ``b`` begin the names of the ``_norm`` and ``_short`` columns, and each pair
    of columns in ``equal`` accepts on its own.  The authors of a record are all paired
    where that makes at most ``plain_pairs``.  Those of larger records meet by equal
    short names, by equal sound or by shared pieces of names that are close, so that
    they spread over tasks and the work does not grow with the square of their number.
    """
    a_norm, b_norm = f"{a}_norm", f"{b}_norm"
    counts = [df.filter(F.col(k).isNotNull()).groupBy(F.col(k).alias("__record")).agg(F.count(F.lit(1)).alias(n)) for df, k, n in ((left, left_key, "m"), (right, right_key, "n"))]
    large = cut_lineage(counts[0].join(counts[1], "__record").filter(F.col("m") * F.col("n") > plain_pairs).select("__record"))
    same = F.col(left_key) == F.col(right_key)
    if large.isEmpty():
        return left.join(right, same)
    small = left.join(large, F.col(left_key) == F.col("__record"), "left_anti").join(right, same)
    left = left.join(large, F.col(left_key) == F.col("__record"), "left_semi")
    right = right.join(large, F.col(right_key) == F.col("__record"), "left_semi")
    sounds = left.withColumn("__a", F.soundex(a_norm)).join(right.withColumn("__b", F.soundex(b_norm)), same & (F.col("__a") == F.col("__b"))).drop("__a", "__b")
    found = sounds.unionByName(close_names(left, right, left_key, right_key, a_norm, b_norm, LOOSE_EDITS))
    for x, y in [(f"{a}_short", f"{b}_short"), *equal]:
        found = found.unionByName(left.join(right, same & (F.col(x) == F.col(y))))
    return small.unionByName(found.distinct())


def scored_candidates(
    pairs: DataFrame,
    a_norm: str,
    b_norm: str,
    a_short: str,
    b_short: str,
    rule: str,
    extra_accept: Column | None = None,
) -> DataFrame:
    """Add lev, sdx_equal, short_equal and jw to blocked pairs and keep those passing ``rule``.

    ``extra_accept`` is an additional condition that accepts a pair on its own
    (for example equal ORCIDs).
    """
    scored = (
        pairs.withColumn("short_equal", equal_short(a_short, b_short))
        .withColumn("lev", levenshtein(a_norm, b_norm))
        .withColumn("sdx_equal", soundex_equal(a_norm, b_norm))
    )
    # only these can pass once Jaro-Winkler is known
    cheap = F.col("short_equal") | F.col("sdx_equal") | (F.col("lev") < 4)
    if extra_accept is not None:
        cheap = cheap | extra_accept
    scored = scored.filter(F.coalesce(cheap, F.lit(False))).withColumn("jw", jaro_winkler(a_norm, b_norm))
    accept = NAME_RULES[rule](F.col("short_equal"), F.col("jw"), F.col("lev"), F.col("sdx_equal"))
    if extra_accept is not None:
        accept = accept | extra_accept
    return scored.filter(F.coalesce(accept, F.lit(False)))


# --------------------------------------------------------------------------- graph ↔ second source


def link_mag_s2_of(mag: DataFrame, s2: DataFrame) -> DataFrame:
    """Strict left link of graph signatures to second-source signatures of the same paper.

    A signature with several candidates keeps only those with an equal
    normalised name; if none is equal it stays unmatched.
    """
    left = mag.select("paper_id", "author_id", F.col("norm_name").alias("m_norm"), F.col("short_name").alias("m_short"))
    right = s2.filter(F.col("mag_id").isNotNull()).select(
        "mag_id",
        "corpusid",
        "author_index",
        F.col("author_id").alias("s2_author_id"),
        F.col("name").alias("s2_name"),
        F.col("norm_name").alias("s_norm"),
        F.col("short_name").alias("s_short"),
    )
    cands = strict_matches(left, right, F.col("paper_id") == F.col("mag_id"), "m_norm", "s_norm", "m_short", "s_short")
    # candidates of one signature are few (the authors of one paper), so a per-signature window is cheap
    per_signature = Window.partitionBy("paper_id", "author_id")
    kept = (
        cands.withColumn("__n", F.count(F.lit(1)).over(per_signature))
        .filter((F.col("__n") == 1) | (F.col("m_norm") == F.col("s_norm")))
        .select("paper_id", "author_id", "corpusid", "author_index", "s2_author_id", "s2_name")
    )
    # the matches feed both the result and the unmatched rows; materialise them so the name UDF runs once
    kept = cut_lineage(kept)
    unmatched = left.select("paper_id", "author_id").join(kept, ["paper_id", "author_id"], "left_anti")
    return kept.withColumn("matched", F.lit(True)).unionByName(
        unmatched.select(
            "paper_id",
            "author_id",
            F.lit(None).cast("bigint").alias("corpusid"),
            F.lit(None).cast("int").alias("author_index"),
            F.lit(None).cast("string").alias("s2_author_id"),
            F.lit(None).cast("string").alias("s2_name"),
            F.lit(False).alias("matched"),
        )
    ).select("paper_id", "author_id", "matched", "corpusid", "author_index", "s2_author_id", "s2_name")


def link_mag_s2(spark: SparkSession, folder: str) -> DataFrame:
    """Each graph signature linked to same-paper second-source signatures by the strict rule."""
    return link_mag_s2_of(graph_signature_table(spark, folder), s2_signature_table(spark, folder))


def orcid_claim_keys(spark: SparkSession, folder: str, source: str) -> DataFrame:
    claims = read_table(spark, folder, "orcid_claims").filter(F.col("source") == source)
    return claims.withColumn("c_doi", clean_doi("doi"))


def attach_orcid_of(mag: DataFrame, claims: DataFrame, s2_dois: DataFrame) -> DataFrame:
    """ORCID per graph signature through the paper DOI and the strict rule, retrying on the s2 DOI."""
    sigs = mag.select(
        "paper_id",
        "author_id",
        F.when(F.col("doi") != "", F.col("doi")).alias("s_doi"),
        F.col("norm_name").alias("m_norm"),
        F.col("short_name").alias("m_short"),
    )
    c = with_name_keys(
        claims.filter(F.col("orcid").isNotNull()).select(F.col("c_doi"), F.trim("orcid").alias("orcid"), "full_name"),
        "full_name",
        "c_norm",
        "c_short",
    ).filter(F.col("c_doi").isNotNull())

    def matches(signatures: DataFrame, doi_col: str) -> DataFrame:
        cands = strict_matches(signatures, c, F.col(doi_col) == F.col("c_doi"), "m_norm", "c_norm", "m_short", "c_short")
        return cands.groupBy("paper_id", "author_id").agg(F.collect_set("orcid").alias("orcids"))

    first = cut_lineage(matches(sigs.filter(F.col("s_doi").isNotNull()), "s_doi").withColumn("via", F.lit("doi")))
    retry_sigs = (
        sigs.join(first.select("paper_id", "author_id"), ["paper_id", "author_id"], "left_anti")
        .join(s2_dois, "paper_id")
        .filter(F.col("s_doi").isNotNull() & (F.col("s2_doi") != F.col("s_doi")))
    )
    second = matches(retry_sigs, "s2_doi").withColumn("via", F.lit("s2_doi"))
    found = first.unionByName(second)
    out = sigs.select("paper_id", "author_id").join(found, ["paper_id", "author_id"], "left")
    n = F.coalesce(F.size("orcids"), F.lit(0))
    return out.select(
        "paper_id",
        "author_id",
        F.when(n == 1, F.col("orcids")[0]).alias("orcid"),
        (n > 1).alias("ambiguous"),
        "via",
    )


def s2_dois_by_paper(spark: SparkSession, folder: str) -> DataFrame:
    s2 = read_table(spark, folder, "s2_papers")
    return (
        s2.select(digits_to_long(F.col("externalids.MAG")).alias("paper_id"), clean_doi("externalids.DOI").alias("s2_doi"))
        .filter(F.col("paper_id").isNotNull() & F.col("s2_doi").isNotNull())
        .distinct()
    )


def attach_orcid(spark: SparkSession, folder: str) -> DataFrame:
    """ORCID identifiers for graph signatures via the paper DOI and the strict name rule."""
    return attach_orcid_of(
        graph_signature_table(spark, folder),
        orcid_claim_keys(spark, folder, "orcid"),
        s2_dois_by_paper(spark, folder),
    )


def authorship_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Paper-author-affiliation edges with the linked second-source author id and ORCID."""
    papers = read_table(spark, folder, "papers").select("paper_id")
    edges = (
        read_table(spark, folder, "paper_authors")
        .join(papers, "paper_id", "left_semi")
        .groupBy("paper_id", "author_id", "affiliation_id")
        .agg(F.min("author_sequence_number").alias("author_sequence_number"))
    )
    mag = graph_signature_table(spark, folder)
    s2_links = (
        link_mag_s2_of(mag, s2_signature_table(spark, folder))
        .filter(F.col("s2_author_id").isNotNull())
        .groupBy("paper_id", "author_id")
        .agg(F.collect_set("s2_author_id").alias("__ids"))
        .select("paper_id", "author_id", F.when(F.size("__ids") == 1, F.col("__ids")[0]).alias("s2_author_id"))
    )
    orcids = attach_orcid_of(mag, orcid_claim_keys(spark, folder, "orcid"), s2_dois_by_paper(spark, folder)).select(
        "paper_id", "author_id", "orcid"
    )
    return (
        edges.join(s2_links, ["paper_id", "author_id"], "left")
        .join(orcids, ["paper_id", "author_id"], "left")
        .select("paper_id", "author_id", "affiliation_id", "author_sequence_number", "s2_author_id", "orcid")
    )


def write_link_table(df: DataFrame, path: str) -> None:
    df.write.parquet(path)


# --------------------------------------------------------------------------- works ↔ second source


def _best(cands: DataFrame, keys: list[str], order: Column, payload: list[str]) -> DataFrame:
    best = F.min_by(F.struct(*[F.col(c) for c in payload]), order)
    return cands.groupBy(*keys).agg(best.alias("__b")).select(*keys, *[F.col("__b")[c].alias(c) for c in payload])


def link_openalex_s2_of(oa: DataFrame, s2: DataFrame) -> DataFrame:
    """Loose link by MAG id, retried by DOI for signatures without a MAG candidate; best match kept."""
    left = oa.select(
        "work_id",
        "author_position_index",
        "mag_id",
        "doi",
        F.col("norm_name").alias("o_norm"),
        F.col("short_name").alias("o_short"),
    )
    right = s2.select(
        "corpusid",
        "author_index",
        F.col("author_id").alias("s2_author_id"),
        F.col("mag_id").alias("s_mag"),
        F.col("doi").alias("s_doi"),
        F.col("norm_name").alias("s_norm"),
        F.col("short_name").alias("s_short"),
    )
    keys = ["work_id", "author_position_index"]
    payload = ["corpusid", "author_index", "s2_author_id"]
    order = F.struct(
        F.col("lev"), (~F.col("sdx_equal")).alias("nsdx"), (F.lit(0.0) - F.col("jw")).alias("njw"), "corpusid", "author_index"
    )

    by_mag = candidate_pairs(left.filter(F.col("mag_id").isNotNull()), right.filter(F.col("s_mag").isNotNull()), "mag_id", "s_mag", "o", "s")
    mag_best = _best(scored_candidates(by_mag, "o_norm", "s_norm", "o_short", "s_short", "loose"), keys, order, payload)
    mag_best = cut_lineage(mag_best.withColumn("via", F.lit("mag")))

    rest = left.join(mag_best.select(*keys), keys, "left_anti").filter(F.col("doi").isNotNull() & (F.col("doi") != ""))
    by_doi = candidate_pairs(rest, right.filter(F.col("s_doi").isNotNull()), "doi", "s_doi", "o", "s")
    doi_best = _best(scored_candidates(by_doi, "o_norm", "s_norm", "o_short", "s_short", "loose"), keys, order, payload)
    doi_best = doi_best.withColumn("via", F.lit("doi"))

    found = mag_best.unionByName(doi_best)
    return left.select(*keys).join(found, keys, "left").select(
        "work_id", "author_position_index", "corpusid", "author_index", "s2_author_id", "via"
    )


def link_openalex_s2(spark: SparkSession, folder: str) -> DataFrame:
    """Best second-source match per works signature: by MAG id, else by DOI."""
    return link_openalex_s2_of(works_signature_table(spark, folder), s2_signature_table(spark, folder))


def link_publisher_authors_of(records: DataFrame, oa: DataFrame) -> DataFrame:
    """Best works signature per publisher author record: same DOI and equal ORCID or a close name."""
    rec = with_name_keys(
        records.select(
            "record_id",
            F.col("c_doi").alias("r_doi"),
            F.trim("orcid").alias("r_orcid"),
            full_name("given_name", "family_name").alias("r_name"),
        ),
        "r_name",
        "r_norm",
        "r_short",
    )
    sigs = oa.select(
        "work_id",
        "author_position_index",
        "author_id",
        F.trim("orcid").alias("s_orcid"),
        clean_doi("doi").alias("s_doi"),
        F.col("norm_name").alias("s_norm"),
        F.col("short_name").alias("s_short"),
    ).filter(F.col("s_doi").isNotNull())
    pairs = candidate_pairs(rec.filter(F.col("r_doi").isNotNull()), sigs, "r_doi", "s_doi", "r", "s", equal=[("r_orcid", "s_orcid")])
    orcid_eq = F.coalesce(F.col("r_orcid") == F.col("s_orcid"), F.lit(False))
    cands = scored_candidates(
        pairs.withColumn("orcid_equal", orcid_eq), "r_norm", "s_norm", "r_short", "s_short", "labelled",
        extra_accept=F.col("orcid_equal"),
    )
    order = F.struct(
        (~F.col("orcid_equal")).alias("no"),
        F.col("lev"),
        (~F.col("sdx_equal")).alias("nsdx"),
        (F.lit(0.0) - F.col("jw")).alias("njw"),
        "work_id",
        "author_position_index",
    )
    best = _best(cands, ["record_id"], order, ["work_id", "author_position_index", "author_id", "orcid_equal"])
    return (
        rec.select("record_id")
        .join(best, "record_id", "left")
        .select(
            "record_id",
            F.col("work_id").isNotNull().alias("matched"),
            "work_id",
            "author_position_index",
            "author_id",
            "orcid_equal",
        )
    )


def link_publisher_authors(spark: SparkSession, folder: str) -> DataFrame:
    """Publisher author lists linked to works signatures by DOI and ORCID or name."""
    return link_publisher_authors_of(orcid_claim_keys(spark, folder, "publisher"), works_signature_table(spark, folder))


def write_publisher_links(df: DataFrame, out_dir: str) -> None:
    """Write the links and, separately, the records that found no signature."""
    df.write.parquet(os.path.join(out_dir, "links"))
    df.filter(~F.col("matched")).select("record_id").write.parquet(os.path.join(out_dir, "unmatched"))


def person_id_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Per ORCID: the works author ids carrying it and the DOIs it claims in the registry."""
    oa = openalex_signatures(spark, folder).select(
        F.trim(bare_id("orcid")).alias("orcid"), F.trim("author_id").alias("author_id")
    ).filter(F.col("orcid").isNotNull() & (F.col("orcid") != ""))
    claims = read_table(spark, folder, "orcid_claims").select(
        F.trim(bare_id("orcid")).alias("orcid"), F.lower(F.trim("doi")).alias("doi")
    ).filter(F.col("orcid").isNotNull() & (F.col("orcid") != ""))
    oa_agg = oa.groupBy("orcid").agg(
        F.array_sort(F.collect_set("author_id")).alias("oa_author_ids"), F.count(F.lit(1)).alias("n_signatures")
    )
    claim_agg = claims.groupBy("orcid").agg(
        F.array_sort(F.collect_set("doi")).alias("claim_dois"), F.count(F.lit(1)).alias("n_claims")
    )
    empty = F.array().cast("array<string>")
    return oa_agg.join(claim_agg, "orcid", "full").select(
        "orcid",
        F.coalesce("oa_author_ids", empty).alias("oa_author_ids"),
        F.coalesce("n_signatures", F.lit(0)).cast("bigint").alias("n_signatures"),
        F.coalesce("claim_dois", empty).alias("claim_dois"),
        F.coalesce("n_claims", F.lit(0)).cast("bigint").alias("n_claims"),
    )


def match_works_by_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Works and second-source papers with equal title and year sharing an author name.

    The join key is (title, year, author norm name), so only papers that agree
    on all three ever meet; shared names are then counted per pair.
    """
    works = current_works(read_works(spark, folder).select("id", "title", "publication_year", "authorships", "updated_date"))
    w = works.select(
        bare_id("id").alias("work_id"),
        F.lower(F.trim("title")).alias("t"),
        F.col("publication_year").alias("y"),
        F.explode(F.transform("authorships", lambda a: a["author"]["display_name"])).alias("n"),
    )
    w = with_name_keys(w, "n", "norm", "__s").select("work_id", "t", "y", "norm")
    s2 = s2_records(read_table(spark, folder, "s2_papers"), "title", "year", "authors").select(
        "corpusid",
        F.lower(F.trim("title")).alias("t"),
        F.col("year").alias("y"),
        F.explode(F.transform("authors", lambda a: a["name"])).alias("n"),
    )
    s2 = with_name_keys(s2, "n", "norm", "__s").select("corpusid", "t", "y", "norm")

    def usable(df):
        return df.filter(
            F.col("t").isNotNull() & (F.col("t") != "") & F.col("y").isNotNull() & F.col("norm").isNotNull() & (F.col("norm") != "")
        ).distinct()

    return (
        usable(w)
        .join(usable(s2), ["t", "y", "norm"])
        .groupBy("work_id", "corpusid")
        .agg(F.count_distinct("norm").alias("shared_authors"))
    )


# --------------------------------------------------------------------------- labelled author datasets


def link_labelled_signatures_of(spark: SparkSession, folder: str, labelled: DataFrame) -> DataFrame:
    """Link labelled author signatures to works signatures through the second source, keep the best.

    ``labelled`` has ``dataset``, ``signature_id``, ``paper_id`` (a
    second-source corpus id), ``author_info_first`` and ``author_info_last``.
    A labelled signature is compared, by the labelled name rule, with the
    second-source authors of its paper that are linked to a works signature;
    the best candidate per (dataset, signature) is kept and the work's title,
    abstract and the paper's embedding are attached.
    """
    from citeweave.plans.works import flat_works

    lab = with_name_keys(
        labelled.select(
            "dataset",
            "signature_id",
            F.col("paper_id").cast("bigint").alias("corpusid"),
            full_name("author_info_first", "author_info_last").alias("l_name"),
        ),
        "l_name",
        "l_norm",
        "l_short",
    )
    s2 = s2_signature_table(spark, folder)
    links = link_openalex_s2_of(works_signature_table(spark, folder), s2).filter(F.col("corpusid").isNotNull())
    linked = links.join(
        s2.select("corpusid", "author_index", F.col("norm_name").alias("s_norm"), F.col("short_name").alias("s_short")),
        ["corpusid", "author_index"],
    )
    pairs = candidate_pairs(lab.withColumnRenamed("corpusid", "l_corpusid"), linked, "l_corpusid", "corpusid", "l", "s")
    cands = scored_candidates(pairs, "l_norm", "s_norm", "l_short", "s_short", "labelled")
    order = F.struct(
        F.col("lev"), (~F.col("sdx_equal")).alias("nsdx"), (F.lit(0.0) - F.col("jw")).alias("njw"), "work_id",
        "author_position_index",
    )
    best = _best(cands, ["dataset", "signature_id"], order, ["corpusid", "author_index", "s2_author_id", "work_id", "author_position_index"])
    texts = flat_works(read_works(spark, folder)).select("work_id", "title", "abstract")
    vectors = s2_records(read_table(spark, folder, "s2_papers"), "embedding")
    return best.join(texts, "work_id", "left").join(vectors, "corpusid", "left").select(
        "dataset", "signature_id", "corpusid", "author_index", "s2_author_id", "work_id", "author_position_index",
        "title", "abstract", "embedding",
    )


def write_labelled_links(df: DataFrame, path: str) -> None:
    """One JSON-lines folder per dataset."""
    df.write.partitionBy("dataset").json(path)

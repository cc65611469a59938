"""Institution registry jobs: typed ingest, candidate pairs, watch lists,
match-and-merge of GRID/Ringgold/MAG rows, external ids, affiliation texts and
resolver evaluation.

Array-overlap conditions are turned into equi-joins by exploding the more
selective key (web address or wiki page) and joining on (country, key); the
name overlap is then a cheap residual test on the pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.functions.arrays import jaccard_typed, split_list, url_keys
from citeweave.functions.ids import composite_id
from citeweave.operators.pairs import blocked_pairs
from citeweave.plans.knowledge_base import extract_organizations
from citeweave.session import cut_lineage, work_dir
from citeweave.sources.tables import read_table

# Default watch list: registry ids, exact acronyms and lower-case name fragments.
WATCH_IDS = ("100000", "100003", "100006", "100009", "100012", "100015")
WATCH_ALIASES = ("UTK", "IG", "CM")
WATCH_FRAGMENTS = ("academy of",)


def registry_rows(institutions: DataFrame) -> DataFrame:
    """Typed registry rows with list columns and URL keys."""
    return institutions.select(
        "aff_id",
        "mag_id",
        "grid_id",
        "ringgold_id",
        "name",
        split_list("normalized_names").alias("names"),
        split_list("acronyms").alias("acronyms"),
        url_keys("urls").alias("url_keys"),
        split_list("wiki_page_urls").alias("wiki_pages"),
        "country_code",
        F.when(F.col("longitude") != 0.0, F.col("longitude")).alias("longitude"),
        F.when(F.col("latitude") != 0.0, F.col("latitude")).alias("latitude"),
        F.filter(split_list("parent_ringgold_ids"), lambda x: x != "null").alias("parent_ringgold_ids"),
    )


def ingest_institution_registry(spark: SparkSession, folder: str) -> DataFrame:
    return registry_rows(read_table(spark, folder, "institutions"))


def _keys(df: DataFrame) -> DataFrame:
    name_keys = F.array_distinct(
        F.filter(
            F.transform(F.concat(F.col("names"), F.array(F.col("name"))), lambda x: F.lower(F.trim(x))),
            lambda x: x.isNotNull(),
        )
    )
    return df.select(
        "aff_id",
        "country_code",
        name_keys.alias("name_keys"),
        F.array_distinct("url_keys").alias("url_set"),
        F.array_distinct(F.transform("wiki_pages", lambda x: F.lower(x))).alias("wiki_set"),
    )


def candidate_pairs_of(rows: DataFrame, use_wiki: bool = True) -> DataFrame:
    """Pairs in one country sharing a name key and a URL key (or wiki key), with overlap scores."""
    keyed = _keys(rows).filter(F.col("country_code").isNotNull())
    link_keys = F.array_union(
        F.transform("url_set", lambda x: F.concat(F.lit("u:"), x)),
        F.transform("wiki_set", lambda x: F.concat(F.lit("w:"), x)) if use_wiki else F.array().cast("array<string>"),
    )
    blocks = keyed.select(
        F.explode(F.transform(F.array_distinct(link_keys), lambda k: F.concat_ws("|", F.col("country_code"), k))).alias(
            "block"
        ),
        "aff_id",
    )
    # rows sharing a (country, address) key; a widely shared address is tiled like any hot block
    pairs = (
        blocked_pairs(blocks, "block", ["aff_id"])
        .select(F.col("aff_id_a").alias("aff_a"), F.col("aff_id_b").alias("aff_b"))
        .distinct()
    )
    ka = keyed.select(
        F.col("aff_id").alias("aff_a"), F.col("name_keys").alias("na"), F.col("url_set").alias("ua"), F.col("wiki_set").alias("wa")
    )
    kb = keyed.select(
        F.col("aff_id").alias("aff_b"), F.col("name_keys").alias("nb"), F.col("url_set").alias("ub"), F.col("wiki_set").alias("wb")
    )
    # the registry is a fixed-size dimension: its key sets join the pairs by broadcast once their size is proven
    joined = (
        pairs.join(ka, "aff_a").join(kb, "aff_b").filter(F.arrays_overlap("na", "nb"))
    )
    return joined.select(
        "aff_a",
        "aff_b",
        jaccard_typed("ua", "ub", "string", 0.0).alias("url_jaccard"),
        jaccard_typed("wa", "wb", "string", 0.0).alias("wiki_jaccard"),
        jaccard_typed("na", "nb", "string", 0.0).alias("name_jaccard"),
    ).withColumn("score", F.col("url_jaccard") + F.col("wiki_jaccard") + F.col("name_jaccard"))


def institution_candidate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Registry rows of one country sharing a name and a web address or wiki page."""
    return candidate_pairs_of(ingest_institution_registry(spark, folder))


def watchlist_of(
    rows: DataFrame,
    ids: Sequence[str] = WATCH_IDS,
    aliases: Sequence[str] = WATCH_ALIASES,
    fragments: Sequence[str] = WATCH_FRAGMENTS,
) -> DataFrame:
    by_id = F.coalesce(F.col("ringgold_id").isin(list(ids)) | F.col("grid_id").isin(list(ids)), F.lit(False))
    by_alias = F.coalesce(F.exists("acronyms", lambda x: x.isin(list(aliases))), F.lit(False))
    lowered = F.lower(F.coalesce(F.col("name"), F.lit("")))
    by_fragment = F.lit(False)
    for frag in fragments:
        by_fragment = by_fragment | (F.instr(lowered, frag.lower()) > 0)
    reasons = F.filter(
        F.array(
            F.when(by_id, F.lit("id")), F.when(by_alias, F.lit("alias")), F.when(by_fragment, F.lit("fragment"))
        ),
        lambda x: x.isNotNull(),
    )
    return rows.select("aff_id", "name", reasons.alias("reasons")).filter(F.size("reasons") > 0)


def institution_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """Registry rows matching watched ids, exact acronyms or name fragments."""
    return watchlist_of(ingest_institution_registry(spark, folder))


# --------------------------------------------------------------------------- match and merge

ID_LISTS = ("wiki_ids", "isni_ids", "ror_ids", "fundref_ids")
MERGED_ARRAYS = ("names", "acronyms", "url_keys", "wiki_pages", "parent_ringgold_ids", "source_aff_ids", "mag_ids")
MERGED_SCALARS = ("mag_id", "grid_id", "ringgold_id", "name", "country_code", "longitude", "latitude")


def _present(c: Column) -> Column:
    return c.isNotNull() & ~c.cast("string").isin("", "0")


def _oriented_pairs(rows: DataFrame, preferred: Column, other: Column, use_wiki: bool) -> DataFrame:
    """Candidate pairs of a preferred row ``pref`` and a row ``oth`` that it may absorb, with their score."""
    sides = rows.select("aff_id", preferred.alias("is_pref"), other.alias("is_other"))
    pairs = candidate_pairs_of(rows.join(sides.filter("is_pref or is_other"), "aff_id", "left_semi"), use_wiki)
    a, b = (sides.select(F.col("aff_id").alias(f"aff_{x}"), F.col("is_pref").alias(f"p{x}"), F.col("is_other").alias(f"o{x}")) for x in "ab")
    # no row is on both sides, so a pair has one orientation at most
    return pairs.join(a, "aff_a").join(b, "aff_b").filter("(pa and ob) or (pb and oa)").select(
        F.when(F.col("pa"), F.col("aff_a")).otherwise(F.col("aff_b")).alias("pref"),
        F.when(F.col("pa"), F.col("aff_b")).otherwise(F.col("aff_a")).alias("oth"),
        F.round("score", 9).alias("score"),
    )


def _mutual_best(pairs: DataFrame) -> DataFrame:
    """Pairs in which each row is the other's best: greatest score, then least id."""
    for_pref = pairs.groupBy("pref").agg(F.min_by("oth", F.struct(-F.col("score"), F.col("oth"))).alias("oth"))
    for_oth = pairs.groupBy("oth").agg(F.min_by("pref", F.struct(-F.col("score"), F.col("pref"))).alias("pref"))
    return for_pref.join(for_oth, ["pref", "oth"])


def _merged(rows: DataFrame, mutual: DataFrame) -> DataFrame:
    """``rows`` with every pair of ``mutual`` united in one row, under the smaller id."""
    joined = mutual.join(rows.alias("p"), F.col("pref") == F.col("p.aff_id")).join(rows.alias("o"), F.col("oth") == F.col("o.aff_id"))
    scalars = [F.when(_present(F.col(f"p.{c}")), F.col(f"p.{c}")).otherwise(F.col(f"o.{c}")).alias(c) for c in MERGED_SCALARS]
    # both raw names stay among the names, so the united row matches whatever either row did
    names = F.filter(F.array(*[F.lower(F.trim(f"{side}.name")) for side in "po"]), lambda x: x.isNotNull())
    lists = [c for c in (*MERGED_ARRAYS, *ID_LISTS) if c in rows.columns]
    arrays = [F.array_distinct(F.concat(f"p.{c}", f"o.{c}", *([names] if c == "names" else []))).alias(c) for c in lists]
    united = joined.select(
        F.least("pref", "oth").alias("aff_id"), *scalars, *arrays, (F.col("p.joined_rows") + F.col("o.joined_rows")).alias("joined_rows")
    )
    used = mutual.select(F.explode(F.array("pref", "oth")).alias("aff_id"))
    return rows.join(used, "aff_id", "left_anti").unionByName(united)


def _run_pass(rows: DataFrame, preferred: Column, other: Column, use_wiki: bool) -> tuple[DataFrame, dict[str, int]]:
    """Merge mutual best pairs until no candidate pair is left, and count the work of the pass."""
    rows = cut_lineage(rows.withColumn("joined_rows", F.lit(1).cast("long")))
    report = {"rows_before": rows.count()}
    while True:
        pairs = cut_lineage(_oriented_pairs(rows, preferred, other, use_wiki))
        mutual = cut_lineage(_mutual_best(pairs))
        found = mutual.count()
        if "candidate_pairs" not in report:
            report |= {"candidate_pairs": pairs.count(), "mutual_best_pairs": found}
        if not found:
            break
        rows = cut_lineage(_merged(rows, mutual))
    ends = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.when(F.col("joined_rows") > 1, F.col("joined_rows"))), F.lit(0))).first()
    return rows.drop("joined_rows"), report | {"rows_after": ends[0], "rows_merged": ends[1]}


def merge_passes(rows: DataFrame) -> tuple[DataFrame, list[dict[str, int]]]:
    """The merged registry rows and the counts of each pass.

    First GRID rows without a Ringgold id absorb rows without a GRID id that share a
    name and a web address; then rows with only a MAG id absorb rows without one that
    share a name and a web address or wiki page.  Every input row ends in exactly one
    output row.  ``rows`` may carry the id lists of ID_LISTS, which are united too.
    """
    merged = rows.select(
        "aff_id",
        *MERGED_SCALARS,
        *[c for c in (*MERGED_ARRAYS, *ID_LISTS) if c in rows.columns],
        F.array("aff_id").alias("source_aff_ids"),
        F.filter(F.array("mag_id"), _present).alias("mag_ids"),
    )
    mag, grid, ringgold = (_present(F.col(c)) for c in ("mag_id", "grid_id", "ringgold_id"))
    # preferred rows, the rows they may absorb, and whether a shared wiki page links them as well
    passes = ((grid & ~ringgold, ~grid, False), (mag & ~grid & ~ringgold, ~mag, True))
    reports = []
    for rule in passes:
        merged, report = _run_pass(merged, *rule)
        reports.append(report)
    return merged, reports


def merge_institutions_of(rows: DataFrame) -> DataFrame:
    """One row per organisation, with an id composed of its MAG, GRID and Ringgold ids."""
    merged, _ = merge_passes(rows)
    composed = composite_id(*[F.when(_present(F.col(c)), F.col(c)) for c in ("mag_id", "grid_id", "ringgold_id")])
    return merged.withColumns(
        {
            "aff_id": F.when(F.size("source_aff_ids") > 1, composed).otherwise(F.col("aff_id")),
            "source_aff_ids": F.array_sort("source_aff_ids"),
        }
    )


def merge_institutions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per organisation after merging overlapping registry rows, with all ids that any of them had."""
    institutions = read_table(spark, folder, "institutions")
    ids = institutions.select("aff_id", *[split_list(c).alias(c) for c in ID_LISTS])
    return merge_institutions_of(registry_rows(institutions).join(ids, "aff_id"))


def institution_merge_report(spark: SparkSession, folder: str) -> DataFrame:
    """For each pass of the institution merge: candidate pairs, mutual best pairs, and rows before, merged and after."""
    _, reports = merge_passes(ingest_institution_registry(spark, folder))
    columns = ("candidate_pairs", "mutual_best_pairs", "rows_before", "rows_merged", "rows_after")
    return spark.createDataFrame(
        [(i, *[report[c] for c in columns]) for i, report in enumerate(reports, 1)], "pass int, " + ", ".join(f"{c} bigint" for c in columns)
    )


# --------------------------------------------------------------------------- external ids and affiliation texts

# Registry column and knowledge-base column of each kind of id; the first four identify an organisation.
EXTERNAL_IDS = {
    "grid_ids": "grid_id",
    "ringgold_ids": "ringgold_id",
    "ror_ids": "ror_ids",
    "mag_ids": "mag_id",
    "isni_ids": "isni_ids",
    "funder_ids": "fundref_ids",
}
IDENTIFYING = ("grid_ids", "ringgold_ids", "ror_ids", "mag_ids")


def _clean_ids(ids: Column, kind: str) -> Column:
    trimmed = F.transform(ids, lambda x: F.regexp_replace(x, r"\s+", "") if kind == "isni_ids" else F.trim(x))
    return F.array_distinct(F.filter(trimmed, lambda x: x.isNotNull() & ~x.isin("", "0")))


def enriched_ids(institutions: DataFrame, organizations: DataFrame) -> DataFrame:
    """The external ids of each registry row, completed from the organisations that share one with it."""
    kinds = ("wiki_ids", *EXTERNAL_IDS)
    own = institutions.select(
        "aff_id",
        _clean_ids(split_list("wiki_ids"), "wiki_ids").alias("wiki_ids"),
        *[_clean_ids(split_list(F.col(column).cast("string")), kind).alias(kind) for kind, column in EXTERNAL_IDS.items()],
    )
    known = organizations.select(
        _clean_ids(F.array("id"), "wiki_ids").alias("wiki_ids"), *[_clean_ids(F.col(kind), kind).alias(kind) for kind in EXTERNAL_IDS]
    ).filter(F.size("wiki_ids") > 0)

    def tagged(kind: str) -> Column:
        return F.transform(kind, lambda x: F.concat(F.lit(f"{kind}:"), x))

    def keys() -> Column:
        return F.explode(F.concat(tagged("wiki_ids"), *[tagged(kind) for kind in IDENTIFYING])).alias("key")

    matches = own.select("aff_id", keys()).join(known.select(F.col("wiki_ids")[0].alias("org"), keys()), "key").select("aff_id", "org").distinct()
    gained = matches.join(known.withColumn("org", F.col("wiki_ids")[0]), "org").select("aff_id", *kinds)
    return own.unionByName(gained).groupBy("aff_id").agg(
        *[F.array_sort(F.array_distinct(F.flatten(F.collect_set(kind)))).alias(kind) for kind in ("wiki_ids", "grid_ids", "ringgold_ids", "ror_ids", "isni_ids", "funder_ids", "mag_ids")]
    )


def enrich_institution_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each registry row with every GRID, Ringgold, ROR, ISNI, funder, MAG and wiki id known for it."""
    return enriched_ids(read_table(spark, folder, "institutions"), extract_organizations(spark, folder))


def resolved_texts(texts: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``aff_ids`` to distinct affiliation texts (column ``original_affiliation``).

    A registry row is found when one of its names equals the whole text or a piece of
    it between commas and semicolons; case and outer spaces do not count.
    """
    names = _keys(registry).select("aff_id", F.explode("name_keys").alias("piece")).filter("piece != ''")
    text = F.col("original_affiliation")
    pieces = F.transform(F.array_append(F.split(text, "[,;]"), text), lambda x: F.lower(F.trim(x)))
    found = (
        texts.select("original_affiliation", F.explode(F.array_distinct(pieces)).alias("piece"))
        .join(names, "piece")
        .groupBy("original_affiliation")
        .agg(F.array_sort(F.collect_set("aff_id")).alias("aff_ids"))
    )
    return texts.join(found, "original_affiliation", "left").withColumn("aff_ids", F.coalesce("aff_ids", F.array().cast("array<string>")))


def unresolved_authorships(authorships: DataFrame) -> DataFrame:
    """Authorships with an affiliation text but no institution id."""
    return authorships.filter(F.col("affiliation_id").isNull() & (F.trim("original_affiliation") != ""))


def write_resolved_authorships(spark: SparkSession, folder: str, out_dir: str) -> None:
    """Write ``texts`` (each affiliation text with its count and registry ids) and ``authorships`` (with the ids found)."""
    missing = unresolved_authorships(read_table(spark, folder, "paper_authors"))
    texts = missing.groupBy("original_affiliation").agg(F.count(F.lit(1)).alias("authorships"))
    resolved_texts(texts, ingest_institution_registry(spark, folder)).write.parquet(f"{out_dir}/texts")
    found = spark.read.parquet(f"{out_dir}/texts").select("original_affiliation", "aff_ids")
    missing.join(found, "original_affiliation").select(*missing.columns, "aff_ids").write.parquet(f"{out_dir}/authorships")


def resolve_affiliations(spark: SparkSession, folder: str) -> DataFrame:
    """Affiliation texts of authorships without an institution id, with the registry rows they name."""
    out_dir = work_dir(spark, "affiliations")
    write_resolved_authorships(spark, folder, out_dir)
    return spark.read.parquet(f"{out_dir}/texts")


# --------------------------------------------------------------------------- resolver evaluation


def evaluate_resolution_of(results: DataFrame, registry: DataFrame) -> DataFrame:
    """Nine accuracy counts of an affiliation resolver, with credit at the parent level.

    ``results`` has ``input_id``, ``expected_id`` (a registry id), ``found_ids``
    (array of registry ids returned as the best match), ``match_position``
    (0 for a top hit, positive for a lower hit, -1 for another answer, -2 for
    none) and ``match_id`` (the resolver's own id of the answer, null when none).
    ``registry`` has ``ringgold_id``, ``current_id`` and ``parent_ids``.
    """
    reg = registry.select(F.col("ringgold_id").alias("rid"), "current_id", "parent_ids")
    expected = results.join(
        reg.select(
            F.col("rid").alias("expected_id"),
            F.col("current_id").alias("exp_current"),
            F.col("parent_ids").alias("exp_parents"),
        ),
        "expected_id",
        "left",
    )
    found = (
        results.select("input_id", F.explode_outer("found_ids").alias("rid"))
        .join(reg, "rid", "left")
        .groupBy("input_id")
        .agg(
            F.array_distinct(F.flatten(F.collect_list(F.coalesce("parent_ids", F.array().cast("array<string>"))))).alias(
                "found_parents"
            )
        )
    )
    scored = expected.join(found, "input_id", "left")
    empty = F.array().cast("array<string>")
    ids = F.coalesce("found_ids", empty)
    exp_current = F.filter(F.array(F.coalesce("exp_current", "expected_id")), lambda x: x.isNotNull())
    exp_parents = F.coalesce("exp_parents", empty)
    found_parents = F.coalesce("found_parents", empty)
    exact = F.size(F.array_intersect(ids, exp_current))
    parent = F.size(F.array_intersect(found_parents, exp_parents))
    any_ = F.size(F.array_intersect(F.array_union(ids, found_parents), F.array_union(exp_current, exp_parents)))
    pos = F.col("match_position")
    flags = scored.select(
        exact.alias("exact"), parent.alias("parent"), any_.alias("any"), pos.alias("pos"), F.col("match_id")
    )
    return flags.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((F.col("exact") > 0) | (F.col("pos") == 0)).alias("exact_or_top"),
        F.count_if(F.col("parent") > 0).alias("parent_match"),
        F.count_if(F.col("any") > 0).alias("any_match"),
        F.count_if(F.col("pos") > 0).alias("lower_hit"),
        F.count_if(F.col("pos") >= 0).alias("any_hit"),
        F.count_if((F.col("pos") == -1) & (F.col("exact") < 1)).alias("wrong_answer"),
        F.count_if((F.col("pos") == -1) & (F.col("any") < 1)).alias("wrong_even_by_parent"),
        F.count_if((F.col("pos") == -2) & F.col("match_id").isNull()).alias("no_answer"),
    )


def registry_with_parents(rows: DataFrame) -> DataFrame:
    """Registry view used by the evaluation: each Ringgold id with its current id and parents."""
    return rows.filter(F.col("ringgold_id").isNotNull() & (F.col("ringgold_id") != "")).select(
        "ringgold_id", F.col("ringgold_id").alias("current_id"), F.col("parent_ringgold_ids").alias("parent_ids")
    )

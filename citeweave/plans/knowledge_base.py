"""Typed extraction of countries, organisations, publishers, journals and
conference series from the knowledge-base dump, venue-publisher links, parent
chains, and topic alias merging.

Selectors are data (class ids and property ids), so one extractor serves all
entity kinds.  The small country table is joined with a size-checked broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.session import cut_lineage
from citeweave.sources.knowledge_base import entity_properties
from citeweave.sources.tables import read_table

# Class and property ids used by the selectors.
COUNTRY_CLASS = "Q6256"
ARTICLE_CLASS = "Q13442814"
PUBLISHER_CLASSES = ("Q2085381", "Q45400320")
JOURNAL_CLASSES = ("Q5633421", "Q737498", "Q773668", "Q1002697", "Q73364223")
JOURNAL_ID_PROPERTIES = ("P236", "P8375", "P1156", "P5115")
CONFERENCE_CLASSES = ("Q47258130", "Q15900647")
ORGANIZATION_ID_PROPERTIES = ("P2427", "P3500", "P6782")

# Output list column -> property id, per entity kind, in output order.
ORGANIZATION_LISTS = (
    ("grid_ids", "P2427"),
    ("ringgold_ids", "P3500"),
    ("ror_ids", "P6782"),
    ("isni_ids", "P213"),
    ("funder_ids", "P3153"),
    ("mag_ids", "P6366"),
    ("websites", "P856"),
    ("parent_ids", "P749"),
    ("subsidiary_ids", "P355"),
)
PUBLISHER_LISTS = tuple(item for item in ORGANIZATION_LISTS if item[0] != "funder_ids")
JOURNAL_LISTS = (
    ("issns", "P236"),
    ("crossref_ids", "P8375"),
    ("scopus_ids", "P1156"),
    ("doaj_ids", "P5115"),
    ("publisher_ids", "P123"),
    ("owner_ids", "P127"),
    ("mag_ids", "P6366"),
    ("websites", "P856"),
)
CONFERENCE_LISTS = (
    ("wikicfp_ids", "P5127"),
    ("publisher_ids", "P123"),
    ("owner_ids", "P127"),
    ("scopus_ids", "P1156"),
    ("crossref_ids", "P8375"),
    ("dimensions_ids", "P6180"),
    ("mag_ids", "P6366"),
    ("websites", "P856"),
)
# ISO codes of two and three letters; full and short title.
COUNTRY_CODES = ("P297", "P298")
TITLES = ("P1476", "P1813")
LABEL_LANGUAGES = ("en", "fr", "de", "es")


def entities(spark: SparkSession, folder: str, properties: Sequence[str], languages: Sequence[str] = ("en",)) -> DataFrame:
    """Labels and the named properties of the entities in the dump table ``wiki_lines``."""
    return entity_properties(read_table(spark, folder, "wiki_lines"), ["P31", *properties], languages)


def parsed_entities(spark: SparkSession, folder: str) -> DataFrame:
    """The labels, aliases and properties that the extractors use, parsed once and materialised.

    Jobs that read the entities several times (countries for the country
    column, organisations for flags) would otherwise parse the JSON dump once
    per use.
    """
    lists = [*ORGANIZATION_LISTS, *JOURNAL_LISTS, *CONFERENCE_LISTS]
    properties = sorted({"P31", "P17", *COUNTRY_CODES, *TITLES, *JOURNAL_ID_PROPERTIES, *(p for _, p in lists)})
    return cut_lineage(entity_properties(read_table(spark, folder, "wiki_lines"), properties, LABEL_LANGUAGES, ["en"]))


def clean_label(col: Column) -> Column:
    """Lower-case, without double quotes, trimmed."""
    return F.trim(F.replace(F.lower(col), F.lit('"'), F.lit("")))


def values(prop: str) -> Column:
    """Values of a property in claim order (empty when absent)."""
    return F.coalesce(F.col("claim_values")[prop], F.array().cast("array<string>"))


def has_class(*classes: str) -> Column:
    return F.arrays_overlap(values("P31"), F.array(*[F.lit(c) for c in classes]))


def has_any(*props: str) -> Column:
    cond = F.lit(False)
    for p in props:
        cond = cond | (F.size(values(p)) > 0)
    return cond


def first_value(prop: str) -> Column:
    return F.try_element_at(values(prop), F.lit(1))


def _lists(spec) -> list[Column]:
    return [values(p).alias(name) for name, p in spec]


def _with_country(df: DataFrame, countries: DataFrame) -> DataFrame:
    """iso2 of the first P17 value that is an extracted country."""
    c = countries.select(F.col("id").alias("cid"), "iso2")
    first = (
        df.select("id", F.posexplode(values("P17")).alias("pos", "cid"))
        .join(c, "cid")
        .groupBy("id")
        .agg(F.min_by("iso2", "pos").alias("country_iso2"))
    )
    return df.join(first, "id", "left")


def extract_countries_of(ents: DataFrame) -> DataFrame:
    return ents.filter(has_class(COUNTRY_CLASS)).select(
        "id", F.col("labels")["en"].alias("label"), first_value("P297").alias("iso2"), first_value("P298").alias("iso3")
    )


def extract_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Countries with their ISO codes."""
    return extract_countries_of(entities(spark, folder, COUNTRY_CODES))


def _labels() -> list[Column]:
    return [clean_label(F.col("labels")[lang]).alias(f"label_{lang}") for lang in LABEL_LANGUAGES]


def _aliases_en() -> Column:
    return F.transform(F.coalesce(F.col("aliases")["en"], F.array().cast("array<string>")), clean_label)


def extract_organizations_of(ents: DataFrame, countries: DataFrame) -> DataFrame:
    orgs = ents.filter(
        F.col("id").startswith("Q")
        & has_any(*ORGANIZATION_ID_PROPERTIES)
        & ~has_class(COUNTRY_CLASS)
        & ~has_class(ARTICLE_CLASS)
    ).select("id", "labels", "aliases", "claim_values")
    out = orgs.select("id", *_labels(), _aliases_en().alias("aliases_en"), *_lists(ORGANIZATION_LISTS), "claim_values")
    return _with_country(out, countries).drop("claim_values")


def extract_organizations(spark: SparkSession, folder: str) -> DataFrame:
    """Organisations with registry ids, hierarchy links, website and country."""
    ents = parsed_entities(spark, folder)
    return extract_organizations_of(ents, extract_countries_of(ents))


def write_organizations(df: DataFrame, path: str) -> None:
    """Organisations as JSON lines."""
    df.write.json(path)


def extract_publishers_of(ents: DataFrame, countries: DataFrame, organizations: DataFrame) -> DataFrame:
    pubs = ents.filter(has_class(*PUBLISHER_CLASSES)).select(
        "id", *_labels(), _aliases_en().alias("aliases_en"), *_lists(PUBLISHER_LISTS), "claim_values"
    )
    pubs = _with_country(pubs, countries).drop("claim_values")
    org_ids = organizations.select(F.col("id").alias("oid"), F.lit(True).alias("is_organization")).distinct()
    return pubs.join(org_ids, pubs.id == org_ids.oid, "left").select(
        *[c for c in pubs.columns], F.coalesce("is_organization", F.lit(False)).alias("is_organization")
    )


def extract_publishers(spark: SparkSession, folder: str) -> DataFrame:
    """Publishers, flagged when they are also extracted organisations."""
    ents = parsed_entities(spark, folder)
    countries = extract_countries_of(ents)
    return extract_publishers_of(ents, countries, extract_organizations_of(ents, countries))


def extract_journals_of(ents: DataFrame, countries: DataFrame) -> DataFrame:
    journals = ents.filter(has_class(*JOURNAL_CLASSES) | has_any(*JOURNAL_ID_PROPERTIES)).select(
        "id",
        clean_label(F.col("labels")["en"]).alias("label_en"),
        *_lists(JOURNAL_LISTS),
        first_value("P1476").alias("title"),
        first_value("P1813").alias("short_name"),
        "claim_values",
    )
    return _with_country(journals, countries).drop("claim_values")


def extract_journals(spark: SparkSession, folder: str) -> DataFrame:
    """Journals with identifiers, publishers, owners and titles."""
    ents = parsed_entities(spark, folder)
    return extract_journals_of(ents, extract_countries_of(ents))


def extract_conferences_of(ents: DataFrame) -> DataFrame:
    return ents.filter(has_class(*CONFERENCE_CLASSES)).select(
        "id",
        clean_label(F.col("labels")["en"]).alias("label_en"),
        *_lists(CONFERENCE_LISTS),
        first_value("P1476").alias("title"),
        first_value("P1813").alias("short_name"),
    )


def extract_conferences(spark: SparkSession, folder: str) -> DataFrame:
    """Conference series with identifiers, publishers, owners and titles."""
    return extract_conferences_of(entities(spark, folder, [*TITLES, *(p for _, p in CONFERENCE_LISTS)]))


def link_venue_publishers(spark: SparkSession, folder: str) -> DataFrame:
    """Journal and conference publishers, with the publisher's label and whether it is an organisation."""
    ents = parsed_entities(spark, folder)
    countries = extract_countries_of(ents)
    orgs = extract_organizations_of(ents, countries)
    pubs = extract_publishers_of(ents, countries, orgs)
    venues = (
        extract_journals_of(ents, countries)
        .select(F.col("id").alias("venue_id"), F.lit("journal").alias("kind"), "publisher_ids")
        .unionByName(
            extract_conferences_of(ents).select(
                F.col("id").alias("venue_id"), F.lit("conference").alias("kind"), "publisher_ids"
            )
        )
    )
    links = venues.select("venue_id", "kind", F.explode("publisher_ids").alias("publisher_id")).distinct()
    labels = pubs.select(F.col("id").alias("publisher_id"), F.col("label_en").alias("publisher_label"))
    org_ids = orgs.select(F.col("id").alias("publisher_id"), F.lit(True).alias("in_organizations")).distinct()
    return (
        links.join(labels, "publisher_id", "left")
        .join(org_ids, "publisher_id", "left")
        .select(
            "venue_id",
            "kind",
            "publisher_id",
            "publisher_label",
            F.coalesce("in_organizations", F.lit(False)).alias("in_organizations"),
        )
    )


# --------------------------------------------------------------------------- parent chains


def _double(ptr: DataFrame, value_cols: list[str], combine) -> DataFrame:
    """One pointer-doubling step: follow ``nxt`` to the node it names and combine the values."""
    other = ptr.select(
        F.col("id").alias("nxt"), F.col("nxt").alias("nxt2"), *[F.col(c).alias(f"o_{c}") for c in value_cols]
    )
    stepped = ptr.join(other, "nxt", "left")
    return stepped.select("id", F.coalesce("nxt2", "nxt").alias("nxt"), *combine())


def roots_of(parents: DataFrame) -> DataFrame:
    """Root and depth of every node of a forest-with-cycles given ``(id, parent)`` rows.

    Pointer doubling: after k rounds each node points 2^k steps up.  Phase one
    finds, for nodes that end in a cycle, the smallest id of that cycle; phase
    two cuts each cycle at that id and measures the distance to the root.
    Both phases take about log2(n) join rounds, each checkpointed.
    """
    parents = cut_lineage(parents.select("id", "parent"))
    n = parents.count()
    rounds = max(1, math.ceil(math.log2(n + 1)) + 1)

    def all_at_roots(walk: DataFrame, links: DataFrame) -> bool:
        inner = links.filter(F.col("parent").isNotNull()).select(F.col("id").alias("nxt"))
        return walk.join(inner, "nxt", "left_semi").isEmpty()

    # phase one: the least id seen along 2^k steps; a cycle's least id is seen by its members
    ptr = parents.select("id", F.coalesce("parent", "id").alias("nxt"), F.least("id", F.coalesce("parent", "id")).alias("m"))
    cycle_free = False
    for _ in range(rounds):
        ptr = cut_lineage(_double(ptr, ["m"], lambda: [F.least(F.col("m"), F.coalesce(F.col("o_m"), F.col("m"))).alias("m")]))
        if all_at_roots(ptr, parents):
            cycle_free = True
            break
    cut = parents
    if not cycle_free:
        # a node whose 2^K ancestor has a parent ends in a cycle; that ancestor's m is the cycle's least id
        terminal = ptr.select(F.col("id").alias("t"), F.col("m").alias("tm"))
        has_parent = parents.filter(F.col("parent").isNotNull()).select(F.col("id").alias("t"))
        cycle_mins = (
            ptr.select(F.col("nxt").alias("t"))
            .join(has_parent, "t", "left_semi")
            .join(terminal, "t")
            .select(F.col("tm").alias("id"))
            .distinct()
        )
        cut = cut_lineage(
            parents.join(cycle_mins.withColumn("cut", F.lit(True)), "id", "left").select(
                "id", F.when(F.col("cut").isNull(), F.col("parent")).alias("parent")
            )
        )
    # phase two: distances to the root on the cut forest
    walk = cut.select(
        "id", F.coalesce("parent", "id").alias("nxt"), F.when(F.col("parent").isNull(), 0).otherwise(1).alias("d")
    )
    for _ in range(rounds):
        if all_at_roots(walk, cut):
            break
        walk = cut_lineage(_double(walk, ["d"], lambda: [(F.col("d") + F.coalesce(F.col("o_d"), F.lit(0))).alias("d")]))
    return walk.select("id", F.col("nxt").alias("root_id"), F.col("d").cast("int").alias("depth"))


def organization_roots_of(orgs: DataFrame) -> DataFrame:
    ids = orgs.select(F.col("id").alias("pid"))
    parent = (
        orgs.select("id", F.explode("parent_ids").alias("pid"))
        .filter(F.col("pid") != F.col("id"))
        .join(ids, "pid", "left_semi")
        .groupBy("id")
        .agg(F.min("pid").alias("parent"))
    )
    nodes = orgs.select("id").distinct().join(parent, "id", "left")
    return roots_of(nodes)


def organization_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Each extracted organisation with the top of its parent chain and the number of steps."""
    ents = parsed_entities(spark, folder)
    orgs = cut_lineage(extract_organizations_of(ents, extract_countries_of(ents)).select("id", "parent_ids"))
    return organization_roots_of(orgs)


# --------------------------------------------------------------------------- topic aliases


def merge_topic_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Each topic's own name united with its knowledge-base and thesaurus aliases."""
    topics = read_table(spark, folder, "topics")

    def pieces(col: str) -> Column:
        return F.split(F.coalesce(F.col(col), F.lit("")), r"\|", -1)

    allnames = F.concat(F.array(F.col("normalized_name")), pieces("wiki_aliases"), pieces("umls_aliases"))
    cleaned = F.filter(F.transform(allnames, lambda x: F.lower(F.trim(x))), lambda x: x.isNotNull() & (x != ""))
    return topics.select(
        "field_of_study_id", "display_name", F.array_sort(F.array_distinct(cleaned)).alias("aliases")
    ).withColumn("n_aliases", F.size("aliases"))


MERGE_TOPIC_ALIASES_SQL = """
WITH t AS (SELECT field_of_study_id, display_name,
  list_concat([normalized_name], string_split(coalesce(wiki_aliases, ''), '|'), string_split(coalesce(umls_aliases, ''), '|')) AS a
  FROM topics)
, c AS (SELECT field_of_study_id, display_name,
  list_sort(list_distinct(list_filter(list_transform(a, lambda x: lower(trim(x))), lambda x: x IS NOT NULL AND x <> ''))) AS aliases
  FROM t)
SELECT field_of_study_id, display_name, aliases, CAST(len(aliases) AS INTEGER) AS n_aliases FROM c
"""


def write_topic_aliases(df: DataFrame, path: str) -> None:
    """Comma-separated alias table with the aliases joined by '|'."""
    df.select("field_of_study_id", "display_name", F.array_join("aliases", "|").alias("aliases"), "n_aliases").coalesce(
        1
    ).write.option("header", True).csv(path)

"""Jobs over the nested open works snapshot and the second paper source.

A work may be delivered in several versions; "current" works keep the version
with the greatest ``updated_date`` per id.  The choice is a combining
``max_by`` aggregate, so a work with very many versions is reduced map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.functions.ids import bare_doi, bare_id, clean_doi, comparable_doi, digits_to_long
from citeweave.functions.text import matched_phrases, text_from_inverted
from citeweave.functions.vectors import is_nonzero_vector
from citeweave.operators.relational import best_per_key
from citeweave.sources.tables import WORKS_SCHEMA, read_table

# Publishers looked up by default, by the beginnings of their names.
PUBLISHER_PREFIXES = ("jas", "mon", "gar")
SEARCH_PHRASES = ("soil carbon", "neural lattice", "quantum flow")


def read_works(spark: SparkSession, folder: str) -> DataFrame:
    """The works snapshot read with its declared nested schema."""
    return read_table(spark, folder, "works", schema=WORKS_SCHEMA)


def current_works(works: DataFrame) -> DataFrame:
    """One row per work id: the version with the greatest updated_date."""
    return best_per_key(works, ["id"], F.struct("updated_date"), pick="max")


def flat_works(works: DataFrame) -> DataFrame:
    """Flat projection of current works with a rebuilt, readable abstract."""
    columns = ["id", "doi", "title", "publication_year", "is_retracted", "abstract_inverted_index", "ids", "updated_date"]
    return current_works(works.select(*columns)).select(
        bare_id("id").alias("work_id"),
        bare_doi("doi").alias("doi"),
        "title",
        "publication_year",
        "is_retracted",
        text_from_inverted("abstract_inverted_index").alias("abstract"),
        F.col("ids.mag").alias("mag_id"),
        F.col("updated_date").cast("timestamp").alias("updated_date"),
    )


def convert_works_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return flat_works(read_works(spark, folder))


def write_works_snapshot(df: DataFrame, path: str) -> None:
    """Write the flat works table as Parquet (the inverted index is not carried)."""
    df.write.parquet(path)


def abstract_phrase_search(spark: SparkSession, folder: str, phrases: Sequence[str] = SEARCH_PHRASES) -> DataFrame:
    """Works whose lower-cased title or abstract contains any of ``phrases``."""
    flat = flat_works(read_works(spark, folder))
    in_title = matched_phrases(F.col("title"), phrases)
    in_abstract = matched_phrases(F.col("abstract"), phrases)
    return (
        flat.select(
            "work_id",
            F.array_sort(F.array_union(in_title, in_abstract)).alias("phrases"),
            (F.size(in_title) > 0).alias("in_title"),
        )
        .filter(F.size("phrases") > 0)
    )


def publisher_works(spark: SparkSession, folder: str, prefixes: Sequence[str] = PUBLISHER_PREFIXES) -> DataFrame:
    """Current works whose publisher's name begins with any of ``prefixes`` (case and outer spaces aside)."""
    works = read_works(spark, folder).select(
        "id", "updated_date", F.col("host_venue.publisher").alias("publisher"), F.coalesce(F.col("abstract_inverted_index") != "{}", F.lit(False)).alias("has_abstract")
    )
    name = F.lower(F.trim("publisher"))
    begins = F.lit(False)
    for prefix in prefixes:
        begins |= name.startswith(prefix.lower())
    return current_works(works).filter(begins).select(bare_id("id").alias("work_id"), "publisher", "has_abstract")


def works_with_multiple_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Current works with at least two persistent identifiers, one being a DOI."""
    cur = current_works(read_works(spark, folder).select("id", "ids", "updated_date"))

    def present(c):
        return c.isNotNull() & (c.cast("string") != "")

    schemes = F.filter(
        F.array(
            F.when(present(F.col("ids.doi")), F.lit("doi")),
            F.when(present(F.col("ids.pmid")), F.lit("pmid")),
            F.when(present(F.col("ids.pmcid")), F.lit("pmcid")),
            F.when(F.col("ids.mag").isNotNull(), F.lit("mag")),
        ),
        lambda x: x.isNotNull(),
    )
    return (
        cur.select(bare_id("id").alias("work_id"), schemes.alias("schemes"))
        .filter((F.size("schemes") >= 2) & F.array_contains("schemes", "doi"))
        .select("work_id", F.size("schemes").alias("id_count"), "schemes")
    )


def field_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How many current works carry a DOI, abstract, MAG id, venue, ORCID and institution."""
    cur = current_works(read_works(spark, folder))

    def count_if(cond):
        return F.count_if(F.coalesce(cond, F.lit(False)))

    return cur.agg(
        F.count(F.lit(1)).alias("works"),
        count_if(F.col("doi").isNotNull() & (F.col("doi") != "")).alias("with_doi"),
        count_if(F.col("abstract_inverted_index").isNotNull() & (F.col("abstract_inverted_index") != "{}")).alias(
            "with_abstract"
        ),
        count_if(F.col("ids.mag").isNotNull()).alias("with_mag"),
        count_if(F.col("host_venue").isNotNull()).alias("with_venue"),
        count_if(F.exists("authorships", lambda a: a["author"]["orcid"].isNotNull())).alias("with_orcid"),
        count_if(F.exists("authorships", lambda a: F.coalesce(F.size(a["institutions"]), F.lit(0)) > 0)).alias(
            "with_institution"
        ),
    )


FIELD_COVERAGE_SQL = """
WITH c AS (SELECT * FROM works QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC) = 1)
SELECT count(*) AS works,
  count(*) FILTER (WHERE doi IS NOT NULL AND doi <> '') AS with_doi,
  count(*) FILTER (WHERE abstract_inverted_index IS NOT NULL AND abstract_inverted_index <> '{}') AS with_abstract,
  count(*) FILTER (WHERE ids.mag IS NOT NULL) AS with_mag,
  count(*) FILTER (WHERE host_venue IS NOT NULL) AS with_venue,
  count(*) FILTER (WHERE len(list_filter(authorships, lambda a: a.author.orcid IS NOT NULL)) > 0) AS with_orcid,
  count(*) FILTER (WHERE len(list_filter(authorships, lambda a: coalesce(len(a.institutions), 0) > 0)) > 0) AS with_institution
FROM c
"""


def retraction_report(spark: SparkSession, folder: str) -> DataFrame:
    """Retracted current works counted by publication year and by venue name."""
    cur = current_works(read_works(spark, folder).select("id", "updated_date", "is_retracted", "publication_year", "host_venue"))
    retracted = cur.filter(F.col("is_retracted"))
    by_year = retracted.groupBy(F.col("publication_year").cast("string").alias("value")).agg(
        F.count_distinct("id").alias("works")
    )
    by_venue = retracted.groupBy(F.col("host_venue.display_name").alias("value")).agg(
        F.count_distinct("id").alias("works")
    )
    return by_year.select(F.lit("year").alias("dimension"), "value", "works").unionByName(
        by_venue.select(F.lit("venue").alias("dimension"), "value", "works")
    )


RETRACTION_REPORT_SQL = """
WITH c AS (SELECT * FROM works QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_date DESC) = 1),
r AS (SELECT * FROM c WHERE is_retracted)
SELECT 'year' AS dimension, CAST(publication_year AS VARCHAR) AS value, count(DISTINCT id) AS works FROM r GROUP BY 2
UNION ALL
SELECT 'venue', host_venue.display_name, count(DISTINCT id) FROM r GROUP BY 2
"""


# --------------------------------------------------------------------------- linking works to graph papers

def _work_keys(spark: SparkSession, folder: str) -> DataFrame:
    works = read_table(spark, folder, "works").select("id", "doi", F.col("ids.mag").alias("mag"))
    return works.select("id", comparable_doi("doi").alias("cdoi"), "mag")


def _paper_dois(spark: SparkSession, folder: str) -> DataFrame:
    papers = read_table(spark, folder, "papers").select("paper_id", comparable_doi("doi").alias("cdoi"))
    return papers.filter(F.col("cdoi").isNotNull())


def _mag_links(spark: SparkSession, folder: str) -> DataFrame:
    keys = _work_keys(spark, folder).filter(F.col("mag").isNotNull()).select("id", F.col("mag").alias("paper_id")).distinct()
    papers = read_table(spark, folder, "papers").select("paper_id")
    return keys.join(papers, "paper_id", "left_semi")


def _doi_links(spark: SparkSession, folder: str) -> DataFrame:
    keys = _work_keys(spark, folder).filter(F.col("cdoi").isNotNull()).select("id", "cdoi").distinct()
    return keys.join(_paper_dois(spark, folder), "cdoi").select("id", "paper_id")


def key_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct works reaching a graph paper by DOI, by MAG id, and by either."""
    works = read_table(spark, folder, "works").select("id").distinct()
    by_doi = _doi_links(spark, folder).select("id").distinct().withColumn("d", F.lit(True))
    by_mag = _mag_links(spark, folder).select("id").distinct().withColumn("m", F.lit(True))
    flags = works.join(by_doi, "id", "left").join(by_mag, "id", "left")
    return flags.agg(
        F.count(F.lit(1)).alias("works"),
        F.count_if(F.col("d").isNotNull()).alias("by_doi"),
        F.count_if(F.col("m").isNotNull()).alias("by_mag"),
        F.count_if(F.col("d").isNotNull() | F.col("m").isNotNull()).alias("by_either"),
    )


KEY_OVERLAP_SQL = """
WITH k AS (SELECT id, nullif(trim(lower(regexp_replace(trim(doi), '^https?://[^/]*/', ''))), '') AS cdoi, ids.mag AS mag FROM works),
p AS (SELECT paper_id, nullif(trim(lower(regexp_replace(trim(doi), '^https?://[^/]*/', ''))), '') AS cdoi FROM papers),
d AS (SELECT DISTINCT k.id FROM k JOIN p ON k.cdoi = p.cdoi),
m AS (SELECT DISTINCT k.id FROM k JOIN papers ON k.mag = papers.paper_id),
w AS (SELECT DISTINCT id FROM works)
SELECT count(*) AS works, count(d.id) AS by_doi, count(m.id) AS by_mag,
       count(*) FILTER (WHERE d.id IS NOT NULL OR m.id IS NOT NULL) AS by_either
FROM w LEFT JOIN d USING (id) LEFT JOIN m USING (id)
"""


def compare_link_results(spark: SparkSession, folder: str) -> DataFrame:
    """Works linked to a graph paper by only one of the two keys, with that link's smallest paper."""
    mag = _mag_links(spark, folder).groupBy("id").agg(F.min("paper_id").alias("mag_paper"))
    doi = _doi_links(spark, folder).groupBy("id").agg(F.min("paper_id").alias("doi_paper"))
    both = mag.join(doi, "id", "full")
    return both.filter(F.col("mag_paper").isNull() | F.col("doi_paper").isNull()).select(
        bare_id("id").alias("work_id"),
        F.when(F.col("doi_paper").isNull(), F.lit("mag_only")).otherwise(F.lit("doi_only")).alias("side"),
        F.coalesce("mag_paper", "doi_paper").alias("paper_id"),
    )


COMPARE_LINK_RESULTS_SQL = """
WITH k AS (SELECT id, nullif(trim(lower(regexp_replace(trim(doi), '^https?://[^/]*/', ''))), '') AS cdoi, ids.mag AS mag FROM works),
p AS (SELECT paper_id, nullif(trim(lower(regexp_replace(trim(doi), '^https?://[^/]*/', ''))), '') AS cdoi FROM papers),
d AS (SELECT k.id, min(p.paper_id) AS pid FROM k JOIN p ON k.cdoi = p.cdoi GROUP BY 1),
m AS (SELECT k.id, min(papers.paper_id) AS pid FROM k JOIN papers ON k.mag = papers.paper_id GROUP BY 1)
SELECT regexp_extract(coalesce(m.id, d.id), '([^/]*)$', 1) AS work_id,
       CASE WHEN d.id IS NULL THEN 'mag_only' ELSE 'doi_only' END AS side,
       coalesce(m.pid, d.pid) AS paper_id
FROM m FULL JOIN d ON m.id = d.id WHERE m.id IS NULL OR d.id IS NULL
"""


# --------------------------------------------------------------------------- second paper source

def s2_records(s2: DataFrame, *columns: Column | str) -> DataFrame:
    """``corpusid`` and ``columns``, one row per corpusid: the record with the most authors, then the smallest title."""
    order = F.struct(F.lit(0) - F.coalesce(F.size("authors"), F.lit(0)), F.col("title"))
    chosen = s2.select("corpusid", order.alias("__order"), *columns)
    return best_per_key(chosen, ["corpusid"], F.col("__order"), pick="min").drop("__order")


def s2_fields(col: str = "s2fieldsofstudy"):
    cats = F.filter(F.transform(F.coalesce(F.col(col), F.array()), lambda x: x["category"]), lambda x: x.isNotNull())
    return F.array_sort(F.array_distinct(cats))


def convert_s2_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Flat, de-duplicated second-source papers with typed external ids."""
    return s2_records(
        read_table(spark, folder, "s2_papers"),
        "title",
        clean_doi("externalids.DOI").alias("doi"),
        digits_to_long(F.col("externalids.MAG")).alias("mag_id"),
        F.col("externalids.PubMed").alias("pubmed_id"),
        "year",
        "venue",
        s2_fields().alias("fields"),
        F.coalesce(F.size("authors"), F.lit(0)).alias("n_authors"),
        is_nonzero_vector("embedding").alias("has_embedding"),
    )


def write_s2_snapshot(df: DataFrame, path: str) -> None:
    df.write.parquet(path)

"""Statistics and profiles of the bibliographic graph.

Each job takes the Spark session and the folder holding the graph tables and
returns a lazy DataFrame.  Where a plain SQL statement states the same result,
it sits next to the job as ``<NAME>_SQL`` (DuckDB dialect over views named
after the tables) and the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeweave.functions.ids import clean_doi, digits_to_long
from citeweave.operators.relational import (
    distinct_profile,
    duplicate_keys as duplicate_key_rows,
    histogram,
    score_share,
    top_fraction,
    top_k,
)
from citeweave.sources.tables import read_table

# Bucket edges for citation counts: open ends, then 1-4, tens, fifties and thousands.
CITATION_HISTOGRAM_EDGES = (
    -1.7976931348623157e308,
    1, 2, 3, 4, 10, 20, 30, 40, 50,
    100, 150, 200, 250, 300, 350, 400, 450, 500,
    1000, 2000, 5000,
    1.7976931348623157e308,
)


def distinct_refs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "paper_refs").select("paper_id", "paper_reference_id").distinct()


# --------------------------------------------------------------------------- venue topic profile

def venue_topic_profile_of(papers: DataFrame, paper_topics: DataFrame, fraction: float = 0.2) -> DataFrame:
    """Topic shares of each journal's best-ranked or newest ``fraction`` of papers.

    Papers are ranked per journal by ``mag_rank`` and, separately, by recency;
    a paper in the top fraction of either ranking is kept and each of its
    distinct topic links scores 1.
    """
    journal_papers = papers.filter(F.col("journal_id").isNotNull()).select(
        "paper_id", "journal_id", "mag_rank", "pub_year"
    )
    kept = top_fraction(
        journal_papers,
        "journal_id",
        [
            [F.col("mag_rank").asc_nulls_last(), F.col("paper_id").asc()],
            [F.col("pub_year").desc_nulls_last(), F.col("paper_id").asc()],
        ],
        fraction,
    ).select("paper_id", "journal_id")
    links = paper_topics.select("paper_id", F.col("field_of_study_id").alias("topic_id")).distinct()
    shares = score_share(kept.join(links, "paper_id"), "journal_id", "topic_id")
    return shares.select(
        "journal_id", "topic_id", F.col("papers").cast("bigint"), F.col("score_sum").cast("double"), "share"
    )


def venue_topic_profile(spark: SparkSession, folder: str) -> DataFrame:
    return venue_topic_profile_of(read_table(spark, folder, "papers"), read_table(spark, folder, "paper_topics"))


def write_venue_topic_profile(df: DataFrame, path: str) -> None:
    """Export the profile as one comma-separated file with a header."""
    df.repartition(1).write.option("header", True).csv(path)


VENUE_TOPIC_PROFILE_SQL = """
WITH p AS (
  SELECT paper_id, journal_id,
         row_number() OVER (PARTITION BY journal_id ORDER BY mag_rank, paper_id) AS r1,
         row_number() OVER (PARTITION BY journal_id ORDER BY pub_year DESC NULLS LAST, paper_id) AS r2,
         count(*) OVER (PARTITION BY journal_id) AS n
  FROM papers WHERE journal_id IS NOT NULL),
k AS (SELECT paper_id, journal_id FROM p WHERE r1 <= 0.2 * n OR r2 <= 0.2 * n),
l AS (SELECT DISTINCT paper_id, field_of_study_id FROM paper_topics),
c AS (SELECT k.journal_id, l.field_of_study_id AS topic_id, count(*) AS papers
      FROM k JOIN l USING (paper_id) GROUP BY 1, 2)
SELECT journal_id, topic_id, papers, CAST(papers AS DOUBLE) AS score_sum,
       papers / sum(papers) OVER (PARTITION BY journal_id) AS share
FROM c
"""


# --------------------------------------------------------------------------- simple counts

def output_by_year_type(spark: SparkSession, folder: str) -> DataFrame:
    """Non-patent papers per year and document type after 2011 (null types excluded)."""
    papers = read_table(spark, folder, "papers")
    return (
        papers.filter((F.col("pub_year") > 2011) & (F.col("doc_type") != "Patent"))
        .groupBy("pub_year", "doc_type")
        .agg(F.count(F.lit(1)).alias("papers"))
    )


OUTPUT_BY_YEAR_TYPE_SQL = """
SELECT pub_year, doc_type, count(*) AS papers FROM papers
WHERE pub_year > 2011 AND doc_type <> 'Patent' GROUP BY 1, 2
"""


def publisher_volumes(spark: SparkSession, folder: str) -> DataFrame:
    """Papers per exact publisher name with the first and last publication year."""
    papers = read_table(spark, folder, "papers")
    return (
        papers.filter(F.col("publisher_name").isNotNull())
        .groupBy("publisher_name")
        .agg(
            F.count(F.lit(1)).alias("papers"),
            F.min("pub_year").alias("first_year"),
            F.max("pub_year").alias("last_year"),
        )
    )


PUBLISHER_VOLUMES_SQL = """
SELECT publisher_name, count(*) AS papers, min(pub_year) AS first_year, max(pub_year) AS last_year
FROM papers WHERE publisher_name IS NOT NULL GROUP BY 1
"""


def references_by_citing_type(spark: SparkSession, folder: str) -> DataFrame:
    """Reference edges per citing document type, with citing papers and dangling edges.

    Edges are first reduced to counts per (citing type, cited id) so that the
    few papers cited from everywhere collapse map-side before the dangling
    check joins them to the paper ids.
    """
    papers = read_table(spark, folder, "papers").select("paper_id", "doc_type")
    edges = distinct_refs(spark, folder).join(papers, "paper_id")
    per_type = edges.groupBy("doc_type").agg(
        F.count(F.lit(1)).alias("refs"), F.count_distinct("paper_id").alias("citing_papers")
    )
    per_cited = edges.groupBy("doc_type", "paper_reference_id").agg(F.count(F.lit(1)).alias("n"))
    known = papers.select(F.col("paper_id").alias("paper_reference_id"))
    dangling = (
        per_cited.join(known, "paper_reference_id", "left_anti")
        .groupBy("doc_type")
        .agg(F.sum("n").alias("dangling"))
    )
    return (
        per_type.alias("t")
        .join(dangling.alias("d"), F.col("t.doc_type").eqNullSafe(F.col("d.doc_type")), "left")
        .select(
            F.col("t.doc_type").alias("doc_type"),
            "refs",
            "citing_papers",
            F.coalesce(F.col("dangling"), F.lit(0)).cast("bigint").alias("dangling"),
        )
    )


REFERENCES_BY_CITING_TYPE_SQL = """
WITH r AS (SELECT DISTINCT paper_id, paper_reference_id FROM paper_refs),
e AS (SELECT r.*, p.doc_type FROM r JOIN papers p USING (paper_id))
SELECT doc_type, count(*) AS refs, count(DISTINCT paper_id) AS citing_papers,
       CAST(sum(CASE WHEN paper_reference_id NOT IN (SELECT paper_id FROM papers) THEN 1 ELSE 0 END) AS BIGINT) AS dangling
FROM e GROUP BY doc_type
"""


def zero_score_topic_links(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-score paper-topic links per topic level: links, papers and topics."""
    links = (
        read_table(spark, folder, "paper_topics")
        .filter(F.col("score") == 0)
        .select("paper_id", "field_of_study_id", "score")
        .distinct()
    )
    topics = read_table(spark, folder, "topics").select("field_of_study_id", "level")
    return (
        links.join(topics, "field_of_study_id")
        .groupBy("level")
        .agg(
            F.count(F.lit(1)).alias("links"),
            F.count_distinct("paper_id").alias("papers"),
            F.count_distinct("field_of_study_id").alias("topics"),
        )
    )


ZERO_SCORE_TOPIC_LINKS_SQL = """
WITH l AS (SELECT DISTINCT paper_id, field_of_study_id, score FROM paper_topics WHERE score = 0)
SELECT t.level, count(*) AS links, count(DISTINCT l.paper_id) AS papers, count(DISTINCT l.field_of_study_id) AS topics
FROM l JOIN topics t USING (field_of_study_id) GROUP BY t.level
"""


def citation_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many cited papers fall in each citation-count bucket, empty buckets included."""
    per_cited = distinct_refs(spark, folder).groupBy("paper_reference_id").agg(F.count(F.lit(1)).alias("cited"))
    return histogram(per_cited, "cited", CITATION_HISTOGRAM_EDGES, label="cited_papers")


CITATION_HISTOGRAM_SQL = """
WITH e(lo, hi, i) AS (SELECT * FROM (VALUES
  (-1.7976931348623157e308, 1.0, 0), (1, 2, 1), (2, 3, 2), (3, 4, 3), (4, 10, 4), (10, 20, 5), (20, 30, 6),
  (30, 40, 7), (40, 50, 8), (50, 100, 9), (100, 150, 10), (150, 200, 11), (200, 250, 12), (250, 300, 13),
  (300, 350, 14), (350, 400, 15), (400, 450, 16), (450, 500, 17), (500, 1000, 18), (1000, 2000, 19),
  (2000, 5000, 20), (5000, 1.7976931348623157e308, 21))),
c AS (SELECT paper_reference_id, count(*) AS n FROM (SELECT DISTINCT paper_id, paper_reference_id FROM paper_refs) GROUP BY 1)
SELECT CAST(e.lo AS DOUBLE) AS "from", CAST(e.hi AS DOUBLE) AS "to",
       CAST(count(c.n) AS BIGINT) AS cited_papers
FROM e LEFT JOIN c ON c.n >= e.lo AND (c.n < e.hi OR (e.i = 21 AND c.n <= e.hi))
GROUP BY e.lo, e.hi
"""


def id_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and exact distinct counts of the authorship id and name columns."""
    pa = read_table(spark, folder, "paper_authors")
    return distinct_profile(
        pa,
        {"papers": "paper_id", "authors": "author_id", "affiliations": "affiliation_id", "names": "original_author"},
    )


ID_PROFILE_SQL = """
SELECT count(*) AS rows, count(DISTINCT paper_id) AS papers, count(DISTINCT author_id) AS authors,
       count(DISTINCT affiliation_id) AS affiliations, count(DISTINCT original_author) AS names
FROM paper_authors
"""


def approx_id_profile(spark: SparkSession, folder: str, rsd: float = 0.015) -> DataFrame:
    """Distinct counts estimated with HyperLogLog++ in one pass (relative standard deviation ``rsd``).

    The default keeps the 5% error bound above three standard deviations while
    the sketches stay small enough to merge quickly.
    """
    pa = read_table(spark, folder, "paper_authors")
    return distinct_profile(
        pa,
        {"papers": "paper_id", "authors": "author_id", "affiliations": "affiliation_id", "names": "original_author"},
        approximate=True,
        rsd=rsd,
    )


def citation_degree_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Least, greatest and mean references made and received over all graph papers."""
    papers = read_table(spark, folder, "papers").select("paper_id")
    refs = distinct_refs(spark, folder)
    out_deg = refs.groupBy("paper_id").agg(F.count(F.lit(1)).alias("out_degree"))
    in_deg = refs.groupBy(F.col("paper_reference_id").alias("paper_id")).agg(F.count(F.lit(1)).alias("in_degree"))
    degrees = papers.join(out_deg, "paper_id", "left").join(in_deg, "paper_id", "left").select(
        F.coalesce("out_degree", F.lit(0)).alias("o"), F.coalesce("in_degree", F.lit(0)).alias("i")
    )
    return degrees.agg(
        F.min("o").cast("bigint").alias("min_out"),
        F.max("o").cast("bigint").alias("max_out"),
        F.avg("o").alias("mean_out"),
        F.min("i").cast("bigint").alias("min_in"),
        F.max("i").cast("bigint").alias("max_in"),
        F.avg("i").alias("mean_in"),
    )


CITATION_DEGREE_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT paper_id, paper_reference_id FROM paper_refs),
o AS (SELECT paper_id, count(*) AS d FROM r GROUP BY 1),
i AS (SELECT paper_reference_id AS paper_id, count(*) AS d FROM r GROUP BY 1),
g AS (SELECT coalesce(o.d, 0) AS o, coalesce(i.d, 0) AS i FROM papers p LEFT JOIN o USING (paper_id) LEFT JOIN i USING (paper_id))
SELECT CAST(min(o) AS BIGINT) AS min_out, CAST(max(o) AS BIGINT) AS max_out, avg(o) AS mean_out,
       CAST(min(i) AS BIGINT) AS min_in, CAST(max(i) AS BIGINT) AS max_in, avg(i) AS mean_in FROM g
"""


def top_cited_in_band(spark: SparkSession, folder: str, lo: int = 100, hi: int = 500, k: int = 100) -> DataFrame:
    """The k most cited papers with lo < citation_count < hi, ties by smaller id."""
    papers = read_table(spark, folder, "papers").select("paper_id", "citation_count")
    band = papers.filter((F.col("citation_count") > lo) & (F.col("citation_count") < hi))
    order = [F.col("citation_count").desc(), F.col("paper_id").asc()]
    return top_k(band, order, k, position="position").select(
        "paper_id", "citation_count", F.col("position").cast("int")
    )


TOP_CITED_IN_BAND_SQL = """
SELECT paper_id, citation_count, CAST(position AS INTEGER) AS position FROM (
  SELECT paper_id, citation_count, row_number() OVER (ORDER BY citation_count DESC, paper_id) AS position
  FROM papers WHERE citation_count > 100 AND citation_count < 500) WHERE position <= 100
"""


def topic_year_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Each level-0 topic's share of the year's papers linked to any level-0 topic."""
    papers = read_table(spark, folder, "papers").filter(F.col("pub_year").isNotNull()).select("paper_id", "pub_year")
    broad = (
        read_table(spark, folder, "topics").filter(F.col("level") == 0).select(F.col("field_of_study_id"))
    )
    links = read_table(spark, folder, "paper_topics").select("paper_id", "field_of_study_id").join(
        broad, "field_of_study_id", "left_semi"
    ).distinct()
    linked = links.join(papers, "paper_id")
    per_topic = linked.groupBy(F.col("field_of_study_id").alias("topic_id"), "pub_year").agg(
        F.count(F.lit(1)).alias("papers")
    )
    per_year = linked.groupBy("pub_year").agg(F.count_distinct("paper_id").alias("__year_papers"))
    return per_topic.join(per_year, "pub_year").select(
        "topic_id", "pub_year", "papers", (F.col("papers") / F.col("__year_papers")).alias("share")
    )


TOPIC_YEAR_TRENDS_SQL = """
WITH l AS (SELECT DISTINCT pt.paper_id, pt.field_of_study_id FROM paper_topics pt
           JOIN topics t ON t.field_of_study_id = pt.field_of_study_id AND t.level = 0),
x AS (SELECT l.*, p.pub_year FROM l JOIN papers p USING (paper_id) WHERE p.pub_year IS NOT NULL),
y AS (SELECT pub_year, count(DISTINCT paper_id) AS n FROM x GROUP BY 1)
SELECT field_of_study_id AS topic_id, x.pub_year, count(*) AS papers, count(*) / max(y.n) AS share
FROM x JOIN y USING (pub_year) GROUP BY 1, 2
"""


def institution_output(spark: SparkSession, folder: str) -> DataFrame:
    """Papers, authors and citations credited to each affiliation id through authorships."""
    pa = read_table(spark, folder, "paper_authors").filter(F.col("affiliation_id").isNotNull())
    papers = read_table(spark, folder, "papers").select("paper_id", "citation_count")
    counts = pa.groupBy("affiliation_id").agg(
        F.count_distinct("paper_id").alias("papers"), F.count_distinct("author_id").alias("authors")
    )
    citations = (
        pa.select("affiliation_id", "paper_id")
        .distinct()
        .join(papers, "paper_id")
        .groupBy("affiliation_id")
        .agg(F.sum(F.coalesce("citation_count", F.lit(0))).alias("citations"))
    )
    names = (
        read_table(spark, folder, "institutions")
        .filter(F.col("mag_id").isNotNull() & F.col("name").isNotNull())
        .groupBy(F.col("mag_id").alias("affiliation_id"))
        .agg(F.min("name").alias("name"))
    )
    return (
        counts.join(citations, "affiliation_id", "left")
        .join(names, "affiliation_id", "left")
        .select(
            "affiliation_id",
            "name",
            "papers",
            "authors",
            F.coalesce("citations", F.lit(0)).cast("bigint").alias("citations"),
        )
    )


INSTITUTION_OUTPUT_SQL = """
WITH a AS (SELECT * FROM paper_authors WHERE affiliation_id IS NOT NULL),
c AS (SELECT affiliation_id, count(DISTINCT paper_id) AS papers, count(DISTINCT author_id) AS authors FROM a GROUP BY 1),
z AS (SELECT d.affiliation_id, sum(coalesce(p.citation_count, 0)) AS citations
      FROM (SELECT DISTINCT affiliation_id, paper_id FROM a) d JOIN papers p USING (paper_id) GROUP BY 1),
n AS (SELECT mag_id AS affiliation_id, min(name) AS name FROM institutions WHERE mag_id IS NOT NULL GROUP BY 1)
SELECT c.affiliation_id, n.name, c.papers, c.authors, CAST(coalesce(z.citations, 0) AS BIGINT) AS citations
FROM c LEFT JOIN z USING (affiliation_id) LEFT JOIN n USING (affiliation_id)
"""


def approx_citation_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Per-journal citation count quantiles (median, 90th, 99th) from a mergeable sketch."""
    papers = read_table(spark, folder, "papers").filter(
        F.col("journal_id").isNotNull() & F.col("citation_count").isNotNull()
    )
    q = F.percentile_approx("citation_count", [0.5, 0.9, 0.99], accuracy)
    return (
        papers.groupBy("journal_id")
        .agg(F.count(F.lit(1)).alias("papers"), q.alias("__q"))
        .select(
            "journal_id",
            "papers",
            F.col("__q")[0].cast("bigint").alias("q50"),
            F.col("__q")[1].cast("bigint").alias("q90"),
            F.col("__q")[2].cast("bigint").alias("q99"),
        )
    )


def paper_topic_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Each paper's linked topic ids split into level 0, level 1 and deeper, plus topic names."""
    topics = (
        read_table(spark, folder, "topics").select("field_of_study_id", "level", "normalized_name")
    )
    links = read_table(spark, folder, "paper_topics").select("paper_id", "field_of_study_id").distinct()
    joined = links.join(topics, "field_of_study_id")
    fos = F.col("field_of_study_id")
    return joined.groupBy("paper_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("level") == 0, fos))).alias("level0"),
        F.array_sort(F.collect_set(F.when(F.col("level") == 1, fos))).alias("level1"),
        F.array_sort(F.collect_set(F.when(F.col("level") >= 2, fos))).alias("deeper"),
        F.array_sort(F.collect_set("normalized_name")).alias("names"),
    )


PAPER_TOPIC_LEVELS_SQL = """
WITH j AS (SELECT DISTINCT pt.paper_id, pt.field_of_study_id AS f, t.level, t.normalized_name
           FROM paper_topics pt JOIN topics t USING (field_of_study_id))
SELECT paper_id,
       coalesce(list_sort(list_distinct(list(f) FILTER (WHERE level = 0))), []) AS level0,
       coalesce(list_sort(list_distinct(list(f) FILTER (WHERE level = 1))), []) AS level1,
       coalesce(list_sort(list_distinct(list(f) FILTER (WHERE level >= 2))), []) AS deeper,
       list_sort(list_distinct(list(normalized_name))) AS names
FROM j GROUP BY paper_id
"""


def s2_mag_links(spark: SparkSession, folder: str) -> DataFrame:
    """(corpusid, mag_id, doi) of the second source with the MAG id as a number."""
    s2 = read_table(spark, folder, "s2_papers")
    return s2.select(
        "corpusid",
        digits_to_long(F.col("externalids.MAG")).alias("mag_id"),
        F.col("externalids.DOI").alias("s2_doi_raw"),
    )


def papers_without_s2(spark: SparkSession, folder: str) -> DataFrame:
    """Graph papers that no second-source record names by MAG id."""
    papers = read_table(spark, folder, "papers").select("paper_id", "pub_year", "doc_type")
    mags = s2_mag_links(spark, folder).filter(F.col("mag_id").isNotNull()).select(F.col("mag_id").alias("paper_id"))
    return papers.join(mags, "paper_id", "left_anti")


def conflicting_dois(spark: SparkSession, folder: str) -> DataFrame:
    """Graph papers whose MAG-linked second-source record carries a different DOI."""
    papers = read_table(spark, folder, "papers").select("paper_id", clean_doi("doi").alias("graph_doi"))
    s2 = s2_mag_links(spark, folder).select(
        F.col("mag_id").alias("paper_id"), "corpusid", clean_doi("s2_doi_raw").alias("s2_doi")
    )
    return (
        papers.filter(F.col("graph_doi").isNotNull())
        .join(s2.filter(F.col("s2_doi").isNotNull() & F.col("paper_id").isNotNull()), "paper_id")
        .filter(F.col("graph_doi") != F.col("s2_doi"))
        .select("paper_id", "corpusid", "graph_doi", "s2_doi")
        .distinct()
    )


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Keys occurring more than once in sources that should hold one record per key."""
    checks = [
        ("works", "id"),
        ("s2_papers", "corpusid"),
        ("abstracts", "paper_id"),
        ("institutions", "grid_id"),
        ("institutions", "ringgold_id"),
    ]
    result = None
    for table, column in checks:
        part = duplicate_key_rows(read_table(spark, folder, table).select(column), column, f"{table}.{column}")
        result = part if result is None else result.unionByName(part)
    return result


DUPLICATE_KEYS_SQL = """
SELECT 'works.id' AS source, id AS key, count(*) AS occurrences FROM works WHERE id IS NOT NULL AND id <> '' GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 's2_papers.corpusid', CAST(corpusid AS VARCHAR), count(*) FROM s2_papers WHERE corpusid IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'abstracts.paper_id', CAST(paper_id AS VARCHAR), count(*) FROM abstracts WHERE paper_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'institutions.grid_id', grid_id, count(*) FROM institutions WHERE grid_id IS NOT NULL AND grid_id <> '' GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'institutions.ringgold_id', ringgold_id, count(*) FROM institutions WHERE ringgold_id IS NOT NULL AND ringgold_id <> '' GROUP BY 2 HAVING count(*) > 1
"""

PAPERS_WITHOUT_S2_SQL = """
SELECT paper_id, pub_year, doc_type FROM papers
WHERE paper_id NOT IN (SELECT CAST(externalids.MAG AS BIGINT) FROM s2_papers
                       WHERE regexp_full_match(externalids.MAG, '[0-9]+'))
"""

CONFLICTING_DOIS_SQL = """
WITH s AS (SELECT corpusid, CAST(externalids.MAG AS BIGINT) AS paper_id, nullif(lower(trim(externalids.DOI)), '') AS s2_doi
           FROM s2_papers WHERE regexp_full_match(externalids.MAG, '[0-9]+')),
p AS (SELECT paper_id, nullif(lower(trim(doi)), '') AS graph_doi FROM papers)
SELECT DISTINCT p.paper_id, s.corpusid, p.graph_doi, s.s2_doi FROM p JOIN s USING (paper_id)
WHERE p.graph_doi IS NOT NULL AND s.s2_doi IS NOT NULL AND p.graph_doi <> s.s2_doi
"""


"""Career profiles of graph authors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeweave.operators.pairs import blocked_pairs
from citeweave.session import cut_lineage
from citeweave.sources.tables import read_table


def h_indexes(papers: DataFrame) -> DataFrame:
    """The h-index of each ``author_id`` from one row per paper with its ``citations``.

    Papers are first counted per citation number, so an author's running count needs
    one row per different number, not one per paper.
    """
    levels = papers.groupBy("author_id", "citations").agg(F.count(F.lit(1)).alias("papers"))
    at_least = F.sum("papers").over(Window.partitionBy("author_id").orderBy(F.desc("citations")))
    reached = levels.select("author_id", F.least("citations", at_least).alias("h"))
    return reached.groupBy("author_id").agg(F.max(F.greatest("h", F.lit(0))).alias("h_index"))


def coauthor_counts(authorships: DataFrame) -> DataFrame:
    """How many different other authors each ``author_id`` shares a ``paper_id`` with; authors without any are left out."""
    pairs = blocked_pairs(authorships.select("paper_id", "author_id").distinct(), "paper_id", ["author_id"])
    met = pairs.select("author_id_a", "author_id_b").distinct()
    both = met.select(F.explode(F.array("author_id_a", "author_id_b")).alias("author_id"))
    return both.groupBy("author_id").agg(F.count(F.lit(1)).alias("coauthors"))


def author_profiles_of(authorships: DataFrame, papers: DataFrame) -> DataFrame:
    """One row per author: name, papers, citations, h-index, active years, co-authors and institutions.

    Only papers found in ``papers`` count, each once, however many authorship rows name
    it.  The name is the spelling on most of an author's papers.
    """
    known = papers.select("paper_id", F.coalesce("citation_count", F.lit(0)).alias("citations"), "pub_year")
    rows = cut_lineage(authorships.select("paper_id", "author_id", "original_author", "affiliation_id").distinct().join(known, "paper_id"))
    works = rows.select("author_id", "paper_id", "citations", "pub_year").distinct()
    totals = works.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("papers"), F.sum("citations").alias("citations"), F.min("pub_year").alias("first_year"), F.max("pub_year").alias("last_year")
    )
    spellings = rows.filter(F.col("original_author").isNotNull()).select("author_id", "original_author", "paper_id").distinct()
    names = (
        spellings.groupBy("author_id", "original_author")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("author_id")
        .agg(F.min_by("original_author", F.struct(-F.col("n"), F.col("original_author"))).alias("name"))
    )
    affiliations = rows.groupBy("author_id").agg(F.array_sort(F.collect_set("affiliation_id")).alias("affiliation_ids"))
    joined = totals.join(h_indexes(works), "author_id").join(affiliations, "author_id")
    joined = joined.join(names, "author_id", "left").join(coauthor_counts(rows), "author_id", "left")
    return joined.select(
        "author_id", "name", "papers", "citations", "h_index", "first_year", "last_year", F.coalesce("coauthors", F.lit(0)).alias("coauthors"), "affiliation_ids"
    )


def author_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Career profile of every author of the graph."""
    return author_profiles_of(read_table(spark, folder, "paper_authors"), read_table(spark, folder, "papers"))


AUTHOR_PROFILES_SQL = """
WITH r AS (SELECT DISTINCT author_id, paper_id, original_author, affiliation_id, coalesce(citation_count, 0) AS c, pub_year
           FROM paper_authors JOIN papers USING (paper_id)),
w AS (SELECT DISTINCT author_id, paper_id, c, pub_year FROM r),
ranked AS (SELECT author_id, c, row_number() OVER (PARTITION BY author_id ORDER BY c DESC) AS place FROM w),
h AS (SELECT author_id, count(*) FILTER (WHERE c >= place) AS h_index FROM ranked GROUP BY 1),
spelled AS (SELECT author_id, original_author, count(DISTINCT paper_id) AS n FROM r GROUP BY 1, 2),
named AS (SELECT author_id, original_author AS name FROM spelled
          QUALIFY row_number() OVER (PARTITION BY author_id ORDER BY n DESC, original_author) = 1),
met AS (SELECT a.author_id, count(DISTINCT b.author_id) AS coauthors
        FROM w a JOIN w b ON a.paper_id = b.paper_id AND a.author_id <> b.author_id GROUP BY 1)
SELECT author_id, any_value(name) AS name, count(DISTINCT paper_id) AS papers,
       (SELECT sum(c) FROM w WHERE w.author_id = r.author_id) AS citations, any_value(h_index) AS h_index,
       min(pub_year) AS first_year, max(pub_year) AS last_year, coalesce(any_value(coauthors), 0) AS coauthors,
       coalesce(list_sort(list(DISTINCT affiliation_id) FILTER (WHERE affiliation_id IS NOT NULL)), []) AS affiliation_ids
FROM r JOIN h USING (author_id) JOIN named USING (author_id) LEFT JOIN met USING (author_id) GROUP BY author_id
"""

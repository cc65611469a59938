"""Author signatures: one row per author on one paper, the grain of person linkage.

Signatures from the three sources carry the same name keys (``norm_name``,
``short_name``) so that they can be blocked on a paper key and compared with
the name rules in ``citeweave.plans.linkage``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.functions.ids import bare_doi, bare_id, clean_doi, digits_to_long
from citeweave.functions.names import with_name_keys
from citeweave.functions.similarity import char_jaccard, jaro_winkler, levenshtein, soundex_equal
from citeweave.operators.pairs import blocked_pairs
from citeweave.operators.sequences import rollup_runs
from citeweave.plans.works import current_works, read_works, s2_fields, s2_records
from citeweave.sources.tables import read_table

# Signature-count bands for short-name blocks: lower bounds; the last band is open.
BLOCK_SIZE_BANDS = (1, 1000, 10000, 50000, 100000, 200000)

def _empty_longs():
    return F.array().cast("array<bigint>")


def _empty_strings():
    return F.array().cast("array<string>")


def name_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised and short name keys of every distinct raw author name."""
    names = read_table(spark, folder, "paper_authors").select(F.col("original_author").alias("name"))
    names = names.filter(F.col("name").isNotNull()).distinct()
    return with_name_keys(names, "name")


# --------------------------------------------------------------------------- graph signatures


def topic_levels_by_paper(spark: SparkSession, folder: str) -> DataFrame:
    topics = read_table(spark, folder, "topics").select("field_of_study_id", "level")
    links = read_table(spark, folder, "paper_topics").select("paper_id", "field_of_study_id").distinct()
    fos = F.col("field_of_study_id")
    return links.join(topics, "field_of_study_id").groupBy("paper_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("level") == 0, fos))).alias("fos_level0"),
        F.array_sort(F.collect_set(F.when(F.col("level") == 1, fos))).alias("fos_level1"),
        F.array_sort(F.collect_set(F.when(F.col("level") >= 2, fos))).alias("fos_deeper"),
    )


def mag_signatures_of(spark: SparkSession, folder: str, with_topics: bool = True) -> DataFrame:
    papers = read_table(spark, folder, "papers").select("paper_id", F.lower(F.trim("doi")).alias("doi"))
    pa = read_table(spark, folder, "paper_authors").select(
        "paper_id", "author_id", "affiliation_id", "original_author"
    ).join(papers.select("paper_id"), "paper_id", "left_semi")
    pairs = pa.groupBy("paper_id", "author_id").agg(
        F.min("original_author").alias("name"),
        F.array_sort(F.collect_set("affiliation_id")).alias("affiliation_ids"),
    )
    authors = pa.groupBy("paper_id").agg(F.collect_set("author_id").alias("__authors"))
    sigs = (
        pairs.join(authors, "paper_id")
        .withColumn("coauthor_ids", F.array_sort(F.array_remove("__authors", F.col("author_id"))))
        .drop("__authors")
        .join(papers, "paper_id")
    )
    sigs = with_name_keys(sigs, "name")
    cols = ["paper_id", "author_id", "name", "norm_name", "short_name", "doi", "affiliation_ids", "coauthor_ids"]
    if not with_topics:
        return sigs.select(*cols)
    levels = topic_levels_by_paper(spark, folder)
    return sigs.join(levels, "paper_id", "left").select(
        *cols,
        *[F.coalesce(c, _empty_longs()).alias(c) for c in ("fos_level0", "fos_level1", "fos_deeper")],
    )


def mag_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """One signature per distinct (paper, author) of the graph with name keys, affiliations,
    co-authors and topics by level."""
    return mag_signatures_of(spark, folder)


# --------------------------------------------------------------------------- second-source signatures


def s2_signatures_of(s2: DataFrame) -> DataFrame:
    papers = s2_records(
        s2,
        "authors",
        digits_to_long(F.col("externalids.MAG")).alias("mag_id"),
        clean_doi("externalids.DOI").alias("doi"),
        "year",
        s2_fields().alias("fields"),
    )
    exploded = papers.select(
        "corpusid", "mag_id", "doi", "year", "fields", F.posexplode("authors").alias("author_index", "a")
    ).select(
        "corpusid",
        F.col("author_index").cast("int"),
        F.col("a.authorId").alias("author_id"),
        F.col("a.name").alias("name"),
        "mag_id",
        "doi",
        "year",
        "fields",
    )
    return with_name_keys(exploded, "name").select(
        "corpusid", "author_index", "author_id", "name", "norm_name", "short_name", "mag_id", "doi", "year", "fields"
    )


def s2_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """One signature per second-source paper and listed author."""
    return s2_signatures_of(read_table(spark, folder, "s2_papers"))


# --------------------------------------------------------------------------- works signatures


def openalex_signatures_of(works: DataFrame) -> DataFrame:
    cur = current_works(works.select("id", "doi", "ids", "concepts", "authorships", "updated_date"))
    return works_signature_rows(cur)


def works_signature_rows(works: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Explode works into one signature per authorship (no version selection)."""
    concepts = F.coalesce(F.col("concepts"), F.array())
    base = works.select(
        bare_id("id").alias("work_id"),
        bare_doi("doi").alias("doi"),
        F.col("ids.mag").alias("mag_id"),
        F.transform(F.coalesce("authorships", F.array()), lambda a: bare_id(a["author"]["id"])).alias("coauthor_ids"),
        F.transform(F.filter(concepts, lambda c: c["level"] == 0), lambda c: c["display_name"]).alias(
            "concepts_level0"
        ),
        F.transform(F.filter(concepts, lambda c: c["level"] == 1), lambda c: c["display_name"]).alias(
            "concepts_level1"
        ),
        *extra,
        F.posexplode("authorships").alias("author_position_index", "a"),
    )
    sigs = base.select(
        "work_id",
        F.col("author_position_index").cast("int"),
        bare_id(F.col("a.author.id")).alias("author_id"),
        F.col("a.author.display_name").alias("name"),
        bare_id(F.col("a.author.orcid")).alias("orcid"),
        "doi",
        "mag_id",
        F.transform(F.coalesce(F.col("a.institutions"), F.array()), lambda i: bare_id(i["id"])).alias(
            "institution_ids"
        ),
        "coauthor_ids",
        "concepts_level0",
        "concepts_level1",
        *extra,
    )
    return with_name_keys(sigs, "name").select(
        "work_id",
        "author_position_index",
        "author_id",
        "name",
        "norm_name",
        "short_name",
        "orcid",
        "doi",
        "mag_id",
        F.coalesce("institution_ids", _empty_strings()).alias("institution_ids"),
        F.coalesce("coauthor_ids", _empty_strings()).alias("coauthor_ids"),
        F.coalesce("concepts_level0", _empty_strings()).alias("concepts_level0"),
        F.coalesce("concepts_level1", _empty_strings()).alias("concepts_level1"),
        *extra,
    )


def openalex_signatures(spark: SparkSession, folder: str) -> DataFrame:
    """One signature per current work and authorship with bare ids and level 0/1 concepts."""
    return openalex_signatures_of(read_works(spark, folder))


def write_signatures(df: DataFrame, path: str) -> None:
    df.write.parquet(path)


# --------------------------------------------------------------------------- name agreement


def name_measures(df: DataFrame, a: str, b: str) -> DataFrame:
    """Add lev, jw, sdx_equal and jaccard comparing two normalised-name columns."""
    return (
        df.withColumn("lev", levenshtein(a, b))
        .withColumn("jw", jaro_winkler(a, b))
        .withColumn("sdx_equal", soundex_equal(a, b))
        .withColumn("jaccard", char_jaccard(a, b))
    )


def name_pair_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Name agreement between graph and second-source authors of the same paper."""
    mag = (
        read_table(spark, folder, "paper_authors")
        .select("paper_id", F.col("original_author").alias("mag_name"))
        .filter(F.col("mag_name").isNotNull())
        .distinct()
    )
    s2 = read_table(spark, folder, "s2_papers").select(
        digits_to_long(F.col("externalids.MAG")).alias("paper_id"), F.explode("authors").alias("a")
    )
    s2 = s2.select("paper_id", F.col("a.name").alias("s2_name")).filter(
        F.col("paper_id").isNotNull() & F.col("s2_name").isNotNull()
    ).distinct()
    pairs = mag.join(s2, "paper_id")
    pairs = with_name_keys(pairs, "mag_name", "__na", "__sa")
    pairs = with_name_keys(pairs.drop("__sa"), "s2_name", "__nb", "__sb").drop("__sb")
    return name_measures(pairs, "__na", "__nb").select(
        "paper_id", "mag_name", "s2_name", F.col("lev").cast("int"), "jw", "sdx_equal", "jaccard"
    )


# --------------------------------------------------------------------------- blocks, runs and co-authors


def block_sizes(signatures: DataFrame, bands=BLOCK_SIZE_BANDS) -> DataFrame:
    """Number of short-name blocks, and their signatures, in each size band (empty bands included)."""
    sizes = signatures.filter(F.col("short_name").isNotNull()).groupBy("short_name").agg(
        F.count(F.lit(1)).alias("size")
    )
    band = None
    for lo in reversed(bands):
        band = F.when(F.col("size") >= lo, F.lit(lo)) if band is None else band.when(F.col("size") >= lo, F.lit(lo))
    per_band = sizes.select(band.alias("lo"), "size").groupBy("lo").agg(
        F.count(F.lit(1)).alias("blocks"), F.sum("size").alias("signatures")
    )
    his = list(bands[1:]) + [None]
    frame = signatures.sparkSession.createDataFrame(list(zip(bands, his)), "lo bigint, hi bigint")
    return frame.join(F.broadcast(per_band), "lo", "left").select(
        "lo",
        "hi",
        F.coalesce("blocks", F.lit(0)).cast("bigint").alias("blocks"),
        F.coalesce("signatures", F.lit(0)).cast("bigint").alias("signatures"),
    )


def name_block_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Short-name block size profile of the graph signatures."""
    return block_sizes(mag_signatures_of(spark, folder, with_topics=False))


def author_affiliation_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Career stints: each author's chronological papers collapsed into runs at one affiliation."""
    papers = read_table(spark, folder, "papers").select("paper_id", "pub_year")
    rows = (
        read_table(spark, folder, "paper_authors")
        .select("author_id", "paper_id", "original_affiliation")
        .filter(F.col("original_affiliation").isNotNull())
        .distinct()
        .join(papers, "paper_id")
    )
    runs = rollup_runs(
        rows,
        ["author_id"],
        [F.col("pub_year").asc(), F.col("paper_id").asc(), F.col("original_affiliation").asc()],
        label="original_affiliation",
        first_value="pub_year",
    )
    return runs.select(
        "author_id",
        "run_index",
        F.col("original_affiliation").alias("affiliation"),
        F.col("rows").alias("papers"),
        F.col("first_pub_year").alias("first_year"),
        F.col("last_pub_year").alias("last_year"),
    )


AUTHOR_AFFILIATION_RUNS_SQL = """
WITH r AS (SELECT DISTINCT a.author_id, a.paper_id, a.original_affiliation, p.pub_year
           FROM paper_authors a JOIN papers p USING (paper_id) WHERE a.original_affiliation IS NOT NULL),
o AS (SELECT *, lag(lower(original_affiliation)) OVER w AS prev,
             row_number() OVER w AS pos
      FROM r WINDOW w AS (PARTITION BY author_id ORDER BY pub_year, paper_id, original_affiliation)),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR prev <> lower(original_affiliation) THEN 1 ELSE 0 END)
                OVER (PARTITION BY author_id ORDER BY pos) AS run_index FROM o)
SELECT author_id, CAST(run_index AS INTEGER) AS run_index, arg_min(original_affiliation, pos) AS affiliation,
       count(*) AS papers, CAST(min(pub_year) AS INTEGER) AS first_year, CAST(max(pub_year) AS INTEGER) AS last_year
FROM s GROUP BY author_id, run_index
"""


def coauthor_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Every unordered pair of authors sharing a paper, with the number of shared papers.

    Author pairs of one paper come from the tiled pair operator, so a paper
    with a very long author list is spread over several tasks; pair counts
    then combine map-side before the shuffle on (author_a, author_b).
    """
    pa = read_table(spark, folder, "paper_authors").select("paper_id", "author_id").distinct()
    pairs = blocked_pairs(pa, "paper_id", ["author_id"])
    return pairs.groupBy(F.col("author_id_a").alias("author_a"), F.col("author_id_b").alias("author_b")).agg(
        F.count(F.lit(1)).alias("shared_papers")
    )


COAUTHOR_EDGES_SQL = """
WITH pa AS (SELECT DISTINCT paper_id, author_id FROM paper_authors)
SELECT a.author_id AS author_a, b.author_id AS author_b, count(*) AS shared_papers
FROM pa a JOIN pa b ON a.paper_id = b.paper_id AND a.author_id < b.author_id GROUP BY 1, 2
"""


def write_signature_table(df: DataFrame, out_dir: str, name: str) -> str:
    path = os.path.join(out_dir, name)
    df.write.parquet(path)
    return path

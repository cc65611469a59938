"""One catalogue of papers over the graph, the works snapshot and the second paper source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.functions.ids import bare_id, comparable_doi, digits_to_long
from citeweave.operators.graph import connected_components
from citeweave.plans.works import current_works, read_works, s2_records
from citeweave.session import cut_lineage, work_dir
from citeweave.sources.tables import read_table


def source_records(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all three sources in one form, with the MAG id and DOI that identify their paper."""
    papers = read_table(spark, folder, "papers").select("paper_id", "doi", "title", "pub_year")
    works = current_works(read_works(spark, folder).select("id", "updated_date", "ids", "doi", "title", "publication_year"))
    s2 = s2_records(read_table(spark, folder, "s2_papers"), "externalids", "title", "year")

    def record(df: DataFrame, source: int, mag: Column, doi: Column, year: str, **ids: Column) -> DataFrame:
        return df.select(
            F.lit(source).alias("source"),
            *[ids.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in (("paper_id", "bigint"), ("work_id", "string"), ("corpusid", "bigint"))],
            mag.alias("mag_id"),
            comparable_doi(doi).alias("doi"),
            F.when(F.trim("title") != "", F.col("title")).alias("title"),
            F.col(year).cast("bigint").alias("pub_year"),
        )

    return (
        record(papers, 0, F.col("paper_id"), F.col("doi"), "pub_year", paper_id=F.col("paper_id"))
        .unionByName(record(works, 1, F.col("ids.mag"), F.col("doi"), "publication_year", work_id=bare_id("id")))
        .unionByName(record(s2, 2, digits_to_long("externalids.MAG"), F.col("externalids.DOI"), "year", corpusid=F.col("corpusid")))
    )


def united_records(records: DataFrame) -> DataFrame:
    """One row per paper: records that share a MAG id or DOI, directly or through others, are the same paper.

    Components run over the ids, not the records: a record with both ids links them,
    and one with a single id or none needs no link, so copies add no work.
    """
    mag, doi = F.concat(F.lit("mag:"), F.col("mag_id")), F.concat(F.lit("doi:"), F.col("doi"))
    own = F.concat_ws(":", F.lit("record"), "source", "paper_id", "work_id", "corpusid")
    keyed = cut_lineage(records.withColumns({"mag_key": mag, "doi_key": doi}))
    links = keyed.filter("mag_key is not null and doi_key is not null").select(F.col("mag_key").alias("src"), F.col("doi_key").alias("dst"))
    labels = connected_components(links).withColumnRenamed("v", "key")
    grouped = keyed.withColumn("key", F.coalesce("mag_key", "doi_key", own)).join(labels, "key", "left")
    order = F.struct("source", "paper_id", "work_id", "corpusid")

    def first(column: str) -> Column:
        return F.min_by(column, F.when(F.col(column).isNotNull(), order)).alias(column)

    def all_of(column: str, name: str) -> Column:
        return F.array_sort(F.collect_set(column)).alias(name)

    return (
        grouped.groupBy(F.coalesce("label", "key").alias("paper"))
        .agg(all_of("paper_id", "paper_ids"), all_of("work_id", "work_ids"), all_of("corpusid", "corpusids"), all_of("doi", "dois"), first("title"), first("pub_year"))
        .drop("paper")
    )


def write_catalogue(spark: SparkSession, folder: str, path: str) -> None:
    """Write the catalogue of all three sources as Parquet."""
    united_records(source_records(spark, folder)).write.parquet(path)


def unify_papers(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue: one row per real paper with its ids in every source, title and year."""
    path = work_dir(spark, "catalogue")
    write_catalogue(spark, folder, path)
    return spark.read.parquet(path)

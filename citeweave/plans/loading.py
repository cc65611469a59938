"""Loading the whole graph from its delivered text files, with a report of what is wrong with them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.sources.files import read_escaped_text
from citeweave.sources.tables import GRAPH_SCHEMAS, read_table, table_path

# Columns that name a row of another table: table -> column -> (target table, its column).
LINKS = {
    "papers": {"journal_id": ("venues", "venue_id"), "conference_series_id": ("venues", "venue_id")},
    "paper_authors": {"paper_id": ("papers", "paper_id"), "affiliation_id": ("institutions", "mag_id")},
    "paper_refs": {"paper_id": ("papers", "paper_id"), "paper_reference_id": ("papers", "paper_id")},
    "paper_topics": {"paper_id": ("papers", "paper_id"), "field_of_study_id": ("topics", "field_of_study_id")},
    "abstracts": {"paper_id": ("papers", "paper_id")},
}


def write_graph_tables(spark: SparkSession, delivery: str, out_dir: str) -> None:
    """Write each delivered text file or folder ``<delivery>/<table>`` as a typed Parquet table."""
    for name, schema in GRAPH_SCHEMAS.items():
        read_escaped_text(spark, f"{delivery}/{name}", schema).write.parquet(table_path(out_dir, name))


def table_faults(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One row: how many rows a table has, how many repeat another, and how many name a missing row of another table."""
    table, links = read_table(spark, folder, name), LINKS.get(name, {})
    # equal rows have equal digests, which are shuffled in place of long texts
    digest = F.sha2(F.to_json(F.struct(*table.columns)), 256)
    rows = table.select(digest.alias("digest"), *links).groupBy("digest", *links).agg(F.count(F.lit(1)).alias("n"))
    broken = F.lit(False)
    for column, (target, key) in links.items():
        known = read_table(spark, folder, target).select(F.col(key).alias(f"{column}_found")).distinct()
        rows = rows.join(known, F.col(column) == F.col(f"{column}_found"), "left")
        broken |= F.col(column).isNotNull() & F.col(f"{column}_found").isNull()
    totals = {"rows": F.col("n"), "repeated_rows": F.col("n") - 1, "dangling_rows": F.when(broken, F.col("n"))}
    return rows.agg(*[F.coalesce(F.sum(v), F.lit(0)).alias(k) for k, v in totals.items()]).select(F.lit(name).alias("table_name"), *totals)


def load_graph_tables(spark: SparkSession, delivery: str, out_dir: str) -> DataFrame:
    """Load the delivered graph into typed tables under ``out_dir`` and report repeated rows and broken links."""
    write_graph_tables(spark, delivery, out_dir)
    return reduce(DataFrame.unionByName, [table_faults(spark, out_dir, name) for name in GRAPH_SCHEMAS])

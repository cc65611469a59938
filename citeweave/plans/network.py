"""The network of papers, authors and topics, in the form that tools for training graph embeddings read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.operators.numbering import with_row_id
from citeweave.session import cut_lineage, work_dir
from citeweave.sources.files import write_delimited
from citeweave.sources.tables import read_table


def network_edges(spark: SparkSession, folder: str) -> DataFrame:
    """The different links between papers, from papers to authors and from papers to topics: ``a``, ``b``."""

    def links(table: str, paper: str, kind: str, other: str) -> DataFrame:
        def node(of: str, name: str) -> Column:
            return F.struct(F.lit(of).alias("kind"), F.col(name).alias("id"))

        rows = read_table(spark, folder, table).select(paper, other).filter(F.col(paper).isNotNull() & F.col(other).isNotNull())
        return rows.distinct().select(node("paper", paper).alias("a"), node(kind, other).alias("b"))

    references = links("paper_refs", "paper_id", "paper", "paper_reference_id").filter("a.id != b.id")
    return references.unionByName(links("paper_authors", "paper_id", "author", "author_id")).unionByName(
        links("paper_topics", "paper_id", "topic", "field_of_study_id")
    )


def numbered_nodes(edges: DataFrame) -> DataFrame:
    """Every end of an edge once, with its number and its degree: ``node``, ``kind``, ``id``, ``degree``."""
    ends = edges.select(F.explode(F.array("a", "b")).alias("end")).groupBy("end").agg(F.count(F.lit(1)).alias("degree"))
    return with_row_id(ends.select("end.kind", "end.id", "degree"), "node").select("node", "kind", "id", "degree")


def write_network(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the nodes as Parquet and the edges as tab-separated pairs of node numbers; return the nodes."""
    edges = cut_lineage(network_edges(spark, folder))
    numbered_nodes(edges).write.parquet(f"{out}/nodes")
    nodes = spark.read.parquet(f"{out}/nodes")
    for side in "ab":
        numbers = nodes.select(F.struct("kind", "id").alias(side), F.col("node").alias(f"node_{side}"))
        edges = edges.join(numbers, side)
    write_delimited(edges.select("node_a", "node_b"), f"{out}/edges", sep="\t", header=False)
    return nodes


def export_network(spark: SparkSession, folder: str) -> DataFrame:
    """The nodes of the network, which is written under the session's checkpoint folder."""
    return write_network(spark, folder, work_dir(spark, "network"))

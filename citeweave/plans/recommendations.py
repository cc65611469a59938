"""Recommendations from paper embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from citeweave.functions.vectors import dot
from citeweave.operators.neighbour_graph import BLOCK_ROWS, nearest_neighbour_graph
from citeweave.plans.embeddings import attach_embeddings
from citeweave.session import cut_lineage


def similar_papers_of(embedded: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` papers with the most similar embedding for each row of ``paper_id``, ``embedding`` (unit length).

    Papers with equal embeddings are compared as one, so any number of copies costs one
    vector, and each of them gets the copies with the smallest ids.
    """
    shared = Window.partitionBy("embedding").orderBy("paper_id")
    first = cut_lineage(embedded.select("paper_id", "embedding").withColumn("place", F.row_number().over(shared)).filter(F.col("place") <= k + 1))
    groups = first.groupBy("embedding").agg(F.min("paper_id").alias("id"))
    groups = cut_lineage(groups)
    members = first.join(groups, "embedding").select("id", F.col("paper_id").alias("similar_id"), "place")
    links = nearest_neighbour_graph(groups.select("id", F.col("embedding").alias("vector")), k, block_rows=block_rows)
    own = groups.select("id", F.col("id").alias("other"), dot("embedding", "embedding").alias("similarity"))
    found = links.unionByName(own).join(members.select(F.col("id").alias("other"), "similar_id"), "other")
    # one more than k for each group, as a paper is not similar to itself
    best = Window.partitionBy("id").orderBy(F.desc("similarity"), "similar_id")
    lists = found.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k + 1)
    papers = embedded.select("paper_id", "embedding").join(groups, "embedding").select("paper_id", "id")
    pairs = papers.join(lists, "id").filter(F.col("paper_id") != F.col("similar_id"))
    position = F.row_number().over(Window.partitionBy("paper_id").orderBy(F.desc("similarity"), "similar_id"))
    return pairs.withColumn("position", position).filter(F.col("position") <= k).select("paper_id", "similar_id", F.col("similarity").alias("cosine"), "position")


def similar_papers(spark: SparkSession, folder: str) -> DataFrame:
    """Ten papers to read next for every graph paper with an embedding."""
    return similar_papers_of(attach_embeddings(spark, folder))

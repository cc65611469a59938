"""Connected components over an edge list, by min-label propagation with
pointer jumping; every round is materialised to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeweave.session import cut_lineage


def connected_components(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """Label each vertex with the least vertex of its component: columns ``v`` and ``label``.

    ``edges`` has ``src`` and ``dst`` of the same (orderable) type.  ``vertices``
    (column ``v``) adds vertices without edges; by default only the ends of
    edges are labelled.  Each round a vertex takes the least label among itself
    and its neighbours, then jumps to its label's label, so the number of rounds
    grows with the logarithm of the component diameter in practice.  Rounds go on
    until nothing changes.  Whether anything changed is recorded in the
    materialised round itself, so the stopping test scans one small flag column.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = cut_lineage(both.filter(F.col("src") != F.col("dst")).distinct())
    # the first round needs no join: a vertex takes the least of itself and its neighbours
    labels = both.groupBy(F.col("src").alias("v")).agg(F.least(F.min("dst"), F.first("src")).alias("label"))
    if vertices is not None:
        alone = vertices.select("v", F.col("v").alias("label"))
        labels = labels.unionByName(alone).groupBy("v").agg(F.min("label").alias("label"))
    labels = cut_lineage(labels)
    changed = True
    while changed:
        offered = (
            both.join(labels.select(F.col("v").alias("src"), "label"), "src")
            .groupBy(F.col("dst").alias("v"))
            .agg(F.min("label").alias("offer"))
        )
        stepped = labels.join(offered, "v", "left").select(
            "v",
            F.col("label").alias("old"),
            F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label"),
        )
        parents = labels.select(F.col("v").alias("lv"), F.col("label").alias("ll"))
        jumped = stepped.join(parents, F.col("label") == F.col("lv"), "left").select(
            "v", "old", F.least(F.col("label"), F.coalesce(F.col("ll"), F.col("label"))).alias("label")
        )
        rounds = cut_lineage(jumped.withColumn("changed", F.col("label") != F.col("old")).drop("old"))
        labels = rounds.select("v", "label")
        changed = not rounds.filter(F.col("changed")).isEmpty()
    return labels

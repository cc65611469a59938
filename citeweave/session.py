"""Session-level helpers: the shared checkpoint folder and lineage cuts.

Iterative jobs (citation closure, parent chains, connected components) cut
their lineage every round with ``DataFrame.checkpoint()``, which writes to the
reliable folder named by ``spark.checkpoint.dir``.  That folder must be shared
storage on a cluster, so it is read from the session and never invented there;
only a local-mode session without one gets a fresh scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering it with the SparkContext."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative jobs")
        configured = tempfile.mkdtemp(prefix="citeweave-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint folder for a job's intermediate tables."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/citeweave-{purpose}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table under the checkpoint folder and continue from it.

    Writing a table computes the plan once (an RDD checkpoint of an unpersisted
    plan computes it twice), survives executor loss like a checkpoint, and the
    re-read plan starts from a plain file scan.
    """
    spark = df.sparkSession
    path = work_dir(spark, "stage")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)

"""Structured Streaming jobs over the works snapshot and the topic links.

Every job follows the same exactly-once pattern:

* the source is a file stream read with a declared schema;
* each micro-batch is reduced to the rows it needs and appended to its own
  ``batch_id=N`` folder with ``foreachBatch`` (the file sink is used where the
  output is a plain append);
* the final table is a batch read of those folders that keeps one row per key,
  so neither a row delivered twice nor a batch replayed after a failure counts
  twice, and the stream keeps no state that grows with the keys seen.

``run_*`` functions take explicit source, output and checkpoint paths and
return the started query; the two-argument functions run a job to completion
over a table folder in a fresh work folder under the session's checkpoint
folder and return the resulting table.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from citeweave.functions.ids import bare_id
from citeweave.operators.relational import best_per_key
from citeweave.plans.signatures import works_signature_rows
from citeweave.session import work_dir
from citeweave.sources.tables import WORKS_SCHEMA, table_path

TOPIC_LINK_SCHEMA = T.StructType(
    [
        T.StructField("paper_id", T.LongType()),
        T.StructField("field_of_study_id", T.LongType()),
        T.StructField("score", T.DoubleType()),
    ]
)


def read_stream(spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """File stream over a Parquet folder (or one Parquet file) with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not _is_directory(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def _is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the Hadoop file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def _batch_writer(out_dir: str, reduce: Callable[[DataFrame], DataFrame]):
    def write(batch: DataFrame, batch_id: int) -> None:
        reduce(batch).write.mode("append").parquet(os.path.join(out_dir, f"batch_id={batch_id}"))

    return write


def _start(
    df: DataFrame, out_dir: str, checkpoint: str, available_now: bool, reduce: Callable[[DataFrame], DataFrame]
) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_batch_writer(out_dir, reduce))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def read_batches(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """All written micro-batches as one table; an empty table when no batch has been written yet."""
    if not _is_directory(spark, out_dir):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(out_dir).drop("batch_id")


LATEST_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("updated_date", T.TimestampNTZType()),
        T.StructField("title", T.StringType()),
        T.StructField("is_retracted", T.BooleanType()),
        T.StructField("mag_id", T.LongType()),
        T.StructField("n_authors", T.IntegerType()),
    ]
)
VERSION_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("updated_date", T.TimestampNTZType()),
        T.StructField("day", T.DateType()),
    ]
)


# --------------------------------------------------------------------------- latest version per work


def run_works_latest(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain the newest version per work id; each batch writes the newest version it holds of each id."""
    works = read_stream(spark, source, WORKS_SCHEMA, max_files_per_trigger)
    rows = works.select(
        "id",
        "updated_date",
        "title",
        "is_retracted",
        F.col("ids.mag").alias("mag_id"),
        F.coalesce(F.size("authorships"), F.lit(0)).alias("n_authors"),
    )
    return _start(rows, out_dir, checkpoint, available_now, _newest)


def _newest(versions: DataFrame) -> DataFrame:
    return best_per_key(versions, ["id"], F.struct("updated_date", "title", "mag_id"), pick="max")


def current_works_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current table: newest change per work id across all written batches."""
    return _newest(read_batches(spark, out_dir, LATEST_SCHEMA)).select(
        bare_id("id").alias("work_id"),
        F.col("updated_date").cast("timestamp").alias("updated_date"),
        "title",
        "is_retracted",
        "mag_id",
        F.col("n_authors").cast("int"),
    )


def stream_works_latest(spark: SparkSession, folder: str) -> DataFrame:
    base = work_dir(spark, "works-latest")
    q = run_works_latest(spark, table_path(folder, "works"), f"{base}/changes", f"{base}/checkpoint")
    q.awaitTermination()
    return current_works_table(spark, f"{base}/changes")


# --------------------------------------------------------------------------- signatures of every version


def run_openalex_signatures(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append one signature per authorship of every new work version to a Parquet table."""
    works = read_stream(spark, source, WORKS_SCHEMA, max_files_per_trigger)
    versions = works.dropDuplicates(["id", "updated_date"]).withColumn("version_time", F.col("updated_date").cast("timestamp"))
    sigs = works_signature_rows(versions, extra=("version_time",)).select(
        "work_id", "author_position_index", "version_time", "author_id", "name", "norm_name", "short_name", "orcid"
    )
    writer = sigs.writeStream.outputMode("append").option("checkpointLocation", checkpoint).format("parquet")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start(out_dir)


def stream_openalex_signatures(spark: SparkSession, folder: str) -> DataFrame:
    base = work_dir(spark, "oa-signatures")
    q = run_openalex_signatures(spark, table_path(folder, "works"), f"{base}/signatures", f"{base}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{base}/signatures")


# --------------------------------------------------------------------------- topic link counts


def run_topic_link_counts(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Record the (topic, paper) links as they arrive; counts are read from the recorded links."""
    links = read_stream(spark, source, TOPIC_LINK_SCHEMA, max_files_per_trigger)
    return _start(links, out_dir, checkpoint, available_now, _distinct_links)


def _distinct_links(links: DataFrame) -> DataFrame:
    return links.dropDuplicates(["field_of_study_id", "paper_id"])


def topic_link_counts_table(spark: SparkSession, out_dir: str) -> DataFrame:
    links = _distinct_links(read_batches(spark, out_dir, TOPIC_LINK_SCHEMA))
    return links.groupBy("field_of_study_id").agg(
        F.count(F.lit(1)).alias("papers"), F.count_if(F.col("score") == 0).alias("zero_links")
    )


def stream_topic_link_counts(spark: SparkSession, folder: str) -> DataFrame:
    base = work_dir(spark, "topic-links")
    q = run_topic_link_counts(spark, table_path(folder, "paper_topics"), f"{base}/links", f"{base}/checkpoint")
    q.awaitTermination()
    return topic_link_counts_table(spark, f"{base}/links")


# --------------------------------------------------------------------------- versions per day


def run_daily_work_updates(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Record the work versions with their UTC day as they arrive; late versions keep their own day."""
    works = read_stream(spark, source, WORKS_SCHEMA, max_files_per_trigger)
    versions = works.select("id", "updated_date", F.to_date("updated_date").alias("day"))
    return _start(versions, out_dir, checkpoint, available_now, DataFrame.distinct)


def daily_work_updates_table(spark: SparkSession, out_dir: str) -> DataFrame:
    versions = read_batches(spark, out_dir, VERSION_SCHEMA).distinct()
    return versions.groupBy("day").agg(F.count(F.lit(1)).alias("versions"), F.count_distinct("id").alias("works"))


def stream_daily_work_updates(spark: SparkSession, folder: str) -> DataFrame:
    base = work_dir(spark, "daily-updates")
    q = run_daily_work_updates(spark, table_path(folder, "works"), f"{base}/versions", f"{base}/checkpoint")
    q.awaitTermination()
    return daily_work_updates_table(spark, f"{base}/versions")

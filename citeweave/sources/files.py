"""Readers and writers for the delivery formats of scholarly sources.

Every reader takes a declared schema where the source has one, so no
inference pass runs over the full data; snapshots that are too irregular to
declare by hand take their schema from a small sample instead.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citeweave.session import work_dir


def read_table_files(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType, sep: str = "\t") -> DataFrame:
    """Headerless delimited files (one table, possibly in shards) with a declared schema.

    Quoting is off: the graph's tab-separated dumps contain bare quote characters.
    """
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", False)
        .option("quote", "")
        .option("mode", "PERMISSIVE")
        .csv(list(paths) if not isinstance(paths, str) else paths)
    )


# How tabs, line feeds and carriage returns inside a value are written in escaped text; a backslash is doubled.
ESCAPES = {"\\t": "\t", "\\n": "\n", "\\r": "\r"}


def write_escaped_text(df: DataFrame, path: str) -> None:
    """Headerless tab-separated text that keeps every character of a value; null is written as ''."""

    def field(name: str) -> Column:
        value = F.replace(F.coalesce(F.col(name).cast("string"), F.lit("")), F.lit("\\"), F.lit("\\\\"))
        for written, meant in ESCAPES.items():
            value = F.replace(value, F.lit(meant), F.lit(written))
        return value

    df.select(F.concat_ws("\t", *map(field, df.columns)).alias("value")).write.option("lineSep", "\n").text(path)


def read_escaped_text(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """What ``write_escaped_text`` wrote, with a declared schema; '' is null, and so is a value that its type cannot hold."""
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    fields = F.split("value", "\t", -1)

    def value(i: int) -> Column:
        # between doubled backslashes every backslash begins an escape
        parts = F.split(F.get(fields, F.lit(i)), r"\\\\", -1)

        def meant(part: Column) -> Column:
            for written, char in ESCAPES.items():
                part = F.replace(part, F.lit(written), F.lit(char))
            return part

        text = F.array_join(F.transform(parts, meant), "\\")
        return F.when(text != "", text)

    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(*[value(i).try_cast(f.dataType).alias(f.name) for i, f in enumerate(schema)])


def read_delimited(
    spark: SparkSession, path: str, sep: str = ",", header: bool = True, schema: T.StructType | None = None, infer: bool = False
) -> DataFrame:
    """Comma, tab or pipe separated files; named columns with a header, positional (_c0, ...) without.

    Columns are text unless there is a ``schema``, or ``infer`` finds their types by reading the files once more.
    """
    reader = spark.read.option("sep", sep).option("header", header)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", infer)
    return reader.csv(path)


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A file or folder of JSON lines, plain or compressed (by extension)."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.json(path)


def read_json_document(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Whole-file JSON documents (for example one array of vectors per file)."""
    reader = spark.read.option("multiLine", True)
    reader = reader if schema is None else reader.schema(schema)
    return reader.json(path)


def schema_from_sample(spark: SparkSession, sample_path: str) -> T.StructType:
    """Schema inferred from a small sample file, to be reused for the full snapshot."""
    return spark.read.json(sample_path).schema


def read_json_like(spark: SparkSession, path: str, sample_path: str, glob: str = "*.gz") -> DataFrame:
    """A partitioned JSON snapshot read with a sample's schema, scanning only files matching ``glob``.

    Folders named ``column=value`` become columns, so filters on them skip whole folders.
    """
    return spark.read.schema(schema_from_sample(spark, sample_path)).option("pathGlobFilter", glob).json(path)


def read_json_typed(spark: SparkSession, path: str, schema_json: str) -> DataFrame:
    """JSON lines read with a serialised schema (``StructType.json()`` text)."""
    return spark.read.schema(T.StructType.fromJson(json.loads(schema_json))).json(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_id_list(spark: SparkSession, path: str, name: str = "id", as_type: str = "bigint") -> DataFrame:
    """One id per text line; blank lines dropped; ids that do not convert become null and are dropped."""
    ids = spark.read.text(path).select(F.trim("value").alias(name)).filter(F.col(name) != "")
    return ids.select(F.col(name).try_cast(as_type).alias(name)).filter(F.col(name).isNotNull())


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", n_files: int | None = None) -> None:
    """Parquet output; ``n_files`` fixes the file count (a full repartition), otherwise tasks write their own files."""
    out = df.repartition(n_files) if n_files else df
    out.write.mode(mode).parquet(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",", header: bool = True, single_file: bool = False) -> None:
    """Delimited export; ``single_file`` funnels the rows through one task and is meant for small results."""
    out = df.repartition(1) if single_file else df
    out.write.option("sep", sep).option("header", header).csv(path)


def write_json(df: DataFrame, path: str, partition_by: Sequence[str] = (), single_file: bool = False) -> None:
    """JSON lines, optionally one folder per value of ``partition_by``."""
    out = df.repartition(1) if single_file else df
    writer = out.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def write_bucketed(df: DataFrame, table: str, buckets: int, key: str, sort: Sequence[str] = (), path: str | None = None) -> None:
    """A bucketed, sorted table for repeated joins on ``key`` without a shuffle."""
    writer = df.write.bucketBy(buckets, key)
    if sort:
        writer = writer.sortBy(*sort)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


@contextmanager
def bucketed(df: DataFrame, key: str) -> Iterator[DataFrame]:
    """``df`` as a table in buckets by ``key``, for jobs that join it on ``key`` again and again.

    It is shuffled and sorted once, when it is written under the checkpoint folder.  After
    that, joins on ``key`` only move the other side.  The table's name goes when the block ends.
    """
    spark = df.sparkSession
    name, buckets = f"buckets_{uuid.uuid4().hex}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    write_bucketed(df.repartition(buckets, key), name, buckets, key, sort=[key], path=work_dir(spark, "buckets"))
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def convert_snapshot(
    spark: SparkSession,
    source: str,
    destination: str,
    columns: Sequence[str] | None = None,
    dedupe_on: Sequence[str] | None = None,
    schema: T.StructType | None = None,
) -> DataFrame:
    """JSON snapshot to Parquet with an optional projection and de-duplication; returns the written table."""
    df = read_json_lines(spark, source, schema)
    if columns:
        df = df.select(*columns)
    if dedupe_on:
        df = df.dropDuplicates(list(dedupe_on))
    df.write.parquet(destination)
    return spark.read.parquet(destination)

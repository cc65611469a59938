"""Readers for the scholarly-graph tables and their declared schemas.

Tables are stored as ``<folder>/<name>.parquet``.  Reading through
``spark.read.parquet`` keeps projection and filter push-down: jobs select only
the columns they use and Catalyst prunes the scan to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


PAPERS_SCHEMA = T.StructType(
    [
        T.StructField("paper_id", T.LongType()),
        T.StructField("mag_rank", T.IntegerType()),
        T.StructField("doi", T.StringType()),
        T.StructField("doc_type", T.StringType()),
        T.StructField("normalized_title", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("book_title", T.StringType()),
        T.StructField("pub_year", T.IntegerType()),
        T.StructField("pub_date", T.StringType()),
        T.StructField("publisher_name", T.StringType()),
        T.StructField("journal_id", T.LongType()),
        T.StructField("conference_series_id", T.LongType()),
        T.StructField("volume", T.StringType()),
        T.StructField("first_page", T.StringType()),
        T.StructField("reference_count", T.LongType()),
        T.StructField("citation_count", T.LongType()),
        T.StructField("original_venue", T.StringType()),
        T.StructField("family_id", T.LongType()),
        T.StructField("created_date", T.DateType()),
    ]
)

# Columns of the graph tables in the order of their delivered text files.
GRAPH_SCHEMAS = {
    "papers": PAPERS_SCHEMA,
    "paper_authors": "paper_id bigint, author_id bigint, affiliation_id bigint, author_sequence_number int, original_author string, original_affiliation string",
    "paper_refs": "paper_id bigint, paper_reference_id bigint",
    "paper_topics": "paper_id bigint, field_of_study_id bigint, score double",
    "abstracts": "paper_id bigint, abstract_text string",
    "topics": "field_of_study_id bigint, mag_rank int, normalized_name string, display_name string, level int, paper_count bigint, "
    "wiki_page string, wiki_aliases string, umls_aliases string, created_date date",
    "venues": "venue_id bigint, venue_type string, mag_rank int, normalized_name string, display_name string, issn string, publisher string, "
    "webpage string, paper_count bigint, created_date date",
    "institutions": "aff_id string, mag_id bigint, grid_id string, ringgold_id string, wiki_ids string, isni_ids string, ror_ids string, "
    "fundref_ids string, name string, normalized_names string, acronyms string, urls string, wiki_page_urls string, email string, city string, "
    "country_code string, longitude double, latitude double, paper_count bigint, parent_ringgold_ids string",
}

_INSTITUTION = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("ror", T.StringType()),
    ]
)

WORKS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("doi", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("publication_year", T.LongType()),
        T.StructField("is_retracted", T.BooleanType()),
        T.StructField("abstract_inverted_index", T.StringType()),
        T.StructField(
            "ids",
            T.StructType(
                [
                    T.StructField("mag", T.LongType()),
                    T.StructField("openalex", T.StringType()),
                    T.StructField("doi", T.StringType()),
                    T.StructField("pmid", T.StringType()),
                    T.StructField("pmcid", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "host_venue",
            T.StructType(
                [
                    T.StructField("id", T.StringType()),
                    T.StructField("display_name", T.StringType()),
                    T.StructField("publisher", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "concepts",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.StringType()),
                        T.StructField("display_name", T.StringType()),
                        T.StructField("level", T.LongType()),
                        T.StructField("score", T.DoubleType()),
                        T.StructField("wikidata", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField(
            "authorships",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField(
                            "author",
                            T.StructType(
                                [
                                    T.StructField("id", T.StringType()),
                                    T.StructField("display_name", T.StringType()),
                                    T.StructField("orcid", T.StringType()),
                                ]
                            ),
                        ),
                        T.StructField("author_position", T.StringType()),
                        T.StructField("institutions", T.ArrayType(_INSTITUTION)),
                        T.StructField("raw_affiliation_string", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField("updated_date", T.TimestampNTZType()),
    ]
)

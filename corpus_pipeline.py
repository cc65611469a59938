"""From raw documents to a tokenised training mix.

Documents in no supported language are left out, one document of each group of near
duplicates stays, personal data and secrets are masked, sources are mixed to their
target weights, and the mix is encoded.  Every stage is written as a Parquet table
under the session's checkpoint folder and read again, so a lost executor never sends
the job back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citeweave.llm import languages, mixing, near_duplicates, personal_data, tokens
from citeweave.session import cut_lineage
from citeweave.sources.tables import read_table


def keep_supported_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return languages.accepted_documents(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.one_per_group(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return personal_data.masked_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.sampled_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return tokens.tokenised_documents(docs)


STAGES = [
    ("language", keep_supported_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the mixed documents: ``doc_id``, ``source``, ``n_tokens`` and packed ``token_ids``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs

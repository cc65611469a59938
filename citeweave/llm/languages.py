"""Language identification by fusing the evidence of a text, its markup and its address.

Bayes' rule joins four sources of evidence for each language:

* the text: how likely its letter trigrams are in the language;
* the language that the markup or record declares, weighed by how often
  declarations agree with texts of each language;
* the address suffix and the host: priors from the texts counted there, smoothed
  by hierarchy (a host leans on its suffix, a suffix on the whole corpus).

Trigram counts, agreement and priors come from grouped aggregation over all rows.
A further hypothesis, "other", expects all trigrams alike; a row is rejected when
that explains it better than any supported language does.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.session import cut_lineage
from citeweave.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LANGUAGES = ("de", "en", "es", "fr")
OTHER = "other"
TRIGRAM_ROWS = 1 << 13
# A text's trigrams depend on each other: no more of them than this count as independent evidence.
MOST_EVIDENCE = 40
# Rows that the level above is worth in a host's or suffix's prior.
SMOOTHING = 20.0
# How much likelier "other" finds each trigram than an even spread over all rows does, as a logarithm.
OTHER_LIFT = 0.0

_LETTERS = bytes(b if chr(b).isalpha() or b > 127 else 32 for b in range(256))


def trigram_rows(text: str | None) -> np.ndarray:
    """Hashed trigrams of the lower-cased letters of ``text``; whatever parts words counts as one space."""
    words = (text or "").lower().encode("utf-8", "replace").translate(_LETTERS).split()
    if not words:
        return np.zeros(0, np.int64)
    data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    code = (data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)) * np.uint32(2654435761)
    return (code >> np.uint32(32 - 13)).astype(np.int64)


def trigram_likelihoods(texts: DataFrame, languages: Sequence[str] = LANGUAGES) -> np.ndarray:
    """Log-likelihood of each trigram row (first axis) in each language, from columns ``text`` and ``declared``."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((len(languages), TRIGRAM_ROWS), np.int64)
        for batch in batches:
            for text, declared in zip(batch["text"], batch["declared"]):
                sums[languages.index(declared)] += np.bincount(trigram_rows(text), minlength=TRIGRAM_ROWS)
        language, row = np.nonzero(sums)
        yield pd.DataFrame({"language": language, "trigram": row, "n": sums[language, row]})

    known = texts.filter(F.col("declared").isin(*languages)).select("text", "declared")
    counts = known.mapInPandas(counted, "language int, trigram int, n long").groupBy("language", "trigram").agg(F.sum("n").alias("n"))
    table = np.full((TRIGRAM_ROWS, len(languages)), 0.5)
    for r in counts.collect():  # at most one row for each trigram row and language
        table[r.trigram, r.language] += r.n
    return np.log(table / table.sum(axis=0))


def text_evidence(text: Column, likelihoods: np.ndarray) -> Column:
    """Log-likelihoods of a text in each language and, last, in none of them; a text without letters says nothing."""
    table = np.column_stack([likelihoods, np.full(TRIGRAM_ROWS, OTHER_LIFT - np.log(TRIGRAM_ROWS))])

    @F.pandas_udf("array<double>")
    def evidence(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            rows = trigram_rows(text)
            out.append(table[rows].mean(axis=0) * min(len(rows), MOST_EVIDENCE) if len(rows) else np.zeros(table.shape[1]))
        return pd.Series(out, dtype=object)

    return evidence(text)


def identify_languages(pages: DataFrame, languages: Sequence[str] = LANGUAGES) -> DataFrame:
    """The language of each row of ``pages`` (columns ``id``, ``text``, ``declared``, ``suffix`` and ``host``).

    Returns ``id``, ``language``, ``confidence`` (0 to 1), ``text_language`` (by the
    text alone) and ``accepted``.  Any input may be null and then adds no evidence;
    a declaration counts by its first two letters.  A rejected row has language
    "other".  Repeated rows each get their result.
    """
    languages = list(languages)
    names = [*languages, OTHER]
    declared = F.lower(F.substring("declared", 1, 2))
    pages = pages.select("id", "text", "suffix", "host", F.when(declared.isin(*languages), declared).otherwise("").alias("declared"))
    scored = cut_lineage(
        pages.select("id", "declared", "suffix", "host", text_evidence(F.col("text"), trigram_likelihoods(pages, languages)).alias("evidence"))
    )
    best = F.array_position("evidence", F.array_max("evidence"))
    told = scored.withColumn("by_text", F.when(F.array_max("evidence") < 0, F.element_at(F.lit(names), best.cast("int"))))

    def share(of: str, within: Column, prior: Column | float) -> Column:
        """Smoothed share of each language among the counts ``of`` whose sum is ``within``."""
        return (F.coalesce(F.col(of), F.lit(0)) + SMOOTHING * prior) / (F.coalesce(within, F.lit(0)) + SMOOTHING)

    def counts(prefix: str) -> list[Column]:
        return [F.count_if(F.col("by_text") == name).alias(f"{prefix}_{i}") for i, name in enumerate(names)]

    def total(prefix: str) -> Column:
        return sum((F.col(f"{prefix}_{i}") for i in range(len(names))), start=F.lit(0))

    everything = told.agg(*counts("n")).first()
    overall = [(everything[i] + 1) / (sum(everything) + len(names)) for i in range(len(names))]
    agreement = {(r.by_text, r.declared): r.n for r in told.groupBy("by_text", "declared").agg(F.count(F.lit(1)).alias("n")).collect()}
    claims = [*languages, ""]
    claimed = F.create_map(
        *[
            x
            for claim in claims
            for x in (
                F.lit(claim),
                F.array(*[F.lit(float(np.log((agreement.get((n, claim), 0) + 1) / (sum(agreement.get((n, c), 0) for c in claims) + len(claims))))) for n in names]),
            )
        ]
    )
    # a host leans on its suffix, which leans on the corpus
    suffixes = told.filter(F.col("suffix").isNotNull()).groupBy("suffix").agg(*counts("s"))
    hosts = told.filter(F.col("host").isNotNull()).groupBy("host").agg(F.first("suffix", True).alias("suffix"), *counts("h"))
    by_suffix = F.array(*[share(f"s_{i}", total("s"), p) for i, p in enumerate(overall)])
    suffix_priors = suffixes.select("suffix", by_suffix.alias("suffix_prior"))
    corpus_prior = F.array(*[F.lit(p) for p in overall])
    leaned = hosts.join(suffix_priors, "suffix", "left").withColumn("above", F.coalesce("suffix_prior", corpus_prior))
    by_host = F.array(*[share(f"h_{i}", total("h"), F.col("above")[i]) for i in range(len(names))])
    host_priors = leaned.select("host", by_host.alias("host_prior"))
    joined = told.join(suffix_priors, "suffix", "left").join(host_priors, "host", "left")
    prior = F.coalesce("host_prior", "suffix_prior", corpus_prior)
    logs = F.transform(F.arrays_zip("evidence", claimed[F.col("declared")].alias("claim"), prior.alias("prior")), lambda x: x["evidence"] + x["claim"] + F.log(x["prior"]))
    weights = F.transform("logs", lambda x: F.exp(x - F.array_max("logs")))
    fused = joined.withColumn("logs", logs).withColumn("weights", weights)
    place = F.array_position("weights", F.array_max("weights")).cast("int")
    confidence = F.array_max("weights") / F.aggregate("weights", F.lit(0.0), lambda a, x: a + x)
    named = fused.select("id", F.element_at(F.lit(names), place).alias("language"), confidence.alias("confidence"), F.col("by_text").alias("text_language"))
    return named.withColumn("accepted", F.col("language") != OTHER)


def document_evidence(docs: DataFrame, row: Column) -> DataFrame:
    """Documents as input of ``identify_languages``: the record declares a language, and its source is the host."""
    return docs.select(row.alias("id"), "text", F.col("lang").alias("declared"), F.lit(None).cast("string").alias("suffix"), F.col("source").alias("host"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, from its text, its declared language and its source."""
    found = identify_languages(document_evidence(read_table(spark, folder, "documents"), F.col("doc_id")))
    return found.withColumnRenamed("id", "doc_id")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page, from its visible text, ``lang`` attribute, address suffix and host."""
    pages = read_table(spark, folder, "pages")
    visible = F.regexp_replace(F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>", " "), r"<[^>]*>|&#?\w+;", " ")
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1))
    found = identify_languages(
        pages.select(
            F.col("page_id").alias("id"),
            visible.alias("text"),
            F.nullif(F.regexp_extract("html", r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-zA-Z-]+)", 1), F.lit("")).alias("declared"),
            F.nullif(F.substring_index(host, ".", -1), F.lit("")).alias("suffix"),
            F.nullif(host, F.lit("")).alias("host"),
        )
    )
    return found.withColumnRenamed("id", "page_id")


def accepted_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without those whose language is rejected; repeated rows stay."""
    text_hash = F.xxhash64("text")
    found = identify_languages(document_evidence(docs, F.struct(F.col("doc_id").alias("id"), text_hash.alias("text"))))
    rejected = found.filter(~F.col("accepted")).select(F.col("id").alias("__rejected"))
    same = F.col("doc_id").eqNullSafe(F.col("__rejected.id")) & (text_hash == F.col("__rejected.text"))
    return docs.join(rejected, same, "left_anti")

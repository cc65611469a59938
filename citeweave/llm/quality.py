"""Quality classifier with supervised subword embeddings.

A text is a bag of its words and of its byte n-grams, each hashed to a row of an
embedding table.  The rows' average goes through a linear layer and a softmax.
Table and layer are learned together by stochastic gradient descent in numpy on a
bounded sample of labelled texts.  As the output is linear in the average, scoring
needs one learned number for each row of the table, and runs over whole texts.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.llm.words import utf8, word_hashes
from citeweave.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD_ROWS = 1 << 16
GRAM_ROWS = 1 << 15
# The row of every word that only repeats the word before it.
REPEATED_WORD = 0
GRAMS = (3, 4)
DIMENSIONS = 8
# Labelled texts that the model is fitted on, at most: those whose ids have the least hashes.
TRAINING_TEXTS = 4000
KEEP_AT = 0.7


def feature_rows(text: str | None) -> np.ndarray:
    """Rows of the embedding table for the words and byte n-grams of ``text``, repeats included."""
    data = utf8(text)
    words = word_hashes(data)[2]
    parts = [(words % np.uint64(WORD_ROWS - 1)).astype(np.int64) + 1]
    parts[0][1:][words[1:] == words[:-1]] = REPEATED_WORD
    wide = data.astype(np.uint32)
    for i, n in enumerate(GRAMS):
        if len(data) >= n:
            code = wide[: len(wide) - n + 1].copy()
            for k in range(1, n):
                code |= wide[k : len(wide) - n + 1 + k] << np.uint32(8 * k)
            code *= np.uint32(2654435761)
            parts.append((code >> np.uint32(32 - 15)).astype(np.int64) + WORD_ROWS + i * GRAM_ROWS)
    return np.concatenate(parts)


class QualityModel:
    """Learned weights: ``score`` gives the probability of label 1 for a text's feature rows."""

    def __init__(self, row_scores: np.ndarray, bias: float):
        self.row_scores, self.bias = row_scores, bias

    def score(self, text: str | None) -> float:
        rows = feature_rows(text)
        logit = self.bias + (float(self.row_scores[rows].mean()) if len(rows) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def fit(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 4, rate: float = 0.3, seed: int = 1) -> QualityModel:
    """Learn from texts given as (distinct feature rows, their shares of the text) and labels 0 or 1.

    Without texts of both labels every score is the share of label 1, or 0.5.
    """
    rng = np.random.default_rng(seed)
    rows = WORD_ROWS + GRAM_ROWS * len(GRAMS)
    table = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (rows, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((DIMENSIONS, 2)), np.zeros(2)
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros(rows, np.float32), 0.0 if not len(labels) else (30.0 if labels[0] else -30.0))
    steps, total = 0, epochs * len(bags)
    for _ in range(epochs):
        for i in rng.permutation(len(bags)):
            ids, shares = bags[i]
            step = rate * (1 - steps / total)
            steps += 1
            vectors = table[ids]
            hidden = shares @ vectors
            output = hidden @ layer + bias
            error = np.exp(output - output.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = layer @ error
            layer -= step * np.outer(hidden, error)
            bias -= step * error
            # a row's step does not shrink with the length of its text, so rare words learn as well
            table[ids] = vectors - step * np.outer(np.minimum(1.0, shares * 50), back)
    return QualityModel((table @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def train(labelled: DataFrame, id_col: str, text_col: str, label_col: str, most_texts: int = TRAINING_TEXTS) -> QualityModel:
    """Fit a model on at most ``most_texts`` rows of ``labelled``; rows without a label of 0 or 1 are left out."""

    @F.pandas_udf("rows binary, counts binary")
    def bags(texts: pd.Series) -> pd.DataFrame:
        found = [np.unique(feature_rows(t), return_counts=True) for t in texts]
        return pd.DataFrame({"rows": [a.astype("<u4").tobytes() for a, _ in found], "counts": [b.astype("<u4").tobytes() for _, b in found]})

    usable = labelled.filter(F.col(label_col).isin(0, 1))
    order = F.xxhash64(F.col(id_col).cast("string"))
    chosen = usable.select(order.alias("o"), F.col(id_col).alias("i")).orderBy("o", "i").limit(most_texts).agg(F.max("o")).first()[0]
    if chosen is None:
        return fit([], np.zeros(0, np.int64))
    # rows up to the greatest chosen hash: as many as asked for, but for rows that repeat an id
    sample = usable.filter(order <= chosen).select(F.col(label_col).cast("int").alias("label"), order.alias("o"), F.col(text_col).alias("t"))
    rows = sample.select("label", "o", bags("t").alias("bag")).select("label", "o", "bag.*").collect()
    rows.sort(key=lambda r: (r.o, r.label, bytes(r.rows)))
    found = []
    for r in rows[:most_texts]:
        counts = np.frombuffer(r["counts"], "<u4").astype(np.float64)
        found.append((np.frombuffer(r["rows"], "<u4").astype(np.int64), counts / max(1.0, counts.sum())))
    return fit(found, np.array([r.label for r in rows[:most_texts]]))


def quality_score(model: QualityModel, text: Column) -> Column:
    """Probability of label 1 for a text column; null and empty texts get the model's bias."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return scores(text)


def held_out(id_col: Column) -> Column:
    """Every fourth row by the checksum of its id: never learned from, so that accuracy can be measured on it."""
    return F.coalesce(F.crc32(id_col.cast("string")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled documents that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").filter(~held_out(F.col("doc_id"))).select("doc_id", "quality")
    model = train(docs.join(labels, "doc_id"), "doc_id", "text", "quality")
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= KEEP_AT, 1).otherwise(0))

"""Quality classifier: accuracy on held-out labels, and defined scores without anything to learn from."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import functions as F

from citeweave.llm import quality


def test_held_out_accuracy(spark, medium_dir):
    scored = quality.document_quality(spark, medium_dir)
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet").select("doc_id", "quality")
    rows = scored.join(labels, "doc_id").collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    held = [r for r in rows if r.held_out]
    assert len(held) > 50 and np.mean([r.predicted == r.quality for r in held]) > 0.95
    assert scored.count() == spark.read.parquet(f"{medium_dir}/documents.parquet").count()


def test_odd_rows(spark, odd_documents, no_documents):
    labelled = odd_documents.withColumn("quality", F.when(F.col("text").isNull(), None).otherwise(F.col("doc_id") % 2))
    model = quality.train(labelled, "doc_id", "text", "quality")
    scores = [r[0] for r in odd_documents.select(quality.quality_score(model, F.col("text"))).collect()]
    assert len(scores) == odd_documents.count() and all(0 <= s <= 1 for s in scores)
    assert quality.train(no_documents.withColumn("q", F.lit(1)), "doc_id", "text", "q").score("text") == 0.5

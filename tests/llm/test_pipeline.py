"""The corpus pipeline over small and odd documents."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns(spark, odd_documents, no_documents):
    plain = ["doc_id", "text", "lang", "source", "n_chars"]
    for docs in (odd_documents.select(*plain), no_documents.select(*plain)):
        n = docs.count()
        for name, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, "")
            if name != "tokens":
                assert docs.columns == plain
        assert {"doc_id", "token_ids"} <= set(docs.columns)
        assert (docs.count() > 0) == (n > 0)


def test_run(spark, small_dir):
    got = corpus_pipeline.run(spark, small_dir)
    assert got.filter("n_tokens > 0").count() > 100

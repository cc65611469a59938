"""Made-up documents with odd rows, shared by the tests of the text operators."""

from __future__ import annotations

import random

import pytest
from llm.invented import invented_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, id int, label string"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null ids, texts, languages and sources, empty and very long texts, repeated rows and extra columns."""
    rnd = random.Random(5)
    texts = [invented_text(rnd, n) for n in (1, 2, 3, 40, 60, 90, 200, 300)] + [None, "", " \n\t ", "é" * 9, "x" * 30_000, "A b\r\nc d", "日本語 🙂 text"]
    texts += [invented_text(rnd, 9000), texts[5], texts[5] + " more", texts[6].upper()]
    rows = [(i * 3 - 4, t, [None, "en", "de", ""][i % 4], [None, "src1", "src2", ""][i % 4], len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[4], rows[4], (None, texts[7], None, None, None), (None, None, None, None, None)]
    return spark.createDataFrame([(*r, "clash", 7, None) for r in rows], SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)

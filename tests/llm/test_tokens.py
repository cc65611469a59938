"""Tree-reduced token ids equal those of the whole text encoded at once, and decode to it."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from llm.invented import invented_text
from pyspark.sql import functions as F

from citeweave.llm import tokens


@pytest.fixture(scope="module")
def codec():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], tokens.RANK_FILE), "rb") as file:
        return tokens.Codec(file.read())


PIECES = st.sampled_from(["'s", "'", "re", " ", "  ", "\n", "\t", "\r\n", " ", "　", "\x1c", "\x85", "a", "the", "1", "23", "é", "日本", "🙂", "<|endoftext|>", "--", "."])


@settings(max_examples=400, deadline=None)
@given(st.lists(PIECES, max_size=60).map("".join), st.integers(1, 9))
def test_small_leaves_give_the_same_ids(codec, text, leaf):
    ids = tokens.encode_text(codec, text, leaf)
    assert ids.tolist() == codec.encoding.encode_ordinary(text)
    assert tokens.decode_ids(codec, ids, 2) == text.encode()


def test_long_texts(codec):
    for text in (invented_text(random.Random(2), 20_000), "x" * 50_000, " " * 20_001 + "a", "ab " * 9000):
        assert np.array_equal(tokens.encode_text(codec, text), codec.encoding.encode_ordinary(text))


def test_columns_of_odd_documents(codec, odd_documents, no_documents):
    ids = odd_documents.select("text", tokens.encode(F.col("text")).alias("ids"))
    for r in ids.select("*", tokens.decode(F.col("ids")).alias("bytes")).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == codec.encoding.encode_ordinary(r.text or "")
        assert bytes(r.bytes) == (r.text or "").encode()
    assert no_documents.select(tokens.encode(F.col("text"))).isEmpty()

"""Byte-level BPE encoding and decoding of whole texts by tree reduction.

Encodings form a monoid: the encoding of a text is joined from the encodings of
its halves, where only tokens near the seam can change.  A text is halved until
the pieces are short; two neighbours are joined by encoding a window around the
seam anew.  The window grows until it begins and ends at a place where no token
can lie across, whatever the rest of the text is: between a character that is
not white space and a space or line feed.  The split pattern never puts such a
pair into one match, and a match depends only on what follows its start, so all
tokens outside the window are final.  Decoding concatenates the bytes of halves.

Token ids are packed as little-endian unsigned 32-bit integers, the usual form of
token files.
"""

from __future__ import annotations

import base64
import os
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeweave.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANK_FILE = "byte_bpe_50k.tiktoken"
# How a text is split before its bytes are merged; the vocabulary was made with this pattern.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 8192
FIRST_WINDOW = 32


class Codec:
    """An encoding made from the content of a rank file: in each line a base64 token and its rank."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, rank_file.splitlines()))}
        self.encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(token) for token in ranks]


def _final_cut(text: str, at: int) -> bool:
    """True where no token lies across position ``at`` in any text that contains these two characters."""
    return at in (0, len(text)) or (text[at] in " \n" and not text[at - 1].isspace())


def _window(text: str, seam: int, low: int, high: int) -> tuple[int, int]:
    """The least window around ``seam`` within [low, high] that begins and ends at final cuts or at the limits."""
    start, end, reach = seam - 1, seam + 1, FIRST_WINDOW
    while start > low:
        floor = max(low, seam - reach)
        start = next((i for i in range(start, floor, -1) if _final_cut(text, i)), floor)
        if start > floor or floor == low:
            break
        reach *= 2
    while end < high and not _final_cut(text, end):
        end += 1
    return max(start, low), min(end, high)


def encode_text(codec: Codec, text: str, leaf_chars: int = LEAF_CHARS) -> np.ndarray:
    """Token ids of ``text`` (without special tokens), joined from the encodings of its halves."""

    def encoded(low: int, high: int) -> np.ndarray:
        return np.array(codec.encoding.encode_ordinary(text[low:high]), dtype="<u4")

    def node(low: int, high: int) -> np.ndarray:
        if high - low <= leaf_chars:
            return encoded(low, high)
        seam = (low + high) // 2
        left, right = node(low, seam), node(seam, high)
        start, end = _window(text, seam, low, high)
        # how many tokens of either half lie in the window, by their lengths in bytes
        before = np.searchsorted(np.cumsum(codec.sizes[left[::-1]]), len(text[start:seam].encode())) + 1
        after = np.searchsorted(np.cumsum(codec.sizes[right]), len(text[seam:end].encode())) + 1
        return np.concatenate([left[: len(left) - before], encoded(start, end), right[after:]])

    return node(0, len(text))


def decode_ids(codec: Codec, ids: np.ndarray, leaf_ids: int = LEAF_CHARS) -> bytes:
    """The bytes of ``ids``, concatenated from those of its halves."""
    if len(ids) <= leaf_ids:
        return codec.encoding.decode_bytes(ids.tolist())
    half = len(ids) // 2
    return decode_ids(codec, ids[:half], leaf_ids) + decode_ids(codec, ids[half:], leaf_ids)


def _rank_file(tokenizer_dir: str | None) -> bytes:
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, RANK_FILE), "rb") as file:
        return file.read()


def encode(text: Column, tokenizer_dir: str | None = None) -> Column:
    """Packed token ids of a text column; a null text counts as an empty one and has no ids.

    ``tokenizer_dir`` (default: the environment's TOKENIZER_DIR) is read where the
    plan is made; the ranks, whose size the vocabulary bounds, go along with the tasks.
    """
    ranks = _rank_file(tokenizer_dir)

    @F.arrow_udf("binary")
    def packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(ranks)
        for texts in batches:
            yield pa.array((encode_text(codec, t.as_py() or "").tobytes() for t in texts), pa.binary(), size=len(texts))

    return packed(text)


def decode(ids: Column, tokenizer_dir: str | None = None) -> Column:
    """The bytes that packed token ids stand for; null ids have none."""
    ranks = _rank_file(tokenizer_dir)

    @F.arrow_udf("binary")
    def unpacked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(ranks)
        for packed in batches:
            yield pa.array((decode_ids(codec, np.frombuffer(x.as_py() or b"", "<u4")) for x in packed), pa.binary(), size=len(packed))

    return unpacked(ids)


def token_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the bytes that they decode to."""
    ids = read_table(spark, folder, "documents").select("doc_id", encode(F.col("text"), tokenizer_dir).alias("ids"))
    decoded = ids.select("*", decode(F.col("ids"), tokenizer_dir).alias("decoded"))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenised_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The token ids of each row of ``docs`` as ``token_ids`` (packed), with its id, source and ``n_tokens``."""
    encoded = docs.select("doc_id", "source", encode(F.col("text"), tokenizer_dir).alias("token_ids"))
    return encoded.select("doc_id", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")

"""Byte-level BPE as a monoid: encode pieces of a text, then join their tokens pairwise.

A long text is halved until its pieces are short. Two neighbours are joined by encoding
anew a window around their border. The window grows until it ends, on either side, where
the split pattern always cuts: between a letter, digit or underscore and a blank. No match
of the pattern spans such a place, and none looks back over it, so tokens outside the
window are those of the whole text. Decoding halves the ids and concatenates the bytes.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.base import map_texts
from tidemark.session import ship_package

#: How the rank files' vocabularies split a text before merging bytes.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
LEAF_CHARS = 8192
FIRST_WINDOW = 64
_CUT = re.compile(r"(?<=\w)(?= )")


@lru_cache(maxsize=2)
def tokenizer(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content (one ``base64 rank`` pair a line)."""
    pairs = (line.split() for line in ranks.splitlines() if line.strip())
    merges = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding(
        "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={}
    )


def _left_cut(text: str, start: int, border: int) -> int:
    """The last certain cut of ``text[start:border]``, or its start."""
    width = FIRST_WINDOW
    while True:
        low = max(start, border - width)
        cuts = [m.start() for m in _CUT.finditer(text, low, border) if m.start() > start]
        if cuts or low == start:
            return cuts[-1] if cuts else start
        width *= 2


def _right_cut(text: str, border: int, end: int) -> int:
    """The first certain cut of ``text[border:end]``, or its end."""
    width = FIRST_WINDOW
    while True:
        high = min(end, border + width)
        cut = _CUT.search(text, border + 1, high)
        if cut or high == end:
            return cut.start() if cut else end
        width *= 2


def encode_tree(
    text: str, encode: Callable[[str], list[int]], leaf_chars: int = LEAF_CHARS
) -> list[int]:
    """The ids of ``text``, equal to ``encode(text)``, by joining halves."""

    def node(start: int, end: int) -> list[int]:
        if end - start <= leaf_chars:
            return encode(text[start:end])
        border = (start + end) // 2
        left, right = node(start, border), node(border, end)
        low, high = _left_cut(text, start, border), _right_cut(text, border, end)
        stale_left, stale_right = len(encode(text[low:border])), len(encode(text[border:high]))
        return left[: len(left) - stale_left] + encode(text[low:high]) + right[stale_right:]

    return node(0, len(text))


def decode_tree(ids: np.ndarray, decode: Callable[[list[int]], bytes], leaf: int = 4096) -> bytes:
    if len(ids) <= leaf:
        return decode(ids.tolist())
    half = len(ids) // 2
    return decode_tree(ids[:half], decode, leaf) + decode_tree(ids[half:], decode, leaf)


def encode_documents(docs: DataFrame, ranks_path: str, keep: list[str]) -> DataFrame:
    """Columns ``keep`` and ``token_ids``: ids as packed little-endian unsigned 32-bit integers.

    A null or empty text has no tokens. Rows are encoded one by one: repeated rows and ids
    change nothing. ``ranks_path`` is read once, by the driver.
    """
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def work(texts) -> Iterator[tuple]:
        encode = tokenizer(ranks.value).encode_ordinary
        for text in texts:
            yield (np.array(encode_tree(text, encode), dtype="<u4").tobytes(),)

    return map_texts(docs, keep, "token_ids binary", work)


def with_decoded(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``: the bytes that ``token_ids`` stand for."""
    ship_package(encoded.sparkSession)
    with open(ranks_path, "rb") as file:
        ranks = encoded.sparkSession.sparkContext.broadcast(file.read())

    def decode(packed: pa.Array) -> pa.Array:
        plain = tokenizer(ranks.value).decode_bytes
        return pa.array(
            [decode_tree(np.frombuffer(x.as_py(), dtype="<u4"), plain) for x in packed],
            pa.binary(),
        )

    return encoded.withColumn("decoded", F.arrow_udf(decode, "binary")("token_ids"))

"""Find benchmark passages in documents with a Wu-Manber search for many strings.

Texts are compared as lower-case words joined by single blanks. Every run of ten consecutive
words of a benchmark item is a string to search for; an item of fewer words is one string.
A table of shifts, indexed by the block of bytes that ends at the current position, tells how
far the search may jump. Where the shift is zero, the block and the bytes that a string must
begin with select a bucket of strings, and direct comparison confirms an occurrence.

Short strings would keep all jumps short, so strings are searched in classes of similar length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.base import map_texts, text_of

WINDOW_WORDS = 10
#: Benchmark text searched for at once; a larger benchmark takes several passes.
BLOCK_BYTES = 16 << 20
#: Bytes that decide a shift, and the longest part of a string that shifts look at.
SHIFT_BYTES, DEEPEST = 8, 64
#: Shift tables have a prime number of places, one of these.
TABLE_SIZES = (65_521, 1_048_573, 16_777_213)

_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)


def plain_words(text: str) -> bytes:
    """The lower-case words of ``text`` with a blank before, between and after them.

    Words are runs of ASCII letters, digits and all characters beyond ASCII.
    """
    words = text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split(b" ")
    return b" ".join([b"", *filter(None, words), b""]) if any(words) else b""


def blanks(plain: bytes) -> np.ndarray:
    return np.flatnonzero(np.frombuffer(plain, np.uint8) == 32)


@dataclass
class StringClass:
    """Strings of similar length within ``items``, the texts of all items in a row."""

    items: bytes
    depth: int  # bytes of each string that the shifts cover
    block: int
    shifts: bytes
    keys: np.ndarray  # of the buckets, in order
    starts: list[int]
    ends: list[int]

    def occurrences(self, plain: bytes) -> Iterator[tuple[int, int, int]]:
        """Start and end in ``plain``, and start in ``items``, of every string found."""
        at, end, block, depth = self.depth, len(plain), self.block, self.depth
        shifts, places, number = self.shifts, len(self.shifts), int.from_bytes
        while at <= end:
            last = number(plain[at - block : at], "little")
            shift = shifts[last % places]
            if shift:
                at += shift
                continue
            start = at - depth
            key = bucket_key(number(plain[start : start + block], "little"), last)
            low, high = np.searchsorted(self.keys, key), np.searchsorted(self.keys, key, "right")
            for k in range(low, high):
                string = self.items[self.starts[k] : self.ends[k]]
                if plain.startswith(string, start):
                    yield start, start + len(string), self.starts[k]
            at += 1


def bucket_key(first: int, last: int) -> np.uint64:
    """One number for a string's first and last block."""
    return np.uint64((first * 0x9E3779B97F4A7C15 + last) & 0xFFFFFFFFFFFFFFFF)


def blocks_at(text: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` bytes from each start as little-endian numbers."""
    value = np.zeros(len(starts), np.uint64)
    for k in range(width):
        value |= text[starts + k].astype(np.uint64) << np.uint64(8 * k)
    return value


@lru_cache(maxsize=4)
def string_classes(items: tuple[bytes, ...]) -> tuple[list[StringClass], np.ndarray]:
    """Search tables for the windows of ``items``, and where each item starts in their text."""
    text = b"".join(items)
    first_byte = np.cumsum([0, *map(len, items)])
    starts, ends = [], []
    for item, offset in zip(items, first_byte):
        gaps = blanks(item) + offset
        width = min(WINDOW_WORDS, len(gaps) - 1)
        starts.append(gaps[: len(gaps) - width])
        ends.append(gaps[width:] + 1)
    starts, ends = np.concatenate(starts), np.concatenate(ends)
    octave = np.log2(np.minimum(ends - starts, DEEPEST)).astype(int)
    data = np.frombuffer(text, np.uint8)
    classes = [
        string_class(text, data, starts[octave == k], ends[octave == k]) for k in np.unique(octave)
    ]
    return classes, first_byte


def string_class(text: bytes, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> StringClass:
    depth = int(min((ends - starts).min(), DEEPEST))
    block = min(SHIFT_BYTES, (depth + 1) // 2)
    places = next((p for p in TABLE_SIZES if p >= 32 * len(starts)), TABLE_SIZES[-1])
    shifts = np.full(places, depth - block + 1, np.uint8)
    for reach in range(block, depth + 1):  # the smallest shift of a place is written last
        ending = blocks_at(data, starts + reach - block, block)
        shifts[(ending % np.uint64(places)).astype(np.int64)] = depth - reach
    first = blocks_at(data, starts, block)
    keys = first * np.uint64(0x9E3779B97F4A7C15) + ending
    order = np.argsort(keys, kind="stable")
    return StringClass(
        text, depth, block, shifts.tobytes(), keys[order], starts[order].tolist(), ends[order].tolist()
    )


def hits(plain: bytes, classes: list[StringClass]) -> list[tuple[int, int, int]]:
    return [found for strings in classes for found in strings.occurrences(plain)]


def benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[tuple[list[str], tuple[bytes, ...]]]:
    """Ids and plain texts of the items that have words, at most about ``block_bytes`` at a time."""
    size = F.octet_length(text_of())
    total = benchmark.agg(F.sum(size)).first()[0] or 0
    count = -(-2 * total // block_bytes) if total > block_bytes else 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(count))
    for number in range(count):
        rows = benchmark.where(block == number).select(F.col("item_id").cast("string"), text_of().alias("text"))
        items = [(r["item_id"], plain_words(r["text"])) for r in rows.collect()]
        items = sorted((text, id or "") for id, text in items if text)
        if items:
            yield [id for _, id in items], tuple(text for text, _ in items)


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, keep: list[str], block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Columns ``keep`` of every document and what it shares with ``benchmark`` (item_id, text).

    Added are ``n_words``, ``n_hit`` (words inside an occurrence), ``item_ids`` (the items with
    an occurrence, as sorted strings) and ``spans`` (first and last word of each run of hit
    words, from 0). A null or empty text has no words and no hits, nor has an item without
    words; a null ``item_id`` counts as an empty string. Repeated items and documents change
    nothing for others. Columns of ``docs`` not in ``keep`` are ignored. Texts are searched
    whole, in time that grows with their length.
    """
    context = docs.sparkSession.sparkContext
    blocks = [context.broadcast(block) for block in benchmark_blocks(benchmark, block_bytes)]

    def work(texts: Iterable[str]) -> Iterator[tuple]:
        for text in texts:
            plain = plain_words(text)
            gaps = blanks(plain)
            change = np.zeros(len(gaps) + 1, np.int64)
            items = set()
            for block in blocks:
                ids, item_texts = block.value
                classes, first_byte = string_classes(item_texts)
                if found := hits(plain, classes):
                    start, end, source = np.array(found).T
                    np.add.at(change, np.searchsorted(gaps, start), 1)
                    np.add.at(change, np.searchsorted(gaps, end - 1), -1)
                    owners = np.searchsorted(first_byte, np.unique(source), "right") - 1
                    items.update(ids[k] for k in owners)
            hit = np.concatenate([[0], np.cumsum(change) > 0, [0]]).astype(np.int8)
            edges = np.flatnonzero(np.diff(hit))
            spans = [{"first": int(a), "last": int(b) - 1} for a, b in edges.reshape(-1, 2)]
            yield max(0, len(gaps) - 1), int(hit.sum()), sorted(items), spans

    fields = "n_words bigint, n_hit bigint, item_ids array<string>, spans array<struct<first: bigint, last: bigint>>"
    return map_texts(docs, keep, fields, work)

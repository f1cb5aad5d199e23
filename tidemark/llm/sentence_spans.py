"""Remove passages that repeat, found as runs of consecutive sentences.

For every sentence, two runs of whole sentences are hashed: the shortest with at least
``LEAST_WORDS`` words that starts with it, and the shortest that ends with it. Any repeated
passage of so many words is covered by such runs to its last sentence. A text with fewer words
is one run. Runs with equal hashes are joined over the whole corpus; all but the first of them,
by document id and place, are cut out. Only a sentence that a passage shares in part with its
surroundings stays.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.base import map_texts, saved, text_of
from tidemark.session import ship_package

LEAST_WORDS = 20
_SENTENCE = re.compile(r"[^.!?\n]+[.!?\n]*\s*|[.!?\n]+\s*")


def sentence_runs(text: str, least_words: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """``(hash, start, end)`` of each run, in code points; blanks and case do not count."""
    words, bounds, counts = [], [0], [0]
    for sentence in _SENTENCE.finditer(text):
        own = sentence[0].lower().split()
        if own:  # Only blanks before the first sentence have no words; they belong to it.
            words += own
            bounds.append(sentence.end())
            counts.append(len(words))
    if not words:
        return []
    starting = {(i, bisect_left(counts, n + least_words)) for i, n in enumerate(counts)}
    ending = {(bisect_right(counts, n - least_words) - 1, i) for i, n in enumerate(counts)}
    whole = {(i, j) for i, j in starting | ending if i >= 0 and j < len(counts)}
    runs = []
    for first, last in sorted(whole or {(0, len(counts) - 1)}):
        content = " ".join(words[counts[first] : counts[last]])
        digest = hashlib.blake2b(content.encode("utf-8"), digest_size=8).digest()
        runs.append((int.from_bytes(digest, "little", signed=True), bounds[first], bounds[last]))
    return runs


def cut(text: str, spans: Iterable[tuple[int, int]]) -> str:
    """``text`` without the given spans, which may overlap."""
    kept, at = [], 0
    for start, end in sorted(spans):
        if start > at:
            kept.append(text[at:start])
        at = max(at, end)
    return "".join(kept) + text[at:]


def _runs(texts: Iterable[str]) -> Iterator[tuple]:
    for text in texts:
        yield ([{"hash": h, "start": s, "end": e} for h, s, e in sentence_runs(text)],)


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``text`` without repeats, ``n_removed``, ``spans``.

    ``spans`` lists the runs cut out of the input text (code points, end exclusive) and may
    overlap; ``n_removed`` counts code points. Null texts count as empty. Rows that share
    both id and text are one document: they do not repeat each other. Null ids come first.
    """
    ship_package(docs.sparkSession)
    keyed = docs.select("doc_id", text_of().alias("text")).withColumn("key", F.xxhash64("text"))
    runs = saved(
        map_texts(
            keyed, ["doc_id", "key"], "runs array<struct<hash:bigint,start:int,end:int>>", _runs
        ).select("doc_id", "key", F.inline("runs")),
        "sentence-runs",
    )
    place = F.struct("doc_id", "key", "start")
    repeated = (
        runs.groupBy("hash")
        .agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where("first <> last")
        .select("hash", "first")
    )
    later = (
        runs.join(repeated, "hash")
        .where(place != F.col("first"))
        .groupBy(F.col("doc_id").alias("of_doc"), F.col("key").alias("of_key"))
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    )

    def cut_all(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            [
                cut(t.as_py(), [(s["start"], s["end"]) for s in cuts.as_py() or []])
                for t, cuts in zip(texts, spans)
            ],
            pa.string(),
        )

    return (
        keyed.join(
            later, F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("key") == F.col("of_key")), "left"
        )
        .withColumn("kept", F.arrow_udf(cut_all, "string")("text", "spans"))
        .select(
            "doc_id",
            F.col("kept").alias("text"),
            (F.length("text") - F.length("kept")).cast("long").alias("n_removed"),
            F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
        )
    )

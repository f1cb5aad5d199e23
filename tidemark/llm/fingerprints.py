"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by their counts. For every sample each word draws, from
gamma-distributed numbers fixed by the word and the sample, a level at or below its weight
and a rank; the word of lowest rank and its level are the sample. Two texts agree on a
sample with a probability equal to their generalised Jaccard similarity (sum of the smaller
counts over sum of the larger), so the share of equal samples estimates it.

Words are hashed to ``GROUPS`` groups, whose random numbers every worker derives once.
"""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.base import text_of
from tidemark.session import ship_package

SAMPLES = 128
GROUPS = 1 << 16
SEED = 20_240_501


class WeightedSampler:
    """Fingerprints of texts, as arrays of ``samples`` 16-bit values."""

    def __init__(self, samples: int = SAMPLES) -> None:
        draw = np.random.RandomState(SEED)
        shape = (GROUPS, samples)
        uniform = lambda: draw.random_sample(shape).astype(np.float32) + np.float32(1e-9)
        self.scale = -np.log(uniform() * uniform())  # gamma(2, 1)
        self.shift = uniform()
        rank = np.log(-np.log(uniform() * uniform()))
        #: The log rank of a word that occurs once.
        self.single = rank + self.scale * self.shift - self.scale
        self.columns = np.arange(samples)
        self.groups: dict[str, int] = {}

    def _group(self, word: str) -> int:
        group = self.groups.get(word)
        if group is None:
            if len(self.groups) > 200_000:
                self.groups.clear()
            group = self.groups[word] = zlib.crc32(word.encode("utf-8", "replace")) % GROUPS
        return group

    def fingerprint(self, text: str) -> np.ndarray:
        weights: dict[int, int] = {}
        for word, count in Counter(text.split()).items():
            group = self._group(word)
            weights[group] = weights.get(group, 0) + count
        groups = np.fromiter(weights or [0], dtype=np.int64)
        counts = np.fromiter(weights.values() if weights else [1], dtype=np.float32)
        ranks = self.single[groups]
        levels = np.zeros(ranks.shape, dtype=np.int64)
        many = np.flatnonzero(counts > 1)
        if len(many):
            scale, shift = self.scale[groups[many]], self.shift[groups[many]]
            level = np.floor(np.log(counts[many])[:, None] / scale + shift)
            levels[many] = level
            ranks[many] -= scale * level
        lowest = ranks.argmin(axis=0)
        chosen = groups[lowest] * 40_503 + levels[lowest, self.columns] * 2_654_435_761
        return ((chosen ^ (chosen >> 16)) & 0xFFFF).astype("<u2")


@lru_cache(maxsize=1)
def sampler() -> WeightedSampler:
    return WeightedSampler()


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """The share of equal samples: an estimate of the generalised Jaccard similarity."""
    return float((one == other).mean())


def with_successors(docs: DataFrame) -> DataFrame:
    """Deal documents into runs of descending ``doc_id`` that end with the next run's first.

    Columns: ``run``, ``ahead`` (1 for that last, borrowed document), ``doc_id``, ``text``.
    Sorted by run, ahead, descending id (null last) and text, each document is followed by
    its successor. The last document of all is followed by the first.
    """
    ids = docs.select("doc_id")
    n_runs = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(ids.approxQuantile("doc_id", [i / n_runs for i in range(1, n_runs)], 0.2 / n_runs)))
    run = F.lit(len(cuts) + 1)
    if cuts:
        edges = F.array(*[F.lit(int(c)) for c in cuts])
        below = F.size(F.filter(edges, lambda c: c < F.col("doc_id")))
        run = F.when(F.col("doc_id").isNull(), len(cuts) + 1).otherwise(len(cuts) - below)
    heads = ids.groupBy(run.cast("int").alias("run")).agg(F.max("doc_id").alias("head"))
    firsts = [(r["run"], r["head"]) for r in heads.orderBy("run").collect()]
    lenders = [(firsts[i - 1][0], head) for i, (_, head) in enumerate(firsts)]
    borrowed = docs.sparkSession.createDataFrame(lenders, "lent_to int, head bigint")
    own = F.struct(run.cast("int").alias("run"), F.lit(0).alias("ahead"))
    lent = F.struct(F.col("lent_to").alias("run"), F.lit(1).alias("ahead"))
    return (
        docs.select("doc_id", text_of().alias("text"))
        .join(F.broadcast(borrowed), F.col("doc_id").eqNullSafe(F.col("head")), "left")
        .select(
            F.inline(F.when(F.col("lent_to").isNull(), F.array(own)).otherwise(F.array(own, lent))),
            "doc_id",
            "text",
        )
    )


EDIT_FIELDS = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
    "edited_fingerprint string, near_edited double, near_next double"
)


def fingerprint_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and measure how the fingerprint answers to an edit.

    The edited text has its last third (rounded down, in code points) replaced by the start
    of the next document in descending order of ``doc_id``, or by all of it where it is
    shorter; the last document is followed by the first. ``near_edited`` and ``near_next``
    compare a document's fingerprint with those of its edited text and of the next document.

    Null texts are empty ones; all empty texts share one fingerprint. Null ids come last,
    and rows that share an id are ordered by their texts.
    """
    spark = docs.sparkSession
    ship_package(spark)
    schema = T._parse_datatype_string(EDIT_FIELDS)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    arrow_schema = pa.schema(
        [("doc_id", pa.int64()), ("n_chars", pa.int64())]
        + [(name, pa.string()) for name in schema.names[2:5]]
        + [(name, pa.float64()) for name in schema.names[5:]]
    )

    def compared(doc_id: int, text: str, own: np.ndarray, successor: str, other: np.ndarray) -> tuple:
        third = len(text) // 3
        edited = text[: len(text) - third] + successor[:third]
        changed = sampler().fingerprint(edited)
        digest = hashlib.sha256(edited.encode("utf-8")).hexdigest()
        codes = own.tobytes().hex(), changed.tobytes().hex()
        return doc_id, len(text), digest, *codes, likeness(own, changed), likeness(own, other)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                run_id, ahead, doc_id, text = (column[i].as_py() for column in batch.columns)
                if last and last[0] != run_id:
                    last = None
                if ahead and not last:
                    continue
                own = sampler().fingerprint(text)
                if last:
                    rows.append(compared(*last[1:], text, own))
                last = None if ahead else (run_id, doc_id, text, own)
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, f.type) for v, f in zip(zip(*rows), arrow_schema)],
                    schema=arrow_schema,
                )

    return (
        with_successors(docs)
        .repartition(n_partitions, "run")
        .sortWithinPartitions("run", "ahead", F.desc_nulls_last("doc_id"), "text")
        .mapInArrow(run, schema)
    )

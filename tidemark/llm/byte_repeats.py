"""Remove long byte strings that occur more than once, with suffix arrays over shards.

Every string of ``width`` bytes contains ``width - GRAM + 1`` grams of ``GRAM`` bytes; the
smallest hash of these is its key. Equal strings have equal keys, so a corpus can be dealt to
shards by key without losing a repeat. Neighbouring strings mostly share a key: a document
becomes a few pieces, each the bytes of a run of starts with one key. Only pieces whose key
occurs again are dealt out. Each shard builds a suffix array of its pieces and reads the
repeats off the common prefixes of neighbours.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.base import map_texts, saved, text_of
from tidemark.llm.suffix_array import repeated_starts
from tidemark.session import ship_package

WIDTH = 400
GRAM = 32
#: Bytes that one suffix array covers, unless the pieces of a single key are more.
SHARD_BYTES = 500_000
_ODD = np.uint64(0x9E3779B97F4A7C15)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each place on, by doubling the width."""
    hashes, width = (data.astype(np.uint64) + np.uint64(1)) * _ODD, 1
    while width < GRAM:
        hashes = (hashes[:-width] ^ (hashes[:-width] >> np.uint64(29))) * _ODD + hashes[width:]
        width *= 2
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _ODD
    return hashes ^ (hashes >> np.uint64(29))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours, from running minima of blocks."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: n - width + 1], ahead[width - 1 : n])


def keyed_runs(data: bytes, width: int) -> list[tuple[int, int, int, bool]]:
    """``(key, first, last, again)`` of each run of starts whose strings share a key.

    ``again`` tells that the key's gram occurs twice in the run, which may then repeat itself.
    """
    if len(data) < width:
        return []
    hashes = gram_hashes(np.frombuffer(data, dtype=np.uint8))
    grams = width - GRAM + 1
    keys = sliding_minimum(hashes, grams)
    cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    firsts, lasts = np.concatenate([[0], cuts]), np.append(cuts, len(keys)) - 1
    return [
        (key, first, last, bool(np.count_nonzero(hashes[first : last + grams] == np.uint64(key % 2**64)) > 1))
        for key, first, last in zip(
            keys[firsts].view(np.int64).tolist(), firsts.tolist(), lasts.tolist()
        )
    ]


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans, with those that touch or overlap made one."""
    result: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if result and start <= result[-1][1]:
            result[-1] = (result[-1][0], max(end, result[-1][1]))
        else:
            result.append((start, end))
    return result


def _repeats_in_shards(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Repeated spans of pieces that arrive sorted by key; all pieces of a key share a shard.

    Of equal pieces a shard holds two: more copies would tell it nothing new.
    """

    def search(shard: dict[bytes, list[tuple]]) -> pa.RecordBatch:
        rows = []
        pieces = [(piece, owners) for piece, owners in shard.items() for _ in owners[:2]]
        answers = repeated_starts([piece for piece, _ in pieces], width)
        answer_of = {piece: answer for (piece, _), answer in zip(pieces, answers)}
        for piece, owners in shard.items():
            flags = answer_of[piece].astype(np.int8)
            edges = np.flatnonzero(np.diff(np.concatenate([[0], flags, [0]]))).reshape(-1, 2)
            for start, end in edges.tolist():
                rows += [(d, c, first + start, first + end - 1 + width) for d, c, first in owners]
        columns = list(zip(*rows)) if rows else [[], [], [], []]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))],
            ["of_doc", "of_content", "start", "end"],
        )

    shard: dict[bytes, list[tuple]] = {}
    size, last_key = 0, None
    for batch in batches:
        for key, doc_id, content, first, piece in zip(*(c.to_pylist() for c in batch.columns)):
            if size >= SHARD_BYTES and key != last_key:
                yield search(shard)
                shard, size = {}, 0
            owners = shard.setdefault(piece, [])
            owners.append((doc_id, content, first))
            size += len(piece) if len(owners) <= 2 else 0
            last_key = key
    if shard:
        yield search(shard)


def repeated_spans(keyed: DataFrame, width: int) -> DataFrame:
    """``of_doc``, ``of_content``, ``start``, ``end``: bytes covered by repeated strings.

    ``keyed`` has ``doc_id``, ``content`` (a hash of the text) and ``text``.
    """

    def runs(texts: Iterable[str]) -> Iterator[tuple]:
        for text in texts:
            found = keyed_runs(text.encode("utf-8"), width)
            yield ([{"key": k, "first": a, "last": b, "again": c} for k, a, b, c in found],)

    run = "array<struct<key:bigint,first:int,last:int,again:boolean>>"
    found = saved(
        map_texts(keyed, ["doc_id", "content"], f"runs {run}", runs).select(
            "doc_id", "content", F.inline("runs")
        ),
        "byte-runs",
    )
    shared = (
        found.groupBy("key")
        .agg(F.count("*").alias("n"), F.max("again").alias("again"))
        .where("n > 1 or again")
        .select("key")
    )
    wanted = (
        found.join(shared, "key")
        .groupBy(F.col("doc_id").alias("of_doc"), F.col("content").alias("of_content"))
        .agg(F.collect_list(F.struct("key", "first", "last")).alias("runs"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("content") == F.col("of_content"))
    pieces = (
        keyed.join(wanted, same)
        .select("doc_id", "content", F.col("text").cast("binary").alias("data"), F.explode("runs").alias("run"))
        .select(
            F.col("run.key").alias("key"),
            "doc_id",
            "content",
            F.col("run.first").alias("first"),
            F.substring("data", F.col("run.first") + 1, F.col("run.last") - F.col("run.first") + width).alias("piece"),
        )
    )
    n_partitions = int(keyed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        pieces.repartition(n_partitions, "key")
        .sortWithinPartitions("key")
        .mapInArrow(
            lambda batches: _repeats_in_shards(batches, width),
            "of_doc bigint, of_content bigint, start int, end int",
        )
    )


def without_repeated_bytes(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """Cut every byte that a repeated string of ``width`` bytes covers.

    One row per document: ``doc_id``, ``n_bytes`` of the UTF-8 text, ``n_removed``,
    ``n_spans`` (maximal runs cut out), ``kept`` (the bytes left) and ``spans``. Strings
    never cross documents; the first occurrence goes too. Null texts are empty. Rows that
    share id and text repeat each other, so such a text goes whole if it has ``width`` bytes.
    """
    ship_package(docs.sparkSession)
    keyed = docs.select("doc_id", text_of().alias("text")).withColumn("content", F.xxhash64("text"))
    covered = (
        repeated_spans(keyed, width)
        .groupBy("of_doc", "of_content")
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("covered"))
    )

    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts, spans):
            data, at, kept = text.as_py(), 0, []
            gone = merged((s["start"], s["end"]) for s in found.as_py() or [])
            for start, end in gone:
                kept.append(data[at:start])
                at = end
            rows.append(
                {"kept": b"".join([*kept, data[at:]]), "spans": [{"start": s, "end": e} for s, e in gone]}
            )
        return pa.array(rows, cut_type)

    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    cut_type = pa.struct([("kept", pa.binary()), ("spans", spans_type)])
    same = F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("content") == F.col("of_content"))
    cut_rows = F.arrow_udf(cut, "struct<kept:binary,spans:array<struct<start:int,end:int>>>")
    return (
        keyed.join(covered, same, "left")
        .select("doc_id", F.col("text").cast("binary").alias("data"), "covered")
        .withColumn("cut", cut_rows("data", "covered"))
        .select(
            "doc_id",
            F.length("data").cast("long").alias("n_bytes"),
            (F.length("data") - F.length("cut.kept")).cast("long").alias("n_removed"),
            F.size("cut.spans").cast("long").alias("n_spans"),
            F.col("cut.kept").alias("kept"),
            F.col("cut.spans").alias("spans"),
        )
    )

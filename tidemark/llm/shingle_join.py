"""Similar documents: an exact Jaccard join of word shingles over count vectors.

Every document is a set of hashed shingles, and a point: the counts of its shingles in
``GROUPS`` hash groups. The summed minima of two points bound the overlap of their sets, and
so do those of the corners of two boxes of points. An R-tree of such boxes finds the pairs
that can be similar enough, and only those are verified on the sets.

One tree can't serve a whole corpus, so documents are dealt to trees first, without loss.
Two similar sets share shingles among the first of each, in order of hash. So many of these
are shared that each document may ignore the ones which most documents have: a passage that
many texts quote brings none of them together unless it makes up much of both. Documents that
share any other, and whose sizes and parities allow a match, belong together. All that belong
together, directly or not, are joined by trees of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.base import among, map_texts, saved, text_of
from tidemark.llm.components import connected_components

GROUPS = 64
LEAF = 16
#: Documents of a block; two blocks at most meet in one task.
BLOCK = 512
#: Up to so many documents that show one shingle are compared pair by pair.
FEW = 32
#: 64-bit words of a set's parity.
PARITY = [f"parity{i}" for i in range(4)]
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = _WordHashes()


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str, words: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles; one for a shorter text, none without words.

    Words are divided by ASCII white space, and A-Z are lower-cased.
    """
    found = text.encode("utf-8").lower().split()
    if not found:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(_HASHES.__getitem__, found), dtype=np.uint64, count=len(found))
    width = min(words, len(found))
    rolled = np.full(len(found) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        rolled = rolled * _ODD + hashes[i : i + len(rolled)]
    return np.unique(_mixed(rolled))


def shared_prefix(size: int, similarity: float) -> tuple[int, int]:
    """How many shingles a set of ``size`` shows others, and how many of these it may ignore.

    Similar sets have at least ``least`` shingles in common. If each shows all but the last
    ``least - 1 - e`` of its shingles in one fixed order, ``e + 1`` common ones are shown by
    both. Each may then leave out its last ``e`` in any other fixed order, as the first common
    one in that order has ``e`` others behind it. ``e`` grows with the size, so a set leaves
    out what its smallest partner allows.
    """
    extra = lambda n: int((1 - similarity) * n + 1e-9)
    least = math.ceil(similarity * size - 1e-9)
    return min(size, size - least + 1 + extra(size)), extra(least)


def parity_of(shingles: np.ndarray) -> list[int]:
    """Whether an odd number of shingles falls on each bit of ``PARITY``.

    The parities of sets that differ in d shingles differ in at most d bits.
    """
    width = 64 * len(PARITY)
    odd = np.bincount(((shingles >> np.uint64(8)) % np.uint64(width)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


class _Node:
    """A box of points: its upper corner, its smallest set and its rows."""

    def __init__(self, rows: np.ndarray, points: np.ndarray, sizes: np.ndarray) -> None:
        self.rows, self.corner, self.least = rows, points[rows].max(axis=0), sizes[rows].min()
        self.parts: list[_Node] = []
        if len(rows) > LEAF:
            inside = points[rows]
            widest = int((inside.max(axis=0) - inside.min(axis=0)).argmax())
            order = rows[np.argsort(inside[:, widest], kind="stable")]
            half = len(rows) // 2
            self.parts = [_Node(part, points, sizes) for part in (order[:half], order[half:])]


def similar_links(sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Links that connect all sets which chains of similar pairs connect.

    Pairs that links already connect are not compared again.
    """
    if len(sets) < 2:
        return []
    sizes = np.array([len(s) for s in sets])
    points = np.array(
        [np.bincount((s & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS) for s in sets]
    )
    share = similarity / (1 + similarity)
    label = np.arange(len(sets))
    links: list[tuple[int, int]] = []

    def compare(one: int, other: int) -> None:
        common = len(np.intersect1d(sets[one], sets[other], assume_unique=True))
        if common >= similarity * (sizes[one] + sizes[other] - common) - 1e-9:
            links.append((one, other))
            label[label == label[other]] = label[one]

    root = _Node(np.flatnonzero(sizes > 0), points, sizes)
    stack = [(root, root)]
    while stack:
        a, b = stack.pop()
        first = label[a.rows[0]]
        if (label[a.rows] == first).all() and (label[b.rows] == first).all():
            continue
        if np.minimum(a.corner, b.corner).sum() < share * (a.least + b.least) - 1e-9:
            continue
        if a.parts or b.parts:
            if a is b:
                left, right = a.parts
                stack += [(left, right), (left, left), (right, right)]
            else:
                stack += [(x, y) for x in a.parts or [a] for y in b.parts or [b]]
            continue
        bound = np.minimum(points[a.rows][:, None], points[b.rows][None]).sum(axis=2)
        enough = bound >= share * (sizes[a.rows][:, None] + sizes[b.rows][None]) - 1e-9
        for i, j in np.argwhere(enough):
            one, other = a.rows[i], b.rows[j]
            if label[one] != label[other]:
                compare(one, other)
    return [(int(a), int(b)) for a, b in links]


def _may_be_similar(similarity: float) -> Column:
    """Whether sizes and parities of rows ``a`` and ``b`` allow a match; true where unknown."""
    n, m = F.col("a.n_shingles"), F.col("b.n_shingles")
    least = F.ceil(similarity / (1 + similarity) * (n + m) - 1e-9)
    apart = sum(F.bit_count(F.col(f"a.{p}").bitwiseXOR(F.col(f"b.{p}"))) for p in PARITY)
    return F.coalesce((F.least(n, m) >= least) & (apart <= n + m - 2 * least), F.lit(True))


def _together(signed: DataFrame, similarity: float) -> DataFrame:
    """``node`` and ``component`` of documents that share a shingle which neither ignores.

    Where few documents show a shingle, only those whose sizes and parities allow a match
    belong together. In a large corpus most others share one by chance, and would join
    nearly all documents into one component.

    Documents ignore the shingles that most others show. Counts are combined before they are
    shuffled, and a shingle that many documents show is split in the join with its count.
    """
    keys = signed.select("doc_id", F.explode("keys").alias("key"))
    counts = keys.groupBy("key").agg(F.count("*").alias("n_docs")).where("n_docs > 1")
    # An id may have several texts. It then ignores nothing, which is always right.
    text = F.xxhash64("content")
    only = lambda c: F.when(F.min(text) == F.max(text), F.max(c)).alias(c)
    facts = signed.groupBy("doc_id").agg(*map(only, ["ignored", "n_shingles", *PARITY])).fillna(0, "ignored")
    n_shown = F.size("keys") - F.col("ignored")
    shown = (
        keys.join(counts, "key")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set(F.struct("n_docs", "key"))).alias("keys"))
        .join(facts, "doc_id")
        .where(n_shown > 0)
        .select("doc_id", "n_shingles", *PARITY, F.inline(F.slice("keys", 1, n_shown)))
    )
    shown = saved(shown, "shown-shingles")
    few, many = shown.where(F.col("n_docs") <= FEW).drop("n_docs"), shown.where(F.col("n_docs") > FEW)
    alike = (
        few.alias("a")
        .join(few.alias("b"), F.col("a.key") == F.col("b.key"))
        .where((F.col("a.doc_id") > F.col("b.doc_id")) & _may_be_similar(similarity))
        .select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"))
    )
    first = many.groupBy("key").agg(F.min("doc_id").alias("b"))
    return connected_components(alike.unionByName(many.join(first, "key").select(F.col("doc_id").alias("a"), "b")))


def similar_components(docs: DataFrame, words: int, similarity: float) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id that links of at least ``similarity`` reach, the
    document's own included. Null and empty texts have no shingles and no links. Rows with
    the same id are one node of the graph; rows without an id are never linked.
    """

    def sign(texts: Iterable[str]) -> Iterator[tuple]:
        for text in texts:
            found = shingle_set(text, words)
            total = _mixed(found * _ODD).sum(dtype=np.uint64) if len(found) else np.uint64(0)
            sums = np.array([found.sum(dtype=np.uint64), total], dtype="<u8")
            shown, ignored = shared_prefix(len(found), similarity)
            yield len(found), sums.tobytes(), ignored, found[:shown].view(np.int64), *parity_of(found)

    fields = "n_shingles bigint, content binary, ignored int, keys array<bigint>"
    fields += "".join(f", {p} bigint" for p in PARITY)
    signed = saved(map_texts(docs, ["doc_id"], fields, sign), "shingle-signatures")
    usable = signed.where("doc_id is not null and n_shingles > 0")
    copies = usable.groupBy("content", "n_shingles").agg(F.min("doc_id").alias("low"))
    copy_of = saved(
        usable.select("doc_id", "content", "n_shingles")
        .join(copies, ["content", "n_shingles"])
        .where("doc_id > low")
        .select("doc_id", "content", "low"),
        "shingle-copies",
    )
    copied = among(copy_of.select("doc_id"))(F.col("doc_id"))
    originals = usable.where(copied).join(copy_of, ["doc_id", "content"], "left_anti")
    distinct = _together(usable.where(~copied).unionByName(originals.select(usable.columns)), similarity)
    blocks = (
        distinct.groupBy("component")
        .agg(F.count("*").alias("members"))
        .where("members > 1")
        .withColumn("n_blocks", F.ceil(F.col("members") / BLOCK).cast("int"))
    )
    own = F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int")
    other = F.sequence(F.lit(0), F.col("n_blocks") - 1)
    tasks = distinct.join(blocks, "component").select(
        "node",
        "component",
        F.explode(
            F.transform(other, lambda b: F.struct(F.least(own, b).alias("i"), F.greatest(own, b).alias("j")))
        ).alias("pair"),
    )

    tasks = saved(tasks, "block-tasks")
    wanted = among(tasks.select("node"))(F.col("doc_id"))

    def link(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_pylist()
        sets = [shingle_set(t.as_py(), words) for t in table.column("text")]
        links = [(ids[a], ids[b]) for a, b in similar_links(sets, similarity)]
        return pa.table(
            {"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())}
        )

    verified = (
        docs.select("doc_id", text_of().alias("text"))
        .where(wanted)
        .join(tasks, F.col("doc_id") == F.col("node"))
        .groupBy("component", "pair")
        .applyInArrow(link, "a bigint, b bigint")
    )
    exact = copy_of.select(F.col("doc_id").alias("a"), F.col("low").alias("b"))
    components = connected_components(verified.unionByName(exact))
    return signed.join(components, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def one_of_each_group(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """``docs`` with only the document of the smallest id from each group of similar ones.

    Rows repeated as a whole are reduced to one. Rows without an id stay.
    """
    groups = similar_components(docs, words, similarity)
    later = groups.where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])

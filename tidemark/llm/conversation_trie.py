"""A trie of conversations: every distinct beginning, with what its conversations share.

A conversation is a path of turns. Paths are sorted over all executors, so that each shard
holds a run of the trie's leaves and nearly every node lies within one shard. Only nodes
on a path that two neighbouring shards share reach further: they are the skeleton. How many
turns the outermost paths of shards share, a few numbers a shard, is the trie of the splitters between shards;
it is broadcast. Each shard then finishes its own nodes in one streaming pass and gives a
part of every skeleton node that it touches, and the parts are merged in shard order.

A conversation of which there are many copies is spread over shards too, as equal paths are
sorted by id. A task holds one path, the open nodes on it and the ids that end at them. A
conversation travels as 20 bytes a turn, without its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.base import arrow_schema, saved, text_of, word_count
from tidemark.session import ship_package
from tidemark.sources.tables import work_root

#: A turn in a path: 16 bytes of digest, then the number of words in 4.
STEP = 20
#: Ids that one row carries from a shard to the merged node.
IDS_A_ROW = 100_000

NODE = (
    "depth bigint, conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, ends_sha256 string"
)
#: Nodes as shards give them. ``start`` is the first shard of a skeleton node, else null.
PART = NODE + ", number bigint, start int, words bigint, ends array<bigint>"
PLACED = PART + ", parent_conv_id bigint, parent_start int"


@dataclass
class Node:
    """A node while its conversations pass by."""

    depth: int
    words: int
    starts_shard: bool = False
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    ends: list[int] = field(default_factory=list)

    def finish(self) -> None:
        """Count the node itself, once all its conversations are known."""
        self.n_leaves += not self.n_children
        self.saved_tokens += (self.n_convs - 1) * self.words

    def add_child(self, child: Node) -> None:
        self.n_children += 1
        self.n_leaves += child.n_leaves
        self.saved_tokens += child.saved_tokens


def shared_steps(one: bytes | None, other: bytes | None) -> int:
    """How many turns two paths share from the start."""
    low, high = 0, min(len(one or b""), len(other or b"")) // STEP
    while low < high:
        middle = (low + high + 1) // 2
        if one[: middle * STEP] == other[: middle * STEP]:
            low = middle
        else:
            high = middle - 1
    return low


def smaller(one: int | None, other: int | None) -> int | None:
    return min((x for x in (one, other) if x is not None), default=None)


def conversation_paths(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path``: the turns of each conversation in order, 20 bytes each."""
    role, text = text_of("role"), text_of("text")
    told = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    step = F.concat(F.md5(told.cast("binary")), F.lpad(F.hex(word_count(text)), 8, "0"))
    steps = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint"), F.struct("turn", step.alias("step")).alias("turn")
    )
    if conv_ids is not None:
        known = conv_ids.where("conv_id is not null").select(F.col("conv_id").cast("bigint"))
        steps = steps.unionByName(known, allowMissingColumns=True)
    ordered = F.sort_array(F.collect_list("turn"))["step"]
    return steps.groupBy("conv_id").agg(F.unhex(F.array_join(ordered, "")).alias("path"))


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conv_ids`` may name conversations that have no turn; they end at the root. Turns are
    ordered by ``turn``, null first, equal ones by a digest of role and text. A null role or
    text counts as empty; turns without a ``conv_id`` belong to no conversation and are left
    out. Without conversations there is no node, not even the root. Other columns are ignored.

    One row per node: ``conv_id`` (its smallest conversation), ``depth``, ``parent_conv_id``
    (null at the root), ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (words
    that need not be computed again, summed over its subtree) and ``ends_sha256``, the digest
    of the ids of the conversations that end here.
    """
    spark = turns.sparkSession
    ship_package(spark)
    work_root(spark)  # sets the checkpoint folder
    paths = conversation_paths(turns, conv_ids).repartitionByRange("path", "conv_id")
    shards = paths.sortWithinPartitions("path", "conv_id").checkpoint()
    shards = shards.withColumn("shard", F.spark_partition_id())
    splitters = spark.sparkContext.broadcast(shared_at_splitters(shards))

    work = per_partition(lambda rows: shard_nodes(rows, splitters.value), PART)
    parts = shards.select("shard", "path", "conv_id").mapInArrow(work, PART)
    parts = parts.sortWithinPartitions(F.desc("number"))
    parts = parts.mapInArrow(per_partition(with_parents, PLACED), PLACED)
    parts = saved(parts.withColumn("shard", F.spark_partition_id()), "trie-shards")

    shared = parts.where("start is not null")
    merged = shared.repartition(1).sortWithinPartitions("start", "depth", "shard", "number")
    merged_schema = NODE + ", start int, parent_conv_id bigint"
    merge = per_partition(merged_nodes, merged_schema)
    skeleton = saved(merged.select(*MERGED_INPUT).mapInArrow(merge, merged_schema), "trie-skeleton")

    # What a shard's own nodes need of the skeleton: the ids of their parents, by shard.
    above = shared.select("shard", "start", "depth").distinct().join(
        skeleton.select("start", "depth", F.col("conv_id").alias("above")), ["start", "depth"]
    )
    own = parts.where("start is null").withColumn("above_start", F.coalesce("parent_start", F.lit(-1)))
    above = above.select("shard", F.col("start").alias("above_start"), (F.col("depth") + 1).alias("depth"), "above")
    own = own.join(above, ["shard", "above_start", "depth"], "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "above")
    )
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves"]
    columns += ["saved_tokens", "ends_sha256"]
    return own.select(columns).unionByName(skeleton.select(columns))


class Splitter(NamedTuple):
    """Turns that a shard's outermost paths share; -1 stands for no neighbour."""

    before: int
    with_before: int
    inside: int
    with_next: int


def shared_at_splitters(shards: DataFrame) -> dict[int, Splitter]:
    """The trie of the shards' outermost paths, as four numbers for each shard with rows."""
    edges = shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    order = Window.orderBy("shard")
    count = F.udf(lambda one, other: shared_steps(one, other), "int")
    edges = edges.withColumns(
        {"before": F.lag("shard", 1, -1).over(order), "last_before": F.lag("last").over(order)}
    )
    rows = edges.select(
        "shard",
        "before",
        F.when(F.col("before") < 0, -1).otherwise(count("last_before", "first")).alias("with_before"),
        count("first", "last").alias("inside"),
    ).collect()
    with_next = {r["before"]: r["with_before"] for r in rows}
    return {
        r["shard"]: Splitter(r["before"], r["with_before"], r["inside"], with_next.get(r["shard"], -1))
        for r in rows
    }


def per_partition(work: Callable[[Iterator[tuple]], Iterator[tuple]], fields: str) -> Callable:
    """Turn a generator over rows into one over Arrow batches, without holding the partition."""
    schema = arrow_schema(fields)

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns), strict=True))
        made = []
        for row in work(rows):
            made.append(row)
            if len(made) == 5000:
                yield batch(made)
                made = []
        if made:
            yield batch(made)

    return run


def shard_nodes(rows: Iterator[tuple], splitters: dict[int, Splitter]) -> Iterator[tuple]:
    """All nodes of one shard, children before their parents; see ``PART``.

    ``rows`` are (shard, path, conv_id) in order of path and id.
    """
    stack, previous, shard, number = [Node(0, 0, True)], None, None, 0

    def starts(depth: int) -> int:
        """The first shard of the node at ``depth`` that this shard begins within."""
        at = splitters[shard].before
        while min(splitters[at].inside, splitters[at].with_before) >= depth:
            at = splitters[at].before
        return at

    def close(at_end: bool = False) -> Iterator[tuple]:
        nonlocal number
        node = stack.pop()
        number += 1
        node.n_convs += len(node.ends)
        node.conv_id = smaller(node.conv_id, node.ends[0] if node.ends else None)
        from_left = node.starts_shard and node.depth <= splitters[shard].with_before
        in_skeleton = from_left or (at_end and node.depth <= splitters[shard].with_next)
        if stack:
            stack[-1].n_convs += node.n_convs
            stack[-1].conv_id = smaller(stack[-1].conv_id, node.conv_id)
        if not in_skeleton:
            node.finish()
            if stack:
                stack[-1].add_child(node)
            yield (*values(node), digest_of([node.ends]), number, None, node.words, None)
            return
        first = starts(node.depth) if from_left else shard
        yield (*values(node), None, number, first, node.words, node.ends[:IDS_A_ROW])
        for at in range(IDS_A_ROW, len(node.ends), IDS_A_ROW):
            number += 1
            more = (node.depth, node.conv_id, 0, 0, 0, 0)
            yield (*more, None, number, first, node.words, node.ends[at : at + IDS_A_ROW])

    for shard, path, conv_id in rows:
        keep = 0 if previous is None else shared_steps(previous, path)
        while len(stack) > keep + 1:
            yield from close()
        for depth in range(keep + 1, len(path) // STEP + 1):
            words = int.from_bytes(path[depth * STEP - 4 : depth * STEP])
            stack.append(Node(depth, words, previous is None))
        stack[-1].ends.append(conv_id)
        previous = path
    while stack and previous is not None:
        yield from close(at_end=True)


def values(node: Node) -> tuple:
    return node.depth, node.conv_id, node.n_convs, node.n_children, node.n_leaves, node.saved_tokens


def digest_of(runs: list[list[int]]) -> str:
    return hashlib.sha256(",".join(str(x) for run in runs for x in run).encode()).hexdigest()


def with_parents(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Add each node's parent, in rows that list parents before their children.

    A parent within the shard is named by its conversation, one in the skeleton by ``start``.
    """
    line: list[tuple] = []
    for row in rows:
        depth, conv_id, start = row[0], row[1], row[8]
        del line[depth:]
        yield (*row, *(line[depth - 1] if depth else (None, None)))
        line.append((None, start) if start is not None else (conv_id, None))


MERGED_INPUT = "start depth conv_id n_convs n_children n_leaves saved_tokens words ends".split()


def merged_nodes(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The skeleton's nodes from their parts, in order of start, depth and shard.

    In this order all parts of a node come before those of its children, and the ids that
    end at it ascend.
    """
    stack: list[tuple[Node, int, object, int | None]] = []

    def close() -> tuple:
        node, start, digest, parent = stack.pop()
        node.finish()
        if stack:
            stack[-1][0].add_child(node)
        return (*values(node), digest.hexdigest(), start, parent)

    for start, depth, conv_id, n_convs, n_children, n_leaves, saved_tokens, words, ends in rows:
        if not stack or (start, depth) != (stack[-1][1], stack[-1][0].depth):
            while len(stack) > depth:
                yield close()
            parent = stack[-1][0].conv_id if stack else None
            stack.append((Node(depth, words), start, hashlib.sha256(), parent))
        node, _, digest, _ = stack[-1]
        if ends:
            known = b"," if node.ends else b""
            digest.update(known + ",".join(map(str, ends)).encode())
            node.ends = ends[:1]
        node.conv_id = smaller(node.conv_id, conv_id)
        node.n_convs += n_convs
        node.n_children += n_children
        node.n_leaves += n_leaves
        node.saved_tokens += saved_tokens
    while stack:
        yield close()

"""The conversation trie against a dictionary of all beginnings. All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from tidemark.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string, path string"
COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256".split()


def turns_of(conversations: dict[int, list[tuple]]) -> list[tuple]:
    return [(c, i, *turn, "x", None) for c, path in conversations.items() for i, turn in enumerate(path)]


def expected(conversations: dict[int, list[tuple]]) -> Counter:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        path = tuple((role or "", text or "") for role, text in turns)
        ends[path].append(conv)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    kids, leaves, saved = Counter(), Counter(), Counter()
    for path in sorted(members, key=len, reverse=True):
        leaves[path] += not kids[path]
        if path:
            saved[path] += (len(members[path]) - 1) * len(path[-1][1].split())
            for total, more in ((kids, 1), (leaves, leaves[path]), (saved, saved[path])):
                total[path[:-1]] += more
    digest = lambda ids: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    return Counter(
        (min(m), len(p), min(members[p[:-1]]) if p else None, len(m), kids[p], leaves[p], saved[p], digest(ends[p]))
        for p, m in members.items()
    )


def found(nodes) -> Counter:
    return Counter(tuple(row[c] for c in COLUMNS) for row in nodes.collect())


@pytest.fixture
def many_shards(spark):
    """More shards than the copies of one conversation fit into."""
    names = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")
    before = [spark.conf.get(n) for n in names]
    for name, value in zip(names, ("23", "false")):
        spark.conf.set(name, value)
    yield
    for name, value in zip(names, before):
        spark.conf.set(name, value)


def test_copies_and_shared_beginnings_span_shards(spark, many_shards):
    draw = random.Random(3)
    turn = lambda: (draw.choice(["user", "assistant", None]), draw.choice(["a b", "c", "", None, "d e f"]))
    conversations = {c: [turn() for _ in range(draw.randrange(1, 6))] for c in range(200)}
    popular = [("user", "good morning"), ("assistant", "good morning to you"), ("user", "thanks")]
    conversations |= {c: popular for c in range(200, 400)}
    conversations |= {c: popular[:2] + [("user", f"question {c % 30}")] for c in range(400, 500)}
    rows = spark.createDataFrame(turns_of(conversations), SCHEMA).repartition(5)
    assert found(prefix_trie(rows)) == expected(conversations)


def test_odd_rows(spark):
    """Null turns come first, turns without an id are left out, some conversations have no turn."""
    rows = [
        (1, 2, "user", "second", None, None), (1, None, "user", "first", None, None),
        (None, 1, "user", "lost", None, None), (2, 1, "user", "first", None, None),
        (3, 1, "user", "same", None, None), (3, 1, "user", "same", None, None),
    ]
    ids = spark.createDataFrame([(1,), (7,), (7,), (None,)], "conv_id bigint")
    first, same = ("user", "first"), ("user", "same")
    want = {1: [first, ("user", "second")], 2: [first], 3: [same, same], 7: []}
    assert found(prefix_trie(spark.createDataFrame(rows, SCHEMA), ids)) == expected(want)


def test_long_conversation_and_long_text(spark):
    conversations = {c: [("user", f"turn {i}") for i in range(3000)] + [("user", "w " * 200_000)] for c in (1, 2)}
    assert found(prefix_trie(spark.createDataFrame(turns_of(conversations), SCHEMA))) == expected(conversations)


def test_no_conversation(spark):
    nodes = prefix_trie(spark.createDataFrame([], SCHEMA))
    assert nodes.columns == COLUMNS and nodes.count() == 0

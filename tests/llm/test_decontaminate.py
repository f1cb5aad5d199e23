"""The search for benchmark passages against a comparison of all word windows."""

from __future__ import annotations

import random
import re

from tidemark.llm.decontaminate import find_benchmark_passages

DOCS = "doc_id bigint, text string, n_words string, spans string"
ITEMS = "item_id bigint, text string, n_hit string"
VOCABULARY = ["a", "b", "É", "the", "of", "x1", "日本", "longerword"]


def words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(docs: dict, items: list[tuple]) -> dict:
    windows: dict[tuple, set] = {}
    for item, text in items:
        own = words(text)
        width = min(10, len(own))
        for at in range(len(own) - width + 1 if own else 0):
            windows.setdefault(tuple(own[at : at + width]), set()).add("" if item is None else str(item))
    result = {}
    for doc, text in docs.items():
        own, hit, found = words(text), set(), set()
        for width in {len(w) for w in windows}:
            for at in range(len(own) - width + 1):
                if ids := windows.get(tuple(own[at : at + width])):
                    found |= ids
                    hit |= set(range(at, at + width))
        result[doc] = (len(own), len(hit), sorted(found))
    return result


def run(spark, docs: dict, items: list[tuple], **options) -> dict:
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in docs.items()], DOCS)
    items = spark.createDataFrame([(i, t, "x") for i, t in items], ITEMS)
    rows = find_benchmark_passages(docs.repartition(3), items, ["doc_id"], **options).collect()
    for row in rows:
        covered = [k for s in row["spans"] for k in range(s["first"], s["last"] + 1)]
        assert len(covered) == len(set(covered)) == row["n_hit"]
    return {r["doc_id"]: (r["n_words"], r["n_hit"], r["item_ids"]) for r in rows}


def case(seed: int) -> tuple[dict, list[tuple]]:
    draw = random.Random(seed)
    text = lambda n: " ".join(draw.choice(VOCABULARY) for _ in range(n))
    items = [(i, text(draw.choice([0, 2, 3, 9, 10, 11, 40]))) for i in range(12)]
    items += [(12, None), (None, "null Id"), (1, "repeated item"), (1, "repeated item"), (13, "...")]
    docs = {i: text(draw.randrange(80)) for i in range(40)}
    longest = max((t for _, t in items if t), key=len)
    docs |= {50: None, 51: "", 52: longest.upper(), 53: longest.replace(" ", ", (", 7), 54: longest + "tail"}
    docs |= {55: "!?", 56: "a null  ID here", 57: text(60_000), 58: longest[2:] + longest}
    return docs, items


def test_short_and_long_items(spark):
    docs, items = case(1)
    assert run(spark, docs, items) == expected(docs, items)


def test_benchmark_in_several_blocks(spark):
    docs, items = case(2)
    assert run(spark, docs, items, block_bytes=200) == expected(docs, items)


def test_empty_tables(spark):
    assert run(spark, {}, [(1, "a b")]) == {}
    assert run(spark, {1: "a b"}, []) == {1: (2, 0, [])}

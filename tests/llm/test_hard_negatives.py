"""Hard negatives against a comparison of each anchor with all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import hard_negatives as mining

SCHEMA = "vec_id bigint, embedding array<double>, label int, score string, rank string"


def expected(rows: list[tuple]) -> list[tuple]:
    kept = {}
    for vec_id, vector, label in rows:
        plain = vector is not None and all(x is not None and math.isfinite(x) for x in vector)
        if vec_id is not None and label is not None and plain:
            whole = (label, [math.floor(256 * x) for x in vector])
            kept[vec_id] = min(kept.get(vec_id, whole), whole)
    score = lambda a, b: sum(x * y for x, y in zip(kept[a][1], kept[b][1]))
    result = []
    for anchor in (i for i in kept if i % 5 == 0):
        ranked = sorted((-score(anchor, i), i) for i in kept if i != anchor)
        same = [(i, -s) for s, i in ranked if kept[i][0] == kept[anchor][0]][:5]
        for positive, high in same:
            window = [(i, -s) for s, i in ranked if kept[i][0] != kept[anchor][0] and 50 * high <= -100 * s <= 95 * high]
            result += [(anchor, positive, k + 1, i, high, s) for k, (i, s) in enumerate(window[:3])]
    return sorted(result)


def mined(spark, rows: list[tuple]) -> list[tuple]:
    table = spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA).repartition(3)
    return sorted(tuple(r) for r in mining.hard_negatives(table, F.col("vec_id") % 5 == 0).collect())


def clustered(seed: int, n: int, scale: float = 1.0) -> list[tuple]:
    """Vectors around eight centres, a third of them equal to one, with labels of three kinds."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(8, 6))
    near = [centres[draw.integers(8)] + draw.normal(size=6) * 0.3 for _ in range(n)]
    return [(i, (scale * (centres[0] if i % 3 == 0 else v)).tolist(), int(draw.integers(3))) for i, v in enumerate(near)]


@pytest.mark.parametrize("scale", [1.0, 1e6])
def test_clusters_and_ties(spark, monkeypatch, scale):
    """Small cells, so that bounds rule many out; the large scale needs whole numbers beyond 2^53."""
    monkeypatch.setattr(mining, "CELL", 16)
    monkeypatch.setattr(mining, "PENDING", 50)
    rows = clustered(1, 300, scale)
    assert mined(spark, rows) == expected(rows) != []


def test_anchors_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(mining, "ANCHORS", 12)
    rows = clustered(2, 150)
    assert mined(spark, rows) == expected(rows)


def test_odd_rows(spark):
    rows = clustered(3, 60) + [
        (100, None, 1), (105, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (110, [math.nan] * 6, 1), (115, [math.inf] * 6, 1),
        (120, [1.0] * 6, None), (None, [1.0] * 6, 1), (125, [0.0] * 6, 1), (130, [0.5, 0.5], 1), (130, [0.5, 0.5], 1),
        (130, [0.5, 0.6], 2), (135, [], 2),
    ]
    assert mined(spark, rows) == expected(rows)


def test_tables_without_anchors(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(1, [1.0], 1), (2, [1.0], 1)]) == []


def test_bounds_hold_and_rule_out_far_cells():
    draw = np.random.default_rng(4)
    vectors = draw.integers(-300, 300, size=(400, 6))
    references = mining.reference_directions(vectors)
    angles = np.arccos(np.clip(mining.unit(vectors) @ references.T, -1, 1))
    order = np.lexsort((angles.min(axis=1), angles.argmin(axis=1)))
    columns = np.arange(400), np.zeros(400), vectors, np.linalg.norm(vectors, axis=1), angles
    rows = mining.Vectors(*(c[order] for c in columns))
    for cell in rows.cells():
        for at in range(0, len(cell.ids), 4):
            few = mining.Vectors(*(x[at : at + 4] for x in vars(cell).values()))
            low, high = mining.score_bounds(rows, few)
            found = rows.vectors @ few.vectors.T
            assert (low[:, None] <= found).all() and (found <= high[:, None]).all()
            assert (high < rows.norms * few.norms.max() / 2).any()

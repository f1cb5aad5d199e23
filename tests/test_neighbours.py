"""The neighbour search within one set of points: what it finds and how much it compares."""

from __future__ import annotations

import numpy as np
import pytest

from tidemark.operators.anomaly import knn


def test_prices_that_move_together_are_compared_with_few_others(monkeypatch):
    draw = np.random.default_rng(5)
    level = draw.uniform(0, 100, 6000)
    x = level[:, None] + draw.normal(size=(6000, 4))
    compared = []
    distances = knn.squared_distances
    monkeypatch.setattr(knn, "squared_distances", lambda q, c: compared.append(len(q) * len(c)) or distances(q, c))
    knn.knn_within(x, np.arange(6000), 20)
    assert sum(compared) < 0.2 * 6000**2


@pytest.mark.parametrize("steps", [3, 40, 10**6])
def test_nearest_points_are_exact_with_ties(steps):
    draw = np.random.default_rng(steps)
    x = draw.integers(0, steps, (700, 3)).astype(float)
    ids = draw.permutation(700)
    found, distance = knn.knn_within(x, ids, 5)
    every = np.sqrt(((x[:, None] - x[None]) ** 2).sum(axis=2))
    np.fill_diagonal(every, np.inf)
    for i in range(700):
        best = np.lexsort((ids, every[i]))[:5]
        assert found[i].tolist() == ids[best].tolist()
        assert distance[i].tolist() == every[i, best].tolist()
    bounds = np.full(700, distance[:, -1].mean())
    found, distance = knn.knn_against(x, bounds, x, ids, 6)
    np.fill_diagonal(every, 0)
    for i in range(700):
        best = [j for j in np.lexsort((ids, every[i])) if every[i, j] <= bounds[i]][:6]
        assert found[i][found[i] >= 0].tolist() == ids[best].tolist()

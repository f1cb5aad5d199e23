"""The detectors on every group at once, and sweeps over one table."""

from __future__ import annotations

import numpy as np
import pytest

from tidemark.operators.anomaly import group_sweep, svm


@pytest.fixture(scope="module")
def table(spark):
    draw = np.random.default_rng(3)
    rows = [(g, i, *map(float, draw.normal(size=2))) for g, n in (("a", 120), ("b", 60), ("c", 1)) for i in range(n)]
    rows += [("a", 500, 40.0, -40.0), ("a", 501, None, 1.0), ("b", 500, 60.0, 60.0)]
    return spark.createDataFrame(rows, "kind string, at int, x double, y double").checkpoint()


def test_larger_groups_are_refused(table, monkeypatch):
    monkeypatch.setattr(group_sweep, "MOST_GROUP_ROWS", 100)
    with pytest.raises(ValueError, match="121 rows"):
        group_sweep.sweep_groups(table, ["x", "y"], ["kind", "at"], ["kind"])


def test_the_kernel_of_a_group_is_computed_once_to_fit(monkeypatch):
    x = np.random.default_rng(4).normal(size=(900, 2))
    sizes = []
    distances = svm.squared_distances
    monkeypatch.setattr(svm, "squared_distances", lambda a, b: sizes.append(len(a)) or distances(a, b))
    _, flagged = group_sweep.svm_labels(x)
    assert sizes.count(900) == 2  # once to fit and once to score
    assert 0 < flagged.sum() <= 45

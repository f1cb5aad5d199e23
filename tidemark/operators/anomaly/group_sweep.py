"""All three detectors on every group of a table, fitted in one distributed pass.

Each group is one task's work: its rows are read once and the isolation forest, LOF and
one-class SVM are fitted on them in turn. This suits many groups of a size that is bounded by
what they are, such as one row a day. A table with a larger group is refused, not cut.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.anomaly.features import (
    FEATURES,
    FITTED,
    LABEL_COL,
    ROW_ID,
    SCORE_COL,
    prepare_points,
)
from tidemark.operators.anomaly.forest import grow_forest, score_matrix
from tidemark.operators.anomaly.group_knn import GROUP, group_key
from tidemark.operators.anomaly.lof import N_NEIGHBORS, lof_arrays
from tidemark.operators.anomaly.svm import (
    BLOCK_ROWS,
    LANDMARKS,
    NU,
    decision_values,
    nystroem_map,
    rbf,
    solve_primal,
)
from tidemark.operators.anomaly.threshold import CONTAMINATION
from tidemark.session import ship_package

#: Far more days than any daily series has.
MOST_GROUP_ROWS = 1_000_000
#: Blocks of rows that a task keeps as SVM features, up to 8 MB each; others are mapped anew each time.
KEPT_BLOCKS = 8
TREES, TREE_ROWS, SEED = 100, 256, 42


def forest_labels(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    forest = grow_forest(x, TREES, min(TREE_ROWS, len(x)), SEED)
    score = np.concatenate([score_matrix(forest, x[i : i + BLOCK_ROWS]) for i in range(0, len(x), BLOCK_ROWS)])
    return score, score > np.percentile(score, 100 * (1 - CONTAMINATION))


def svm_labels(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One-class SVM with the pooled kernel width; at most a share ``NU`` of rows is flagged."""
    variance = float(x.var())
    gamma = 1.0 / (x.shape[1] * variance) if variance > 0 else 1.0
    points, copies = np.unique(x, axis=0, return_counts=True)
    blocks = [slice(i, i + BLOCK_ROWS) for i in range(0, len(points), BLOCK_ROWS)]
    chosen = np.random.default_rng(SEED).choice(len(x), min(LANDMARKS, len(x)), replace=False)
    landmarks = x[np.sort(chosen)]
    proj = nystroem_map(landmarks, gamma)
    mapped = lambda b: rbf(points[b], landmarks, gamma) @ proj
    kept = [mapped(b) for b in blocks[:KEPT_BLOCKS]]
    as_is = np.eye(proj.shape[1])

    def total(work: Callable) -> np.ndarray:
        parts = chain(kept, map(mapped, blocks[KEPT_BLOCKS:]))
        return sum(work(z, copies[b].astype(float), as_is) for z, b in zip(parts, blocks))

    beta = proj @ solve_primal(total, as_is, len(x), NU)
    value = np.concatenate([decision_values(x[i : i + BLOCK_ROWS], landmarks, beta, gamma) for i in range(0, len(x), BLOCK_ROWS)])
    score = np.sort(value)[math.floor(NU * len(x))] - value
    return score, score > 0


def lof_labels(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    _, score, label = lof_arrays(x, np.arange(len(x)), min(N_NEIGHBORS, len(x) - 1), True, CONTAMINATION)
    return score, label


METHODS = {"isolation_forest": forest_labels, "lof": lof_labels, "ocsvm": svm_labels}


def fit_group(rows: pd.DataFrame) -> pd.DataFrame:
    """Scores and labels of one group's fitted rows, by each method."""
    rows = rows.sort_values(ROW_ID)
    x = np.stack(rows[FEATURES].to_numpy()).astype(float)
    found = [labels(x) for labels in METHODS.values()] if len(x) > 1 else []
    scores, labels = ([part[i] for part in found] or [np.empty(0)] for i in (0, 1))
    return pd.DataFrame(
        {
            ROW_ID: np.tile(rows[ROW_ID].to_numpy(), len(found)),
            "method": np.repeat(np.array(list(METHODS), object), len(x) if found else 0),
            SCORE_COL: np.concatenate(scores),
            LABEL_COL: np.concatenate(labels).astype(np.int32),
        }
    )


def sweep_groups(
    df: DataFrame, features: Sequence[str], order_cols: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Every row of ``df`` three times, with ``method``, ``anomaly_score`` and ``anomaly``.

    Each method is fitted on each group alone. ``order_cols`` decide between equally near
    neighbours. Score and label are null for rows with a null, NaN or infinite feature and in
    groups with one usable row. ``ValueError`` if a group has over a million rows.
    """
    ship_package(df.sparkSession)
    points = prepare_points(df, features, order_cols)
    fitted = points.where(FITTED).select(group_key(group_cols), ROW_ID, FEATURES)
    largest = fitted.groupBy(GROUP).count().agg(F.max("count")).first()[0] or 0
    if largest > MOST_GROUP_ROWS:
        raise ValueError(f"a group has {largest} rows; the detectors' distributed forms suit it")
    schema = f"{ROW_ID} bigint, method string, {SCORE_COL} double, {LABEL_COL} int"
    scores = fitted.groupBy(GROUP).applyInPandas(fit_group, schema)
    methods = F.explode(F.array(*map(F.lit, METHODS))).alias("method")
    rows = points.select(ROW_ID, *df.columns, methods)
    return rows.join(scores, [ROW_ID, "method"], "left").select(*df.columns, "method", SCORE_COL, LABEL_COL)

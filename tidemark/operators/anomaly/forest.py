"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) that scores every row.

Fit
    ``n_trees`` trees, each grown on ``psi = min(sample_size, n)`` fitted rows drawn
    without replacement, to depth ``ceil(log2 psi)``. A node splits a uniformly chosen
    feature that is not constant in it, at a uniform point of its range there.

    The rows come from a pool of ``n_trees * psi`` rows with the smallest hash of their
    feature values and copy number, so repeated values enter in proportion. It is found with
    a hash filter sized from ``n`` plus a small top-k, and nothing but the pool leaves the
    executors. The pool is at most
    25,600 rows for the defaults, independent of the table size; the trees are grown
    from it on the driver in NumPy (at most 100 x 511 nodes).

Score
    The forest is broadcast as flat NumPy arrays; a pandas UDF walks all trees for an
    Arrow batch at once, level by level. No shuffle. Path length ``h`` = leaf depth +
    ``c(leaf size)``; score ``2 ** (-mean h / c(psi))``.

Label
    ``anomaly`` = score strictly above the interpolated 95th percentile of fitted scores.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tidemark.operators.anomaly.features import (
    FEATURES,
    FITTED,
    ROW_ID,
    SCORE_COL,
    attach_scores,
    finish_rowwise,
    prepare_points,
    resolve_features,
)
from tidemark.operators.anomaly.threshold import CONTAMINATION, interpolated_quantile
from tidemark.session import describe, ship_package

EULER_GAMMA = 0.5772156649
COPIES = "_copies"
COPY_BLOCK = 10_000
#: Rows that walk the trees together.
SCORED_ROWS = 256


def average_path_length(m: np.ndarray | float) -> np.ndarray:
    """``c(m)``: mean path length of an unsuccessful search in a binary search tree."""
    m = np.asarray(m, dtype=float)
    out = np.zeros_like(m)
    big = m > 2
    out[m == 2] = 1.0
    out[big] = 2.0 * (np.log(m[big] - 1.0) + EULER_GAMMA) - 2.0 * (m[big] - 1.0) / m[big]
    return out


@dataclass
class Forest:
    """Flat arrays, one row per tree: ``feature`` (-1 at leaves), ``threshold``,
    ``left``, ``right`` and ``leaf_value`` (depth + c(size))."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    leaf_value: np.ndarray
    depth: int
    psi: int


def grow_tree(x: np.ndarray, max_depth: int, rng: np.random.Generator, leaf_length: list[float]):
    """One isolation tree over rows ``x``; returns node lists.

    ``leaf_length`` has ``average_path_length`` of every number of rows up to ``len(x)``.
    """
    feature, threshold, left, right, value = [], [], [], [], []
    lowest, highest = np.minimum.reduce, np.maximum.reduce

    def node(columns: np.ndarray, depth: int) -> int:
        idx, size = len(feature), columns.shape[1]
        feature.append(-1)
        threshold.append(0.0)
        left.append(-1)
        right.append(-1)
        value.append(0.0)
        if depth < max_depth and size > 1:
            lo, hi = lowest(columns, 1).tolist(), highest(columns, 1).tolist()
            candidates = [j for j, low in enumerate(lo) if hi[j] > low]
            if candidates:
                f = candidates[rng.integers(0, len(candidates))]
                split = lo[f] + (hi[f] - lo[f]) * rng.random()
                go_left = columns[f] < split
                feature[idx] = f
                threshold[idx] = split
                left[idx] = node(columns.compress(go_left, 1), depth + 1)
                right[idx] = node(columns.compress(~go_left, 1), depth + 1)
                return idx
        value[idx] = depth + leaf_length[size]
        return idx

    node(np.ascontiguousarray(x.T), 0)
    return feature, threshold, left, right, value


def grow_forest(pool: np.ndarray, n_trees: int, psi: int, seed: int) -> Forest:
    """``n_trees`` trees, each on ``psi`` rows drawn from ``pool`` without replacement."""
    max_depth = int(math.ceil(math.log2(psi))) if psi > 1 else 0
    width = 2 ** (max_depth + 1) - 1
    arrays = {k: np.full((n_trees, width), fill, dtype=dt) for k, fill, dt in (
        ("feature", -1, np.int32),
        ("threshold", 0.0, np.float64),
        ("left", 0, np.int32),
        ("right", 0, np.int32),
        ("leaf_value", 0.0, np.float64),
    )}
    leaf_length = average_path_length(np.arange(psi + 1)).tolist()
    for t in range(n_trees):
        rng = np.random.default_rng([seed, t])
        rows = rng.choice(len(pool), size=psi, replace=False)
        f, thr, lft, rgt, val = grow_tree(pool[rows], max_depth, rng, leaf_length)
        m = len(f)
        arrays["feature"][t, :m] = f
        arrays["threshold"][t, :m] = thr
        arrays["left"][t, :m] = np.maximum(lft, 0)
        arrays["right"][t, :m] = np.maximum(rgt, 0)
        arrays["leaf_value"][t, :m] = val
    return Forest(depth=max_depth, psi=psi, **arrays)


def tree_levels(forest: Forest) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """``forest`` as full trees: features and thresholds by level, and values at the bottom.

    Node ``i`` of a level has the nodes ``2 * i`` and ``2 * i + 1`` below it. All nodes below a
    leaf repeat it, so every walk is equally long and needs no links.
    """
    tree = np.arange(len(forest.feature))[:, None]
    node = np.zeros_like(tree)
    levels = []
    for _ in range(forest.depth):
        feature = forest.feature[tree, node]
        levels.append((np.maximum(feature, 0).astype(np.intp).ravel(), forest.threshold[tree, node].ravel()))
        below = [np.where(feature >= 0, side[tree, node], node) for side in (forest.left, forest.right)]
        node = np.stack(below, axis=2).reshape(len(tree), -1)
    return levels, forest.leaf_value[tree, node].ravel()


def score_matrix(forest: Forest, x: np.ndarray) -> np.ndarray:
    """Anomaly scores of rows ``x`` (m x d) under ``forest``.

    All trees advance one level at a time, for as many rows as the processor's cache holds.
    """
    m, d = x.shape
    levels, leaves = tree_levels(forest)
    flat_x = x.ravel()
    roots = np.arange(len(forest.feature), dtype=np.intp)[:, None]
    length = np.empty((len(roots), m))
    for start in range(0, m, SCORED_ROWS):
        at = np.arange(start, min(m, start + SCORED_ROWS), dtype=np.intp) * d
        node = np.repeat(roots, len(at), axis=1)
        for feature, threshold in levels:
            left = flat_x.take(feature.take(node) + at) < threshold.take(node)
            node = 2 * node + ~left
        length[:, start : start + len(at)] = leaves.take(node)
    mean_h = length.mean(axis=0)
    norm = float(average_path_length(forest.psi))
    if norm <= 0:
        return np.ones(m)
    return np.power(2.0, -mean_h / norm)


def distinct_points(fitted: DataFrame) -> DataFrame:
    """Each feature array of ``fitted`` once, with its number of rows ``_copies``."""
    return fitted.groupBy(FEATURES).agg(F.count("*").alias(COPIES))


def sample_pool(fitted: DataFrame, n: int, size: int, seed: int) -> np.ndarray:
    """Feature rows of ``size`` fitted rows, drawn uniformly by hash without replacement.

    Equal rows are numbered and each is hashed with its number, so every row has its own
    chance, and the sample (and every model grown from it) does not depend on partitioning
    or row order. A hash filter keeps about ``1.5 * size`` rows; the exact smallest ``size``
    of those are then taken. If the filter kept too few, it is widened.
    """
    # Two short sequences instead of one, which would not fit in memory for a very common value.
    left = F.col(COPIES) - F.col("_block") * COPY_BLOCK
    rows = (
        distinct_points(fitted)
        .select("*", F.explode(F.sequence(F.lit(0), F.floor((F.col(COPIES) - 1) / COPY_BLOCK))).alias("_block"))
        .select("*", F.explode(F.sequence(F.lit(1), F.least(left, F.lit(COPY_BLOCK)))).alias("_copy"))
    )
    hashed = F.xxhash64(F.lit(seed), F.col(FEATURES), F.col("_block"), F.col("_copy"))
    u = hashed.bitwiseAND(F.lit((1 << 62) - 1)) / float(1 << 62)
    keyed = rows.select(u.alias("_u"), FEATURES)
    frac = min(1.0, 1.5 * size / max(n, 1) + 64.0 / max(n, 1))
    while True:
        kept = keyed.where(F.col("_u") <= frac) if frac < 1.0 else keyed
        rows = kept.orderBy("_u").limit(size).collect()
        if len(rows) >= min(size, n) or frac >= 1.0:
            break
        frac = min(1.0, frac * 2)
    return np.array([r[FEATURES] for r in rows], dtype=np.float64)


def fit_forest(
    fitted: DataFrame, n: int, n_trees: int = 100, sample_size: int = 256, seed: int = 42
) -> Forest:
    """Grow a forest from fitted points (``_rid``, ``_f``; ``n`` rows, all finite)."""
    psi = min(sample_size, n)
    pool = sample_pool(fitted, n, min(n, n_trees * psi), seed)
    return grow_forest(pool, n_trees, psi, seed)


def forest_scorer(spark, forest: Forest, d: int):
    """A pandas UDF scoring a feature-array column under a broadcast ``forest``."""
    ship_package(spark)
    bc = spark.sparkContext.broadcast(forest)

    @pandas_udf("double")
    def forest_score(vectors: pd.Series) -> pd.Series:
        x = np.stack(vectors.to_numpy()) if len(vectors) else np.zeros((0, d))
        return pd.Series(score_matrix(bc.value, x))

    return forest_score


def isolation_forest(
    df: DataFrame,
    features: Sequence[str] | None = None,
    n_trees: int = 100,
    sample_size: int = 256,
    contamination: float = CONTAMINATION,
    seed: int = 42,
) -> DataFrame:
    """Input rows plus ``anomaly_score`` (higher is stranger) and ``anomaly`` (0/1)."""
    cols = resolve_features(df, features)
    input_cols = df.columns
    describe(df.sparkSession, "isolation forest: number rows")
    points = prepare_points(df, cols)
    fitted = points.where(F.col(FITTED))
    n = fitted.count()
    if n == 0:
        empty = points.select(ROW_ID).limit(0).withColumns(
            {SCORE_COL: F.lit(None).cast("double"), "anomaly": F.lit(None).cast("int")}
        )
        return attach_scores(points, empty, input_cols)
    describe(df.sparkSession, "isolation forest: sample and grow")
    forest = fit_forest(fitted, n, n_trees, sample_size, seed)
    forest_score = forest_scorer(df.sparkSession, forest, len(cols))
    describe(df.sparkSession, "isolation forest: score and cut")
    scored = points.select(
        *input_cols,
        F.col(FITTED),
        F.when(F.col(FITTED), forest_score(F.col(FEATURES))).alias(SCORE_COL),
    ).checkpoint(eager=True)
    _, thr = interpolated_quantile(scored.where(F.col(FITTED)), SCORE_COL, 1 - contamination)
    return finish_rowwise(scored, thr, input_cols)

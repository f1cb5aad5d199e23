"""One-class SVM (Schölkopf et al., Neural Computation 2001) with an RBF kernel.

Kernel ``K(x, y) = exp(-gamma |x - y|^2)``; by default ``gamma = 1 / (d * v)`` where ``v``
is the population variance of all fitted feature cells pooled (1.0 when ``v`` is 0).

The exact dual is quadratic in the number of rows, so the model is solved in the primal on
Nyström features (Williams and Seeger, NIPS 2000):

1. ``m = min(n, 256)`` landmark rows are drawn by hash; the kernel is exact when every row
   is a landmark;
2. ``z(x) = Lambda^-1/2 U^T k_L(x)`` from the eigen-decomposition of the landmark kernel
   (tiny eigenvalues dropped);
3. minimise ``1/2 |w|^2 - rho + (1 / (nu n)) sum max(0, rho - w.z_i)`` with a smoothed
   hinge and damped Newton steps (continuation on the smoothing width). The executors sum
   each step's loss, gradient and Hessian over all fitted rows, equal rows computed once;
4. every fitted row is scored by a pandas UDF, ``w.z(x) = sum_j beta_j K(x, l_j)``;
5. ``rho`` is set to the exact interpolated ``nu`` quantile of ``w.z`` over **all** fitted
   rows (for fixed ``w`` that is the optimal ``rho``), so at most about ``nu`` of them fall
   outside.

``anomaly_score = rho - w.z(x)``, ``anomaly = 1`` when it is positive.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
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
from tidemark.operators.anomaly.forest import COPIES, distinct_points, sample_pool
from tidemark.operators.anomaly.knn import squared_distances
from tidemark.operators.anomaly.threshold import value_at_rank
from tidemark.session import ship_package

NU = 0.05
LANDMARKS = 256
BLOCK_ROWS = 4096


def pooled_variance_gamma(fitted: DataFrame, d: int) -> tuple[int, float, float]:
    """(n, pooled variance of all n*d cells, gamma) over the ``_f`` arrays of ``fitted``.

    Per-column means and population variances are combined exactly:
    ``v = mean_j (var_j + (mean_j - grand mean)^2)``, one aggregate pass.
    """
    aggs = []
    for j in range(d):
        aggs += [F.avg(F.col(FEATURES)[j]).alias(f"m{j}"), F.var_pop(F.col(FEATURES)[j]).alias(f"v{j}")]
    row = fitted.agg(F.count("*").alias("n"), *aggs).first()
    n = row["n"]
    if n == 0:
        return 0, float("nan"), 1.0
    means = np.array([row[f"m{j}"] for j in range(d)], dtype=float)
    variances = np.array([row[f"v{j}"] for j in range(d)], dtype=float)
    grand = means.mean()
    pooled = float(np.mean(variances + (means - grand) ** 2))
    gamma = 1.0 / (d * pooled) if pooled > 0 else 1.0
    return n, pooled, gamma


def rbf(a: np.ndarray, b: np.ndarray, gamma: float) -> np.ndarray:
    """RBF kernel matrix between rows of ``a`` and rows of ``b`` (from differences)."""
    return np.exp(-gamma * squared_distances(a, b))


def decision_values(x: np.ndarray, landmarks: np.ndarray, beta: np.ndarray, gamma: float):
    """``w.z(x) = sum_j beta_j K(x, l_j)`` per row, reduced row by row (no BLAS), so equal
    rows get bit-identical values in any batch."""
    return (rbf(x, landmarks, gamma) * beta[None, :]).sum(axis=1)


def nystroem_map(landmarks: np.ndarray, gamma: float) -> np.ndarray:
    """Projection ``P`` with ``z(x) = P^T k_L(x)``; drops eigenvalues below 1e-10 x max."""
    k = rbf(landmarks, landmarks, gamma)
    vals, vecs = np.linalg.eigh(k)
    keep = vals > max(vals.max(), 0.0) * 1e-10
    return vecs[:, keep] / np.sqrt(vals[keep])


def hinge_sums(kernel, copies, proj, beta, rho: float, s: float) -> np.ndarray:
    """Sums over the rows of ``kernel``, each counted ``copies`` times, of the hinge of width ``s``.

    With ``t = rho - w.z`` and ``y = (z, -1)``: the loss, then ``sum h'(t) y`` and the matrix
    ``sum h''(t) y y^T``, flat. Rows with ``t <= 0`` add nothing.
    """
    t = rho - kernel @ beta
    out = t > 0
    t, n = t[out], copies[out]
    y = np.column_stack([kernel[out] @ proj, np.full(len(t), -1.0)])
    loss = np.where(t < s, t * t / (2 * s), t - s / 2)
    band = y[t < s]
    curve = band.T @ (band * (n[t < s] / s)[:, None])
    return np.concatenate([[n @ loss], (n * np.minimum(t / s, 1.0)) @ y, curve.ravel()])


def row_sums(points: DataFrame, d: int, work: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``work(x, copies)`` over blocks of ``points``, added in a fixed order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, d)
            copies = batch.column(1).to_numpy(zero_copy_only=False).astype(float)
            for i in range(0, len(x), BLOCK_ROWS):
                part = work(x[i : i + BLOCK_ROWS], copies[i : i + BLOCK_ROWS])
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    return sum(np.frombuffer(row["sums"]) for row in points.mapInArrow(run, "sums binary").collect())


def fit_primal(points: DataFrame, n: int, model: tuple, nu: float = NU) -> np.ndarray:
    """``w`` minimising the smoothed one-class SVM primal on all ``n`` rows of ``points``.

    ``points`` has each feature array once, with its number of rows; ``model`` holds the
    landmarks, their projection and the kernel width.
    """
    shared = points.sparkSession.sparkContext.broadcast(model)

    def total(work: Callable) -> np.ndarray:
        def on_rows(x: np.ndarray, copies: np.ndarray) -> np.ndarray:
            landmarks, proj, gamma = shared.value
            return work(rbf(x, landmarks, gamma), copies, proj)

        return row_sums(points, model[0].shape[1], on_rows)

    return solve_primal(total, model[1], n, nu)


def solve_primal(
    total: Callable[[Callable], np.ndarray],
    proj: np.ndarray,
    n: int,
    nu: float = NU,
    max_iter: int = 40,
) -> np.ndarray:
    """The solver of ``fit_primal``. ``total(work)`` adds ``work(kernel, copies, proj)`` over all
    rows, wherever they are; ``kernel`` is that of some rows with the landmarks."""
    r = proj.shape[1]
    c = 1.0 / (nu * n)
    kernel_sum = total(lambda kernel, copies, _: copies @ kernel)
    w = proj.T @ kernel_sum / n

    def moments(kernel: np.ndarray, copies: np.ndarray, _: np.ndarray) -> np.ndarray:
        values = kernel @ beta
        return np.array([copies @ values, copies @ values**2])

    beta = proj @ w
    mean, square = total(moments) / n
    spread = math.sqrt(max(square - mean**2, 0.0)) or 1.0
    at = np.append(w, mean - 2 * spread)

    def measured(at: np.ndarray, s: float) -> tuple[float, np.ndarray, np.ndarray]:
        """Objective, gradient and Hessian at ``at``, which is ``w`` and then ``rho``."""
        beta, rho = proj @ at[:r], float(at[r])
        sums = total(lambda kernel, copies, there: hinge_sums(kernel, copies, there, beta, rho, s))
        value = 0.5 * at[:r] @ at[:r] - rho + c * sums[0]
        gradient = np.append(at[:r], -1.0) - c * sums[1 : r + 2]
        curve = np.diag(np.append(np.ones(r), 1e-12)) + c * sums[r + 2 :].reshape(r + 1, r + 1)
        return value, gradient, curve

    for s in (spread, spread * 0.1, spread * 0.01, spread * 1e-3):
        value, gradient, curve = measured(at, s)
        for _ in range(max_iter):
            try:
                step = -np.linalg.solve(curve, gradient)
            except np.linalg.LinAlgError:
                step = -gradient
            slope = gradient @ step
            if -slope < 1e-10 * (1 + abs(value)):
                break
            # rho moves by a few spreads at most: where no row is in the hinge, it has no curve.
            a = min(1.0, 4 * spread / max(abs(step[r]), 1e-300))
            while a > 1e-8:
                trial = measured(at + a * step, s)
                if trial[0] <= value + 1e-4 * a * slope:
                    break
                a *= 0.5
            else:
                break
            at = at + a * step
            value, gradient, curve = trial
    return at[:r]


def one_class_svm(
    df: DataFrame,
    features: Sequence[str] | None = None,
    nu: float = NU,
    gamma: float | None = None,
    landmarks: int = LANDMARKS,
    seed: int = 42,
) -> DataFrame:
    """Input rows plus ``anomaly_score`` (``rho - w.z``) and ``anomaly`` (score > 0)."""
    cols = resolve_features(df, features)
    input_cols = df.columns
    d = len(cols)
    points = prepare_points(df, cols)
    fitted = points.where(F.col(FITTED))
    n, _, auto_gamma = pooled_variance_gamma(fitted, d)
    if n == 0:
        empty = points.select(ROW_ID).limit(0).withColumns(
            {SCORE_COL: F.lit(None).cast("double"), "anomaly": F.lit(None).cast("int")}
        )
        return attach_scores(points, empty, input_cols)
    g = auto_gamma if gamma is None else gamma
    lm = sample_pool(fitted, n, min(n, landmarks), seed)
    proj = nystroem_map(lm, g)
    ship_package(df.sparkSession)
    # Dealt and sorted by value, so that sums do not depend on the input's partitioning.
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    dealt = distinct_points(fitted).repartition(parallelism, FEATURES).sortWithinPartitions(FEATURES)
    w = fit_primal(dealt.select(FEATURES, COPIES).checkpoint(eager=True), n, (lm, proj, g), nu)
    beta = proj @ w
    bc = df.sparkSession.sparkContext.broadcast((lm, beta, g))

    @pandas_udf("double")
    def decision(vectors: pd.Series) -> pd.Series:
        lm_, beta_, g_ = bc.value
        if len(vectors) == 0:
            return pd.Series([], dtype="float64")
        x = np.stack(vectors.to_numpy()).astype(np.float64)
        out = np.empty(len(x))
        for s in range(0, len(x), 4096):
            out[s:s + 4096] = decision_values(x[s:s + 4096], lm_, beta_, g_)
        return pd.Series(out)

    margins = points.select(
        *input_cols,
        F.col(FITTED),
        F.when(F.col(FITTED), decision(F.col(FEATURES))).alias("_wz"),
    ).checkpoint(eager=True)
    # Only rows strictly below rho are flagged: at most a share nu of them.
    rho = value_at_rank(margins.where(F.col(FITTED)), "_wz", math.floor(nu * n) + 1)
    scored = margins.withColumn(SCORE_COL, F.lit(rho) - F.col("_wz"))
    return finish_rowwise(scored, 0.0, input_cols)

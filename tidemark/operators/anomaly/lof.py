"""Local Outlier Factor (Breunig et al., SIGMOD 2000) on the exact kNN join.

For fitted point p with its k nearest other points N(p):

* ``kdist(p)``  distance to the k-th neighbour
* ``reach(p, o) = max(d(p, o), kdist(o))``
* ``lrd(p) = 1 / (mean over N(p) of reach(p, o) + 1e-10)``
* ``lof(p) = mean over N(p) of lrd(o) / lrd(p)``

``novelty=True`` (the default) scores each fitted row the way a model fitted on the
table scores the same rows as new data: the row is its own nearest neighbour, so
``S(p) = {p} + first k - 1 of N(p)`` replaces N(p) in both formulas while ``kdist`` and
``lrd`` stay the fitted ones. ``novelty=False`` gives textbook LOF. Either way the cut
is the interpolated 95th percentile of the fitted (textbook) LOF, compared strictly.

The neighbour edges (n x k rows) are checkpointed, then kdist, lrd and the scores come
from two equi-joins on the neighbour id and two grouped aggregates; a point that is a
neighbour of very many points (a duplicate hub) is a skewed join key, which adaptive
execution splits.

``group_cols`` fits one LOF per group. When one aggregate shows that no group exceeds
``GROUP_ROWS_LIMIT`` rows (daily bars per hub are bounded by the calendar), each group is
fitted exactly inside one grouped task. Otherwise the group becomes an extra coordinate
spaced wider than the data's diameter in the distributed kNN join, so neighbours never
cross groups unless a group has fewer than k + 1 rows, in which case ranks beyond the
group are dropped and that group uses ``k = n_group - 1``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.anomaly.features import (
    FEATURES,
    FITTED,
    ROW_ID,
    SCORE_COL,
    attach_scores,
    prepare_points,
    resolve_features,
)
from tidemark.operators.anomaly.knn import knn_edges, knn_within
from tidemark.operators.anomaly.threshold import (
    CONTAMINATION,
    grouped_quantile,
    interpolated_quantile,
    label_above,
)
from tidemark.session import describe, ship_package

EPS = 1e-10
N_NEIGHBORS = 20
# Groups up to this many rows are fitted inside one grouped task each.
GROUP_ROWS_LIMIT = 20_000


def density_arrays(x: np.ndarray, ids: np.ndarray, k: int):
    """Of one small point set: (neighbour positions, reach, kdist, lrd, fitted lof) arrays."""
    nb_ids, nd = knn_within(x, ids, k)
    by_id = np.argsort(ids)
    nb = by_id[np.searchsorted(ids[by_id], nb_ids)]
    kdist = nd[:, -1]
    reach = np.maximum(nd, kdist[nb])
    lrd = 1.0 / (reach.mean(axis=1) + EPS)
    return nb, reach, kdist, lrd, lrd[nb].mean(axis=1) / lrd


def lof_arrays(x: np.ndarray, ids: np.ndarray, k: int, novelty: bool, contamination: float):
    """Exact LOF of one small point set: (fitted lof, score, label) arrays."""
    nb, reach, kdist, lrd, lof = density_arrays(x, ids, k)
    if novelty:
        reach_self = np.concatenate([kdist[:, None], reach[:, : k - 1]], axis=1)
        lrd_self = 1.0 / (reach_self.mean(axis=1) + EPS)
        score = np.concatenate([lrd[:, None], lrd[nb[:, : k - 1]]], axis=1).mean(axis=1) / lrd_self
    else:
        score = lof
    cut = np.percentile(lof, 100 * (1 - contamination))
    return lof, score, (score > cut).astype(np.int32)


def lof_in_groups(
    fitted: DataFrame,
    group_cols: Sequence[str],
    d: int,
    n_neighbors: int,
    novelty: bool,
    contamination: float,
) -> DataFrame:
    """``(_rid, anomaly_score, anomaly)`` with one exact LOF per group, each group in one
    task (``groupBy(...).applyInPandas``); for groups of a checked, bounded size."""
    ship_package(fitted.sparkSession)
    schema = T.StructType(
        [
            T.StructField(ROW_ID, T.LongType()),
            T.StructField(SCORE_COL, T.DoubleType()),
            T.StructField("anomaly", T.IntegerType()),
        ]
    )

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ROW_ID)
        ids = pdf[ROW_ID].to_numpy(np.int64)
        if len(ids) < 2:
            return pd.DataFrame({ROW_ID: ids, SCORE_COL: np.nan, "anomaly": 0}).iloc[:0]
        x = np.stack(pdf[FEATURES].to_numpy()).astype(np.float64)
        _, score, label = lof_arrays(
            x, ids, min(n_neighbors, len(ids) - 1), novelty, contamination
        )
        return pd.DataFrame({ROW_ID: ids, SCORE_COL: score, "anomaly": label})

    return (
        fitted.select(ROW_ID, FEATURES, *group_cols)
        .groupBy(*group_cols)
        .applyInPandas(fit_group, schema)
    )


def neighbour_edges(
    fitted: DataFrame,
    n: int,
    d: int,
    k: int,
    group_cols: Sequence[str] = (),
    cell_rows: int = 2048,
) -> DataFrame:
    """kNN edges among fitted points; with groups, only edges inside a group and per-group k.

    Returns ``(_rid, _nb, _rank, _dist, _k)`` where ``_k`` is the point's own k.
    """
    if not group_cols:
        edges = knn_edges(fitted.select(ROW_ID, FEATURES), k, n, d, cell_rows=cell_rows)
        return edges.withColumn("_k", F.lit(k))
    describe(fitted.sparkSession, "lof: group coordinate")
    spans = fitted.agg(
        *[(F.max(F.col(FEATURES)[j]) - F.min(F.col(FEATURES)[j])).alias(f"s{j}") for j in range(d)]
    ).first()
    diameter = math.sqrt(sum(float(spans[f"s{j}"]) ** 2 for j in range(d)))
    spacing = 2.0 * diameter + 1.0
    groups = fitted.groupBy(*group_cols).agg(F.count("*").alias("_ng"))
    groups = groups.withColumn(
        "_g",
        (F.dense_rank().over(Window.orderBy(*[F.col(c).asc_nulls_first() for c in group_cols])) - 1)
        .cast("double"),
    )
    spread = fitted.join(groups, [fitted[c].eqNullSafe(groups[c]) for c in group_cols]).select(
        ROW_ID,
        F.concat(F.col(FEATURES), F.array(F.col("_g") * spacing)).alias(FEATURES),
        F.least(F.lit(k), F.col("_ng") - 1).alias("_k"),
    ).checkpoint(eager=True)
    edges = knn_edges(spread.select(ROW_ID, FEATURES), k, n, d + 1, cell_rows=cell_rows)
    return (
        edges.join(spread.select(ROW_ID, "_k"), ROW_ID)
        .where(F.col("_rank") <= F.col("_k"))
    )


def densities(edges: DataFrame) -> DataFrame:
    """Each point's ``_kdist``, ``_lrd``, ``_k`` and sum of reach without its last neighbour,
    from neighbour edges ``(_rid, _nb, _rank, _dist, _k)``; checkpointed."""
    kdist = edges.where(F.col("_rank") == F.col("_k")).select(
        ROW_ID, F.col("_dist").alias("_kdist")
    )
    nb_kdist = kdist.select(F.col(ROW_ID).alias("_nb"), F.col("_kdist").alias("_nb_kdist"))
    with_reach = edges.join(nb_kdist, "_nb").withColumn(
        "_reach", F.greatest("_dist", "_nb_kdist")
    )
    first = with_reach.groupBy(ROW_ID).agg(
        (1.0 / (F.avg("_reach") + EPS)).alias("_lrd"),
        F.sum(F.when(F.col("_rank") < F.col("_k"), F.col("_reach")).otherwise(0.0)).alias(
            "_reach_head"
        ),
        F.first("_k").alias("_k"),
    ).join(kdist, ROW_ID)
    return first.checkpoint(eager=True)


def lof_scores(
    edges: DataFrame, novelty: bool = True, dense: DataFrame | None = None
) -> DataFrame:
    """``(_rid, _lof, anomaly_score)`` from neighbour edges and their ``densities``."""
    first = dense if dense is not None else densities(edges)
    nb_lrd = first.select(F.col(ROW_ID).alias("_nb"), F.col("_lrd").alias("_nb_lrd"))
    second = (
        edges.join(nb_lrd, "_nb")
        .groupBy(ROW_ID)
        .agg(
            F.avg("_nb_lrd").alias("_mean_nb_lrd"),
            F.sum(F.when(F.col("_rank") < F.col("_k"), F.col("_nb_lrd")).otherwise(0.0)).alias(
                "_lrd_head"
            ),
        )
    )
    s = first.join(second, ROW_ID)
    lof = F.col("_mean_nb_lrd") / F.col("_lrd")
    lrd_self = 1.0 / ((F.col("_kdist") + F.col("_reach_head")) / F.col("_k") + EPS)
    self_score = ((F.col("_lrd") + F.col("_lrd_head")) / F.col("_k")) / lrd_self
    return s.select(
        ROW_ID, lof.alias("_lof"), (self_score if novelty else lof).alias(SCORE_COL)
    )


def local_outlier_factor(
    df: DataFrame,
    features: Sequence[str] | None = None,
    order_cols: Sequence[str] | None = None,
    n_neighbors: int = N_NEIGHBORS,
    contamination: float = CONTAMINATION,
    novelty: bool = True,
    group_cols: Sequence[str] = (),
    cell_rows: int = 2048,
    group_rows_limit: int = GROUP_ROWS_LIMIT,
) -> DataFrame:
    """Input rows plus ``anomaly_score`` and ``anomaly``; rows not fitted get nulls.

    ``order_cols`` fix the tie order of equal distances (nulls first). With
    ``group_cols``, groups whose size is checked to be at most ``group_rows_limit`` rows
    are each fitted exactly in one task; larger groups use the distributed kNN join.
    """
    cols = resolve_features(df, features)
    input_cols = df.columns
    describe(df.sparkSession, "lof: number rows")
    points = prepare_points(df, cols, order_cols)
    fitted = points.where(F.col(FITTED))
    n = fitted.count()
    null_scores = points.select(ROW_ID).limit(0).withColumns(
        {SCORE_COL: F.lit(None).cast("double"), "anomaly": F.lit(None).cast("int")}
    )
    if n < 2:
        return attach_scores(points, null_scores, input_cols)
    k = min(n_neighbors, n - 1)
    if group_cols:
        largest = fitted.groupBy(*group_cols).count().agg(F.max("count")).first()[0]
        if largest <= group_rows_limit:
            describe(df.sparkSession, "lof: exact fit per bounded group")
            scored = lof_in_groups(
                fitted, group_cols, len(cols), n_neighbors, novelty, contamination
            )
            return attach_scores(points, scored, input_cols)
    edges = neighbour_edges(fitted, n, len(cols), k, group_cols, cell_rows).checkpoint(
        eager=True
    )
    describe(df.sparkSession, "lof: kdist, lrd and scores")
    scores = lof_scores(edges, novelty).checkpoint(eager=True)
    describe(df.sparkSession, "lof: contamination cut and labels")
    if group_cols:
        keyed = scores.join(points.select(ROW_ID, *group_cols), ROW_ID)
        cut = grouped_quantile(keyed, list(group_cols), "_lof", 1 - contamination)
        labelled = keyed.join(cut, [keyed[c].eqNullSafe(cut[c]) for c in group_cols]).select(
            ROW_ID,
            SCORE_COL,
            F.coalesce((F.col(SCORE_COL) > F.col("_thr")).cast("int"), F.lit(0)).alias(
                "anomaly"
            ),
        )
        return attach_scores(points, labelled, input_cols)
    _, thr = interpolated_quantile(scores, "_lof", 1 - contamination)
    return attach_scores(points, label_above(scores, SCORE_COL, thr), input_cols)

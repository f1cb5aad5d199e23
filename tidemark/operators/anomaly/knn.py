"""Exact k-nearest-neighbour join over a DataFrame of points.

Points are ``(_rid, _f)``: a row number that is also the tie order (smaller is nearer
among equal distances) and a feature array. The result has one row per point and rank
``1..k``: ``(_rid, _nb, _rank, _dist)``, Euclidean distance, a point never its own
neighbour, identical points distinct neighbours at distance 0.

Plan (after Lu et al., VLDB 2012, two-pass partitioned kNN join):

1. **Cells.** A k-d tree is built on the driver from a hash sample (about 16 points per
   cell, at most ``max_sample_rows``), splitting at the median of the widest dimension
   with ties broken by ``_rid``, so even a huge group of identical points is spread
   evenly over cells. The tree (at most ``max_cells`` leaves, a few tens of megabytes
   at the cap) is broadcast; a pandas UDF assigns each point its cell. One aggregate
   gives every cell's bounding box.
2. **In-cell search.** ``groupBy(cell).applyInPandas`` finds each point's k nearest
   inside its cell (blocked NumPy distances). The k-th distance ``r`` bounds the true one.
3. **Cross-cell search.** Each point with ``r > 0`` is sent only to the other cells
   whose box lies within ``r`` (inclusive, so equal-distance ties are seen), found by
   walking the broadcast tree rather than testing every cell;
   ``cogroup`` with the cell's points returns candidates. The best k per point by
   ``(distance, _rid)`` are kept with a window over the point's few candidates.
4. **Duplicates.** A point with ``r = 0`` has k identical copies in its cell, so its
   true neighbours are the k copies with the smallest ``_rid`` anywhere. They come
   from a two-stage "k+1 smallest ids per feature vector" aggregate (per cell, then
   per vector), so a hot duplicate group never lands in one task as raw rows.

Nothing is collected but the sample, the tree and the cell boxes, whose sizes are set
by ``max_sample_rows`` and ``max_cells``, not by the input.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from tidemark.operators.anomaly.features import FEATURES, ROW_ID
from tidemark.session import describe, ship_package

CELL = "_cell"
BLOCK = 256
#: Distances that are computed together.
CACHED_PAIRS = 1 << 14

EDGE_SCHEMA = T.StructType(
    [
        T.StructField(ROW_ID, T.LongType()),
        T.StructField("_nbs", T.ArrayType(T.LongType())),
        T.StructField("_ds", T.ArrayType(T.DoubleType())),
        T.StructField("_bound", T.DoubleType()),
    ]
)
# The in-cell step also returns each point's cell and features, so routing needs no join.
IN_CELL_SCHEMA = T.StructType(
    EDGE_SCHEMA.fields
    + [
        T.StructField(CELL, T.LongType()),
        T.StructField(FEATURES, T.ArrayType(T.DoubleType())),
    ]
)


# NumPy kernels -------------------------------------------------------------------------------


def squared_distances(q: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances between rows of ``q`` and rows of ``c``.

    Computed from differences (no cancellation for large values such as market caps)
    and summed feature by feature from the first, so every pair gets the same rounding
    wherever it is computed, and equal rows give equal distances. A few rows are finished at
    a time, while they are in the processor's cache.
    """
    out = np.zeros((q.shape[0], c.shape[0]))
    columns = np.ascontiguousarray(c.T)
    step = max(1, CACHED_PAIRS // max(1, c.shape[0]))
    gap = np.empty((min(step, q.shape[0]), c.shape[0]))
    for s in range(0, q.shape[0], step):
        part = out[s : s + step]
        diff = gap[: len(part)]
        for j, column in enumerate(columns):
            np.subtract(q[s : s + step, j, None], column, out=diff)
            diff *= diff
            part += diff
    return out


def top_k(d: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row of ``d`` (distances to candidates ``ids``), the ``k`` best by
    ``(distance, id)``; infinite distances are never returned (padded with -1 / inf).

    ``argpartition`` finds the k smallest distances; two stable sorts (by id, then by
    distance) order them. Rows where more candidates tie with the k-th distance than fit
    are resolved one by one among the tied candidates only.
    """
    m, c = d.shape
    kk = min(k, c)
    out_ids = np.full((m, k), -1, dtype=np.int64)
    out_d = np.full((m, k), np.inf)
    if kk == 0 or m == 0:
        return out_ids, out_d
    if kk < c:
        part = np.argpartition(d, kk - 1, axis=1)[:, :kk]
    else:
        part = np.broadcast_to(np.arange(c), (m, c))
    pd_ = np.take_along_axis(d, part, 1)
    pid = ids[part]
    by_id = np.argsort(pid, axis=1, kind="stable")
    pd_, pid, part = (np.take_along_axis(a, by_id, 1) for a in (pd_, pid, part))
    by_d = np.argsort(pd_, axis=1, kind="stable")
    out_d[:, :kk] = np.take_along_axis(pd_, by_d, 1)
    out_ids[:, :kk] = np.take_along_axis(pid, by_d, 1)
    kth = out_d[:, kk - 1]
    ties = np.flatnonzero((d <= kth[:, None]).sum(axis=1) > kk)
    for i in ties:
        cand = np.flatnonzero(d[i] <= kth[i])
        order = np.lexsort((ids[cand], d[i, cand]))[:kk]
        out_ids[i, :kk] = ids[cand[order]]
        out_d[i, :kk] = d[i, cand[order]]
    out_ids[~np.isfinite(out_d)] = -1
    return out_ids, out_d


def top_k_within(
    squared: np.ndarray, bounds: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """``top_k`` for squared distances, of candidates no further than each row's bound.

    Bounds leave few candidates, and only those are ranked. Where many tie within them, all are
    searched.
    """
    m = len(squared)
    near = squared <= (bounds * bounds * (1 + 1e-12) + 1e-300)[:, None]
    if np.count_nonzero(near) > 8 * k * m:
        d = np.sqrt(squared)
        d[d > bounds[:, None]] = np.inf
        return top_k(d, ids, k)
    row, col = np.nonzero(near)
    d = np.sqrt(squared[row, col])
    inside = (d <= bounds[row]) & np.isfinite(d)
    row, nb, d = row[inside], ids[col[inside]], d[inside]
    order = np.lexsort((nb, d, row))
    row, nb, d = row[order], nb[order], d[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    best = rank < k
    out_ids = np.full((m, k), -1, dtype=np.int64)
    out_d = np.full((m, k), np.inf)
    out_ids[row[best], rank[best]] = nb[best]
    out_d[row[best], rank[best]] = d[best]
    return out_ids, out_d


def main_direction(x: np.ndarray) -> np.ndarray:
    """The unit vector along which the middle 80% of each coordinate's points vary most."""
    low, high = np.percentile(x, [10, 90], axis=0)
    middle = np.clip(x, low, high) - (low + high) / 2
    scale = np.abs(middle).max()
    if not 0 < scale < np.inf:
        return np.eye(x.shape[1])[0]
    middle /= scale
    return np.linalg.eigh(middle.T @ middle)[1][:, -1]


def knn_within(x: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """k nearest other points of each point within one set, exactly.

    Points are sorted along the direction in which they vary most. For each block
    of consecutive points, distances to a small window of sorted neighbours give an upper
    bound ``R`` on each point's k-th distance; only points whose place along the direction lies
    within ``R`` (a distance is never below the difference in one direction) can be closer, so
    distances are computed to that range alone. Points whose own range is much wider than
    the block's typical one (outliers) are searched on their own, so they do not widen
    the range of the whole block. Ties at ``R`` are inside the range, and the final choice
    is by (distance, id), as everywhere.
    """
    m = len(ids)
    res_ids = np.full((m, k), -1, dtype=np.int64)
    res_d = np.full((m, k), np.inf)
    if m == 0 or k == 0:
        return res_ids, res_d
    along = x @ main_direction(x)
    order = np.argsort(along, kind="stable")
    xs, ids_s, key = x[order], ids[order], along[order]
    rounding = np.abs(x).max() * 1e-13 * x.shape[1]

    def search(rows: np.ndarray, left: int, right: int, bounds: np.ndarray) -> None:
        d = squared_distances(xs[rows], xs[left:right])
        inside = (rows >= left) & (rows < right)
        d[np.flatnonzero(inside), rows[inside] - left] = np.inf
        got_ids, got_d = top_k_within(d, bounds, ids_s[left:right], k)
        res_ids[order[rows]], res_d[order[rows]] = got_ids, got_d

    for s in range(0, m, BLOCK):
        e = min(m, s + BLOCK)
        lo, hi = max(0, s - k), min(m, e + k)
        if hi - lo - 1 < k:
            search(np.arange(s, e), 0, m, np.full(e - s, np.inf))
            continue
        d0 = squared_distances(xs[s:e], xs[lo:hi])
        d0[np.arange(e - s), np.arange(s - lo, e - lo)] = np.inf
        d0.partition(k - 1, axis=1)
        radius = np.sqrt(d0[:, k - 1])
        pad = radius * 1e-9 + rounding
        left_q = np.searchsorted(key, key[s:e] - radius - pad, side="left")
        right_q = np.searchsorted(key, key[s:e] + radius + pad, side="right")
        width = right_q - left_q
        wide = width > max(4 * int(np.median(width)), 4 * (hi - lo))
        rows = np.arange(s, e)
        if (~wide).any():
            search(rows[~wide], int(left_q[~wide].min()), int(right_q[~wide].max()), radius[~wide])
        for i in np.flatnonzero(wide):
            search(rows[i : i + 1], int(left_q[i]), int(right_q[i]), radius[i : i + 1])
    return res_ids, res_d


def knn_against(
    q: np.ndarray, bounds: np.ndarray, x: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """k nearest points of ``x`` for each query, only those within the query's bound."""
    m = len(q)
    res_ids = np.full((m, k), -1, dtype=np.int64)
    res_d = np.full((m, k), np.inf)
    for s in range(0, m, BLOCK):
        e = min(m, s + BLOCK)
        d = squared_distances(q[s:e], x)
        res_ids[s:e], res_d[s:e] = top_k_within(d, bounds[s:e], ids, k)
    return res_ids, res_d


# k-d tree of cells ---------------------------------------------------------------------------


def build_cells(sample: np.ndarray, sample_ids: np.ndarray, depth: int):
    """Heap-ordered split arrays (dimension, value, id) of a k-d tree with 2**depth leaves."""
    n_internal = 2**depth - 1
    dims = np.zeros(max(n_internal, 1), dtype=np.int64)
    vals = np.full(max(n_internal, 1), np.inf)
    rids = np.full(max(n_internal, 1), np.iinfo(np.int64).max, dtype=np.int64)

    def split(node: int, idx: np.ndarray, level: int) -> None:
        if level >= depth:
            return
        if len(idx):
            sub = sample[idx]
            dim = int(np.argmax(sub.max(axis=0) - sub.min(axis=0)))
            order = np.lexsort((sample_ids[idx], sub[:, dim]))
            ordered = idx[order]
            mid = max(1, len(ordered) // 2)
            pivot = ordered[mid - 1]
            dims[node] = dim
            vals[node] = sample[pivot, dim]
            rids[node] = sample_ids[pivot]
            left, right = ordered[:mid], ordered[mid:]
        else:
            left = right = idx
        split(2 * node + 1, left, level + 1)
        split(2 * node + 2, right, level + 1)

    split(0, np.arange(len(sample)), 0)
    return dims, vals, rids


def assign_cells(x: np.ndarray, ids: np.ndarray, tree, depth: int) -> np.ndarray:
    """Leaf index of each point under the broadcast split arrays."""
    dims, vals, rids = tree
    node = np.zeros(len(ids), dtype=np.int64)
    rows = np.arange(len(ids))
    for _ in range(depth):
        dim = dims[node]
        v = x[rows, dim]
        left = (v < vals[node]) | ((v == vals[node]) & (ids <= rids[node]))
        node = 2 * node + 1 + (~left).astype(np.int64)
    return node - (2**depth - 1)


def cells_within(
    x: np.ndarray, bound: np.ndarray, tree, depth: int, lo: np.ndarray, hi: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """(query index, cell) pairs: cells whose box lies within each query's bound.

    Walks the k-d tree level by level for all queries at once, following a child only
    if its side of the split plane is within the bound (both sides on a tie), so the
    work is proportional to the nodes visited, not to the number of cells. The leaves
    reached are then checked against their tight bounding boxes (empty cells have an
    empty box and are never reached).
    """
    dims, vals, _ = tree
    q = np.arange(len(x))
    node = np.zeros(len(x), dtype=np.int64)
    slack = bound * (1 + 1e-9) + 1e-300
    for _ in range(depth):
        v = x[q, dims[node]]
        split = vals[node]
        go_left = v - slack[q] <= split
        go_right = v + slack[q] >= split
        q = np.concatenate([q[go_left], q[go_right]])
        node = np.concatenate([2 * node[go_left] + 1, 2 * node[go_right] + 2])
    cell = node - (2**depth - 1)
    gap = np.maximum(0.0, np.maximum(lo[cell] - x[q], x[q] - hi[cell]))
    near = (gap * gap).sum(axis=1) <= slack[q] * slack[q]
    return q[near], cell[near]


# The join ------------------------------------------------------------------------------------


def _stack(series: pd.Series, d: int) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, d))
    return np.stack(series.to_numpy()).astype(np.float64)


def knn_edges(
    points: DataFrame,
    k: int,
    n: int,
    d: int,
    cell_rows: int = 2048,
    max_cells: int = 2**18,
    sample_rows: int = 50_000,
    max_sample_rows: int = 4_000_000,
    seed: int = 7,
) -> DataFrame:
    """``(_rid, _nb, _rank, _dist)`` for the ``k`` nearest other points of every point.

    ``points`` has ``_rid`` and ``_f`` (array of ``d`` doubles), ``n`` rows, all finite.
    """
    spark = points.sparkSession
    ship_package(spark)
    sc = spark.sparkContext
    pts = points.select(ROW_ID, FEATURES)
    n_cells = max(1, min(max_cells, math.ceil(n / cell_rows)))
    depth = int(math.ceil(math.log2(n_cells))) if n_cells > 1 else 0

    describe(spark, "knn: sample and build cells")
    if depth > 0:
        # About 16 sample points per cell (at least ``sample_rows``), so splits are medians
        # of real data; the sample never exceeds ``max_sample_rows``.
        target = min(max(sample_rows, 16 * 2**depth), max_sample_rows)
        frac = min(1.0, target / n)
        u = F.xxhash64(F.lit(seed), F.col(ROW_ID)).bitwiseAND(F.lit((1 << 62) - 1)) / float(
            1 << 62
        )
        chosen = pts.where(u <= frac) if frac < 1 else pts
        sample_pdf = chosen.toPandas()
        sample = _stack(sample_pdf[FEATURES], d)
        sample_ids = sample_pdf[ROW_ID].to_numpy(np.int64)
        tree = build_cells(sample, sample_ids, depth)
    else:
        tree = (np.zeros(1, np.int64), np.full(1, np.inf), np.zeros(1, np.int64))
    bc_tree = sc.broadcast(tree)

    @pandas_udf("long")
    def cell_of(vectors: pd.Series, ids: pd.Series) -> pd.Series:
        x = _stack(vectors, d)
        return pd.Series(assign_cells(x, ids.to_numpy(np.int64), bc_tree.value, depth))

    describe(spark, "knn: assign cells")
    assigned = pts.withColumn(CELL, cell_of(F.col(FEATURES), F.col(ROW_ID))).checkpoint(
        eager=True
    )

    def in_cell(pdf: pd.DataFrame) -> pd.DataFrame:
        x = _stack(pdf[FEATURES], d)
        ids = pdf[ROW_ID].to_numpy(np.int64)
        nb, dist = knn_within(x, ids, k)
        bound = np.where(np.isfinite(dist[:, -1]), dist[:, -1], np.inf) if k else np.zeros(len(ids))
        return pd.DataFrame(
            {
                ROW_ID: ids,
                "_nbs": [r[r >= 0] for r in nb],
                "_ds": [r[np.isfinite(r)] for r in dist],
                "_bound": bound,
                CELL: pdf[CELL].to_numpy(np.int64),
                FEATURES: pdf[FEATURES],
            }
        )

    describe(spark, "knn: in-cell search")
    first = (
        assigned.groupBy(CELL).applyInPandas(in_cell, IN_CELL_SCHEMA).checkpoint(eager=True)
    )

    def ranked(lists: DataFrame) -> DataFrame:
        """Edges from lists already ordered by (distance, id)."""
        return lists.select(
            ROW_ID, F.posexplode(F.arrays_zip("_nbs", "_ds")).alias("_pos", "_c")
        ).select(
            ROW_ID,
            F.col("_c._nbs").alias("_nb"),
            (F.col("_pos") + 1).cast("int").alias("_rank"),
            F.col("_c._ds").alias("_dist"),
        )

    if depth == 0:
        # One cell: the in-cell search already ranked every point by (distance, id).
        return ranked(first)
    searching = first.where(F.col("_bound") > 0)

    # Rows whose in-cell k-th distance is zero: exact neighbours are the smallest-id copies.
    describe(spark, "knn: duplicate groups")
    zero = first.where(F.col("_bound") == 0).select(ROW_ID)
    has_zero = not zero.isEmpty()
    zero_pts = assigned.join(zero, ROW_ID)
    vectors = zero_pts.select(FEATURES).distinct()
    copies = assigned.join(vectors, FEATURES)
    per_cell = copies.withColumn(
        "_i", F.row_number().over(Window.partitionBy(FEATURES, CELL).orderBy(ROW_ID))
    ).where(F.col("_i") <= k + 1)
    smallest = per_cell.groupBy(FEATURES).agg(
        F.slice(F.array_sort(F.collect_list(ROW_ID)), 1, k + 1).alias("_ids")
    )
    zero_edges = (
        zero_pts.join(smallest, FEATURES)
        .select(
            ROW_ID,
            F.posexplode(
                F.slice(F.filter("_ids", lambda v: v != F.col(ROW_ID)), 1, k)
            ).alias("_pos", "_nb"),
        )
        .select(
            ROW_ID, "_nb", (F.col("_pos") + 1).cast("int").alias("_rank"), F.lit(0.0).alias("_dist")
        )
    )

    describe(spark, "knn: cell boxes")
    boxes = assigned.groupBy(CELL).agg(
        *[F.min(F.col(FEATURES)[j]).alias(f"lo{j}") for j in range(d)],
        *[F.max(F.col(FEATURES)[j]).alias(f"hi{j}") for j in range(d)],
    ).toPandas()
    # Boxes indexed by cell; cells without points keep an empty box (lo > hi).
    lo = np.full((2**depth, d), np.inf)
    hi = np.full((2**depth, d), -np.inf)
    at = boxes[CELL].to_numpy(np.int64)
    lo[at] = boxes[[f"lo{j}" for j in range(d)]].to_numpy(np.float64)
    hi[at] = boxes[[f"hi{j}" for j in range(d)]].to_numpy(np.float64)
    bc_boxes = sc.broadcast((lo, hi))

    visit_schema = T.StructType(
        [
            T.StructField(CELL, T.LongType()),
            T.StructField(ROW_ID, T.LongType()),
            T.StructField(FEATURES, T.ArrayType(T.DoubleType())),
            T.StructField("_bound", T.DoubleType()),
        ]
    )

    def route(batches):
        lo_, hi_ = bc_boxes.value
        tree_ = bc_tree.value
        for pdf in batches:
            if pdf.empty:
                continue
            x = _stack(pdf[FEATURES], d)
            own = pdf["_own"].to_numpy(np.int64)
            bound = pdf["_bound"].to_numpy(np.float64)
            ids = pdf[ROW_ID].to_numpy(np.int64)
            for s in range(0, len(ids), BLOCK):
                e = min(len(ids), s + BLOCK)
                qi, ci = cells_within(x[s:e], bound[s:e], tree_, depth, lo_, hi_)
                keep = ci != own[s + qi]
                qi, ci = qi[keep], ci[keep]
                if len(qi):
                    yield pd.DataFrame(
                        {
                            CELL: ci,
                            ROW_ID: ids[s + qi],
                            FEATURES: [x[s + i] for i in qi],
                            "_bound": bound[s + qi],
                        }
                    )

    visits = searching.select(
        ROW_ID, FEATURES, F.col(CELL).alias("_own"), "_bound"
    ).mapInPandas(route, visit_schema)

    def cross(visitors: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        if visitors.empty or members.empty:
            return pd.DataFrame({ROW_ID: [], "_nbs": [], "_ds": [], "_bound": []})
        q = _stack(visitors[FEATURES], d)
        x = _stack(members[FEATURES], d)
        ids = members[ROW_ID].to_numpy(np.int64)
        nb, dist = knn_against(q, visitors["_bound"].to_numpy(np.float64), x, ids, k)
        return pd.DataFrame(
            {
                ROW_ID: visitors[ROW_ID].to_numpy(np.int64),
                "_nbs": [r[r >= 0] for r in nb],
                "_ds": [r[np.isfinite(r)] for r in dist],
                "_bound": visitors["_bound"].to_numpy(np.float64),
            }
        )

    found = (
        visits.groupBy(CELL)
        .cogroup(assigned.groupBy(CELL))
        .applyInPandas(cross, EDGE_SCHEMA)
    )
    # Merge each point's in-cell list with the lists found in other cells: one
    # aggregate over (distance, id) pairs per point; the struct order is the tie rule.
    lists = searching.select(ROW_ID, "_nbs", "_ds").unionByName(
        found.select(ROW_ID, "_nbs", "_ds")
    )
    merged = lists.groupBy(ROW_ID).agg(
        F.slice(
            F.array_sort(F.flatten(F.collect_list(F.arrays_zip("_ds", "_nbs")))), 1, k
        ).alias("_best")
    )
    best = merged.select(ROW_ID, F.posexplode("_best").alias("_pos", "_c")).select(
        ROW_ID,
        F.col("_c._nbs").alias("_nb"),
        (F.col("_pos") + 1).cast("int").alias("_rank"),
        F.col("_c._ds").alias("_dist"),
    )
    describe(spark, "knn: cross-cell search and merge")
    edges = best.select(ROW_ID, "_nb", "_rank", "_dist")
    return edges.unionByName(zero_edges) if has_zero else edges

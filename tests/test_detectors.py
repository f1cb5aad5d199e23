"""Detectors on small tables the tests build, checked against exact values, brute force
and the properties the scores promise."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from tidemark.operators.anomaly.features import feature_catalog, numeric_feature_columns
from tidemark.operators.anomaly.forest import average_path_length, isolation_forest, sample_pool
from tidemark.operators.anomaly.knn import knn_edges
from tidemark.operators.anomaly.lof import local_outlier_factor
from tidemark.operators.anomaly.svm import one_class_svm, pooled_variance_gamma
from tidemark.operators.anomaly.threshold import contamination_summary


def brute_lof(x: np.ndarray, k: int):
    sq = np.zeros((len(x), len(x)))
    for j in range(x.shape[1]):
        sq += (x[:, None, j] - x[None, :, j]) ** 2
    d = np.sqrt(sq)
    np.fill_diagonal(d, np.inf)
    ids = np.arange(len(x))
    nb = np.array([np.lexsort((ids, d[i]))[:k] for i in range(len(x))])
    nd = np.take_along_axis(d, nb, 1)
    kd = nd[:, -1]
    reach = np.maximum(nd, kd[nb])
    lrd = 1 / (reach.mean(1) + 1e-10)
    lof = lrd[nb].mean(1) / lrd
    reach_s = np.concatenate([kd[:, None], reach[:, : k - 1]], 1)
    lrd_s = 1 / (reach_s.mean(1) + 1e-10)
    own = np.concatenate([lrd[:, None], lrd[nb[:, : k - 1]]], 1).mean(1) / lrd_s
    return nb, nd, lof, own


def test_lof_worked_example_k2(spark):
    xs = [0.0, 1.0, 3.0, 7.0, 15.0, 100.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    textbook = {
        r["x"]: r for r in local_outlier_factor(df, ["x"], ["x"], n_neighbors=2, novelty=False).collect()
    }
    own = {r["x"]: r for r in local_outlier_factor(df, ["x"], ["x"], n_neighbors=2).collect()}
    expect_textbook = [0.916667, 1.2, 0.916667, 1.833333, 3.0, 13.35]
    expect_own = [0.916667, 0.916667, 0.916667, 1.5, 1.5, 4.95]
    for x, t, o in zip(xs, expect_textbook, expect_own):
        assert textbook[x]["anomaly_score"] == pytest.approx(t, abs=1e-6)
        assert own[x]["anomaly_score"] == pytest.approx(o, abs=1e-6)
    assert [x for x in xs if textbook[x]["anomaly"] == 1] == [100.0]
    assert [x for x in xs if own[x]["anomaly"] == 1] == []


@pytest.mark.parametrize("n, flagged", [(21, 1), (80, 4), (83, 5), (1000, 50)])
def test_contamination_cut_counts(spark, n, flagged):
    df = spark.range(n).select(F.col("id").cast("double").alias("s"))
    got_n, thr, got_flagged = contamination_summary(df, "s")
    assert (got_n, got_flagged) == (n, flagged)
    assert thr == pytest.approx(np.percentile(np.arange(n), 95))


def test_contamination_cut_all_equal(spark):
    df = spark.range(50).select(F.lit(3.0).alias("s"))
    assert contamination_summary(df, "s")[2] == 0


def test_kernel_width(spark):
    df = spark.createDataFrame([(0.0, 0.0), (2.0, 4.0)], "a double, b double")
    pts = df.select(F.array("a", "b").alias("_f"))
    n, v, g = pooled_variance_gamma(pts, 2)
    assert (n, v) == (2, pytest.approx(2.75)) and g == pytest.approx(0.181818, abs=1e-6)
    same = spark.createDataFrame([(1.0, 1.0), (1.0, 1.0)], "a double, b double")
    assert pooled_variance_gamma(same.select(F.array("a", "b").alias("_f")), 2)[2] == 1.0


def test_path_normaliser():
    assert list(np.round(average_path_length([1, 2, 256]), 6)) == [0.0, 1.0, 10.244771]


def test_feature_choice(spark):
    df = spark.sql(
        "SELECT 1 AS i, 2.5D AS d, true AS b, DATE'2020-01-01' AS dt, "
        "CAST(1.5 AS DECIMAL(4,1)) AS dec, 'x' AS s, 0.1D AS anomaly_score"
    )
    assert numeric_feature_columns(df) == ["i", "d"]
    assert feature_catalog(df) == [(1, "i", "int"), (2, "d", "double")]


def _points(spark, x: np.ndarray):
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)]
    return spark.createDataFrame(rows, "_rid long, _f array<double>")


@pytest.mark.parametrize("cell_rows", [10_000, 64])
def test_knn_matches_brute_force_with_duplicates(spark, cell_rows):
    rng = np.random.default_rng(3)
    x = np.round(rng.normal(size=(600, 3)), 1)
    x[:200] = x[0]  # a third of the rows are one repeated point
    x[300:310] = x[301]
    k = 5
    edges = knn_edges(_points(spark, x), k, len(x), 3, cell_rows=cell_rows).collect()
    got = {}
    for r in edges:
        got.setdefault(r["_rid"], {})[r["_rank"]] = (r["_nb"], r["_dist"])
    nb, nd, _, _ = brute_lof(x, k)
    assert len(got) == len(x)
    for i in range(len(x)):
        ranks = got[i]
        assert [ranks[j + 1][0] for j in range(k)] == list(nb[i]), i
        assert np.allclose([ranks[j + 1][1] for j in range(k)], nd[i])


def test_lof_many_cells_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    x = np.vstack([rng.normal(size=(500, 2)), [[8.0, 8.0], [-9.0, 7.0]]])
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(x)], "i long, a double, b double")
    out = {r["i"]: r for r in local_outlier_factor(df, ["a", "b"], ["i"], cell_rows=50).collect()}
    _, _, lof, own = brute_lof(x, 20)
    assert np.allclose([out[i]["anomaly_score"] for i in range(len(x))], own)
    thr = np.percentile(lof, 95)
    assert [out[i]["anomaly"] for i in range(len(x))] == list((own > thr).astype(int))
    assert out[500]["anomaly"] == 1 and out[501]["anomaly"] == 1


def test_grouped_lof_fits_each_group_alone(spark):
    rng = np.random.default_rng(9)
    rows, per = [], {}
    for g, size in (("a", 60), ("b", 40), ("c", 1)):
        x = rng.normal(size=(size, 2)) * (1 if g == "a" else 5)
        per[g] = x
        rows += [(g, j, float(p), float(q)) for j, (p, q) in enumerate(x)]
    df = spark.createDataFrame(rows, "g string, j long, p double, q double")
    out = local_outlier_factor(df, ["p", "q"], ["g", "j"], group_cols=["g"]).collect()
    by = {(r["g"], r["j"]): r for r in out}
    for g in ("a", "b"):
        _, _, _, own = brute_lof(per[g], 20)
        assert np.allclose([by[(g, j)]["anomaly_score"] for j in range(len(per[g]))], own)
    assert by[("c", 0)]["anomaly_score"] is None


def _planted(spark, n=400):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(n, 2))
    rows = [(i, float(a), float(b)) for i, (a, b) in enumerate(x)]
    rows += [(n, 25.0, -25.0), (n + 1, None, 1.0), (n + 2, float("nan"), 1.0)]
    rows += [(n + 3 + j, 0.5, 0.5) for j in range(3)]
    return spark.createDataFrame(rows, "i long, a double, b double"), n


def test_isolation_forest_properties(spark):
    df, n = _planted(spark)
    out = isolation_forest(df, ["a", "b"]).repartition(3).collect()
    assert len(out) == n + 6
    by = {r["i"]: r for r in out}
    scored = [r for r in out if r["anomaly_score"] is not None]
    assert len(scored) == n + 4
    assert all(0 < r["anomaly_score"] <= 1 for r in scored)
    assert by[n + 1]["anomaly_score"] is None and by[n + 2]["anomaly"] is None
    assert by[n]["anomaly"] == 1
    assert len({by[n + 3 + j]["anomaly_score"] for j in range(3)}) == 1
    assert sum(r["anomaly"] for r in scored) <= math.ceil(0.05 * len(scored))


def test_one_class_svm_properties(spark):
    df, n = _planted(spark)
    out = one_class_svm(df, ["a", "b"]).collect()
    by = {r["i"]: r for r in out}
    scored = [r for r in out if r["anomaly_score"] is not None]
    assert len(out) == n + 6 and len(scored) == n + 4
    assert by[n]["anomaly"] == 1
    assert len({by[n + 3 + j]["anomaly_score"] for j in range(3)}) == 1
    assert sum(r["anomaly"] for r in scored) <= 0.06 * len(scored)


def test_one_class_svm_follows_the_exact_dual_on_small_data(spark):
    """With every row a landmark the kernel is exact; the decision values must rank rows
    like a direct solve of the dual, computed here by projected gradient in NumPy."""
    rng = np.random.default_rng(2)
    x = np.vstack([rng.normal(size=(120, 2)), [[6.0, 6.0]]])
    df = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(x)], "i long, a double, b double")
    out = {r["i"]: r["anomaly_score"] for r in one_class_svm(df, ["a", "b"]).collect()}
    v = x.var()
    gamma = 1 / (2 * v)
    kmat = np.exp(-gamma * ((x[:, None] - x[None]) ** 2).sum(-1))
    n, nu = len(x), 0.05
    c = 1 / (nu * n)
    alpha = np.full(n, 1 / n)
    step = 1 / np.linalg.eigvalsh(kmat).max()
    for _ in range(3000):
        alpha = alpha - step * (kmat @ alpha)
        lo, hi = -10.0, 10.0
        for _ in range(60):
            mid = (lo + hi) / 2
            if np.clip(alpha - mid, 0, c).sum() > 1:
                lo = mid
            else:
                hi = mid
        alpha = np.clip(alpha - hi, 0, c)
    decision = kmat @ alpha
    ours = -np.array([out[i] for i in range(n)])
    corr = np.corrcoef(np.argsort(np.argsort(decision)), np.argsort(np.argsort(ours)))[0, 1]
    assert corr > 0.9
    assert out[n - 1] > 0


def test_one_class_svm_is_solved_on_all_rows(spark):
    """23,700 rows of 30 values, each of them a landmark: the scores must match the exact dual."""
    x, copies = np.random.default_rng(3).normal(size=(30, 2)), 500 + np.arange(30) * 20
    values = spark.createDataFrame([(i, float(a), float(b), int(copies[i])) for i, (a, b) in enumerate(x)], "i long, a double, b double, n int")
    df = values.select("i", "a", "b", F.explode(F.sequence(F.lit(1), "n")).alias("copy"))
    rows = one_class_svm(df, ["a", "b"], nu=0.3, gamma=0.5).groupBy("i").agg(F.first("anomaly_score").alias("s"))
    ours = -np.array([r["s"] for r in rows.orderBy("i").collect()])
    kmat = np.exp(-0.5 * ((x[:, None] - x[None]) ** 2).sum(-1))
    most, alpha = copies / (0.3 * copies.sum()), copies / copies.sum()
    step = 1 / np.linalg.eigvalsh(kmat).max()
    for _ in range(20_000):
        moved, lo, hi = alpha - step * (kmat @ alpha), -10.0, 10.0
        for _ in range(50):
            mid = (lo + hi) / 2
            lo, hi = (mid, hi) if np.clip(moved - mid, 0, most).sum() > 1 else (lo, mid)
        alpha = np.clip(moved - hi, 0, most)
    decision = kmat @ alpha
    assert np.abs((ours - ours.mean()) - (decision - decision.mean())).max() < 0.01 * decision.std()


def test_grouped_lof_distributed_path_matches_bounded_path(spark):
    rng = np.random.default_rng(13)
    rows = [(g, j, float(a), float(b)) for g in ("a", "b") for j, (a, b) in enumerate(rng.normal(size=(70, 2)))]
    df = spark.createDataFrame(rows, "g string, j long, p double, q double")
    fast = {(r["g"], r["j"]): r for r in local_outlier_factor(df, ["p", "q"], ["g", "j"], group_cols=["g"]).collect()}
    wide = {(r["g"], r["j"]): r for r in local_outlier_factor(
        df, ["p", "q"], ["g", "j"], group_cols=["g"], group_rows_limit=10, cell_rows=32).collect()}
    assert fast.keys() == wide.keys()
    for key in fast:
        assert fast[key]["anomaly_score"] == pytest.approx(wide[key]["anomaly_score"], rel=1e-9)
        assert fast[key]["anomaly"] == wide[key]["anomaly"]


def test_approximate_cut_lies_between_neighbouring_percentiles(spark, mid_dir):
    from tidemark.plans import detection

    scores = detection._price_scores(spark, mid_dir)
    row = detection.contamination_threshold_approx_prices(spark, mid_dir).first()
    values = np.array(
        [r[0] for r in scores.select("anomaly_score").collect() if r[0] is not None and math.isfinite(r[0])]
    )
    assert row["n_scored"] == len(values)
    assert np.percentile(values, 94.9) <= row["threshold"] <= np.percentile(values, 95.1)
    assert row["n_flagged"] == int((values > row["threshold"]).sum())


def test_models_do_not_depend_on_partitioning(spark):
    df, n = _planted(spark)
    shuffled = df.repartition(7, "b")
    for detector in (isolation_forest, one_class_svm):
        a = {r["i"]: r["anomaly_score"] for r in detector(df, ["a", "b"]).collect()}
        b = {r["i"]: r["anomaly_score"] for r in detector(shuffled, ["a", "b"]).collect()}
        assert a == b


def test_repeated_values_enter_samples_in_proportion(spark):
    """100 values, of which the first makes up half of the rows."""
    value = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 199 % 99 + 1).cast("double")
    rows = spark.range(200_000).select(F.array(value).alias("_f"))
    pool = sample_pool(rows, 200_000, 5_000, 1)
    assert pool.shape == (5_000, 1) and len(np.unique(pool)) == 100
    assert abs((pool == 0).mean() - 0.5) < 0.05


def test_grouped_quantile_matches_numpy(spark):
    from tidemark.operators.anomaly.threshold import grouped_quantile

    rng = np.random.default_rng(21)
    rows = []
    for g, size in (("a", 1), ("b", 2), ("c", 80), ("d", 5000)):
        vals = rng.integers(0, 40, size=size).astype(float) if g == "c" else rng.normal(size=size)
        rows += [(g, float(v)) for v in vals]
    rows += [(None, 1.0), (None, 3.0), ("e", float("nan"))]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r["_thr"] for r in grouped_quantile(df, ["g"], "v", 0.95).collect()}
    for g in ("a", "b", "c", "d", None):
        vals = [v for k, v in rows if k == g]
        assert got[g] == pytest.approx(np.percentile(vals, 95), abs=1e-12), g
    assert "e" not in got


def test_textbook_lof_flags_at_most_five_percent(spark, small_dir):
    from tidemark.plans import detection

    rows = detection.lof_textbook_gas(spark, small_dir).collect()
    scored = [r for r in rows if r["anomaly_score"] is not None]
    if len({r["anomaly_score"] for r in scored}) == len(scored):
        assert sum(r["anomaly"] for r in scored) <= math.ceil(0.05 * len(scored))
    assert all(r["anomaly"] is None for r in rows if r["anomaly_score"] is None)


def test_exact_cut_with_two_heavy_values(spark):
    from tidemark.operators.anomaly.threshold import interpolated_quantile

    scores = spark.range(200_000).selectExpr("cast(if(id % 20 = 0, 7, 3) as double) as s")
    assert interpolated_quantile(scores, "s", 0.94) == (200_000, 3.0)
    assert interpolated_quantile(scores, "s", 0.96) == (200_000, 7.0)


@pytest.mark.parametrize("n", [22, 42])
def test_one_class_svm_flags_at_most_its_share_of_small_tables(spark, n):
    df = spark.range(n).selectExpr("cast(id as double) as a", "cast(id * id % 17 as double) as b")
    assert one_class_svm(df, ["a", "b"]).where("anomaly = 1").count() <= 0.06 * n


def test_forest_scoring_follows_the_trees_in_little_memory():
    import tracemalloc

    from tidemark.operators.anomaly.forest import average_path_length, grow_forest, score_matrix

    x = np.random.default_rng(3).normal(size=(20_000, 2))
    forest = grow_forest(x, 100, 256, 42)
    tracemalloc.start()
    scores = score_matrix(forest, x)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2 * 100 * len(x) * 8  # one path length for each tree and row, and room to spare

    def path(tree: int, row: np.ndarray) -> float:
        node = 0
        while (feature := forest.feature[tree, node]) >= 0:
            side = forest.left if row[feature] < forest.threshold[tree, node] else forest.right
            node = side[tree, node]
        return forest.leaf_value[tree, node]

    for row in range(0, len(x), 2000):
        mean = np.mean([path(t, x[row]) for t in range(100)])
        assert scores[row] == pytest.approx(2 ** (-mean / average_path_length(256)))

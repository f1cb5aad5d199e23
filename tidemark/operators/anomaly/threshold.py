"""Contamination cut: the linearly interpolated quantile of scores, computed exactly
without sorting all scores and without gathering them in one task.

Exact order statistics by bracketing:

1. the finite scores are checkpointed as one column; one aggregate pass over it gives
   ``n`` and two approximate quantiles ``lo``/``hi`` around the target
   (Greenwald-Khanna, rank error at most ``n / ACCURACY``);
2. one pass counts scores below ``lo`` and inside ``[lo, hi]``;
3. if the band holds the wanted ranks and is small, it is collected sorted; if it is
   large, the same procedure runs again on the band alone.

Each round shrinks the candidates by about ``2 * BRACKET``; the driver only ever holds a
band of at most ``BAND_LIMIT`` values. If an approximate bracket misses the wanted rank,
the bracket is widened, so the result is always exact.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.parse import is_finite
from tidemark.session import describe

ACCURACY = 10_000
BRACKET = 0.002
BAND_LIMIT = 200_000
CONTAMINATION = 0.05


def _bracket(values: DataFrame, lo_q: float, hi_q: float):
    row = values.agg(
        F.count("*").alias("n"), F.percentile_approx("s", [lo_q, hi_q], ACCURACY).alias("q")
    ).first()
    q = row["q"] or [None, None]
    return row["n"], q[0], q[1]


def _ranked_values(
    values: DataFrame, ranks: list[int], n: int, first: tuple | None = None
) -> dict[int, float]:
    """Values at 1-based ``ranks`` of column ``s`` (``n`` rows), exactly.

    ``first`` may carry an already computed ``(lo_q, hi_q, lo, hi)`` bracket.
    """
    if n <= BAND_LIMIT and n <= 4 * ACCURACY:
        # Few enough rows: the candidates are all rows; collect them sorted.
        got = [r[0] for r in values.orderBy("s").collect()]
        return {r: got[r - 1] for r in ranks}
    width = BRACKET
    if first is not None:
        lo_q, hi_q, lo, hi = first
    else:
        lo_q = max(0.0, (min(ranks) - 1) / n - BRACKET)
        hi_q = min(1.0, max(ranks) / n + BRACKET)
        _, lo, hi = _bracket(values, lo_q, hi_q)
    while True:
        counts = values.agg(
            F.count_if(F.col("s") < lo).alias("below"),
            F.count_if((F.col("s") >= lo) & (F.col("s") <= hi)).alias("band"),
        ).first()
        below, band = counts["below"], counts["band"]
        if below < min(ranks) and below + band >= max(ranks):
            break
        width *= 4
        lo_q = max(0.0, lo_q - width)
        hi_q = min(1.0, hi_q + width)
        _, lo, hi = _bracket(values, lo_q, hi_q)
    ends = values.agg(
        F.count_if(F.col("s") == lo).alias("low"), F.count_if(F.col("s") == hi).alias("high")
    ).first()
    # Ties with either end need no ranking, so only the values strictly between are left.
    first_inside, last_inside = below + ends["low"] + 1, below + band - ends["high"]
    found = {r: lo if r < first_inside else hi for r in ranks}
    inside = [r for r in ranks if lo < hi and first_inside <= r <= last_inside]
    if inside:
        between = values.where((F.col("s") > lo) & (F.col("s") < hi))
        shift = first_inside - 1
        ranked = _ranked_values(between, [r - shift for r in inside], last_inside - shift)
        found |= {r: ranked[r - shift] for r in inside}
    return found


def finite_scores(scores: DataFrame, col: str) -> DataFrame:
    """The finite values of ``col`` as one checkpointed column ``s``."""
    describe(scores.sparkSession, "contamination cut: scores")
    return (
        scores.select(F.col(col).cast("double").alias("s"))
        .where(is_finite("s"))
        .checkpoint(eager=True)
    )


def interpolated_quantile(scores: DataFrame, col: str, q: float) -> tuple[int, float | None]:
    """(n, value): ``n`` finite scores and their linearly interpolated ``q`` quantile.

    With sorted scores ``s_1 <= ... <= s_n`` and ``1 + q (n - 1) = i + f``, the value is
    ``s_i + f (s_(i+1) - s_i)``. Null, NaN and infinite scores are left out. The scores
    are checkpointed as one column first, so the passes below only read that column;
    the first pass gives both the count and an approximate bracket around ``q``.
    """
    return quantile_of_values(finite_scores(scores, col), q)


def value_at_rank(scores: DataFrame, col: str, rank: int) -> float:
    """The ``rank``-th smallest finite score, or the largest if there are fewer; 0 for none."""
    values = finite_scores(scores, col)
    n = values.count()
    rank = min(rank, n)
    return _ranked_values(values, [rank], n)[rank] if n else 0.0


def quantile_of_values(values: DataFrame, q: float) -> tuple[int, float | None]:
    """``interpolated_quantile`` over a column ``s`` of finite values."""
    describe(values.sparkSession, "contamination cut: bracket and rank")
    lo_q, hi_q = max(0.0, q - BRACKET), min(1.0, q + BRACKET)
    n, lo, hi = _bracket(values, lo_q, hi_q)
    if n == 0:
        return 0, None
    pos = 1 + q * (n - 1)
    i = int(math.floor(pos))
    f = pos - i
    ranks = sorted({i, min(i + 1, n)})
    got = _ranked_values(values, ranks, n, (lo_q, hi_q, lo, hi))
    lo_v = got[i]
    hi_v = got[min(i + 1, n)]
    return n, lo_v + f * (hi_v - lo_v) if f > 0 else lo_v


def approx_quantile(scores: DataFrame, col: str, q: float) -> tuple[int, float | None]:
    """(n, value) with ``percentile_approx``: one pass, rank error at most ``n / ACCURACY``.

    Small inputs, where that error could step past a neighbouring order statistic, use
    the exact quantile instead.
    """
    values = scores.select(F.col(col).cast("double").alias("s")).where(is_finite("s"))
    row = values.agg(
        F.count("*").alias("n"), F.percentile_approx("s", q, ACCURACY).alias("v")
    ).first()
    n = row["n"]
    if n == 0:
        return 0, None
    if n < ACCURACY:
        return interpolated_quantile(scores, col, q)
    return n, row["v"]


def grouped_quantile(
    scores: DataFrame, group_cols: list[str], col: str, q: float
) -> DataFrame:
    """``(group_cols..., _thr)``: the interpolated ``q`` quantile of ``col`` per group.

    The same bracketing as ``interpolated_quantile``, per group: one aggregate gives each
    group's count and approximate bracket, one gives the counts below and inside it, and
    only the rows inside (a small share of each group) are ranked with a window per
    group. A group whose bracket misses its ranks is ranked whole.
    """
    g = list(group_cols)
    keys = [f"_key{i}" for i in range(len(g))]
    values = (
        scores.select(*[F.col(c).alias(k) for c, k in zip(g, keys)], F.col(col).cast("double").alias("s"))
        .where(is_finite("s"))
        .checkpoint(eager=True)
    )

    def with_stats(stats: DataFrame) -> DataFrame:
        side = stats.select(*[F.col(k).alias(f"{k}_s") for k in keys], *[
            c for c in stats.columns if c not in keys
        ])
        on = [values[k].eqNullSafe(side[f"{k}_s"]) for k in keys]
        return values.join(side, on).drop(*[f"{k}_s" for k in keys])

    pos = F.lit(1.0) + F.lit(q) * (F.col("_n") - 1)
    stats = values.groupBy(*keys).agg(
        F.count("*").alias("_n"),
        F.percentile_approx(
            "s", [max(0.0, q - BRACKET), min(1.0, q + BRACKET)], ACCURACY
        ).alias("_br"),
    ).select(
        *keys,
        F.floor(pos).cast("long").alias("_i"),
        (pos - F.floor(pos)).alias("_f"),
        F.least(F.floor(pos).cast("long") + 1, F.col("_n")).alias("_j"),
        F.col("_br")[0].alias("_lo"),
        F.col("_br")[1].alias("_hi"),
    ).checkpoint(eager=True)
    inside = (F.col("s") >= F.col("_lo")) & (F.col("s") <= F.col("_hi"))
    counts = with_stats(stats).groupBy(*keys).agg(
        F.first("_i").alias("_i"),
        F.first("_f").alias("_f"),
        F.first("_j").alias("_j"),
        F.first("_lo").alias("_lo"),
        F.first("_hi").alias("_hi"),
        F.count_if(F.col("s") < F.col("_lo")).alias("_below"),
        F.count_if(inside).alias("_band"),
    )
    ok = (F.col("_below") < F.col("_i")) & (F.col("_below") + F.col("_band") >= F.col("_j"))
    checked = counts.select(
        *keys,
        "_i",
        "_f",
        "_j",
        F.when(ok, F.col("_lo")).otherwise(F.lit(float("-inf"))).alias("_lo"),
        F.when(ok, F.col("_hi")).otherwise(F.lit(float("inf"))).alias("_hi"),
        F.when(ok, F.col("_below")).otherwise(F.lit(0)).alias("_below"),
    ).checkpoint(eager=True)
    band = with_stats(checked).where(inside)
    ranked = band.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*keys).orderBy("s")) + F.col("_below")
    )
    picked = ranked.groupBy(*keys).agg(
        F.max(F.when(F.col("_r") == F.col("_i"), F.col("s"))).alias("_vi"),
        F.max(F.when(F.col("_r") == F.col("_j"), F.col("s"))).alias("_vj"),
        F.first("_f").alias("_f"),
    )
    return picked.select(
        *[F.col(k).alias(c) for k, c in zip(keys, g)],
        (F.col("_vi") + F.col("_f") * (F.col("_vj") - F.col("_vi"))).alias("_thr"),
    )


def label_above(scores: DataFrame, col: str, threshold: float | None) -> DataFrame:
    """Add ``anomaly`` = 1 where ``col`` is strictly above ``threshold``, else 0;
    null where the score is null."""
    cut = F.lit(threshold).cast("double")
    label = F.when(F.col(col).isNull(), F.lit(None)).otherwise(
        F.coalesce((F.col(col) > cut).cast("int"), F.lit(0))
    )
    return scores.withColumn("anomaly", label.cast("int"))


def contamination_summary(
    scores: DataFrame, col: str, q: float = 1 - CONTAMINATION, exact: bool = True
) -> tuple[int, float | None, int]:
    """(n scored, threshold, n strictly above it), from one checkpointed score column."""
    values = finite_scores(scores, col)
    if exact:
        n, thr = quantile_of_values(values, q)
    else:
        n, thr = approx_quantile(values, "s", q)
    if n == 0:
        return 0, None, 0
    return n, thr, values.where(F.col("s") > F.lit(thr)).count()

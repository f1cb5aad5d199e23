"""Detector inputs: feature choice and the scored-points table.

Features default to every integer and floating column of the input, unscaled, in table
order. Booleans, dates, timestamps, decimals and strings never qualify, nor do the
detector's own output columns, so re-scoring a scored table does not use its labels.

``prepare_points`` fixes a row order once: rows are range-sorted by the caller's tie
columns and numbered with ``monotonically_increasing_id``, which follows the sort order
across partitions. The numbered table is checkpointed, so the numbers survive executor
loss and every later pass (sampling, neighbour search, joins back) sees the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.parse import is_finite

SCORE_COL = "anomaly_score"
LABEL_COL = "anomaly"
OUTPUT_COLS = (SCORE_COL, LABEL_COL)

NUMERIC_TYPES = (
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
)

ROW_ID = "_rid"
FEATURES = "_f"
FITTED = "_fit"


def numeric_feature_columns(df: DataFrame) -> list[str]:
    """Integer and floating columns of ``df`` in table order, without output columns."""
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in OUTPUT_COLS
    ]


def feature_catalog(df: DataFrame) -> list[tuple[int, str, str]]:
    """(position, column name, type name) of each feature column.

    ``ValueError`` when the table has no numeric column or no rows.
    """
    cols = numeric_feature_columns(df)
    if not cols:
        raise ValueError("no numeric feature columns found for anomaly detection")
    if df.isEmpty():
        raise ValueError("no rows to detect anomalies in")
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    return [(i + 1, c, types[c]) for i, c in enumerate(cols)]


def resolve_features(df: DataFrame, features: Sequence[str] | None) -> list[str]:
    """The explicit feature list, or every numeric column; ``ValueError`` if empty."""
    cols = list(features) if features else numeric_feature_columns(df)
    if not cols:
        raise ValueError("no numeric feature columns found for anomaly detection")
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"feature columns not found: {missing}")
    return cols


def prepare_points(
    df: DataFrame,
    features: Sequence[str],
    order_cols: Sequence[str] | None = None,
) -> DataFrame:
    """Input rows plus ``_rid`` (row order), ``_f`` (feature array) and ``_fit``.

    ``_fit`` is true when every feature is a finite number; only those rows are fitted.
    With ``order_cols``, ``_rid`` increases along them (nulls first), so it doubles as the
    tie order of equal distances; without, it only identifies rows. The result is
    checkpointed.
    """
    vec = F.array(*[F.col(c).cast("double") for c in features])
    fit = F.lit(True)
    for c in features:
        fit = fit & is_finite(F.col(c).cast("double"))
    if not order_cols:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < parallelism:
            # Scoring is CPU-bound: spread a few large input splits over all cores.
            df = df.repartition(parallelism)
        numbered = df.withColumns(
            {ROW_ID: F.monotonically_increasing_id(), FEATURES: vec, FITTED: fit}
        )
        return numbered.checkpoint(eager=True)
    # The range sort samples its input before sorting it; persisting the input lets both
    # passes share one computation of it.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    ordered = source.orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    numbered = ordered.withColumns(
        {ROW_ID: F.monotonically_increasing_id(), FEATURES: vec, FITTED: fit}
    ).checkpoint(eager=True)
    source.unpersist()
    return numbered


def attach_scores(points: DataFrame, scores: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    """Input columns plus ``anomaly_score`` and ``anomaly`` (null for rows not fitted)."""
    joined = points.select(ROW_ID, *input_cols).join(scores, ROW_ID, "left")
    return joined.select(
        *input_cols,
        F.col(SCORE_COL).cast("double").alias(SCORE_COL),
        F.col(LABEL_COL).cast("int").alias(LABEL_COL),
    )


def finish_rowwise(
    scored_points: DataFrame, threshold: float | None, input_cols: Sequence[str]
) -> DataFrame:
    """Input columns plus score and label, when the score was computed row by row on the
    points table (``anomaly_score`` null for rows not fitted): a projection, no join."""
    score = F.col(SCORE_COL).cast("double")
    if threshold is None:
        label = F.lit(None).cast("int")
    else:
        label = F.when(score.isNotNull(), (score > F.lit(threshold)).cast("int"))
    return scored_points.select(*input_cols, score.alias(SCORE_COL), label.alias(LABEL_COL))

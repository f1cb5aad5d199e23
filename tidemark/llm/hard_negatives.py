"""Mine hard negatives: rows of another label that score close to an anchor's best matches.

Scores are inner products of integer vectors. A score is the cosine of two vectors' angle
times their norms, and the angle to a third direction bounds it: by the triangle inequality,
vectors at angles p and q to a reference direction lie between |p - q| and p + q apart. Every
row therefore stores its angles to a few reference directions, and rows are laid out by these
angles, so that neighbouring rows form cells with narrow ranges. For each anchor and cell the
ranges give an interval that all scores must lie in. Only where it overlaps the window that
is searched are the vectors multiplied; the intervals are widened by more than the rounding
error, so nothing is lost.

Anchors are the queries. They are broadcast in blocks, and each block meets all rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.base import arrow_schema, saved
from tidemark.session import ship_package

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
#: A negative's score lies between these percentages of the positive's.
LOWEST, HIGHEST = 50, 95

#: Anchors in a broadcast block, on average, and rows in a cell.
ANCHORS, CELL = 16_384, 256
#: Reference directions, the anchors they are chosen from, and the cosine they stay below.
REFERENCES, REFERENCE_POOL, APART = 16, 1024, 0.9
#: Candidates that a task gathers before it keeps only the best.
PENDING = 200_000
NONE = np.iinfo(np.int64).min

ROWS = "vec_id bigint, label bigint, anchor boolean, vector array<bigint>"
PLACED = ROWS + ", norm double, angles array<double>, nearest int, angle double"
FOUND = "anchor_id bigint, place int, vec_id bigint, score bigint"


def integer_vectors(vectors: DataFrame, anchor: Column, column: str) -> DataFrame:
    """The rows that take part, as ``ROWS``: components times 256, rounded down."""
    component = lambda x: F.floor(x.cast("double") * SCALE).cast("bigint")
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    rows = rows.where(F.col(column).isNotNull() & ~F.exists(column, odd)).select(
        F.col("vec_id").cast("bigint"),
        F.struct(
            F.col("label").cast("bigint"),
            anchor.alias("anchor"),
            F.transform(column, component).alias("vector"),
        ).alias("row"),
    )
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def matrix(column: pa.Array) -> np.ndarray:
    """The lists of ``column``, all of one length, as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def unit(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    return vectors / np.where(norms == 0, 1, norms)


def reference_directions(pool: np.ndarray) -> np.ndarray:
    """The first directions of ``pool`` that keep some distance to those before them."""
    chosen: list[np.ndarray] = []
    for vector in unit(pool):
        if len(chosen) < REFERENCES and vector.any() and all(vector @ c < APART for c in chosen):
            chosen.append(vector)
    return np.array(chosen or [np.ones(max(1, pool.shape[1]))[: pool.shape[1]]])


def with_angles(rows: DataFrame, references: np.ndarray) -> DataFrame:
    """Add norms and angles to the references (``PLACED``), and lay rows out by them."""
    schema = arrow_schema(PLACED)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrix(batch.column(3))
            angles = np.arccos(np.clip(unit(vectors) @ references.T, -1, 1))
            nearest = angles.argmin(axis=1)
            added = [
                pa.array(np.linalg.norm(vectors.astype(float), axis=1)),
                pa.array(list(angles), pa.list_(pa.float64())),
                pa.array(nearest, pa.int32()),
                pa.array(angles.min(axis=1)),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], schema.names)

    placed = rows.mapInArrow(place, PLACED).repartitionByRange("nearest", "angle", "vec_id")
    return placed.sortWithinPartitions("nearest", "angle", "vec_id")


@dataclass
class Vectors:
    """Rows in columns: a block of anchors, or a cell."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    angles: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table) -> Vectors:
        plain = [batch[c].to_numpy() for c in ("vec_id", "label", "norm")]
        lists = [matrix(c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c) for c in (batch["vector"], batch["angles"])]
        return cls(plain[0], plain[1], lists[0], plain[2], lists[1])

    def cells(self) -> Iterator[Vectors]:
        for at in range(0, len(self.ids), CELL):
            yield Vectors(*(x[at : at + CELL] for x in vars(self).values()))


def score_bounds(anchors: Vectors, cell: Vectors) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor, the least and greatest score that any row of ``cell`` can have."""
    low, high = cell.angles.min(axis=0), cell.angles.max(axis=0)
    closest = np.maximum(low - anchors.angles, anchors.angles - high).max(axis=1).clip(0)
    furthest = np.minimum(anchors.angles + high, 2 * np.pi - anchors.angles - low).min(axis=1)
    norms = anchors.norms[:, None] * [cell.norms.min(), cell.norms.max()]
    slack = 1 + 1e-6 * norms[:, 1]
    top = (np.cos(closest)[:, None] * norms).max(axis=1) + slack
    return (np.cos(furthest.clip(0, np.pi))[:, None] * norms).min(axis=1) - slack, top


def scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact integer inner products. Floating point is faster, and exact below 2^53."""
    if anchors.size == 0 or rows.size == 0:
        return np.zeros((len(anchors), len(rows)), np.int64)
    largest = float(np.abs(anchors).max()) * float(np.abs(rows).max()) * rows.shape[1]
    if largest < 2**53:
        return (anchors.astype(float) @ rows.T.astype(float)).astype(np.int64)
    return anchors @ rows.T


class Best:
    """The ``keep`` highest scores of each group, equal ones by smaller id."""

    def __init__(self, groups: int, keep: int):
        self.keep, self.found, self.waiting = keep, np.empty((3, 0), np.int64), []
        self.floor = np.full(groups, NONE)  # a group's last score, once it is full

    def add(self, groups: np.ndarray, values: np.ndarray, ids: np.ndarray) -> None:
        self.waiting.append(np.array([groups, values, ids]))
        if sum(x.shape[1] for x in self.waiting) > PENDING:
            self.settle()

    def settle(self) -> np.ndarray:
        """Groups, scores and ids of the best so far."""
        all_found = np.concatenate([self.found, *self.waiting], axis=1)
        all_found = all_found[:, np.lexsort((all_found[2], -all_found[1], all_found[0]))]
        groups = all_found[0]
        rank = np.arange(len(groups)) - np.searchsorted(groups, groups)
        self.found, self.waiting = all_found[:, rank < self.keep], []
        last = all_found[:, rank == self.keep - 1]
        self.floor[last[0]] = last[1]
        return self.found


def best_positives(anchors: Vectors, rows: Iterator[Vectors]) -> Iterator[tuple]:
    """The best other rows of each anchor's own label."""
    best = Best(len(anchors.ids), POSITIVES)
    for cell in rows:
        _, top = score_bounds(anchors, cell)
        near = np.flatnonzero(np.isin(anchors.labels, cell.labels) & (top >= best.floor))
        found = scores(anchors.vectors[near], cell.vectors)
        wanted = anchors.labels[near, None] == cell.labels
        wanted &= (anchors.ids[near, None] != cell.ids) & (found >= best.floor[near, None])
        a, r = np.nonzero(wanted)
        best.add(near[a], found[a, r], cell.ids[r])
    groups, values, ids = best.settle()
    return groups, np.zeros_like(groups), ids, values


def percent_of(values: np.ndarray, percent: int) -> np.ndarray:
    """Rounded down, without products beyond 64 bits."""
    return percent * (values // 100) + percent * (values % 100) // 100


def best_negatives(anchors: Vectors, positives: np.ndarray, rows: Iterator[Vectors]) -> Iterator[tuple]:
    """For each anchor and positive (by its score), the best rows of other labels in its window."""
    lowest, highest = -percent_of(-positives, LOWEST), percent_of(positives, HIGHEST)
    lowest[positives == NONE], highest[positives == NONE] = -NONE - 1, NONE
    best = Best(positives.size, NEGATIVES)
    for cell in rows:
        least = np.maximum(lowest, best.floor.reshape(positives.shape))
        bottom, top = score_bounds(anchors, cell)
        near = np.flatnonzero(((top[:, None] >= least) & (bottom[:, None] <= highest)).any(axis=1))
        found = scores(anchors.vectors[near], cell.vectors)
        other = anchors.labels[near, None] != cell.labels
        for place in range(positives.shape[1]):
            wanted = other & (found >= least[near, place, None]) & (found <= highest[near, place, None])
            a, r = np.nonzero(wanted)
            best.add(near[a] * positives.shape[1] + place, found[a, r], cell.ids[r])
    groups, values, ids = best.settle()
    return groups // positives.shape[1], groups % positives.shape[1], ids, values


def search(rows: DataFrame, block: Broadcast, work: Callable, keep: int) -> DataFrame:
    """Run ``work`` over all rows in many tasks; keep the best of each anchor and place."""
    schema = arrow_schema(FOUND)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, *more = block.value
        cells = (cell for batch in batches for cell in Vectors.of(batch).cells())
        at, place, ids, values = work(anchors, *more, cells)
        for k in range(0, len(at), 50_000):
            part = slice(k, k + 50_000)
            columns = anchors.ids[at[part]], place[part], ids[part], values[part]
            arrays = [pa.array(c, f.type) for c, f in zip(columns, schema)]
            yield pa.RecordBatch.from_arrays(arrays, schema=schema)

    found = rows.select("vec_id", "label", "vector", "norm", "angles").mapInArrow(run, FOUND)
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def hard_negatives(vectors: DataFrame, anchor: Column, column: str = "embedding") -> DataFrame:
    """Up to three hard negatives for each of the up to five best positives of every anchor.

    ``vectors`` has vec_id, label and the vectors in ``column``; ``anchor`` is a condition on
    its rows. Rows with a null id, label, vector or component, or with a component that isn't
    finite, take no part. Of rows that repeat a ``vec_id`` the one with the smallest label and
    vector counts. Shorter vectors are filled up with zeros. Equal scores rank by smaller
    ``vec_id``. Anchors without a positive, and positives without a row in their window, give
    no rows. Columns of other names are ignored.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = integer_vectors(vectors, anchor, column)
    sizes = rows.agg(F.count_if("anchor").alias("anchors"), F.max(F.size("vector")).alias("width")).first()
    width = F.lit(sizes["width"] or 0)
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), width - F.size("vector"))))
    pool = rows.where("anchor").orderBy(F.xxhash64("vec_id")).limit(REFERENCE_POOL).select("vector").toArrow()
    references = reference_directions(matrix(pool["vector"].combine_chunks())) if len(pool) else np.ones((1, sizes["width"] or 0))
    placed = saved(with_angles(rows, references), "angles")

    blocks = -(-sizes["anchors"] // ANCHORS)
    found = []
    for number in range(blocks):
        chosen = placed.where(F.col("anchor") & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number))
        anchors = Vectors.of(chosen.toArrow())
        block = spark.sparkContext.broadcast((anchors,))
        positives = saved(search(placed, block, best_positives, POSITIVES), "positives")

        best = positives.select("anchor_id", "rank", "score").toArrow()
        by_id = np.argsort(anchors.ids)
        at = by_id[np.searchsorted(anchors.ids[by_id], best["anchor_id"].to_numpy())]
        windows = np.full((len(anchors.ids), POSITIVES), NONE)
        windows[at, best["rank"].to_numpy() - 1] = best["score"].to_numpy()
        block = spark.sparkContext.broadcast((anchors, windows))
        negatives = search(placed, block, best_negatives, NEGATIVES).select(
            "anchor_id",
            (F.col("place") + 1).alias("positive_rank"),
            "rank",
            F.col("vec_id").alias("negative_id"),
            F.col("score").alias("negative_score"),
        )
        positives = positives.select(
            "anchor_id",
            F.col("rank").alias("positive_rank"),
            F.col("vec_id").alias("positive_id"),
            F.col("score").alias("positive_score"),
        )
        found.append(saved(positives.join(negatives, ["anchor_id", "positive_rank"]), "hard-negatives"))
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    if not found:
        return spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result.select(columns)

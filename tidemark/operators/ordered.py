"""Look back along a sorted table without giving a group, or the whole table, to one task.

Rows are range-sorted over all partitions. Within a partition, windows do the work; what a
partition needs to know of those before it is one row per partition and group that it holds,
joined back to it. Many large groups and a few huge ones are therefore treated alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART, PLACE = "_part", "_place"


def sorted_parts(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """``df`` in order, with each row's partition and place in it; checkpointed."""
    placed = df.orderBy(*order).withColumns(
        {PART: F.spark_partition_id(), PLACE: F.monotonically_increasing_id()}
    )
    return placed.checkpoint(eager=True)


def with_row_numbers(df: DataFrame, order: Sequence[str | Column], name: str) -> DataFrame:
    """Number the rows 1, 2, 3 ... in ``order``, without gaps, over all partitions."""
    parts = sorted_parts(df, order)
    counts = parts.groupBy(PART).agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.orderBy(PART)) - F.col("_n")
    numbered = parts.join(counts.select(PART, before.alias("_before")), PART)
    within = F.row_number().over(Window.partitionBy(PART).orderBy(PLACE))
    return numbered.select(*df.columns, (F.col("_before") + within).alias(name))


def with_last_known(
    df: DataFrame, groups: Sequence[str], order: Sequence[str | Column], value: Column, name: str
) -> DataFrame:
    """Add ``value`` of the nearest earlier row of the same group where it isn't null.

    A row's own value doesn't count. Null where no earlier row of the group has one. Rows of
    ``groups`` with nulls form groups of their own.
    """
    parts = sorted_parts(df.withColumn("_value", value), [*groups, *order])
    earlier = Window.partitionBy(PART, *groups).orderBy(PLACE).rowsBetween(Window.unboundedPreceding, -1)
    filled = parts.withColumn("_near", F.last("_value", ignorenulls=True).over(earlier))
    # The last value of each partition and group, carried on to the partitions after it.
    ends = parts.groupBy(PART, *groups).agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), F.col(PLACE))).alias("_end"))
    before = Window.partitionBy(*groups).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select(F.col(PART).alias("_at"), *[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)], F.last("_end", ignorenulls=True).over(before).alias("_far"))
    same = [filled[g].eqNullSafe(ends[f"_g{i}"]) for i, g in enumerate(groups)]
    joined = filled.join(ends.where("_far is not null"), [filled[PART] == ends["_at"], *same], "left")
    return joined.select(*df.columns, F.coalesce("_near", "_far").alias(name))

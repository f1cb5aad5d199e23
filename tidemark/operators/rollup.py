"""Monthly rollups of cleaned feeds.

Both rollups are one hash aggregate with a map-side partial step, so the shuffle carries
one row per (group, month) per input partition, never the raw rows. A hot group only makes
its final-stage partition bigger by one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_calendar_parts(df: DataFrame, date_col: str = "Date") -> DataFrame:
    """Add ``Year`` and ``Month`` (ints) of a date column."""
    return df.withColumns({"Year": F.year(date_col), "Month": F.month(date_col)})


def monthly_price_stats(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    date_col: str = "Date",
    price_col: str = "Price",
) -> DataFrame:
    """Average, highest and lowest price per group, ``Year`` and ``Month``.

    Rows are not filtered first: null dates form one group (per group key) with null
    ``Year``/``Month``, null prices are skipped, and an all-null month keeps null measures.
    NaN ranks above every number, so it makes ``avg`` and ``max`` NaN.
    """
    keys = [*group_cols, "Year", "Month"]
    return (
        with_calendar_parts(df.select(*group_cols, date_col, price_col), date_col)
        .groupBy(*keys)
        .agg(
            F.avg(price_col).alias("avg_price"),
            F.max(price_col).alias("max_price"),
            F.min(price_col).alias("min_price"),
        )
    )


def monthly_total(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    month_col: str = "Month",
    value_col: str = "vix_close",
    out_col: str = "total_vix_close",
) -> DataFrame:
    """Sum (not mean) of a measure per group and month start; null when all are null."""
    return df.groupBy(*group_cols, month_col).agg(F.sum(value_col).alias(out_col))

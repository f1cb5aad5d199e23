"""Latest-version-wins upserts.

"Keep the latest version per key" is an associative, commutative choice (a ``max_by``
over a total order), so merging a table in batches, in any order, gives the same result
as one pass. It runs as one hash aggregate with a map-side partial step: a key that holds
a third of all rows still sends one partial row per map task, never its raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.parse import parse_date, parse_double
from tidemark.operators.ranking import null_low, rank_struct


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order``; columns unchanged."""
    rest = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), order).alias("_row"))
    return picked.select(*keys, "_row.*").select(*df.columns)


def gas_quote_order() -> Column:
    """Latest arrival, then larger ``fetch_id``, then larger ``Price`` text (null lowest).

    Rows equal in all of these but not exact copies are ordered by larger ``Date`` text,
    then larger ``hub`` (null lowest), so the choice never depends on row order.
    """
    return rank_struct(
        "ingested_at", "fetch_id", null_low("Price"), null_low("Date"), null_low("hub")
    )


def latest_gas_quotes(quotes: DataFrame) -> DataFrame:
    """The latest delivered version of each gas print, by ``quote_id``."""
    return latest_by_key(quotes, ["quote_id"], gas_quote_order())


def with_fetch_time(df: DataFrame, fetches: DataFrame) -> DataFrame:
    """Attach ``fetched_at`` of each row's download (null when the fetch is unknown)."""
    log = fetches.select("fetch_id", F.col("fetched_at").alias("_fetched_at"))
    return df.join(log, "fetch_id", "left")


def fetch_order(value: str, *rest: str) -> Column:
    """Latest known fetch first (unknown lowest), then larger ``fetch_id``, then larger
    ``value`` (null lowest, NaN highest), then larger ``rest`` columns (null lowest)."""
    return rank_struct(
        null_low("_fetched_at"), "fetch_id", null_low(value), *[null_low(c) for c in rest]
    )


def typed_vix_days(daily: DataFrame) -> DataFrame:
    """Daily volatility rows in upsert shape; rows without a date are dropped."""
    return daily.select(
        "index_code",
        parse_date("Date").alias("date"),
        F.col("open_level").alias("vix_open"),
        F.col("high_level").alias("vix_high"),
        F.col("low_level").alias("vix_low"),
        parse_double("close_level").alias("vix_close"),
        "fetch_id",
    ).where(F.col("date").isNotNull())


def reduce_vix_days(typed: DataFrame, fetches: DataFrame) -> DataFrame:
    """Latest download per index and day among rows in upsert shape."""
    timed = with_fetch_time(typed, fetches)
    best = latest_by_key(
        timed,
        ["index_code", "date"],
        fetch_order("vix_close", "vix_open", "vix_high", "vix_low"),
    )
    return best.select(
        "index_code", "date", "vix_open", "vix_high", "vix_low", "vix_close", "fetch_id"
    )


def latest_vix_days(daily: DataFrame, fetches: DataFrame) -> DataFrame:
    """One row per index and trading day from the latest download; null dates dropped."""
    return reduce_vix_days(typed_vix_days(daily), fetches)


def typed_gold_months(fixes: DataFrame) -> DataFrame:
    """Gold fixes in upsert shape; rows without a month are dropped."""
    return fixes.select(
        "series",
        parse_date("Date").alias("month"),
        parse_double("Price").alias("price"),
        "fetch_id",
    ).where(F.col("month").isNotNull())


def reduce_gold_months(typed: DataFrame, fetches: DataFrame) -> DataFrame:
    """Latest download per series and month among rows in upsert shape."""
    timed = with_fetch_time(typed, fetches)
    best = latest_by_key(timed, ["series", "month"], fetch_order("price"))
    return best.select("series", "month", "price", "fetch_id")


def latest_gold_months(fixes: DataFrame, fetches: DataFrame) -> DataFrame:
    """One gold fix per series and month from the latest download; null months dropped."""
    return reduce_gold_months(typed_gold_months(fixes), fetches)

"""Data-quality checks and reports over the landing tables.

All of them are projections plus one grouped aggregate; none buffers a group's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.parse import (
    is_blank,
    is_finite,
    parse_date,
    parse_double,
    parse_timestamp,
)

LATE_AFTER_HOURS = 48.0


def wall_clock_seconds(ts: str):
    """Seconds since 1970-01-01 00:00 of a timestamp without time zone, from its calendar
    fields, so no session time zone (and no daylight-saving shift) enters."""
    c = F.col(ts)
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("double")
    seconds = F.extract(F.lit("SECOND"), c).cast("double")
    return days * 86400.0 + F.hour(c) * 3600.0 + F.minute(c) * 60.0 + seconds


def hours_between(start: str, end: str):
    """``end - start`` in hours, for timestamps without time zone."""
    return (wall_clock_seconds(end) - wall_clock_seconds(start)) / 3600.0


def quarantine_gas_quotes(quotes: DataFrame) -> DataFrame:
    """Quotes whose date or price cannot be cleaned, with ``reason``; others dropped."""
    date = parse_date("Date")
    price = parse_double("Price")
    reason = F.when(date.isNull(), "bad_date").when(~is_finite(price), "bad_price")
    return quotes.withColumn("reason", reason).where(F.col("reason").isNotNull())


def parse_failures_by_hub(quotes: DataFrame) -> DataFrame:
    """Per hub: rows, unusable dates, unusable prices and blank price text."""
    t = quotes.select(
        "hub",
        parse_date("Date").isNull().alias("bad_date"),
        (~is_finite(parse_double("Price"))).alias("bad_price"),
        is_blank("Price").alias("blank"),
    )
    agg = t.groupBy("hub").agg(
        F.count("*").alias("n_rows"),
        F.count_if("bad_date").alias("n_bad_date"),
        F.count_if("bad_price").alias("n_bad_price"),
        F.count_if("blank").alias("n_null_text"),
        F.count_if(F.col("bad_date") | F.col("bad_price")).alias("_bad"),
    )
    return agg.select(
        "hub",
        "n_rows",
        "n_bad_date",
        "n_bad_price",
        "n_null_text",
        (F.col("_bad") / F.col("n_rows")).alias("bad_share"),
    )


def vix_range_violations(daily: DataFrame) -> DataFrame:
    """Days whose low exceeds the high, or whose open or close lies outside the range.

    A comparison with null or NaN does not fail.
    """
    close = parse_double("close_level")

    def fails(cond):
        return F.coalesce(cond, F.lit(False))

    def below(a, b):
        """``a < b``, false where either is NaN."""
        return ~F.isnan(a) & ~F.isnan(b) & (a < b)

    lo, hi, op = F.col("low_level"), F.col("high_level"), F.col("open_level")
    reason = (
        F.when(fails(below(hi, lo)), "low_above_high")
        .when(fails(below(op, lo) | below(hi, op)), "open_outside_range")
        .when(fails(below(close, lo) | below(hi, close)), "close_outside_range")
    )
    return daily.withColumn("reason", reason).where(F.col("reason").isNotNull())


def exact_duplicates_by_hub(quotes: DataFrame) -> DataFrame:
    """Per hub: rows, distinct rows, repeats and ``quote_id`` values reused across rows.

    Three aggregates, each on the output of the previous one, so every shuffle is
    map-side combined: distinct rows, then distinct rows per id, then per hub.
    """
    cols = quotes.columns
    distinct_rows = quotes.groupBy(*cols).agg(F.count("*").alias("c"))
    per_id = distinct_rows.groupBy("hub", "quote_id").agg(
        F.sum("c").alias("n"), F.count("*").alias("d")
    )
    agg = per_id.groupBy("hub").agg(
        F.sum("n").alias("n_rows"),
        F.sum("d").alias("n_distinct_rows"),
        F.count_if(F.col("d") > 1).alias("n_reused_ids"),
    )
    return agg.select(
        "hub",
        "n_rows",
        "n_distinct_rows",
        (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_repeats"),
        "n_reused_ids",
    )


def hub_monthly_coverage(quotes: DataFrame) -> DataFrame:
    """Per hub and month: days with a usable price, calendar days, usable rows."""
    t = quotes.select(
        "hub", parse_date("Date").alias("d"), parse_double("Price").alias("p")
    ).where(F.col("d").isNotNull() & is_finite("p"))
    month = F.trunc("d", "month")
    return t.groupBy("hub", month.alias("month")).agg(
        F.count_distinct("d").cast("int").alias("n_days_priced"),
        F.dayofmonth(F.last_day(F.first("d"))).cast("int").alias("days_in_month"),
        F.count("*").alias("n_usable"),
    )


def late_arrival_profile(quotes: DataFrame) -> DataFrame:
    """Per hub and month of quote time: rows, late rows, largest lag, negative lags."""
    t = quotes.select(
        "hub", parse_timestamp("Date").alias("qt"), "ingested_at"
    ).where(F.col("qt").isNotNull())
    t = t.withColumn("lag", hours_between("qt", "ingested_at"))
    return t.groupBy("hub", F.trunc("qt", "month").alias("month")).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("lag") > LATE_AFTER_HOURS).alias("n_late"),
        F.max("lag").alias("max_lag_hours"),
        F.count_if(F.col("lag") < 0).alias("n_negative"),
    )


def late_quotes(quotes: DataFrame, after_hours: float = LATE_AFTER_HOURS) -> DataFrame:
    """Quotes that arrived more than ``after_hours`` after their quote time."""
    t = quotes.select(
        "quote_id", "hub", parse_timestamp("Date").alias("quote_time"), "ingested_at"
    )
    t = t.withColumn("lag_hours", hours_between("quote_time", "ingested_at"))
    return t.where(F.col("lag_hours") > after_hours)

"""Upserts, data-quality reports, download-log checks and listings reports.

Every function takes ``(spark, data_dir)``, reads the landing tables it needs from
``data_dir`` and returns a DataFrame. Functions whose job is to maintain a table (an upsert
target or a quarantine table) write it and return what they wrote.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parse import parse_date, parse_double, recent_ipo
from tidemark.operators import dedup, listings, quality
from tidemark.operators.bars import basis_breaks, daily_bars
from tidemark.operators.cleaning import cast_listings
from tidemark.operators.restatements import monthly_restatements
from tidemark.operators.rollup import monthly_price_stats
from tidemark.plans.etl import ETL_SCHEMA, LISTINGS_AS_OF_YEAR
from tidemark.sources import fetch_log
from tidemark.sources.tables import ensure_schema, overwrite_table, read_source
from tidemark.sources.upsert import merge_into

# Target tables maintained by the upsert and quarantine jobs. The registered runs below
# merge into a fresh table with one of these names as prefix.
GAS_LATEST_TABLE = f"{ETL_SCHEMA}.gas_quotes_latest"
VIX_DAILY_TABLE = f"{ETL_SCHEMA}.vix_daily_latest"
GOLD_MONTHLY_TABLE = f"{ETL_SCHEMA}.gold_prices_latest"
LISTINGS_CURRENT_TABLE = f"{ETL_SCHEMA}.listings_current"
GAS_QUARANTINE_TABLE = f"{ETL_SCHEMA}.gas_quotes_quarantine"
CENTRAL_HUB = "HUB_CENTRAL"

CURRENT_LISTING_COLUMNS = [
    "symbol",
    "snapshot_date",
    "company_name",
    "market_cap",
    "ipo_year",
    "market_cap_category",
    "is_recent_ipo",
]


def _src(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_source(spark, data_dir, name)


def fresh_target(name: str) -> str:
    """A new table name for one run's upsert target, so each run starts empty."""
    return f"{name}_{uuid.uuid4().hex[:10]}"


# Upserts ---------------------------------------------------------------------------------


def gas_quotes_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every gas quote into the latest-version table keyed by ``quote_id``."""
    return merge_into(
        spark,
        fresh_target(GAS_LATEST_TABLE),
        _src(spark, data_dir, "gas_quotes"),
        dedup.latest_gas_quotes,
    )


def vix_daily_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge daily volatility rows into the table keyed by index and day."""
    fetches = _src(spark, data_dir, "feed_fetches")
    batch = dedup.typed_vix_days(_src(spark, data_dir, "vix_daily"))
    return merge_into(
        spark, fresh_target(VIX_DAILY_TABLE), batch, lambda df: dedup.reduce_vix_days(df, fetches)
    )


def gold_prices_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge gold fixes into the table keyed by series and month."""
    fetches = _src(spark, data_dir, "feed_fetches")
    batch = dedup.typed_gold_months(_src(spark, data_dir, "gold_prices"))
    return merge_into(
        spark,
        fresh_target(GOLD_MONTHLY_TABLE),
        batch,
        lambda df: dedup.reduce_gold_months(df, fetches),
    )


def current_listing_state(chosen: DataFrame) -> DataFrame:
    """Upsert state of the current-listings table: the chosen line at the latest snapshot,
    with the columns that decide between lines of one snapshot."""
    return chosen.select(
        "symbol",
        "snapshot_date",
        "company_name",
        "market_cap",
        "ipo_year",
        "fetch_id",
        *listings.LINE_TIES,
    )


def reduce_current_listings(state: DataFrame) -> DataFrame:
    """Latest snapshot per symbol; within a snapshot the line-choice rule decides."""
    return dedup.latest_by_key(state, ["symbol"], listings.line_order("snapshot_date"))


def enrich_current(state: DataFrame, as_of_year: int = LISTINGS_AS_OF_YEAR) -> DataFrame:
    """Tier and recent-IPO flag of the current-listings state, in output columns."""
    return listings.with_tier(state).select(
        *CURRENT_LISTING_COLUMNS[:-1], recent_ipo("ipo_year", as_of_year).alias("is_recent_ipo")
    )


def listings_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all listing snapshots into the current-listings table; return it enriched."""
    chosen = listings.chosen_lines(cast_listings(_src(spark, data_dir, "listings")))
    table = merge_into(
        spark,
        fresh_target(LISTINGS_CURRENT_TABLE),
        current_listing_state(chosen),
        reduce_current_listings,
    )
    return enrich_current(table)


# Rollups after deduplication ---------------------------------------------------------------


def gas_daily_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily OHLC bars per hub from the latest version of each quote."""
    return daily_bars(dedup.latest_gas_quotes(_src(spark, data_dir, "gas_quotes")))


def gas_monthly_stats_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly gas statistics per hub after applying re-sends and corrections."""
    latest = dedup.latest_gas_quotes(_src(spark, data_dir, "gas_quotes"))
    typed = latest.select(
        "hub", parse_date("Date").alias("Date"), parse_double("Price").alias("Price")
    )
    return monthly_price_stats(typed, ["hub"])


def vix_monthly_total_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly close totals per index after keeping one row per index and day."""
    days = dedup.latest_vix_days(
        _src(spark, data_dir, "vix_daily"), _src(spark, data_dir, "feed_fetches")
    ).withColumn("Month", F.trunc("date", "month"))
    return days.groupBy("index_code", "Month").agg(
        F.sum("vix_close").alias("total_vix_close"), F.count("*").alias("n_days")
    )


def gold_monthly_stats_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly gold statistics per series after keeping the latest revision."""
    months = dedup.latest_gold_months(
        _src(spark, data_dir, "gold_prices"), _src(spark, data_dir, "feed_fetches")
    )
    return monthly_price_stats(months, ["series"], date_col="month", price_col="price")


# Data quality --------------------------------------------------------------------------------


def gas_quote_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save gas quotes whose date or price cannot be cleaned, with the reason."""
    bad = quality.quarantine_gas_quotes(_src(spark, data_dir, "gas_quotes"))
    ensure_schema(spark, ETL_SCHEMA)
    overwrite_table(bad, GAS_QUARANTINE_TABLE)
    return spark.table(GAS_QUARANTINE_TABLE)


def gas_parse_failures_by_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hub: how many quotes have an unusable date or price."""
    return quality.parse_failures_by_hub(_src(spark, data_dir, "gas_quotes"))


def vix_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volatility rows whose levels contradict each other, with the first reason."""
    return quality.vix_range_violations(_src(spark, data_dir, "vix_daily"))


def gas_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hub: exact repeat rows and reused quote ids."""
    return quality.exact_duplicates_by_hub(_src(spark, data_dir, "gas_quotes"))


def gas_hub_monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hub and month: on how many days the hub had a usable price."""
    return quality.hub_monthly_coverage(_src(spark, data_dir, "gas_quotes"))


def gas_late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hub and month: how late quotes arrive after their quote time."""
    return quality.late_arrival_profile(_src(spark, data_dir, "gas_quotes"))


def listings_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot: listing values that fail casting."""
    return listings.cast_failures(
        cast_listings(_src(spark, data_dir, "listings")), LISTINGS_AS_OF_YEAR
    )


# Download log ------------------------------------------------------------------------------


def fetch_log_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every download attempt classified as usable or failed, with the reason."""
    return fetch_log.validate_fetches(_src(spark, data_dir, "feed_fetches"))


def latest_successful_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: the download a reload should read, and failures since."""
    return fetch_log.latest_successful(_src(spark, data_dir, "feed_fetches"))


def fetch_failures_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and day: attempts, failures and retries."""
    return fetch_log.failures_daily(_src(spark, data_dir, "feed_fetches"))


def fetch_retry_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: the time from a failed attempt to the next successful one."""
    return fetch_log.retry_latency(_src(spark, data_dir, "feed_fetches"))


def orphan_fetch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed table: rows whose download is missing from the log, failed, or another feed's."""
    fetches = _src(spark, data_dir, "feed_fetches")
    parts = [
        fetch_log.lineage_check(name, _src(spark, data_dir, name), F.lit(feed), fetches)
        for name, feed in (
            ("gas_quotes", "gas"),
            ("vix_daily", "vix"),
            ("gold_prices", "gold"),
            ("listings", "listings"),
        )
    ]
    files = _src(spark, data_dir, "csv_files")
    parts.append(
        fetch_log.lineage_check("csv_files", files, F.split("path", "/").getItem(1), fetches)
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Listings reports ----------------------------------------------------------------------------


def _chosen(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.chosen_lines(cast_listings(_src(spark, data_dir, "listings")))


def listings_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity runs of each symbol's size tier across snapshots."""
    return listings.tier_history(_chosen(spark, data_dir))


def listings_symbol_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbol and snapshot pairs with conflicting lines."""
    return listings.symbol_conflicts(_src(spark, data_dir, "listings"))


def listings_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols and market value per snapshot and size tier."""
    return listings.tier_counts(_chosen(spark, data_dir))


def listings_recent_ipo_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per snapshot and sector: symbols, recent IPOs and unknown IPO years."""
    return listings.recent_ipo_by_sector(_chosen(spark, data_dir), LISTINGS_AS_OF_YEAR)


def listings_tier_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier migration counts between consecutive snapshots."""
    return listings.tier_migrations(_chosen(spark, data_dir))



def listings_delistings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols present in one listing snapshot and missing from the next."""
    return listings.delistings(_chosen(spark, data_dir))


def listings_value_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market values per symbol and snapshot, gaps filled with the last known one."""
    return listings.filled_values(cast_listings(_src(spark, data_dir, "listings")))


# Revisions and relations of gas prices ---------------------------------------------------------


def gas_monthly_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly averages that late quotes and corrections changed after publication."""
    return monthly_restatements(_src(spark, data_dir, "gas_quotes"))


def gas_basis_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hub's daily price difference to the central hub, with the days it breaks away."""
    bars = gas_daily_ohlc(spark, data_dir).select("hub", "day", "close").checkpoint()
    return basis_breaks(bars, CENTRAL_HUB)

"""The four feed jobs: clean a landing table, roll it up or enrich it, save two tables.

Each job writes the cleaned table first and derives the second table from the saved one,
so the landing data is scanned once. Both writes overwrite, so a rerun changes nothing.
Any failure is re-raised as a ``RuntimeError`` that names the job.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.cleaning import cast_listings, clean_prices, clean_vix
from tidemark.operators.listings import enrich_listings
from tidemark.operators.rollup import monthly_price_stats, monthly_total
from tidemark.sources.tables import (
    DEFAULT_FORMAT,
    ensure_schema,
    overwrite_table,
    read_source,
    table_location,
)

ETL_SCHEMA = "etl"

# Output table names of the four jobs, as (first table, second table).
GAS_TABLES = ("natural_gas_prices_raw", "natural_gas_prices_monthly_agg")
GOLD_TABLES = ("gold_prices_raw", "gold_prices_monthly_agg")
VIX_TABLES = ("vix_raw_daily", "vix_monthly_agg")
LISTINGS_TABLES = ("nasdaq_listings_raw", "nasdaq_listings_enriched")

# As-of year for the recent-IPO flag in the registered listings queries.
LISTINGS_AS_OF_YEAR = 2026


@dataclass
class JobResult:
    """Names and storage locations of the tables a job wrote."""

    job: str
    tables: list[str] = field(default_factory=list)
    locations: dict[str, str] = field(default_factory=dict)


def run_two_table_job(
    spark: SparkSession,
    job: str,
    first: tuple[str, Callable[[], DataFrame]],
    derive: Callable[[DataFrame], DataFrame],
    second: str,
    schema: str = ETL_SCHEMA,
    fmt: str = DEFAULT_FORMAT,
) -> JobResult:
    """Save ``first`` (built inside the job, so its errors name the job too), then
    ``derive(saved first)`` as ``second``; report locations."""
    try:
        ensure_schema(spark, schema)
        first_name = f"{schema}.{first[0]}"
        second_name = f"{schema}.{second}"
        overwrite_table(first[1](), first_name, fmt)
        overwrite_table(derive(spark.table(first_name)), second_name, fmt)
        result = JobResult(job, [first_name, second_name])
        for name in result.tables:
            result.locations[name] = table_location(spark, name)
        return result
    except Exception as exc:
        raise RuntimeError(f"{job} job failed: {exc}") from exc


def gas_job(spark: SparkSession, quotes: DataFrame, **kw) -> JobResult:
    """Cleaned gas quotes and their monthly price statistics per hub."""
    return run_two_table_job(
        spark,
        "gas_etl",
        (GAS_TABLES[0], lambda: clean_prices(quotes)),
        lambda raw: monthly_price_stats(raw, ["hub"]),
        GAS_TABLES[1],
        **kw,
    )


def gold_job(spark: SparkSession, fixes: DataFrame, **kw) -> JobResult:
    """Cleaned gold fixes and their monthly statistics per series."""
    return run_two_table_job(
        spark,
        "gold_etl",
        (GOLD_TABLES[0], lambda: clean_prices(fixes)),
        lambda raw: monthly_price_stats(raw, ["series"]),
        GOLD_TABLES[1],
        **kw,
    )


def vix_job(spark: SparkSession, daily: DataFrame, **kw) -> JobResult:
    """Cleaned daily volatility rows and monthly totals of the close per index."""
    return run_two_table_job(
        spark,
        "vix_etl",
        (VIX_TABLES[0], lambda: clean_vix(daily)),
        lambda raw: monthly_total(raw, ["index_code"]),
        VIX_TABLES[1],
        **kw,
    )


def listings_job(
    spark: SparkSession, listings: DataFrame, as_of_year: int | None = None, **kw
) -> JobResult:
    """Cast listings and the enriched listings (billions, tier, recent-IPO flag)."""
    try:
        for needed in ("market_capitalization", "ipo_year_text"):
            if needed not in listings.columns:
                raise ValueError(f"listings feed needs column '{needed}'")
    except ValueError as exc:
        raise RuntimeError(f"listings_etl job failed: {exc}") from exc
    return run_two_table_job(
        spark,
        "listings_etl",
        (LISTINGS_TABLES[0], lambda: cast_listings(listings)),
        lambda cast: enrich_listings(cast, as_of_year),
        LISTINGS_TABLES[1],
        **kw,
    )


# Typed inputs of the detectors, derived lazily from the landing tables.


def gas_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly gas price statistics per hub, as the gas job saves them."""
    return monthly_price_stats(clean_prices(read_source(spark, data_dir, "gas_quotes")), ["hub"])


def gold_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly gold fix statistics per series, as the gold job saves them."""
    return monthly_price_stats(
        clean_prices(read_source(spark, data_dir, "gold_prices")), ["series"]
    )


def vix_daily_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volatility rows as the vix job saves them."""
    return clean_vix(read_source(spark, data_dir, "vix_daily"))


def vix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly totals of the close per index, as the vix job saves them."""
    return monthly_total(vix_daily_clean(spark, data_dir), ["index_code"])


def listings_enriched(
    spark: SparkSession, data_dir: str, as_of_year: int = LISTINGS_AS_OF_YEAR
) -> DataFrame:
    """Enriched listings, as the listings job saves them."""
    return enrich_listings(cast_listings(read_source(spark, data_dir, "listings")), as_of_year)


# Registered queries: run the job, return its second table.


def gas_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gas job on ``gas_quotes``; return the monthly table."""
    res = gas_job(spark, read_source(spark, data_dir, "gas_quotes"))
    return spark.table(res.tables[1])


def gold_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gold job on ``gold_prices``; return the monthly table."""
    res = gold_job(spark, read_source(spark, data_dir, "gold_prices"))
    return spark.table(res.tables[1])


def vix_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the vix job on ``vix_daily``; return the monthly table."""
    res = vix_job(spark, read_source(spark, data_dir, "vix_daily"))
    return spark.table(res.tables[1])


def listings_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the listings job on ``listings`` (as-of year 2026); return the enriched table."""
    res = listings_job(
        spark, read_source(spark, data_dir, "listings"), as_of_year=LISTINGS_AS_OF_YEAR
    )
    return spark.table(res.tables[1])


def table_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four feed jobs; return each written table's name and storage location."""
    results = [
        gas_job(spark, read_source(spark, data_dir, "gas_quotes")),
        gold_job(spark, read_source(spark, data_dir, "gold_prices")),
        vix_job(spark, read_source(spark, data_dir, "vix_daily")),
        listings_job(
            spark, read_source(spark, data_dir, "listings"), as_of_year=LISTINGS_AS_OF_YEAR
        ),
    ]
    rows = [(r.job, name, r.locations[name]) for r in results for name in r.tables]
    return spark.createDataFrame(rows, "job string, table_name string, location string")

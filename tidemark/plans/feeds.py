"""From feed URLs to saved tables, and on to saved anomalies.

Each job takes a table of URLs (``file_id``, ``path``, ``url``), where the path's second part
names the feed, as in ``landing/gas/2024/01/05/0610.csv``. It downloads every URL once, reads
the CSV text under the feed's own column names and overwrites two tables per feed in schema
``feeds``. These have one series per feed; the ``etl`` tables hold the landing tables' series.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.anomaly.detect import save_anomalies
from tidemark.operators.anomaly.forest import isolation_forest
from tidemark.operators.anomaly.report import anomaly_rows
from tidemark.operators.cleaning import cast_listings, clean_prices, clean_vix
from tidemark.operators.listings import enrich_listings
from tidemark.operators.rollup import monthly_price_stats, monthly_total
from tidemark.plans.etl import (
    GAS_TABLES,
    GOLD_TABLES,
    LISTINGS_TABLES,
    VIX_TABLES,
    JobResult,
    run_two_table_job,
)
from tidemark.sources.csv_text import named_fields
from tidemark.sources.tables import scratch_dir
from tidemark.sources.url_ingest import as_files, http_fetch, ingest_urls

FEEDS_SCHEMA = "feeds"
MONTHLY_FEATURES = ["Year", "Month", "avg_price", "max_price", "min_price"]
#: What the default detector looks at in each feed's second table.
DETECTOR_FEATURES = {
    "gas": MONTHLY_FEATURES,
    "gold": MONTHLY_FEATURES,
    "vix": ["total_vix_close"],
    "listings": ["market_cap", "ipo_year", "market_cap_billions"],
}
Fetch = Callable[[str], bytes]


def of_feeds(files: DataFrame, *feeds: str) -> DataFrame:
    return files.where(F.col("path").startswith("landing/") & F.split("path", "/")[1].isin(*feeds))


@contextmanager
def named_job(name: str) -> Iterator[None]:
    """Re-raise any failure as a ``RuntimeError`` that names the job."""
    try:
        yield
    except Exception as exc:
        raise RuntimeError(f"{name} job failed: {exc}") from exc


def download(urls: DataFrame, *feeds: str, fetch: Fetch = http_fetch) -> DataFrame:
    """The CSV files of ``feeds``, each URL fetched once and saved."""
    return as_files(ingest_urls(of_feeds(urls, *feeds), scratch_dir(urls.sparkSession, "downloads"), fetch))


def save_feed(files: DataFrame, feed: str, as_of_year: int | None = None) -> JobResult:
    """Save the cleaned and the derived table of one feed from its CSV files."""
    lines = lambda *names: named_fields(of_feeds(files, feed), *names)
    if feed in ("gas", "gold"):
        tables = GAS_TABLES if feed == "gas" else GOLD_TABLES
        first, derive = lambda: clean_prices(lines(["Date", "Price"])), monthly_price_stats
    elif feed == "vix":
        tables, derive = VIX_TABLES, monthly_total
        first = lambda: clean_vix(
            lines(["Date", "VIX Close"], ["VIX Open", "VIX High", "VIX Low"]), "VIX Close", "VIX Open"
        )
    else:
        tables, derive = LISTINGS_TABLES, lambda cast: enrich_listings(cast, as_of_year)
        first = lambda: cast_listings(
            lines(["Symbol", "Market Capitalization", "IPO Year"], ["Company Name", "Sector", "Country"]),
            "Market Capitalization",
            "IPO Year",
        )
    return run_two_table_job(
        files.sparkSession, f"{feed} feed", (tables[0], first), derive, tables[1], schema=FEEDS_SCHEMA
    )


def price_feeds(urls: DataFrame, fetch: Fetch = http_fetch) -> tuple[DataFrame, list[JobResult]]:
    """Gas and gold: the monthly statistics of both feeds, and the tables written."""
    with named_job("price feeds"):
        files = download(urls, "gas", "gold", fetch=fetch)
        results = [save_feed(files, feed) for feed in ("gas", "gold")]
        gas, gold = (urls.sparkSession.table(r.tables[1]) for r in results)
        both = gas.select(F.lit("gas").alias("feed"), "*").unionByName(gold.select(F.lit("gold").alias("feed"), "*"))
        return both, results


def vix_feed(urls: DataFrame, fetch: Fetch = http_fetch) -> tuple[DataFrame, JobResult]:
    """Volatility: the monthly total of daily closes, and the tables written."""
    with named_job("vix feed"):
        result = save_feed(download(urls, "vix", fetch=fetch), "vix")
        return urls.sparkSession.table(result.tables[1]), result


def listings_feed(
    urls: DataFrame, as_of_year: int | None = None, fetch: Fetch = http_fetch
) -> tuple[DataFrame, JobResult]:
    """Listings: the enriched table, and the tables written."""
    with named_job("listings feed"):
        result = save_feed(download(urls, "listings", fetch=fetch), "listings", as_of_year)
        return urls.sparkSession.table(result.tables[1]), result


def feeds_to_anomalies(urls: DataFrame, as_of_year: int | None = None, fetch: Fetch = http_fetch) -> DataFrame:
    """The scheduled run: download all feeds, save their tables, and detect and save anomalies.

    Returns for each domain the rows of its second table, those scored by the isolation
    forest and those saved as ``ml.<domain>_anomalies``. A table with fewer than two usable
    rows is not scored.
    """
    spark: SparkSession = urls.sparkSession
    with named_job("feeds to anomalies"):
        files = download(urls, *DETECTOR_FEATURES, fetch=fetch)
        counts = []
        for domain, features in DETECTOR_FEATURES.items():
            table = spark.table(save_feed(files, domain, as_of_year).tables[1])
            scored = isolation_forest(table, features)
            n_rows, n_scored = scored.agg(F.count("*"), F.count("anomaly_score")).first()
            if n_scored < 2:
                scored, n_scored = scored.limit(0), 0
            flagged = save_anomalies(spark, anomaly_rows(scored), domain, "isolation_forest")
            counts.append((domain, n_rows, n_scored, flagged.count()))
        return spark.createDataFrame(counts, "domain string, n_rows bigint, n_scored bigint, n_flagged bigint")

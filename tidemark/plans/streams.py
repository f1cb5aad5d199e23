"""The streaming and incremental jobs as one-shot runs over a data folder.

Each function treats the landing files ``<data_dir>/<table>*.parquet`` as the arriving
stream, runs the job until everything available is processed, and returns its sink.
Sinks, checkpoints and target tables get fresh locations under the work root per call,
so every call starts from an empty sink.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.incremental import ingest_new_quotes, loaded_quotes
from tidemark.plans.etl import ETL_SCHEMA, LISTINGS_AS_OF_YEAR
from tidemark.sources.tables import ensure_schema, read_source, scratch_dir
from tidemark.streaming import jobs
from tidemark.streaming.scoring import gas_scoring_stream

#: Landing files of one micro-batch. Each batch has a fixed cost, and each upsert writes its
#: table anew, so a long backlog is taken in a few large batches.
BATCH_FILES = 1000
#: The scoring stream takes smaller ones, as it refits its model after a number of batches.
SCORING_BATCH_FILES = 50


def landing(data_dir: str, table: str) -> str:
    """Glob of a table's landing files in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{table}*.parquet"


def _table(spark: SparkSession, name: str) -> str:
    ensure_schema(spark, ETL_SCHEMA)
    return f"{ETL_SCHEMA}.{name}_{uuid.uuid4().hex[:10]}"


def stream_gas_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream gas quotes into the typed quotes table."""
    run = scratch_dir(spark, "stream_gas_clean")
    return jobs.clean_quotes(spark, landing(data_dir, "gas_quotes"), f"{run}/sink", f"{run}/ck", BATCH_FILES)


def stream_late_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream gas quotes arriving more than 48 hours late into the late-data table."""
    run = scratch_dir(spark, "stream_late_quotes")
    return jobs.late_quotes_stream(
        spark, landing(data_dir, "gas_quotes"), f"{run}/sink", f"{run}/ck", BATCH_FILES
    )


def stream_csv_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landed gas and gold CSV downloads into typed price rows."""
    run = scratch_dir(spark, "stream_csv_prices")
    return jobs.csv_prices_stream(
        spark, landing(data_dir, "csv_files"), f"{run}/sink", f"{run}/ck", BATCH_FILES
    )


def stream_gas_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the monthly gas statistics table current as quotes arrive."""
    run = scratch_dir(spark, "stream_gas_monthly_stats")
    return jobs.monthly_stats_stream(
        spark,
        landing(data_dir, "gas_quotes"),
        _table(spark, "gas_monthly_live"),
        f"{run}/ck",
        BATCH_FILES,
    )


def stream_fetch_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly failed-download counts per feed, kept current as the log grows."""
    run = scratch_dir(spark, "stream_fetch_failures")
    return jobs.fetch_failures_stream(
        spark,
        landing(data_dir, "feed_fetches"),
        _table(spark, "fetch_hourly"),
        f"{run}/ck",
        BATCH_FILES,
    )


def stream_vix_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert arriving daily volatility rows by index and day."""
    run = scratch_dir(spark, "stream_vix_upsert")
    return jobs.vix_upsert_stream(
        spark,
        landing(data_dir, "vix_daily"),
        read_source(spark, data_dir, "feed_fetches"),
        _table(spark, "vix_daily_live"),
        f"{run}/ck",
        BATCH_FILES,
    )


def stream_listings_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge arriving listing snapshots into the current-listings table."""
    run = scratch_dir(spark, "stream_listings_merge")
    return jobs.listings_merge_stream(
        spark,
        landing(data_dir, "listings"),
        _table(spark, "listings_live"),
        f"{run}/ck",
        LISTINGS_AS_OF_YEAR,
        BATCH_FILES,
    )


def stream_gas_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score arriving gas quotes against a refitted forest; return the flagged quotes."""
    run = scratch_dir(spark, "stream_gas_scoring")
    return gas_scoring_stream(
        spark,
        landing(data_dir, "gas_quotes"),
        f"{run}/sample",
        f"{run}/anomalies",
        f"{run}/ck",
        max_files=SCORING_BATCH_FILES,
    )


def incremental_gas_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load newly arrived gas quotes run after run until caught up; return the table."""
    target = scratch_dir(spark, "incremental_gas_ingest")
    quotes = read_source(spark, data_dir, "gas_quotes")
    while ingest_new_quotes(spark, quotes, target) > 0:
        pass
    return loaded_quotes(spark, target)

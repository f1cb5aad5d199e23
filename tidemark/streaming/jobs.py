"""Structured Streaming versions of the incremental jobs.

Sources are landing files read with the file stream source (a folder or a glob of
Parquet files; each file is read exactly once). Progress lives in the query's
checkpoint folder, so a stopped job resumes where it left off:

* append jobs (``clean_quotes``, ``late_quotes``, ``csv_prices``) use the exactly-once
  file sink;
* rollups (``monthly_stats``, ``fetch_failures``) keep running aggregates in the state
  store (update mode, no watermark, so no row is dropped for being late; the groups are
  calendar months or hours per feed, so the state is bounded by the calendar) and upsert
  the changed groups into a table from ``foreachBatch``;
* upserts (``vix_upsert``, ``listings_merge``) merge each micro-batch into a keyed table
  with a latest-wins rule. Re-running a batch after a failure gives the same table.

Every job function runs until all available input is processed (``availableNow``) and
returns the sink as a DataFrame; call it again later to process newly landed files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import dedup, listings, quality
from tidemark.operators.cleaning import cast_listings, clean_gas_quotes, clean_prices
from tidemark.operators.rollup import monthly_price_stats
from tidemark.plans.reports import current_listing_state, enrich_current, reduce_current_listings
from tidemark.sources import csv_text, fetch_log
from tidemark.sources.upsert import merge_into

EPOCH = "_epoch"


def read_landing(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Streaming DataFrame over the Parquet files at ``path`` (folder or glob)."""
    schema = spark.read.parquet(path).schema
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(path)
    )


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _append(df: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    _run(df.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
    return df.sparkSession.read.parquet(sink)


def clean_quotes(
    spark: SparkSession, source: str, sink: str, checkpoint: str, max_files: int = 1
) -> DataFrame:
    """Append typed gas quotes (one per input row, repeats kept) to ``sink``."""
    return _append(clean_gas_quotes(read_landing(spark, source, max_files)), sink, checkpoint)


def late_quotes_stream(
    spark: SparkSession, source: str, sink: str, checkpoint: str, max_files: int = 1
) -> DataFrame:
    """Append quotes that arrived more than 48 hours after their quote time to ``sink``."""
    return _append(quality.late_quotes(read_landing(spark, source, max_files)), sink, checkpoint)


def csv_prices_stream(
    spark: SparkSession, source: str, sink: str, checkpoint: str, max_files: int = 1
) -> DataFrame:
    """Append typed price rows of every newly landed gas or gold CSV download to ``sink``."""
    return _append(csv_text.price_rows(read_landing(spark, source, max_files)), sink, checkpoint)


def _upsert_updates(
    spark: SparkSession, table: str, keys: list[str]
) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer: replace the rows of ``table`` whose key changed in the batch."""

    def write(batch: DataFrame, epoch: int) -> None:
        stamped = batch.withColumn(EPOCH, F.lit(epoch).cast("long"))
        merge_into(
            spark,
            table,
            stamped,
            lambda df: dedup.latest_by_key(df, keys, F.col(EPOCH)),
        )

    return write


def monthly_stats_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str, max_files: int = 1
) -> DataFrame:
    """Keep ``table`` equal to the monthly price statistics per hub of all quotes so far."""
    rows = clean_prices(read_landing(spark, source, max_files).select("hub", "Date", "Price"))
    stats = monthly_price_stats(rows, ["hub"])
    keys = ["hub", "Year", "Month"]
    _run(
        stats.writeStream.outputMode("update").foreachBatch(_upsert_updates(spark, table, keys)),
        checkpoint,
    )
    return spark.table(table).drop(EPOCH)


def fetch_failures_stream(
    spark: SparkSession, source: str, table: str, checkpoint: str, max_files: int = 1
) -> DataFrame:
    """Hourly attempts and failures per feed; returns the hours with a failure."""
    log = read_landing(spark, source, max_files)
    counts = log.groupBy("feed", fetch_log.hour_start("fetched_at").alias("window_start")).agg(
        F.count("*").alias("n_attempts"), F.count_if(fetch_log.fetch_failed()).alias("n_failed")
    )
    _run(
        counts.writeStream.outputMode("update").foreachBatch(
            _upsert_updates(spark, table, ["feed", "window_start"])
        ),
        checkpoint,
    )
    return spark.table(table).drop(EPOCH).where(F.col("n_failed") > 0)


def vix_upsert_stream(
    spark: SparkSession,
    source: str,
    fetches: DataFrame,
    table: str,
    checkpoint: str,
    max_files: int = 1,
) -> DataFrame:
    """Merge arriving daily volatility rows into ``table`` by index and day."""

    def write(batch: DataFrame, epoch: int) -> None:
        merge_into(
            spark, table, dedup.typed_vix_days(batch),
            lambda df: dedup.reduce_vix_days(df, fetches),
        )

    _run(read_landing(spark, source, max_files).writeStream.foreachBatch(write), checkpoint)
    return spark.table(table)


def listings_merge_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    as_of_year: int,
    max_files: int = 1,
) -> DataFrame:
    """Merge arriving listing snapshots into the current-listings ``table`` by symbol."""
    def write(batch: DataFrame, epoch: int) -> None:
        chosen = listings.chosen_lines(cast_listings(batch))
        merge_into(spark, table, current_listing_state(chosen), reduce_current_listings)

    _run(read_landing(spark, source, max_files).writeStream.foreachBatch(write), checkpoint)
    return enrich_current(spark.table(table), as_of_year)

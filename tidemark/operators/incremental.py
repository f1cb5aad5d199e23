"""Resumable incremental load of arriving gas quotes into a cleaned table.

Each run loads the quotes that arrived after the last committed arrival point (up to an
optional cutoff) as one batch, and commits that batch together with its new arrival
point (``tidemark.sources.batch_log``). A run that stops before committing leaves nothing
visible, so the next run loads the same rows again; a committed run is never repeated.
Rows are stored in arrival order, and every row with an arrival time up to the cutoff is
in the batch, so rows sharing one arrival time are never split between batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.cleaning import clean_gas_quotes
from tidemark.sources.batch_log import append_batch, commits, read_committed

ARRIVAL = "ingested_at"
TIME_FORMAT = "%Y-%m-%d %H:%M:%S.%f"


def wall_clock(t: dt.datetime):
    """A timestamp literal without time zone, built from text so no zone applies."""
    return F.lit(t.strftime(TIME_FORMAT)).cast("timestamp_ntz")


def last_arrival(spark: SparkSession, table_dir: str) -> dt.datetime | None:
    """Arrival point of the last committed batch (None before the first)."""
    markers = commits(spark, table_dir)
    if not markers:
        return None
    last = markers[max(markers)].get("upto")
    return dt.datetime.strptime(last, TIME_FORMAT) if last else None


def ingest_new_quotes(
    spark: SparkSession,
    quotes: DataFrame,
    table_dir: str,
    upto: dt.datetime | None = None,
) -> int:
    """Load quotes that arrived since the committed point (and at or before ``upto``).

    Rows can share an arrival time, and an earlier run may have seen only some of them, so
    that time is read again and the rows loaded before are taken off.

    Returns the number of rows committed by this run (0 when nothing new arrived).
    """
    since = last_arrival(spark, table_dir)
    new = quotes
    if since is not None:
        new = new.where(F.col(ARRIVAL) >= wall_clock(since))
    if upto is not None:
        new = new.where(F.col(ARRIVAL) <= wall_clock(upto))
    cleaned = clean_gas_quotes(new)
    if since is not None:
        again = F.col(ARRIVAL) == wall_clock(since)
        loaded = loaded_quotes(spark, table_dir).where(again).select(cleaned.columns)
        cleaned = cleaned.where(~again).unionAll(cleaned.where(again).exceptAll(loaded))
    batch = cleaned.checkpoint(eager=True)
    stats = batch.agg(F.count("*").alias("n"), F.max(ARRIVAL).alias("upto")).first()
    if stats["n"] == 0:
        return 0
    markers = commits(spark, table_dir)
    batch_id = (max(markers) + 1) if markers else 0
    append_batch(
        spark, batch, table_dir, batch_id, {"upto": stats["upto"].strftime(TIME_FORMAT)}
    )
    return stats["n"]


def loaded_quotes(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The cleaned quotes committed so far."""
    return read_committed(spark, table_dir)

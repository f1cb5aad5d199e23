"""The download log (``feed_fetches``): which attempts delivered usable data.

A fetch is usable when the server answered 200 with a non-empty body. Feed jobs read
only usable downloads; the reports here make failures visible per feed and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.anomaly.threshold import grouped_quantile
from tidemark.operators.ordered import with_last_known


def fetch_ok() -> Column:
    """True for a usable download: HTTP 200 and more than zero bytes."""
    return F.coalesce(
        (F.col("http_status") == 200) & (F.col("content_bytes") > 0), F.lit(False)
    )


def hour_start(ts: str) -> Column:
    """The hour a wall-clock timestamp falls in, still without time zone."""
    c = F.col(ts)
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0)
    )


def fetch_failed() -> Column:
    """True when no response came or the status is not 200."""
    return F.coalesce(F.col("http_status") != 200, F.lit(True))


def validate_fetches(fetches: DataFrame) -> DataFrame:
    """Every attempt with ``ok`` and ``reason`` (ok, no_response, http_<status>, empty_body)."""
    reason = (
        F.when(F.col("http_status").isNull(), "no_response")
        .when(F.col("http_status") != 200, F.concat(F.lit("http_"), F.col("http_status")))
        .when(F.coalesce(F.col("content_bytes"), F.lit(0)) <= 0, "empty_body")
        .otherwise("ok")
    )
    return fetches.select(
        "fetch_id", "feed", "fetched_at", fetch_ok().alias("ok"), reason.alias("reason")
    )


def latest_successful(fetches: DataFrame) -> DataFrame:
    """Per feed: the newest usable download (ties: larger id) and failures after it.

    The per-feed result has one row per feed, so the join back is a broadcast.
    """
    best = (
        fetches.where(fetch_ok())
        .groupBy("feed")
        .agg(
            F.max_by(F.struct("fetch_id", "fetched_at"), F.struct("fetched_at", "fetch_id"))
            .alias("b")
        )
        .select("feed", "b.fetch_id", "b.fetched_at")
    )
    later = (
        fetches.where(~fetch_ok())
        .select("feed", F.col("fetched_at").alias("t"))
        .join(F.broadcast(best.select("feed", F.col("fetched_at").alias("t0"))), "feed")
        .where(F.col("t") > F.col("t0"))
        .groupBy("feed")
        .agg(F.count("*").alias("n_failed_after"))
    )
    return best.join(later, "feed", "left").select(
        "feed",
        "fetch_id",
        "fetched_at",
        F.coalesce(F.col("n_failed_after"), F.lit(0)).alias("n_failed_after"),
    )


def failures_daily(fetches: DataFrame) -> DataFrame:
    """Per feed and calendar day: attempts, failed attempts and retries."""
    return fetches.groupBy("feed", F.to_date("fetched_at").alias("day")).agg(
        F.count("*").alias("n_attempts"),
        F.count_if(fetch_failed()).alias("n_failed"),
        F.count_if(F.col("attempt") > 1).alias("n_retries"),
    )


def lineage_check(table_name: str, rows: DataFrame, feed: Column, fetches: DataFrame) -> DataFrame:
    """One row for a feed table: rows, rows without a logged fetch, rows from a failed
    fetch and rows whose fetch belongs to another feed.

    ``fetch_id`` is unique in the log, so the left join keeps the row count; the rows are
    first reduced to counts per (fetch_id, feed), so the join input is small.
    """
    per_fetch = rows.select("fetch_id", feed.alias("_feed")).groupBy("fetch_id", "_feed").count()
    log = fetches.select(
        "fetch_id", F.col("feed").alias("_log_feed"), fetch_failed().alias("_failed"),
        F.lit(True).alias("_known"),
    )
    j = per_fetch.join(log, "fetch_id", "left")
    return j.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("count"), F.lit(0)).alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("count"))), F.lit(0)).alias(
            "n_orphan"
        ),
        F.coalesce(F.sum(F.when(F.col("_failed"), F.col("count"))), F.lit(0)).alias(
            "n_failed_fetch"
        ),
        F.coalesce(
            F.sum(F.when(F.col("_log_feed") != F.col("_feed"), F.col("count"))), F.lit(0)
        ).alias("n_wrong_feed"),
    )


def retry_latency(fetches: DataFrame) -> DataFrame:
    """Per feed with failures: how long it took from each one to the next usable download.

    Attempts of one instant are taken together, as only a later success ends the wait.
    """
    moments = fetches.groupBy("feed", "fetched_at").agg(
        F.count_if(~fetch_ok()).alias("failed"), F.bool_or(fetch_ok()).alias("succeeded")
    )
    success = F.when(F.col("succeeded"), F.col("fetched_at"))
    waits = with_last_known(moments, ["feed"], [F.desc("fetched_at")], success, "recovered_at")
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    seconds = (micros("recovered_at") - micros("fetched_at")) / 1e6
    # One row per failure, so that quantiles count each.
    each = waits.where("failed > 0").select(
        "feed", seconds.alias("wait"), F.explode(F.sequence(F.lit(1), F.col("failed"))).alias("_n")
    ).checkpoint(eager=True)
    found = each.groupBy("feed").agg(
        F.count("*").alias("n_failed"), F.count("wait").alias("n_recovered"), F.max("wait").alias("max_seconds")
    )
    for name, share in (("median_seconds", 0.5), ("p95_seconds", 0.95)):
        cut = grouped_quantile(each, ["feed"], "wait", share).withColumnRenamed("_thr", name)
        found = found.join(cut, "feed", "left")
    return found.select("feed", "n_failed", "n_recovered", "median_seconds", "p95_seconds", "max_seconds")

"""How monthly averages changed after a month was published."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.parse import parse_date, parse_double
from tidemark.operators.dedup import gas_quote_order

#: Rows that one task sorts, on average.
TASK_ROWS = 250_000


def monthly_restatements(quotes: DataFrame) -> DataFrame:
    """Per hub and month: the average as published at the month's end and as known now.

    Both views keep each quote's latest version, the published one among the quotes that had
    arrived by the end of the month. ``restated`` tells whether any quote came, went or
    changed its price since.

    Months end on whole months, so a quote's last version of each month of arrival decides
    both views. Quotes are dealt out by ``quote_id`` before any are sorted, to as many tasks as
    keep each at about ``TASK_ROWS`` rows, so a task's memory doesn't grow with the table.
    """
    shuffled = int(quotes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(shuffled, math.ceil(quotes.count() / TASK_ROWS))
    quotes = quotes.select("quote_id", "hub", "Date", "Price", "fetch_id", "ingested_at").repartition(tasks, "quote_id")
    arrived = F.trunc("ingested_at", "month")
    version = F.struct("hub", F.trunc(parse_date("Date"), "month").alias("month"), parse_double("Price").alias("price"))
    last = quotes.groupBy("quote_id", arrived.alias("arrived")).agg(
        F.max_by(version, gas_quote_order()).alias("v")
    )
    next_arrival = F.lead("arrived").over(Window.partitionBy("quote_id").orderBy("arrived"))
    seen = last.select("quote_id", "arrived", "v.*", next_arrival.alias("replaced"))
    in_time = F.col("arrived") <= F.col("month")
    published = in_time & (F.col("replaced").isNull() | (F.col("replaced") > F.col("month")))
    priced = seen.where("month is not null and price is not null")
    views = priced.groupBy("quote_id", "hub", "month").agg(
        F.max(F.when(published, F.col("price"))).alias("then"),
        F.max(F.when(F.col("replaced").isNull(), F.col("price"))).alias("now"),
    )
    views = views.where("then is not null or now is not null")
    return views.groupBy("hub", "month").agg(
        F.count("then").alias("n_published"),
        F.count("now").alias("n_current"),
        F.avg("then").alias("published_avg_price"),
        F.avg("now").alias("current_avg_price"),
        F.bool_or(~F.col("then").eqNullSafe(F.col("now"))).alias("restated"),
    )

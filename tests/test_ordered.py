"""Looking back along tables that are sorted over many partitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators.ordered import with_last_known, with_row_numbers
from tidemark.sources.csv_text import header_changes
from tidemark.sources.fetch_log import retry_latency


@pytest.fixture
def many_parts(spark):
    settings = {"spark.sql.shuffle.partitions": "17", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for values in (settings, before):
        for name, value in values.items():
            spark.conf.set(name, value)
        if values is settings:
            yield


def test_last_known_value_crosses_partitions(spark, many_parts):
    draw = random.Random(2)
    groups = ["a"] * 300 + ["b"] * 40 + [None] * 30 + ["c"]
    rows = [(g, i, draw.randrange(100) if draw.random() < 0.02 else None) for i, g in enumerate(groups)]
    table = spark.createDataFrame(rows, "kind string, at int, seen int").repartition(5)
    found = with_last_known(table, ["kind"], ["at"], F.col("seen"), "before")
    last, expected = {}, {}
    for kind, at, seen in rows:
        expected[at] = last.get(kind)
        last[kind] = seen if seen is not None else last.get(kind)
    assert {r["at"]: r["before"] for r in found.collect()} == expected


def test_row_numbers_have_no_gaps(spark, many_parts):
    table = spark.range(500).select((F.col("id") * 7919 % 503).alias("x")).repartition(9)
    found = with_row_numbers(table, ["x"], "n").orderBy("x").collect()
    assert [r["n"] for r in found] == list(range(1, 501))


def test_header_changes(spark):
    """Made-up files, two of them with several kinds of change."""
    files = [
        (1, "landing/gas/a.csv", "Date,Price\n1,2"), (2, "landing/gas/b.csv", "\ufeff\"Date\", Price\r\n"),
        (3, "landing/gas/c.csv", "\n"), (5, "landing/gas/d.csv", "Price,Note,Date\n"),
        (4, "landing/gas/d.csv", "price,Date\n"), (6, "landing/gold/a.csv", "Date\n"),
    ]
    rows = header_changes(spark.createDataFrame(files, "file_id int, path string, content string")).collect()
    assert sorted(map(tuple, rows)) == [
        (4, "gas", 2, ["price"], ["Price"], False), (5, "gas", 4, ["Note", "Price"], ["price"], False),
    ]


def test_retry_latency(spark):
    """gas: waits of 3 and 1 seconds, and none for the last; vix never fails."""
    log = [
        ("gas", 0, 500, 0), ("gas", 0, 200, 9), ("gas", 2, None, None), ("gas", 3, 200, 5), ("gas", 7, 200, 0),
        ("vix", 1, 200, 5),
    ]
    table = spark.createDataFrame(log, "feed string, s int, http_status int, content_bytes bigint")
    table = table.withColumn("fetched_at", F.timestamp_seconds("s"))
    assert [tuple(r) for r in retry_latency(table).collect()] == [("gas", 3, 2, 2.0, pytest.approx(2.9), 3.0)]

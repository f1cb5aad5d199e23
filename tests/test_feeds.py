"""From URLs to saved tables. All files are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import uuid
from datetime import date
from urllib.parse import quote

import pytest

from tidemark.plans import feeds
from tidemark.sources.tables import scratch_dir
from tidemark.sources.url_ingest import http_fetch, ingest_urls

GAS = b"\xef\xbb\xbfDate,Price\r\n2024-01-02,2.0\r\n2024-01-03,4\r\n2024-02-01,n/a\r\n,7\r\n"
GAS_MORE = b"Note,Price,Date\n\"a, b\",6,2024-01-09\nshort\n\n"
GOLD = b"Date,Price\n2024-01,NaN\n2024-01,1900\n2024-03,1950\n"
VIX = b"VIX Close,Date,VIX High,VIX Low,VIX Open\n13.5,2024-01-02,14,12,13\n14.5,2024-01-03,15,13,14\n.,2024-02-01,1,1,1\n"
LISTINGS = (
    b"Symbol,Security Name,Market Capitalization,IPO Year,Sector,Country\n"
    b"AA,x,2.5E+10,2024,Energy,\nBB,y,,1999,,Chile\nCC,z,3000000000,2023,Energy,Peru\n"
)
FILES = {"gas/1": GAS, "gas/2": GAS_MORE, "gold/1": GOLD, "vix/1": VIX, "listings/1": LISTINGS, "gas/3": b""}


def urls_of(spark, files: dict[str, bytes]):
    rows = [(i, f"landing/{path}.csv", "data:text/csv," + quote(body)) for i, (path, body) in enumerate(files.items())]
    return spark.createDataFrame(rows, "file_id bigint, path string, url string")


@pytest.fixture
def counted(tmp_path):
    """A fetch function that leaves a file for every download, and their count."""

    def fetch(url: str) -> bytes:
        (tmp_path / uuid.uuid4().hex).touch()
        return http_fetch(url)

    return fetch, lambda: len(os.listdir(tmp_path))


def test_each_url_is_fetched_once_however_often_the_result_is_read(spark, counted):
    fetch, count = counted
    urls = urls_of(spark, FILES)
    saved = ingest_urls(urls.union(urls.limit(2)), scratch_dir(spark, "bodies"), fetch)
    for _ in range(2):
        rows = saved.collect()
        assert sorted(r["body"] for r in rows) == sorted([*FILES.values(), GAS, GAS_MORE])
        assert all(r["content_sha256"] == hashlib.sha256(r["body"]).hexdigest() for r in rows)
        assert all(r["n_bytes"] == len(r["body"]) for r in rows)
    assert count() == len(FILES)


def test_monthly_prices_of_both_feeds(spark, counted):
    fetch, count = counted
    for run in (1, 2):
        monthly, results = feeds.price_feeds(urls_of(spark, FILES), fetch)
        rows = {tuple(r)[:3]: tuple(r)[3:] for r in monthly.collect()}
        assert rows.pop(("gold", 2024, 1))[2] == 1900.0
        assert rows == {
            ("gas", 2024, 1): (4.0, 6.0, 2.0), ("gas", 2024, 2): (None, None, None),
            ("gas", None, None): (7.0, 7.0, 7.0), ("gold", 2024, 3): (1950.0, 1950.0, 1950.0),
        }
        assert count() == run * 4  # the other feeds' files are not fetched
    assert [len(r.locations) for r in results] == [2, 2]
    assert dict(spark.table("feeds.natural_gas_prices_raw").dtypes) == {"Date": "date", "Price": "double"}


def test_volatility_under_the_feeds_own_names(spark):
    monthly, result = feeds.vix_feed(urls_of(spark, FILES))
    assert {tuple(r) for r in monthly.collect()} == {(date(2024, 1, 1), 28.0), (date(2024, 2, 1), None)}
    daily = spark.table(result.tables[0])
    assert daily.columns == ["VIX Close", "VIX High", "VIX Low", "date", "vix_close", "Month"]


def test_listings_under_the_feeds_own_names(spark):
    enriched, _ = feeds.listings_feed(urls_of(spark, FILES), as_of_year=2026)
    tiers = {r["Symbol"]: (r["market_cap_category"], r["is_recent_ipo"]) for r in enriched.collect()}
    assert tiers == {"AA": ("Large Cap", True), "BB": ("Small Cap", False), "CC": ("Mid Cap", True)}


def test_unreadable_url_fails_the_job_by_name(spark):
    bad = spark.createDataFrame([(9, "landing/gas/9.csv", "data:no comma")], "file_id bigint, path string, url string")
    with pytest.raises(RuntimeError, match="price feeds job failed"):
        feeds.price_feeds(urls_of(spark, FILES).union(bad))


def test_scheduled_run_saves_tables_and_anomalies(spark, counted):
    fetch, count = counted
    prices = "".join(f"{2000 + i // 12}-{i % 12 + 1:02},{900 if i == 70 else 3 + math.sin(i)}\n" for i in range(120))
    files = FILES | {"gas/2": b"", "gas/1": ("Date,Price\n" + prices).encode()}
    rows = {r[0]: tuple(r)[1:] for r in feeds.feeds_to_anomalies(urls_of(spark, files), 2026, fetch).collect()}
    assert count() == len(set(files.values()))  # the two empty files have one URL
    assert {d: r[:2] for d, r in rows.items()} == {"gas": (120, 120), "gold": (2, 0), "vix": (2, 0), "listings": (3, 2)}
    flagged = spark.table("ml.gas_anomalies")
    assert 1 <= flagged.count() == rows["gas"][2] <= 6
    assert flagged.where("max_price = 900").count() == 1

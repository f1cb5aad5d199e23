"""Text cleaning, rollups and listings enrichment on small hand-made rows."""

from __future__ import annotations

import math

import pytest

from tidemark.functions.parse import parse_date, parse_double, parse_int, parse_timestamp
from tidemark.operators.cleaning import cast_listings, clean_prices, clean_vix
from tidemark.operators.listings import enrich_listings
from tidemark.operators.rollup import monthly_price_stats, monthly_total


def one(spark, expr, value):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(expr("v").alias("x")).first()["x"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2020-01-02", "2020-01-02"),
        ("  2020-1-5 ", "2020-01-05"),
        ("2020-03", "2020-03-01"),
        ("2020", "2020-01-01"),
        ("2020-01-02 10:11:12", "2020-01-02"),
        ("2020-01-02T10:11:12", "2020-01-02"),
        ("2013-02-30 10:00:00", None),
        ("01/08/1997", None),
        ("Mar 2020", None),
        ("n.d.", None),
        ("N/A", None),
        ("", None),
        (None, None),
        ("2020-01-02x", None),
    ],
)
def test_parse_date(spark, text, expected):
    got = one(spark, parse_date, text)
    assert (str(got) if got is not None else None) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("3.5", 3.5),
        (" -0.685 ", -0.685),
        ("3.6383E+08", 3.6383e8),
        ("+.5", 0.5),
        ("7.", 7.0),
        ("NaN", "nan"),
        ("nan", "nan"),
        ("Infinity", math.inf),
        ("-INFINITY", -math.inf),
        ("inf", None),
        ("$3.1", None),
        ("3,1", None),
        ("6,061.364", None),
        ("n/a", None),
        ("", None),
        (".", None),
        ("1.5d", None),
        (None, None),
    ],
)
def test_parse_double(spark, text, expected):
    got = one(spark, parse_double, text)
    if expected == "nan":
        assert math.isnan(got)
    else:
        assert got == expected


@pytest.mark.parametrize(
    "text, expected",
    [("2015.0", 2015), ("15", 15), ("2020.9", 2020), ("-3.9", -3), ("NaN", None),
     ("n/a", None), ("", None), ("1e12", None)],
)
def test_parse_int(spark, text, expected):
    assert one(spark, parse_int, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2020-01-02 10:11:12", "2020-01-02 10:11:12"),
        ("2020-01-02T10:11:12", "2020-01-02 10:11:12"),
        (" 2020-01-02 ", "2020-01-02 00:00:00"),
        ("2020-01-02 24:00:00", None),
        ("01/02/2020 10:11", None),
        ("2020-01", None),
    ],
)
def test_parse_timestamp(spark, text, expected):
    got = one(spark, parse_timestamp, text)
    assert (str(got) if got is not None else None) == expected


PRICE_ROWS = [
    ("2020-01-02", "2.0"),
    ("2020-01-31", "4.0"),
    ("2020-01-15", None),
    ("2020-02", "5.5"),
    ("2020-03-01", "n/a"),
    ("junk", "9.0"),
]


def test_monthly_price_stats_keeps_null_groups(spark):
    df = spark.createDataFrame(PRICE_ROWS, "Date string, Price string")
    got = {
        (r["Year"], r["Month"]): (r["avg_price"], r["max_price"], r["min_price"])
        for r in monthly_price_stats(clean_prices(df)).collect()
    }
    assert got == {
        (2020, 1): (3.0, 4.0, 2.0),
        (2020, 2): (5.5, 5.5, 5.5),
        (2020, 3): (None, None, None),
        (None, None): (9.0, 9.0, 9.0),
    }


def test_nan_price_makes_avg_and_max_nan(spark):
    df = spark.createDataFrame([("2020-01-01", "NaN"), ("2020-01-02", "1")], "Date string, Price string")
    r = monthly_price_stats(clean_prices(df)).first()
    assert math.isnan(r["avg_price"]) and math.isnan(r["max_price"]) and r["min_price"] == 1.0


def test_monthly_total_is_a_sum(spark):
    rows = [("X", d, 1.0, 2.0, 0.5, p, 7) for d, p in PRICE_ROWS]
    df = spark.createDataFrame(
        rows,
        "index_code string, Date string, open_level double, high_level double, "
        "low_level double, close_level string, fetch_id long",
    )
    daily = clean_vix(df)
    assert "Date" not in daily.columns and "open_level" not in daily.columns
    got = {str(r["Month"]): r["total_vix_close"] for r in monthly_total(daily, ["index_code"]).collect()}
    assert got == {"2020-01-01": 6.0, "2020-02-01": 5.5, "2020-03-01": None, "None": 9.0}


LISTING_ROWS = [
    ("10000000000", "2024", "Large Cap", True),
    ("9999999999", "2019", "Mid Cap", True),
    ("2000000000", "2018", "Mid Cap", False),
    ("1999999999", "2025", "Small Cap", False),
    (None, None, "Small Cap", False),
    ("$1.2B", "n/a", "Small Cap", False),
    ("NaN", "2020.0", "Large Cap", True),
]


def test_listings_tiers_and_recent_ipo(spark):
    df = spark.createDataFrame(
        [(c, y) for c, y, _, _ in LISTING_ROWS],
        "market_capitalization string, ipo_year_text string",
    )
    out = enrich_listings(cast_listings(df), as_of_year=2024).collect()
    assert [(r["market_cap_category"], r["is_recent_ipo"]) for r in out] == [
        (t, f) for _, _, t, f in LISTING_ROWS
    ]
    assert out[0]["market_cap_billions"] == 10.0


def test_cast_if_present_and_enrich_needs_columns(spark):
    df = spark.createDataFrame([("A",)], "Symbol string")
    assert cast_listings(df).columns == ["Symbol"]
    with pytest.raises(ValueError, match="market_cap"):
        enrich_listings(cast_listings(df), 2024)

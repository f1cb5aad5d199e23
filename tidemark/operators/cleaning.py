"""Typed views of the landing tables.

Each function keeps every input row (repeats included) and only converts text columns, so
it compiles to a single projection over the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.parse import (
    parse_date,
    trimmed,
    parse_double,
    parse_int,
    parse_timestamp,
)


def clean_prices(df: DataFrame, date_col: str = "Date", price_col: str = "Price") -> DataFrame:
    """``Date`` to a date and ``Price`` to a double, in place; other columns unchanged."""
    return df.withColumns({date_col: parse_date(date_col), price_col: parse_double(price_col)})


def clean_vix(
    df: DataFrame, close_col: str = "close_level", open_col: str = "open_level"
) -> DataFrame:
    """Daily volatility table: drop ``Date`` and ``open_col``; add ``date``,
    ``vix_close`` and ``Month`` (first day of the month)."""
    date = parse_date("Date")
    cols = [c for c in df.columns if c not in ("Date", open_col)]
    return df.select(
        *cols,
        date.alias("date"),
        parse_double(close_col).alias("vix_close"),
        F.trunc(date, "month").alias("Month"),
    )


def cast_listings(
    df: DataFrame,
    cap_col: str = "market_capitalization",
    ipo_col: str = "ipo_year_text",
) -> DataFrame:
    """Add ``market_cap`` (double) and ``ipo_year`` (int) when their source column exists.

    Source columns stay as they are; an absent source column adds nothing.
    """
    added = {}
    if cap_col in df.columns:
        added["market_cap"] = parse_double(cap_col)
    if ipo_col in df.columns:
        added["ipo_year"] = parse_int(ipo_col)
    return df.withColumns(added) if added else df


def clean_gas_quotes(df: DataFrame) -> DataFrame:
    """Typed gas quotes: ``quote_date``, ``quote_time`` and ``price`` from the text columns."""
    return df.select(
        "quote_id",
        "hub",
        parse_date("Date").alias("quote_date"),
        parse_timestamp("Date").alias("quote_time"),
        parse_double("Price").alias("price"),
        "fetch_id",
        "ingested_at",
    )


def normalized_symbol(col: str = "Symbol"):
    """Ticker symbol trimmed and upper-cased, so case and blanks do not matter."""
    return F.upper(trimmed(col))

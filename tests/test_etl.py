"""The four feed jobs against DuckDB statements of the same rollups."""

from __future__ import annotations

import pytest
from oracle import assert_same

from tidemark.plans import etl
from tidemark.plans import reference_sql as R


def test_gas_monthly_matches_sql(spark, mid_dir):
    n = assert_same(etl.gas_etl(spark, mid_dir), mid_dir, R.GAS_MONTHLY_STATS_SQL)
    assert n > 0


def test_gold_monthly_matches_sql(spark, mid_dir):
    assert_same(etl.gold_etl(spark, mid_dir), mid_dir, R.GOLD_MONTHLY_STATS_SQL)


def test_vix_monthly_matches_sql(spark, mid_dir):
    assert_same(etl.vix_etl(spark, mid_dir), mid_dir, R.VIX_MONTHLY_TOTAL_SQL)


def test_rerun_changes_nothing(spark, small_dir):
    first = sorted(repr(tuple(r)) for r in etl.gas_etl(spark, small_dir).collect())
    second = sorted(repr(tuple(r)) for r in etl.gas_etl(spark, small_dir).collect())
    assert first == second


def test_failures_name_the_job(spark):
    no_price = spark.createDataFrame([("2020-01-01",)], "Date string")
    with pytest.raises(RuntimeError, match="gas_etl job failed"):
        etl.gas_job(spark, no_price)
    no_cap = spark.createDataFrame([("A", "2020")], "Symbol string, ipo_year_text string")
    with pytest.raises(RuntimeError, match="listings_etl job failed.*market_capitalization"):
        etl.listings_job(spark, no_cap, as_of_year=2026)


def test_jobs_report_where_tables_live(spark, small_dir):
    res = etl.vix_job(spark, spark.read.parquet(f"{small_dir}/vix_daily.parquet"))
    assert res.tables == ["etl.vix_raw_daily", "etl.vix_monthly_agg"]
    assert all(res.locations[t].rstrip("/").endswith(t.split(".")[1]) for t in res.tables)
    daily = spark.table(res.tables[0])
    assert "Date" not in daily.columns and "open_level" not in daily.columns
    assert {"date", "vix_close", "Month"} <= set(daily.columns)

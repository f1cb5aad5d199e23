"""Each deterministic job against its DuckDB statement on the same landing tables."""

from __future__ import annotations

import os

import pytest
from oracle import assert_same

from tidemark.plans import detection, etl, files, reports, streams
from tidemark.plans import reference_sql as R

# (job, statement, data set): heavier brute-force statements run on the smallest set.
CASES = {
    "gas_monthly": (etl.gas_etl, R.GAS_MONTHLY_STATS_SQL, "sf0.01"),
    "gold_monthly": (etl.gold_etl, R.GOLD_MONTHLY_STATS_SQL, "sf0.01"),
    "vix_monthly": (etl.vix_etl, R.VIX_MONTHLY_TOTAL_SQL, "sf0.01"),
    "listings_enriched": (etl.listings_etl, R.LISTINGS_ENRICHED_SQL, "sf0.01"),
    "gas_latest": (reports.gas_quotes_latest, R.GAS_QUOTES_LATEST_SQL, "sf0.01"),
    "gas_monthly_dedup": (reports.gas_monthly_stats_dedup, R.GAS_MONTHLY_STATS_DEDUP_SQL, "sf0.01"),
    "gas_ohlc": (reports.gas_daily_ohlc, R.GAS_DAILY_OHLC_SQL, "sf0.01"),
    "vix_dedup": (reports.vix_daily_dedup, R.VIX_DAILY_DEDUP_SQL, "sf0.01"),
    "vix_monthly_dedup": (reports.vix_monthly_total_dedup, R.VIX_MONTHLY_TOTAL_DEDUP_SQL, "sf0.01"),
    "gold_dedup": (reports.gold_prices_dedup, R.GOLD_PRICES_DEDUP_SQL, "sf0.01"),
    "gold_monthly_dedup": (reports.gold_monthly_stats_dedup, R.GOLD_MONTHLY_STATS_DEDUP_SQL, "sf0.01"),
    "listings_current": (reports.listings_current, R.LISTINGS_CURRENT_SQL, "sf0.01"),
    "tier_counts": (reports.listings_tier_counts, R.LISTINGS_TIER_COUNTS_SQL, "sf0.01"),
    "recent_ipo": (reports.listings_recent_ipo_by_sector, R.LISTINGS_RECENT_IPO_BY_SECTOR_SQL, "sf0.01"),
    "tier_migrations": (reports.listings_tier_migrations, R.LISTINGS_TIER_MIGRATIONS_SQL, "sf0.01"),
    "delistings": (reports.listings_delistings, R.LISTINGS_DELISTINGS_SQL, "sf0.01"),
    "scd2": (reports.listings_history_scd2, R.LISTINGS_HISTORY_SCD2_SQL, "sf0.01"),
    "conflicts": (reports.listings_symbol_conflicts, R.LISTINGS_SYMBOL_CONFLICTS_SQL, "sf0.01"),
    "cast_failures": (reports.listings_cast_failures, R.LISTINGS_CAST_FAILURES_SQL, "sf0.01"),
    "quarantine": (reports.gas_quote_quarantine, R.GAS_QUOTE_QUARANTINE_SQL, "sf0.01"),
    "parse_failures": (reports.gas_parse_failures_by_hub, R.GAS_PARSE_FAILURES_BY_HUB_SQL, "sf0.01"),
    "vix_range": (reports.vix_range_check, R.VIX_RANGE_CHECK_SQL, "sf0.01"),
    "duplicates": (reports.gas_exact_duplicates, R.GAS_EXACT_DUPLICATES_SQL, "sf0.01"),
    "coverage": (reports.gas_hub_monthly_coverage, R.GAS_HUB_MONTHLY_COVERAGE_SQL, "sf0.01"),
    "late_profile": (reports.gas_late_arrival_profile, R.GAS_LATE_ARRIVAL_PROFILE_SQL, "sf0.01"),
    "fetch_validation": (reports.fetch_log_validation, R.FETCH_LOG_VALIDATION_SQL, "sf0.01"),
    "latest_fetch": (reports.latest_successful_fetch, R.LATEST_SUCCESSFUL_FETCH_SQL, "sf0.01"),
    "failures_daily": (reports.fetch_failures_daily, R.FETCH_FAILURES_DAILY_SQL, "sf0.01"),
    "orphans": (reports.orphan_fetch_rows, R.ORPHAN_FETCH_ROWS_SQL, "sf0.01"),
    "threshold": (detection.contamination_threshold_prices, R.CONTAMINATION_THRESHOLD_SQL, "sf0.01"),
    "anomaly_rows": (detection.anomaly_rows_prices, R.ANOMALY_ROWS_SQL, "sf0.01"),
    "rbf_gamma": (detection.rbf_gamma_gas, R.RBF_GAMMA_SQL, "sf0.01"),
    "numeric_features": (detection.numeric_features_listings, R.NUMERIC_FEATURES_LISTINGS_SQL, "sf0.01"),
    "knn": (detection.knn_distances_gas, R.KNN_DISTANCES_SQL, "sf0.001"),
    "lof": (detection.lof_gas, R.LOF_GAS_SQL, "sf0.001"),
    "lof_textbook": (detection.lof_textbook_gas, R.LOF_TEXTBOOK_GAS_SQL, "sf0.001"),
    "lof_gold": (detection.lof_gold_monthly, R.LOF_GOLD_MONTHLY_SQL, "sf0.01"),
    "lof_vix": (detection.lof_vix_monthly, R.LOF_VIX_MONTHLY_SQL, "sf0.01"),
    "lof_listings": (detection.lof_listings, R.LOF_LISTINGS_SQL, "sf0.01"),
    "lof_per_hub": (detection.lof_per_hub_daily, R.LOF_PER_HUB_DAILY_SQL, "sf0.001"),
    "share_by_hub": (detection.anomaly_share_by_hub, R.ANOMALY_SHARE_BY_HUB_SQL, "sf0.001"),
    "summary": (detection.anomaly_summary_lof, R.ANOMALY_SUMMARY_LOF_SQL, "sf0.001"),
    "scatter": (detection.anomaly_scatter_bins_lof, R.ANOMALY_SCATTER_BINS_SQL, "sf0.001"),
    "detect_table": (detection.detect_table_gas_lof, R.DETECT_TABLE_LOF_SQL, "sf0.001"),
    "anomaly_sink": (detection.anomaly_sink_gas, R.ANOMALY_SINK_LOF_SQL, "sf0.001"),
    "new_days": (detection.gas_new_day_scores, R.GAS_NEW_DAY_SCORES_SQL, "sf0.001"),
    "reasons": (detection.anomaly_reasons, R.ANOMALY_REASONS_SQL, "sf0.001"),
    "restatements": (reports.gas_monthly_restatements, R.GAS_MONTHLY_RESTATEMENTS_SQL, "sf0.01"),
    "basis_breaks": (reports.gas_basis_breaks, R.GAS_BASIS_BREAKS_SQL, "sf0.01"),
    "value_fill": (reports.listings_value_fill, R.LISTINGS_VALUE_FILL_SQL, "sf0.01"),
    "retry_latency": (reports.fetch_retry_latency, R.FETCH_RETRY_LATENCY_SQL, "sf0.01"),
    "header_drift": (files.csv_header_drift, R.CSV_HEADER_DRIFT_SQL, "sf0.1"),
    "csv_ragged": (files.csv_ragged_lines, R.CSV_RAGGED_LINES_SQL, "sf0.01"),
    "csv_types": (files.csv_scan_infer, R.CSV_SCAN_INFER_SQL, "sf0.01"),
    "csv_prices": (files.csv_price_extract, R.CSV_PRICE_EXTRACT_SQL, "sf0.01"),
    "stream_csv": (streams.stream_csv_prices, R.CSV_PRICE_EXTRACT_SQL, "sf0.01"),
    "incremental": (streams.incremental_gas_ingest, R.CLEAN_GAS_QUOTES_SQL, "sf0.01"),
    "stream_clean": (streams.stream_gas_clean, R.CLEAN_GAS_QUOTES_SQL, "sf0.01"),
    "stream_late": (streams.stream_late_quotes, R.LATE_QUOTES_SQL, "sf0.01"),
    "stream_monthly": (streams.stream_gas_monthly_stats, R.GAS_MONTHLY_STATS_SQL, "sf0.01"),
    "stream_failures": (streams.stream_fetch_failures, R.FETCH_FAILURES_HOURLY_SQL, "sf0.01"),
    "stream_vix": (streams.stream_vix_upsert, R.VIX_DAILY_DEDUP_SQL, "sf0.01"),
    "stream_listings": (streams.stream_listings_merge, R.LISTINGS_CURRENT_SQL, "sf0.01"),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_job_matches_statement(spark, case):
    from landing_data import data_root

    job, sql, size = CASES[case]
    data_dir = os.path.join(data_root(), size)
    assert_same(job(spark, data_dir), data_dir, sql, rel_tol=1e-7)


@pytest.mark.parametrize(
    "case", sorted(c for c, (_, _, size) in CASES.items() if size == "sf0.01") + ["lof"]
)
def test_job_matches_statement_on_odd_rows(spark, case):
    """The same comparisons on the table copy with nulls, repeats and repeated keys."""
    from landing_data import data_root

    job, sql, _ = CASES[case]
    data_dir = os.path.join(data_root(), "odd")
    assert_same(job(spark, data_dir), data_dir, sql, rel_tol=1e-7)


@pytest.mark.parametrize("case", ["late_profile", "stream_late", "stream_failures", "incremental"])
def test_wall_clock_jobs_ignore_the_session_time_zone(spark, case):
    from landing_data import data_root

    job, sql, _ = CASES[case]
    data_dir = os.path.join(data_root(), "sf0.001")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(job(spark, data_dir), data_dir, sql, rel_tol=1e-7)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)

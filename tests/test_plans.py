"""Plan shape: ETL stays in the JVM, scans read only needed columns, detectors never
build all pairs, and upserts do not depend on how the input is batched."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tidemark.operators import dedup
from tidemark.plans import detection, etl, reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize(
    "job",
    [
        etl.gas_monthly,
        etl.gold_monthly,
        etl.vix_monthly,
        etl.listings_enriched,
        reports.gas_daily_ohlc,
        reports.gas_monthly_stats_dedup,
        reports.vix_monthly_total_dedup,
        reports.listings_history_scd2,
        reports.listings_tier_migrations,
        reports.gas_parse_failures_by_hub,
        reports.orphan_fetch_rows,
    ],
)
def test_etl_plans_have_no_python(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES), text


def test_rollup_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(etl.gas_monthly(spark, small_dir))
    schema = text[text.index("ReadSchema: ") :].split("\n")[0]
    assert "hub" in schema and "Date" in schema and "Price" in schema
    assert "quote_id" not in schema and "ingested_at" not in schema


def test_lateness_filter_reaches_the_scan(spark, small_dir):
    quotes = spark.read.parquet(f"{small_dir}/gas_quotes.parquet")
    df = quotes.where(F.col("ingested_at") > F.lit("2020-01-01").cast("timestamp_ntz")).select("quote_id")
    assert "PushedFilters: [IsNotNull(ingested_at), GreaterThan(ingested_at" in plan_text(df)


def test_detector_plans_have_no_cartesian_product(spark, small_dir):
    for job in (detection.lof_gas, detection.isolation_forest_gas, detection.ocsvm_gas):
        text = plan_text(job(spark, small_dir))
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_latest_versions_do_not_depend_on_batching(spark, small_dir):
    quotes = spark.read.parquet(f"{small_dir}/gas_quotes.parquet").withColumn(
        "_b", (F.xxhash64("quote_id", "fetch_id", "Price") % 5 + 5) % 5
    )
    whole = sorted(map(tuple, dedup.latest_gas_quotes(quotes.drop("_b")).collect()), key=repr)
    order = list(range(5))
    random.Random(4).shuffle(order)
    state = None
    for b in order:
        batch = quotes.where(F.col("_b") == b).drop("_b")
        state = dedup.latest_gas_quotes(batch if state is None else state.unionByName(batch))
        state = state.checkpoint(eager=True)
    assert sorted(map(tuple, state.collect()), key=repr) == whole

"""Streaming and run-after-run jobs: any batch sizes, stops and restarts give the whole
result once."""

from __future__ import annotations

import os
import tempfile

import pytest
from oracle import assert_same
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators.incremental import ingest_new_quotes, loaded_quotes
from tidemark.plans import reference_sql as R
from tidemark.sources.batch_log import append_batch, commits, read_committed
from tidemark.streaming import jobs


def land_in_parts(spark, data_dir: str, table: str, parts: int, order_col: str) -> list[str]:
    """Copy a landing table into ``parts`` Parquet files by arrival order (test input)."""
    out = tempfile.mkdtemp(prefix=f"landing-{table}-")
    df = spark.read.parquet(os.path.join(data_dir, f"{table}.parquet"))
    bucket = F.ntile(parts).over(Window.orderBy(order_col))
    tagged = df.withColumn("_part", bucket)
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(out, f"part-{p:03d}")
        tagged.where(F.col("_part") == p).drop("_part").write.parquet(path)
        paths.append(path)
    return paths


def stage(paths: list[str], upto: int) -> str:
    """A landing folder holding the first ``upto`` parts, as links (test input)."""
    folder = tempfile.mkdtemp(prefix="stage-")
    for p in paths[:upto]:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.symlink(os.path.join(p, name), os.path.join(folder, f"{os.path.basename(p)}-{name}"))
    return folder


def test_stream_clean_survives_restarts(spark, small_dir):
    paths = land_in_parts(spark, small_dir, "gas_quotes", 4, "ingested_at")
    run = tempfile.mkdtemp(prefix="stream-")
    ck, sink = f"{run}/ck", f"{run}/sink"
    # First start sees two files; after a stop, two more land and the stream resumes.
    folder = stage(paths, 2)
    jobs.clean_quotes(spark, folder, sink, ck)
    for p in paths[2:]:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.symlink(os.path.join(p, name), os.path.join(folder, f"{os.path.basename(p)}-{name}"))
    out = jobs.clean_quotes(spark, folder, sink, ck)
    jobs.clean_quotes(spark, folder, sink, ck)  # a restart with nothing new adds nothing
    assert_same(spark.read.parquet(sink), small_dir, R.CLEAN_GAS_QUOTES_SQL)
    assert out.count() == spark.read.parquet(os.path.join(small_dir, "gas_quotes.parquet")).count()


def test_stream_monthly_stats_in_many_batches(spark, small_dir):
    paths = land_in_parts(spark, small_dir, "gas_quotes", 5, "ingested_at")
    folder = stage(paths, 5)
    run = tempfile.mkdtemp(prefix="stream-")
    spark.sql("CREATE SCHEMA IF NOT EXISTS test_stream")
    out = jobs.monthly_stats_stream(spark, folder, "test_stream.monthly_a", f"{run}/ck", max_files=1)
    assert_same(out, small_dir, R.GAS_MONTHLY_STATS_SQL)


def test_stream_vix_upsert_with_restart(spark, small_dir):
    paths = land_in_parts(spark, small_dir, "vix_daily", 3, "fetch_id")
    folder = stage(paths, 1)
    run = tempfile.mkdtemp(prefix="stream-")
    spark.sql("CREATE SCHEMA IF NOT EXISTS test_stream")
    fetches = spark.read.parquet(os.path.join(small_dir, "feed_fetches.parquet"))
    jobs.vix_upsert_stream(spark, folder, fetches, "test_stream.vix_a", f"{run}/ck")
    folder2 = stage(paths, 3)
    out = jobs.vix_upsert_stream(spark, folder2, fetches, "test_stream.vix_a", f"{run}/ck2")
    assert_same(out, small_dir, R.VIX_DAILY_DEDUP_SQL)


def test_incremental_ingest_resumes_after_a_stop(spark, small_dir):
    quotes = spark.read.parquet(os.path.join(small_dir, "gas_quotes.parquet"))
    target = tempfile.mkdtemp(prefix="incremental-")
    cuts = quotes.select(F.percentile_approx("ingested_at", [0.3, 0.6], 100)).first()[0]
    assert ingest_new_quotes(spark, quotes, target, upto=cuts[0]) > 0
    # A run that stops after writing but before committing leaves nothing visible.
    quotes.limit(5).write.parquet(f"{target}/batch-000000000001-stopped")
    assert ingest_new_quotes(spark, quotes, target, upto=cuts[1]) > 0
    while ingest_new_quotes(spark, quotes, target) > 0:
        pass
    assert ingest_new_quotes(spark, quotes, target) == 0
    assert_same(loaded_quotes(spark, target), small_dir, R.CLEAN_GAS_QUOTES_SQL)
    assert len(commits(spark, target)) == 3


def test_batch_commits_once(spark):
    target = tempfile.mkdtemp(prefix="batches-")
    df = spark.range(3)
    assert append_batch(spark, df, target, 0)
    assert not append_batch(spark, df, target, 0)
    assert read_committed(spark, target).count() == 3


def test_scoring_stream_keeps_a_bounded_sample(spark, small_dir):
    from tidemark.streaming.scoring import gas_scoring_stream

    paths = land_in_parts(spark, small_dir, "gas_quotes", 3, "ingested_at")
    folder = stage(paths, 3)
    run = tempfile.mkdtemp(prefix="scoring-")
    flagged = gas_scoring_stream(
        spark, folder, f"{run}/sample", f"{run}/anomalies", f"{run}/ck",
        refit_every=2, sample_rows=1000,
    )
    samples = commits(spark, f"{run}/sample")
    assert sorted(samples) == [0, 1, 2]
    assert spark.read.parquet(samples[2]["folder"]).count() == 1000
    total = spark.read.parquet(os.path.join(small_dir, "gas_quotes.parquet")).count()
    assert 0 < flagged.count() <= 0.1 * total
    assert set(flagged.columns) >= {"quote_id", "anomaly_score", "anomaly"}


def test_listings_merge_ignores_older_snapshots_arriving_late(spark, small_dir):
    paths = land_in_parts(spark, small_dir, "listings", 4, F.desc("snapshot_date"))
    run = tempfile.mkdtemp(prefix="stream-")
    spark.sql("CREATE SCHEMA IF NOT EXISTS test_stream")
    jobs.listings_merge_stream(spark, stage(paths, 2), "test_stream.current_a", f"{run}/ck", 2026)
    out = jobs.listings_merge_stream(
        spark, stage(paths, 4), "test_stream.current_a", f"{run}/ck2", 2026
    )
    assert_same(out, small_dir, R.LISTINGS_CURRENT_SQL)


def test_csv_prices_stream_reads_each_file_once(spark, small_dir):
    paths = land_in_parts(spark, small_dir, "csv_files", 3, "file_id")
    folder = stage(paths, 3)
    run = tempfile.mkdtemp(prefix="stream-")
    first = jobs.csv_prices_stream(spark, folder, f"{run}/sink", f"{run}/ck").count()
    again = jobs.csv_prices_stream(spark, folder, f"{run}/sink", f"{run}/ck").count()
    files = spark.read.parquet(os.path.join(small_dir, "csv_files.parquet"))
    from tidemark.sources.csv_text import price_rows

    assert first == again == price_rows(files).count()


def test_rows_of_one_arrival_time_may_come_in_two_runs(spark, tmp_path):
    import datetime as dt

    from tidemark.operators.incremental import ingest_new_quotes, loaded_quotes

    at = dt.datetime(2020, 1, 1)
    schema = "quote_id bigint, hub string, Date string, Price string, fetch_id bigint, ingested_at timestamp_ntz"
    rows = [(i, "H", "2020-01-01", "1.5", 1, at) for i in (1, 2, 2, 3, 4)]
    table = str(tmp_path / "quotes")
    assert ingest_new_quotes(spark, spark.createDataFrame(rows[:2], schema), table) == 2
    assert ingest_new_quotes(spark, spark.createDataFrame(rows, schema), table) == 3
    assert ingest_new_quotes(spark, spark.createDataFrame(rows, schema), table) == 0
    assert sorted(r["quote_id"] for r in loaded_quotes(spark, table).collect()) == [1, 2, 2, 3, 4]


def test_a_model_file_is_whole_or_absent(spark, monkeypatch):
    """A stop while the file is written leaves no model, and the restart writes it."""
    from tidemark.sources import batch_log
    from tidemark.sources.tables import scratch_dir
    from tidemark.streaming import scoring

    folder = scratch_dir(spark, "models")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(batch_log, "_rename_new", stop)
        with pytest.raises(KeyboardInterrupt):
            scoring._save_model(spark, folder, 1, {"trees": 3})
    assert scoring._load_model(spark, folder) is None
    scoring._save_model(spark, folder, 1, {"trees": 3})
    scoring._save_model(spark, folder, 1, {"trees": 4})
    assert scoring._load_model(spark, folder) == {"trees": 3}


@pytest.mark.parametrize(
    "name, table",
    [
        ("stream_gas_clean", "gas_quotes"),
        ("stream_late_quotes", "gas_quotes"),
        ("stream_gas_monthly_stats", "gas_quotes"),
        ("stream_gas_scoring", "gas_quotes"),
        ("stream_fetch_failures", "feed_fetches"),
        ("stream_vix_upsert", "vix_daily"),
    ],
)
def test_a_backlog_of_files_is_not_a_batch_each(spark, small_dir, tmp_path, monkeypatch, name, table):
    from tidemark.plans import streams

    read = lambda t: spark.read.parquet(os.path.join(small_dir, f"{t}.parquet"))
    read(table).limit(600).repartition(6).write.parquet(str(tmp_path / f"{table}.parquet"))
    if name == "stream_vix_upsert":
        read("feed_fetches").write.parquet(str(tmp_path / "feed_fetches.parquet"))
    monkeypatch.setattr(streams, "scratch_dir", lambda spark, name: str(tmp_path / "run"))
    getattr(streams, name)(spark, str(tmp_path))
    done = [f for f in os.listdir(tmp_path / "run" / "ck" / "commits") if f.isdigit()]
    assert len(done) == 1

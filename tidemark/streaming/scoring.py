"""Score arriving gas quotes against a periodically refitted isolation forest.

The model is fitted on a bounded sample of every quote seen so far: the rows with the
smallest hash of their features (a bottom-k sample, uniform over rows). Such samples
merge: the sample of "seen and batch" is the bottom-k of "sample and batch", so each
micro-batch costs work proportional to the batch, never to the history.

Each micro-batch (``foreachBatch``):

1. merges its typed quotes (price and fractional hour of day) into the sample and
   commits the new sample as this batch's version (``tidemark.sources.batch_log``, so a
   replayed batch is not applied twice);
2. every ``refit_every`` batches (and on the first) refits the forest on the sample, with
   its contamination cut: the interpolated 95th percentile of the sample's scores. Each
   fitted model is pickled to a new file next to the stream checkpoint, so a restarted
   stream reuses the latest one;
3. scores the batch and appends the flagged quotes to the anomaly table, again through
   the commit log.
"""
from __future__ import annotations

import pickle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.parse import hour_of_day, is_finite, parse_double, parse_timestamp
from tidemark.operators.anomaly.features import FEATURES, ROW_ID
from tidemark.operators.anomaly.forest import fit_forest, forest_scorer
from tidemark.operators.anomaly.threshold import CONTAMINATION, interpolated_quantile
from tidemark.sources.batch_log import append_batch, commits, read_committed, write_whole
from tidemark.streaming.jobs import _run, read_landing

QUOTE_COLS = ["quote_id", "hub", "Date", "Price", "fetch_id", "ingested_at"]
SAMPLE_ROWS = 50_000
HASH = "_h"


def merge_sample(sample: DataFrame | None, batch: DataFrame, size: int) -> DataFrame:
    """Bottom-``size`` rows by feature hash of the sample and the batch together (ties by
    row content). Once the sample is full, a hash filter leaves only the few batch rows
    that can enter it, so the final top-k stays small."""
    rows = batch.withColumn(HASH, F.xxhash64(F.col(FEATURES)))
    if sample is not None:
        stats = sample.agg(F.count("*").alias("n"), F.max(HASH).alias("top")).first()
        if stats["n"] >= size:
            # A full sample only admits rows that hash below its current largest hash.
            rows = rows.where(F.col(HASH) <= F.lit(stats["top"]))
        rows = sample.unionByName(rows)
    return rows.orderBy(HASH, *QUOTE_COLS).limit(size)


def _features(df: DataFrame) -> DataFrame:
    price = parse_double("Price")
    hour = hour_of_day(parse_timestamp("Date"))
    return df.select(*QUOTE_COLS, F.array(price, hour).alias(FEATURES)).where(
        is_finite(price) & hour.isNotNull()
    )


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _save_model(spark: SparkSession, model_dir: str, epoch: int, model) -> None:
    """Write the model fitted at ``epoch`` to a new file (an existing one is kept)."""
    fs, hpath = _fs(spark, f"{model_dir}/forest-{epoch:012d}.pkl")
    if fs.exists(hpath):
        return
    write_whole(spark, hpath.toString(), pickle.dumps(model))


def _load_model(spark: SparkSession, model_dir: str):
    """The most recently fitted model, or None."""
    fs, hpath = _fs(spark, model_dir)
    if not fs.exists(hpath):
        return None
    names = sorted(
        st.getPath().getName() for st in fs.listStatus(hpath)
        if st.getPath().getName().endswith(".pkl")
    )
    if not names:
        return None
    data = spark.sparkContext.binaryFiles(f"{model_dir}/{names[-1]}").collect()[0][1]
    return pickle.loads(data)


def gas_scoring_stream(
    spark: SparkSession,
    source: str,
    sample_dir: str,
    anomalies_dir: str,
    checkpoint: str,
    refit_every: int = 4,
    max_files: int = 1,
    contamination: float = CONTAMINATION,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Run the scoring stream over all available files; return the flagged quotes."""
    model_dir = f"{checkpoint.rstrip('/')}-models"

    def write(batch: DataFrame, epoch: int) -> None:
        rows = _features(batch).checkpoint(eager=True)
        done = commits(spark, sample_dir)
        if epoch not in done:
            previous = None
            if done:
                last = done[max(done)]["folder"]
                previous = spark.read.parquet(last)
            sample = merge_sample(previous, rows, sample_rows).checkpoint(eager=True)
            append_batch(spark, sample, sample_dir, epoch)
        sample = spark.read.parquet(commits(spark, sample_dir)[epoch]["folder"])
        model = _load_model(spark, model_dir)
        if model is None or epoch % refit_every == 0:
            fitted = sample.withColumn(ROW_ID, F.col(HASH))
            forest = fit_forest(fitted, fitted.count())
            score = forest_scorer(spark, forest, 2)
            scored = sample.select(score(F.col(FEATURES)).alias("s"))
            _, cut = interpolated_quantile(scored, "s", 1 - contamination)
            model = (forest, cut)
            _save_model(spark, model_dir, epoch, model)
        forest, cut = model
        score = forest_scorer(spark, forest, 2)
        flagged = (
            rows.select(*QUOTE_COLS, score(F.col(FEATURES)).alias("anomaly_score"))
            .where(F.col("anomaly_score") > F.lit(cut))
            .withColumn("anomaly", F.lit(1))
        )
        append_batch(spark, flagged, anomalies_dir, epoch)

    _run(read_landing(spark, source, max_files).writeStream.foreachBatch(write), checkpoint)
    if not commits(spark, anomalies_dir):
        return None
    return read_committed(spark, anomalies_dir)

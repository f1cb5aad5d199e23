"""Detector jobs over the saved feed tables: the notebook runs, the reports and the sink.

Each function takes ``(spark, data_dir)``. Inputs are built the way the feed jobs save
them (``tidemark.plans.etl``), and every row of the input is scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.parse import hour_of_day, is_finite, parse_double, parse_timestamp
from tidemark.operators.anomaly import report
from tidemark.operators.anomaly.detect import (
    ANOMALY_SCHEMA,
    DETECTORS,
    agreement,
    detect_table,
    save_anomalies,
    score,
    sweep,
)
from tidemark.operators.anomaly.features import (
    FEATURES,
    FITTED,
    ROW_ID,
    feature_catalog,
    prepare_points,
)
from tidemark.operators.anomaly.knn import knn_edges
from tidemark.operators.anomaly.forest import isolation_forest
from tidemark.operators.anomaly.group_sweep import sweep_groups
from tidemark.operators.anomaly.lof import local_outlier_factor
from tidemark.operators.anomaly.lof_model import save_lof_model, score_with_lof_model
from tidemark.operators.anomaly.svm import one_class_svm, pooled_variance_gamma
from tidemark.operators.anomaly.threshold import contamination_summary
from tidemark.operators.ordered import with_row_numbers
from tidemark.plans import etl
from tidemark.plans.reports import gas_daily_ohlc
from tidemark.sources.tables import ensure_schema, overwrite_table, read_source, scratch_dir

MONTHLY_FEATURES = ["Year", "Month", "avg_price", "max_price", "min_price"]
GAS_KEY = ["hub", "Year", "Month"]
GOLD_KEY = ["series", "Year", "Month"]
VIX_KEY = ["index_code", "Month"]
LISTING_ORDER = ["Symbol", "snapshot_date", "fetch_id", "market_capitalization"]
LISTING_FEATURES = ["fetch_id", "market_cap", "ipo_year", "market_cap_billions"]
DAILY_BAR_FEATURES = ["open", "high", "low", "close"]
# Daily bars from this day on are new to the saved hub models.
FIRST_NEW_DAY = "2026-01-01"


# Monthly gas table -----------------------------------------------------------------------------


def isolation_forest_gas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation forest on every monthly gas row, top 5% flagged."""
    return isolation_forest(etl.gas_monthly(spark, data_dir), MONTHLY_FEATURES)


def lof_gas(spark: SparkSession, data_dir: str) -> DataFrame:
    """LOF as a fitted model predicting its own rows, on every monthly gas row."""
    return local_outlier_factor(etl.gas_monthly(spark, data_dir), MONTHLY_FEATURES, GAS_KEY)


def lof_textbook_gas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Textbook LOF (each row against its neighbours without itself) on monthly gas rows."""
    return local_outlier_factor(
        etl.gas_monthly(spark, data_dir), MONTHLY_FEATURES, GAS_KEY, novelty=False
    )


def ocsvm_gas(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-class SVM (RBF, nu = 0.05) on every monthly gas row."""
    return one_class_svm(etl.gas_monthly(spark, data_dir), MONTHLY_FEATURES)


def knn_distances_gas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact 20-nearest-neighbour join on the monthly gas table."""
    points = prepare_points(etl.gas_monthly(spark, data_dir), MONTHLY_FEATURES, GAS_KEY)
    fitted = points.where(F.col(FITTED))
    n = fitted.count()
    key = points.select(ROW_ID, *GAS_KEY)
    if n < 2:
        return key.limit(0).select(
            *GAS_KEY,
            F.lit(None).cast("int").alias("rank"),
            F.lit(None).cast("string").alias("nb_hub"),
            F.lit(None).cast("int").alias("nb_year"),
            F.lit(None).cast("int").alias("nb_month"),
            F.lit(None).cast("double").alias("distance"),
        )
    edges = knn_edges(fitted.select(ROW_ID, FEATURES), min(20, n - 1), n, len(MONTHLY_FEATURES))
    nb = key.select(
        F.col(ROW_ID).alias("_nb"),
        F.col("hub").alias("nb_hub"),
        F.col("Year").alias("nb_year"),
        F.col("Month").alias("nb_month"),
    )
    return edges.join(key, ROW_ID).join(nb, "_nb").select(
        *GAS_KEY,
        F.col("_rank").alias("rank"),
        "nb_hub",
        "nb_year",
        "nb_month",
        F.col("_dist").alias("distance"),
    )


def rbf_gamma_gas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel width of the one-class SVM on the monthly gas table."""
    points = prepare_points(etl.gas_monthly(spark, data_dir), MONTHLY_FEATURES)
    n, pooled, gamma = pooled_variance_gamma(points.where("_fit"), len(MONTHLY_FEATURES))
    schema = T.StructType(
        [
            T.StructField("n_rows", T.LongType()),
            T.StructField("n_features", T.IntegerType()),
            T.StructField("pooled_variance", T.DoubleType()),
            T.StructField("gamma", T.DoubleType()),
        ]
    )
    return spark.createDataFrame([(n, len(MONTHLY_FEATURES), pooled, gamma)], schema)


def detector_agreement_gas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly gas row: which of the three detectors flag it."""
    return agreement(etl.gas_monthly(spark, data_dir), GAS_KEY, MONTHLY_FEATURES, GAS_KEY)


# Stand-in scores: cleaned gas prices -------------------------------------------------------------


def _price_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    quotes = read_source(spark, data_dir, "gas_quotes")
    return quotes.withColumn("anomaly_score", parse_double("Price"))


SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("n_scored", T.LongType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("n_flagged", T.LongType()),
    ]
)


def contamination_threshold_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated 95th percentile of cleaned gas prices and how many lie above."""
    n, thr, flagged = contamination_summary(_price_scores(spark, data_dir), "anomaly_score")
    return spark.createDataFrame([(n, thr, flagged)], SUMMARY_SCHEMA)


def contamination_threshold_approx_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 95th percentile of cleaned gas prices (no full sort) and the count above."""
    n, thr, flagged = contamination_summary(
        _price_scores(spark, data_dir), "anomaly_score", exact=False
    )
    return spark.createDataFrame([(n, thr, flagged)], SUMMARY_SCHEMA)


def anomaly_rows_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gas quotes whose cleaned price lies strictly above the 95th percentile."""
    scores = _price_scores(spark, data_dir)
    _, thr, _ = contamination_summary(scores, "anomaly_score")
    finite = F.col("anomaly_score").isNotNull() & ~F.isnan("anomaly_score") & (
        F.abs("anomaly_score") != float("inf")
    )
    flagged = scores.where(finite & (F.col("anomaly_score") > F.lit(thr)))
    return flagged.withColumn("anomaly", F.lit(1))


def row_cap_quotes(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """Any ``n`` gas quotes, as a quick look before detection."""
    return read_source(spark, data_dir, "gas_quotes").limit(n)


# Reports on the LOF run ---------------------------------------------------------------------


def anomaly_summary_lof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of the LOF run on the monthly gas table."""
    return report.anomaly_summary(lof_gas(spark, data_dir), "lof")


def anomaly_scatter_bins_lof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binned average-versus-highest price counts of the LOF run, Normal or Anomaly."""
    return report.scatter_bins(lof_gas(spark, data_dir), "avg_price", "max_price")


def numeric_features_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default detector features of the enriched listings table."""
    rows = feature_catalog(etl.listings_enriched(spark, data_dir))
    schema = T.StructType(
        [
            T.StructField("position", T.IntegerType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("data_type", T.StringType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


REASON_ORDER = ["avg_price", "max_price", "min_price", "Year", "Month"]


def anomaly_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month that LOF flags, with the feature that is furthest from its hub's usual."""
    explained = report.flag_reasons(lof_gas(spark, data_dir), REASON_ORDER, ["hub"])
    return explained.select(*GAS_KEY, "anomaly_score", "reason", "value", "typical", "deviation")


PLANTED_EVERY, PLANTED_FACTOR = 50, 10


def detector_planted_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many price errors, planted in every 50th monthly row, each detector finds."""
    usable = F.lit(True)
    for c in MONTHLY_FEATURES:
        usable = usable & is_finite(F.col(c).cast("double"))
    numbered = with_row_numbers(etl.gas_monthly(spark, data_dir).where(usable), GAS_KEY, "row")
    planted = F.col("row") % PLANTED_EVERY == 0
    prices = ["avg_price", "max_price", "min_price"]
    changed = numbered.withColumns(
        {c: F.when(planted, F.col(c) * PLANTED_FACTOR).otherwise(F.col(c)) for c in prices}
    ).withColumn("planted", planted).drop("row").checkpoint()
    rows = []
    for method in DETECTORS:
        found = score(changed, method, MONTHLY_FEATURES, GAS_KEY)
        flagged = F.coalesce(F.col("anomaly"), F.lit(0)) == 1
        counts = found.agg(
            F.count("*"), F.count_if("planted"), F.count_if(flagged), F.count_if(flagged & F.col("planted"))
        ).first()
        rows.append((method, *counts))
    table = spark.createDataFrame(
        rows, "method string, n_rows bigint, n_planted bigint, n_flagged bigint, n_found bigint"
    )
    share = lambda of: F.when(F.col(of) > 0, F.col("n_found") / F.col(of))
    return table.withColumns({"recall": share("n_planted"), "precision": share("n_flagged")})


# Entry point, sink and sweeps ------------------------------------------------------------------


def detect_table_gas_lof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gas job, then detect on its monthly table with method 'LOF'."""
    res = etl.gas_job(spark, read_source(spark, data_dir, "gas_quotes"))
    return detect_table(spark, res.tables[1], "LOF")


def anomaly_sink_gas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the LOF anomalies of the monthly gas table as ``ml.gas_anomalies``."""
    flagged = detect_table_gas_lof(spark, data_dir)
    return save_anomalies(spark, flagged, "gas", "lof")


def gas_detector_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gas job, then each detector on the saved monthly table; flagged rows per method."""
    res = etl.gas_job(spark, read_source(spark, data_dir, "gas_quotes"))
    return sweep(spark.table(res.tables[1]))


def gold_detector_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold job, then each detector on the saved monthly table; flagged rows per method."""
    res = etl.gold_job(spark, read_source(spark, data_dir, "gold_prices"))
    return sweep(spark.table(res.tables[1]))


def vix_detector_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vix job, then each detector on the saved monthly totals; flagged rows per method."""
    res = etl.vix_job(spark, read_source(spark, data_dir, "vix_daily"))
    return sweep(spark.table(res.tables[1]))


def listings_detector_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings job, then each detector on the saved enriched table; flagged rows per method."""
    res = etl.listings_job(
        spark, read_source(spark, data_dir, "listings"), as_of_year=etl.LISTINGS_AS_OF_YEAR
    )
    return sweep(spark.table(res.tables[1]))


# The other feed tables ------------------------------------------------------------------------


def lof_gold_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """LOF on every monthly gold row."""
    return local_outlier_factor(etl.gold_monthly(spark, data_dir), MONTHLY_FEATURES, GOLD_KEY)


def ocsvm_gold_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-class SVM on every monthly gold row."""
    return one_class_svm(etl.gold_monthly(spark, data_dir), MONTHLY_FEATURES)


def lof_vix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """LOF on the monthly close totals of every index."""
    return local_outlier_factor(etl.vix_monthly(spark, data_dir), ["total_vix_close"], VIX_KEY)


def isolation_forest_vix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation forest on the monthly close totals of every index."""
    return isolation_forest(etl.vix_monthly(spark, data_dir), ["total_vix_close"])


def ocsvm_vix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-class SVM on every daily volatility row: high, low and close."""
    daily = etl.vix_daily_clean(spark, data_dir)
    return one_class_svm(daily, ["high_level", "low_level", "vix_close"])


def isolation_forest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation forest over enriched listings, every numeric column unscaled."""
    return isolation_forest(etl.listings_enriched(spark, data_dir), LISTING_FEATURES)


def lof_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """LOF over every enriched listing row, every numeric column unscaled."""
    return local_outlier_factor(
        etl.listings_enriched(spark, data_dir), LISTING_FEATURES, LISTING_ORDER
    )


def isolation_forest_all_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation forest on every gas quote: cleaned price and fractional hour of day."""
    quotes = read_source(spark, data_dir, "gas_quotes")
    cols = quotes.columns
    with_features = quotes.withColumns(
        {"_price": parse_double("Price"), "_hour": hour_of_day(parse_timestamp("Date"))}
    )
    scored = isolation_forest(with_features, ["_price", "_hour"])
    return scored.select(*cols, "anomaly_score", "anomaly")


def lof_per_hub_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """LOF within each hub on its daily OHLC bars; each hub flags its strangest 5%."""
    bars = gas_daily_ohlc(spark, data_dir).select("hub", "day", *DAILY_BAR_FEATURES)
    return local_outlier_factor(
        bars, DAILY_BAR_FEATURES, ["hub", "day"], group_cols=["hub"]
    )


def anomaly_share_by_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hub: days, scored days, flagged days, first and last flagged day, top score."""
    scored = lof_per_hub_daily(spark, data_dir)
    flagged_day = F.when(F.col("anomaly") == 1, F.col("day"))
    return scored.groupBy("hub").agg(
        F.count("*").alias("n_days"),
        F.count("anomaly_score").alias("n_scored"),
        F.count_if(F.col("anomaly") == 1).alias("n_flagged"),
        F.min(flagged_day).alias("first_flagged"),
        F.max(flagged_day).alias("last_flagged"),
        F.max("anomaly_score").alias("max_score"),
    )


def gas_new_day_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save each hub's LOF on its history, then score the new days against it."""
    bars = gas_daily_ohlc(spark, data_dir).select("hub", "day", *DAILY_BAR_FEATURES)
    model = scratch_dir(spark, "gas-hub-lof")
    is_new = F.col("day") >= F.lit(FIRST_NEW_DAY).cast("date")
    save_lof_model(bars.where(~is_new), model, DAILY_BAR_FEATURES, ["hub", "day"], ["hub"])
    return score_with_lof_model(spark, model, bars.where(is_new), DAILY_BAR_FEATURES, ["hub"])


def gas_hub_detector_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three detectors on each hub's daily bars: flagged days saved, and counted by method."""
    bars = gas_daily_ohlc(spark, data_dir).select("hub", "day", *DAILY_BAR_FEATURES)
    scored = sweep_groups(bars, DAILY_BAR_FEATURES, ["hub", "day"], ["hub"]).checkpoint()
    ensure_schema(spark, ANOMALY_SCHEMA)
    flagged = scored.where("anomaly = 1").select("hub", "day", "method", "anomaly_score")
    overwrite_table(flagged, f"{ANOMALY_SCHEMA}.gas_hub_anomalies")
    return scored.groupBy("hub", "method").agg(
        F.count("*").alias("n_days"),
        F.count("anomaly_score").alias("n_scored"),
        F.count_if(F.col("anomaly") == 1).alias("n_flagged"),
    )

"""tidemark: market-data ingestion, cleaning, rollups and distributed outlier detection on Spark.

The package is a set of ``DataFrame -> DataFrame`` functions:

* ``tidemark.functions``  column expressions that clean feed text (dates, prices, years)
* ``tidemark.sources``    CSV text parsing, the download log, URL ingestion, catalog tables
* ``tidemark.operators``  rollups, upserts, data-quality checks, listings analytics and the
                          anomaly detectors (isolation forest, LOF, one-class SVM)
* ``tidemark.plans``      the feed jobs and reports, each a function of ``(spark, data_dir)``
* ``tidemark.streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"

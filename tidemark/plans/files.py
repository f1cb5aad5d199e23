"""Jobs over the raw CSV downloads (``csv_files``): type inference, ragged-line
quarantine and typed price rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources import csv_text
from tidemark.sources.tables import read_source


def csv_scan_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per downloaded file and header column, the inferred column type."""
    return csv_text.infer_column_types(read_source(spark, data_dir, "csv_files"))


def csv_ragged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines whose field count differs from their file's header."""
    return csv_text.ragged_lines(read_source(spark, data_dir, "csv_files"))


def csv_price_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed date and price rows of the gas and gold downloads."""
    return csv_text.price_rows(read_source(spark, data_dir, "csv_files"))


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downloads whose columns differ from those of the feed's previous file."""
    return csv_text.header_changes(read_source(spark, data_dir, "csv_files"))

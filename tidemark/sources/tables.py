"""Catalog and file I/O shared by every job.

* ``read_source``      a landing table stored as Parquet under a data folder
* ``work_root``        the shared folder for tables, checkpoints and stream state
* ``ensure_schema``    ``CREATE SCHEMA IF NOT EXISTS`` (idempotent)
* ``overwrite_table``  replace all rows of a managed table
* ``table_location``   where a saved table's files live
* ``load_table``       read a catalog table, failing clearly when it is missing
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_FORMAT = "parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read landing table ``name`` (one Parquet file or folder) from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def work_root(spark: SparkSession) -> str:
    """Shared folder for job output: the session's checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` must name shared storage. A local session
    without one gets a fresh temporary folder, which is also set as its checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job output")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the work root for one run of ``name``."""
    return f"{work_root(spark)}/scratch/{name}-{uuid.uuid4().hex[:12]}"


def ensure_schema(spark: SparkSession, schema: str) -> None:
    """Create ``schema`` if missing, with its files under the work root."""
    if spark.catalog.databaseExists(schema):
        return
    location = f"{work_root(spark)}/warehouse/{schema}.db"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION '{location}'")


def overwrite_table(df: DataFrame, name: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Replace every row of managed table ``schema.table`` with ``df`` (unpartitioned)."""
    df.write.format(fmt).mode("overwrite").saveAsTable(name)


def table_location(spark: SparkSession, name: str) -> str:
    """Storage location of a saved table, from ``DESCRIBE TABLE EXTENDED``."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else ""


def load_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table; ``ValueError`` if it does not exist."""
    if not spark.catalog.tableExists(name):
        raise ValueError(f"table '{name}' does not exist")
    return spark.table(name)

"""Merge a batch into a keyed table without a transactional table format.

``merge_into`` reads the current version, reduces ``current ∪ batch`` with the caller's
latest-wins rule, writes the result as a new version folder and points the catalog table
at it. Readers of the old version are never disturbed, so the table can be merged while
it is being read. Because the rule is associative, any batching gives the same table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.tables import DEFAULT_FORMAT, ensure_schema, work_root


def replace_table_version(
    spark: SparkSession, name: str, df: DataFrame, fmt: str = DEFAULT_FORMAT
) -> str:
    """Write ``df`` to a fresh version folder and repoint table ``name`` to it."""
    schema = name.split(".")[0] if "." in name else "default"
    ensure_schema(spark, schema)
    path = f"{work_root(spark)}/tables/{name}/v-{uuid.uuid4().hex}"
    df.write.format(fmt).save(path)
    if spark.catalog.tableExists(name) and spark.table(name).dtypes == df.dtypes:
        # One catalog step: a stop before or after it leaves a whole table.
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} USING {fmt} LOCATION '{path}'")
    return path


def merge_into(
    spark: SparkSession,
    name: str,
    batch: DataFrame,
    reduce: Callable[[DataFrame], DataFrame],
    fmt: str = DEFAULT_FORMAT,
) -> DataFrame:
    """Upsert ``batch`` into table ``name`` with rule ``reduce``; return the new table."""
    if spark.catalog.tableExists(name):
        merged = reduce(spark.table(name).unionByName(batch))
    else:
        merged = reduce(batch)
    replace_table_version(spark, name, merged, fmt)
    return spark.table(name)

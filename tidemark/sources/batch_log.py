"""Batches appended to a folder table with a commit log, so a job can stop at any point
and resume without losing or doubling rows.

Each batch is written to a fresh folder ``<table>/batch-<id>-<random>``; only after the
write succeeds is the marker ``<table>/_commits/<id>.json`` put in place, whole, by a rename
(which fails if it already exists, so a batch commits once). Readers see committed folders only. A crashed
attempt leaves an uncommitted folder that nobody reads; nothing is ever deleted or
overwritten. Each marker also stores the caller's progress point (for example the last
arrival time loaded), which is how the next run knows where to continue.
"""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def commits(spark: SparkSession, table_dir: str) -> dict[int, dict]:
    """Committed batches of ``table_dir``: ``{batch id: marker}``."""
    fs, path = _fs(spark, f"{table_dir.rstrip('/')}/_commits")
    if not fs.exists(path):
        return {}
    out = {}
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if not name.endswith(".json"):
            continue
        stream = fs.open(status.getPath())
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        reader.close()
        marker = json.loads("\n".join(lines))
        out[int(marker["batch"])] = marker
    return out


def append_batch(
    spark: SparkSession,
    df: DataFrame,
    table_dir: str,
    batch: int,
    progress: dict | None = None,
    fmt: str = "parquet",
) -> bool:
    """Write ``df`` as batch ``batch`` and commit it; False if it was committed before."""
    base = table_dir.rstrip("/")
    if batch in commits(spark, base):
        return False
    folder = f"{base}/batch-{batch:012d}-{uuid.uuid4().hex[:12]}"
    df.write.format(fmt).save(folder)
    marker = {"batch": batch, "folder": folder, **(progress or {})}
    return write_whole(spark, f"{base}/_commits/{batch:012d}.json", json.dumps(marker).encode("utf-8"))


def write_whole(spark: SparkSession, path: str, content: bytes) -> bool:
    """Write a new file that appears only when it is complete; False if there is one already."""
    fs, target = _fs(spark, path)
    _, draft = _fs(spark, f"{path}-{uuid.uuid4().hex}.draft")
    out = fs.create(draft, False)
    out.write(bytearray(content))
    out.close()
    return _rename_new(spark, fs, draft, target)


def _rename_new(spark: SparkSession, fs, source, target) -> bool:
    """Rename a file in one step; False if the target exists."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    options = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        context.rename(source, target, options)
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" in str(error.java_exception):
            return False
        raise
    return True


def read_committed(
    spark: SparkSession, table_dir: str, schema=None, fmt: str = "parquet"
) -> DataFrame | None:
    """All committed batches as one DataFrame (None when nothing is committed yet)."""
    markers = commits(spark, table_dir)
    if not markers:
        return spark.createDataFrame([], schema) if schema is not None else None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load([m["folder"] for m in markers.values()])

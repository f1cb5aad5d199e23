"""Make this package importable inside Python workers.

Pandas UDFs and grouped-map functions refer to code in this package, so executors need
it on their Python path. ``ship_package`` zips the installed package once per Spark
application and registers the archive with ``SparkContext.addPyFile``, which copies it
to every executor (including ones that join later).
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def _package_root() -> str:
    return os.path.dirname(os.path.abspath(__file__))


def ship_package(spark: SparkSession) -> None:
    """Register a zip of this package with the session's executors (once per app)."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    root = _package_root()
    parent = os.path.dirname(root)
    out_dir = tempfile.mkdtemp(prefix="tidemark-pyfiles-")
    archive = os.path.join(out_dir, "tidemark.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _dirs, files in os.walk(root):
            if "__pycache__" in dirpath:
                continue
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def describe(spark: SparkSession, text: str) -> None:
    """Label the Spark jobs that follow (shown in the event log and monitoring tools)."""
    spark.sparkContext.setJobDescription(f"tidemark: {text}")

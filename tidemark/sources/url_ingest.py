"""Download feed URLs on the executors and keep the bodies in shared storage.

The bodies are saved as one Parquet table by Spark's own writer, so they go wherever Spark can
write, never pass through the driver, and appear only when all downloads have succeeded. A
failed download fails its task and, after Spark's retries, the job. Everything later reads the
saved table: a second look at the result fetches nothing.
"""

from __future__ import annotations

import hashlib
import urllib.request
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidemark.session import ship_package

#: Downloads wait for the network, so several tasks share a core's time well.
TASKS_PER_CORE = 2


class DownloadError(RuntimeError):
    """An HTTP error status or a failed connection while fetching a feed."""


def http_fetch(url: str, timeout: float = 60.0) -> bytes:
    """Body of ``url``; ``DownloadError`` on an error status or connection failure."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.read()
    except Exception as exc:  # urlopen raises for error statuses too
        raise DownloadError(f"download failed for {url[:200]}: {exc}") from exc


def ingest_urls(
    urls: DataFrame,
    target: str,
    fetch: Callable[[str], bytes] = http_fetch,
    url_col: str = "url",
) -> DataFrame:
    """Fetch every URL of ``urls`` once and save the bodies unchanged in the new folder ``target``.

    Returns the saved rows: those of ``urls`` with ``body``, ``n_bytes`` and
    ``content_sha256``. Rows with the same URL share one download. A null URL can't be
    fetched and fails the job.
    """
    spark = urls.sparkSession
    ship_package(spark)
    added = "body binary, n_bytes bigint, content_sha256 string"
    schema = T.StructType(urls.schema.fields + T._parse_datatype_string(added).fields)
    arrow = to_arrow_schema(schema)
    at = urls.columns.index(url_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, columns = None, []
        for batch in batches:
            for row, url in enumerate(batch.column(at).to_pylist()):
                if url is None:
                    raise DownloadError("a feed has no URL")
                if url != last:
                    body = fetch(url)
                    columns = [[body], [len(body)], [hashlib.sha256(body).hexdigest()]]
                    last = url
                # One row at a time, so that a task holds one body.
                arrays = [*batch.slice(row, 1).columns, *columns]
                yield pa.RecordBatch.from_arrays(
                    [a if isinstance(a, pa.Array) else pa.array(a, f.type) for a, f in zip(arrays, arrow)], schema=arrow
                )

    tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    dealt = urls.repartition(tasks, url_col).sortWithinPartitions(url_col)
    dealt.mapInArrow(run, schema).write.parquet(target)
    return spark.read.schema(schema).parquet(target)


def as_files(downloads: DataFrame) -> DataFrame:
    """Downloads with ``file_id`` and ``path`` as text files, for ``sources.csv_text``."""
    return downloads.select("file_id", "path", F.col("body").cast("string").alias("content"))

"""What the corpus operators share: words, row keys, saved steps and Python passes.

Texts are plain strings. A null text counts as an empty one everywhere in this package.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import ship_package
from tidemark.sources.tables import read_source, scratch_dir

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"
#: Entries of a table of numbers inside an expression.
BUCKETS = 1 << 14
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "documents")


def text_of(column: str = "text") -> Column:
    """The text, empty where it is null."""
    return F.coalesce(F.col(column), F.lit(""))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Folders that ``saved`` has written where ``written_steps`` keeps account of them.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


@contextmanager
def written_steps() -> Iterator[list[str]]:
    """The folders that ``saved`` writes inside this context, for ``remove_steps``."""
    paths: list[str] = []
    token = _written.set(paths)
    try:
        yield paths
    finally:
        _written.reset(token)


def remove_steps(spark: SparkSession, paths: list[str]) -> None:
    """Delete saved steps that no DataFrame in use reads any more, and empty ``paths``."""
    while paths:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(paths.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later steps then start from files that every executor can read, so a lost executor
    costs only its running tasks. Spark's shuffle files of the step are deleted once it is
    written, as nothing reads them again.
    """
    path = scratch_dir(df.sparkSession, name)
    if (paths := _written.get()) is not None:
        paths.append(path)
    settings = df.sparkSession.conf
    before = settings.get(SHUFFLE_CLEANUP, "false")
    settings.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        settings.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def number_table(values: list[int]) -> Column:
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def one_bit(number: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(number, F.lit(64)).cast("int"))


def among(ids: DataFrame) -> Callable[[Column], Column]:
    """A test that every id of ``ids`` passes, and other ids seldom while ``ids`` is small.

    It keeps rows without a partner out of the shuffle of a join that follows. It has
    64 bits for each of ``BUCKETS`` places, whatever the number of ids.
    """
    slot = lambda i: F.pmod(F.shiftright(i, 6), F.lit(BUCKETS)).cast("int")
    id_ = F.col(ids.columns[0])
    bits = [0] * BUCKETS
    for row in ids.groupBy(slot(id_).alias("slot")).agg(F.bit_or(one_bit(id_)).alias("bits")).collect():
        bits[row["slot"]] = row["bits"]
    table = number_table(bits)
    return lambda i: F.get(table, slot(i)).bitwiseAND(one_bit(i)) != 0


def map_texts(
    docs: DataFrame,
    keep: list[str],
    fields: str,
    work: Callable[[Iterable[str]], Iterator[tuple]],
) -> DataFrame:
    """Run ``work`` over the texts in Arrow batches; it yields one tuple of ``fields`` a text.

    The result has the columns ``keep`` and then ``fields`` (a DDL string), one row per
    document, in the order of the input.
    """
    ship_package(docs.sparkSession)
    narrow = docs.select(*keep, text_of().alias("__text"))
    added = T._parse_datatype_string(fields)
    schema = T.StructType([f for f in narrow.schema.fields if f.name != "__text"] + added.fields)
    arrow_types = [_arrow_type(f.dataType) for f in added.fields]
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(work(x.as_py() for x in batch.column(len(keep))))
            made = zip(*rows) if rows else [[] for _ in arrow_types]
            columns = [pa.array(v, t) for v, t in zip(made, arrow_types)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *columns], names)

    return narrow.mapInArrow(run, schema)


def _arrow_type(kind: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)


def arrow_schema(fields: str) -> pa.Schema:
    """The Arrow schema of a DDL string."""
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(T._parse_datatype_string(fields))

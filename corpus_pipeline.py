"""From raw documents to token ids: filter, deduplicate, mix and encode a text corpus.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is written as
Parquet before the next stage reads it. All but the last keep the columns of ``documents``.

A stage's intermediate files are removed when the next stage begins, as its result is saved
by then.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import bpe, lines, mixing, quality, shingle_join
from tidemark.llm.base import DOCUMENT_COLUMNS, documents, remove_steps, saved, written_steps
from tidemark.llm.queries import ranks_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_finished: list[str] = []


def stage(work: Stage) -> Stage:
    """Remove what the stage before left behind, then run ``work``."""

    @wraps(work)
    def run(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        remove_steps(spark, _finished)
        with written_steps() as written:
            result = work(spark, docs, data_dir)
        _finished.extend(written)
        return result

    return run


@stage
def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality.high_quality_documents(docs.select(DOCUMENT_COLUMNS))


@stage
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that are nearly the same as an earlier line, and documents left empty."""
    return lines.without_similar_lines(docs.select(DOCUMENT_COLUMNS))


@stage
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose texts share 80% of their five-word shingles."""
    return shingle_join.one_of_each_group(docs.select(DOCUMENT_COLUMNS))


@stage
def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source has its target share of words."""
    return mixing.mixed_documents(docs.select(DOCUMENT_COLUMNS))


@stage
def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, as packed little-endian 32-bit integers."""
    return bpe.encode_documents(docs, ranks_path(), ["doc_id", "source"])


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("mixing sources to target weights", mix_to_weights),
    ("byte-level BPE encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the last stage's rows."""
    docs, before = documents(spark, data_dir), []
    for name, work in STAGES:
        with written_steps() as written:
            docs = saved(work(spark, docs, data_dir), name.replace(" ", "-"))
        remove_steps(spark, before)
        before = written
    remove_steps(spark, _finished)
    return docs

"""The corpus operators applied to the ``documents`` table with production parameters.

Each function takes ``(spark, data_dir)`` and returns one row per document.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    bpe,
    byte_repeats,
    decontaminate,
    fingerprints,
    lines,
    mixing,
    quality,
    secret_scan,
    sentence_spans,
    shingle_join,
    toxicity,
)
from tidemark.llm.base import documents
from tidemark.sources.tables import read_source

RANKS_FILE = "byte_bpe_50k.tiktoken"


def ranks_path() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix of all sources, at weights 5, 2, 1 and 150% of all words, takes of each document."""
    mixed = mixing.mix_sources(documents(spark, data_dir), ["doc_id"])
    return mixed.withColumn("shards", F.col("draws.shard")).drop("draws")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels, by id checksum, is held out."""
    docs, labels = documents(spark, data_dir), read_source(spark, data_dir, "labels")
    checksum = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    held_out = checksum % 5 == 0
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document, and whether it is kept."""
    return quality.judge_quality(documents(spark, data_dir))


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited versions, with their likeness."""
    return fingerprints.fingerprint_with_edits(documents(spark, data_dir))


def secrets_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the fixed forms, and all spans as text."""
    found = secret_scan.find_secrets(documents(spark, data_dir))
    count = lambda kind: F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(secret_scan.span_text("fixed").cast("binary"), 256).alias("base_sha256"),
        secret_scan.span_text("spans").alias("spans"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded bytes."""
    encoded = bpe.encode_documents(documents(spark, data_dir), ranks_path(), ["doc_id"])
    return bpe.with_decoded(encoded, ranks_path()).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier document or place has."""
    return sentence_spans.without_repeated_passages(documents(spark, data_dir))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return shingle_join.similar_components(documents(spark, data_dir), words=3, similarity=0.9)


def similar_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier line."""
    return lines.remove_similar_lines(documents(spark, data_dir), ["doc_id"])


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without byte strings of 400 that occur again."""
    return byte_repeats.without_repeated_bytes(documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words that lie in passages of ten words from a benchmark item."""
    benchmark = read_source(spark, data_dir, "benchmark")
    found = decontaminate.find_benchmark_passages(documents(spark, data_dir), benchmark, ["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )

"""All stages of the corpus pipeline in turn, on the small tables and on an empty one."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


@pytest.mark.parametrize("rows", ["all", "none"])
def test_stages_keep_the_columns_of_documents(spark, rows):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs if rows == "all" else docs.limit(0)
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, folder), "stage")
        assert docs.columns == columns, name
        assert rows == "none" or 0.5 * before < docs.count() < 2 * before, name
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert encoded.where("length(token_ids) = 0").count() == 0
    assert encoded.count() == docs.count()

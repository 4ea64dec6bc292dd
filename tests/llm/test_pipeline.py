"""The pipeline on the test data: each stage takes out what it should and nothing else."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from cohortlens.llm import byte_bpe, decontamination, near_duplicates, personal_data
from cohortlens.llm.queries import tokenizer_path
from tests.llm.documents import ODD_ROWS, documents_df

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_stages_take_effect(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, folder).persist()
        kept[name] = docs
        if name != "byte-level BPE":
            assert docs.columns == before.columns
            assert docs.select("doc_id").exceptAll(before.select("doc_id")).isEmpty()
    unique = kept["near duplicates"]
    classes = near_duplicates.near_duplicate_classes(unique)
    assert classes.where("doc_id != class_id").isEmpty()
    assert classes.groupBy("class_id").count().where("count > 1").isEmpty()
    leaks = decontamination.contained_items(unique, spark.read.parquet(f"{folder}/benchmark.parquet"))
    clean = kept["benchmark decontamination"]
    assert leaks.count() > 0 and clean.count() == unique.count() - leaks.select("doc_id").distinct().count()
    masked = kept["personal data"]
    assert masked.count() == clean.count()
    assert not any(any(personal_data.strict_spans(row.text).values()) for row in masked.collect())
    decoded = byte_bpe.decode(docs.select("doc_id", "ids"), tokenizer_path("byte_bpe_50k.tiktoken"))
    assert {r.doc_id: bytes(r.decoded).decode() for r in decoded.collect()} == {r.doc_id: r.text for r in masked.collect()}


def test_rows_without_items_stay(spark):
    items = spark.createDataFrame([(1, "a text without an id")], "item_id long, text string")
    kept = decontamination.without_items(documents_df(spark, [*ODD_ROWS, (None, "another one")]), items)
    assert kept.count() == len(ODD_ROWS) and kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]

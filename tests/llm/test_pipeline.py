"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import documents, with_conflicting_columns
from tests.support import collect_by_key, records
from wardflow.llm.tables import read_corpus_table
from wardflow.storage.intermediates import materialize


def test_each_stage_removes_only_targeted_documents(spark, small_dir):
    positive_labels = read_corpus_table(spark, small_dir, "labels").filter(
        "quality = 1"
    )
    sample_df = read_corpus_table(spark, small_dir, "documents").join(
        positive_labels, "doc_id", "left_semi"
    )
    clean_df = materialize(sample_df.filter("n_chars > 3000").sort("doc_id").limit(12))
    first, second, third, *_ = texts = [
        row["text"] for row in records(clean_df.sort("doc_id"))
    ]
    # Synthetic cases derived from the clean texts: junk, an unsupported script, and exact and near duplicates.
    synthetic_texts = {
        9001: first.replace(" ", "### "),
        9002: "".join(
            chr(0x4E00 + ord(char)) if char.isalpha() else char for char in first
        ),
        9003: second.replace(" ", "", 1),
        9004: f"{third} And one more.",
        9005: None,
        None: texts[3],
    }
    synthetic_df = documents(spark, synthetic_texts.values(), synthetic_texts)
    docs = with_conflicting_columns(
        clean_df.union(clean_df).unionByName(synthetic_df, allowMissingColumns=True)
    )
    clean_ids = set(collect_by_key(clean_df, "doc_id"))
    target_ids_by_stage = [{9001}, {9002, 9005}, {9003, None}, {9004, None}]
    for (_, stage), target_ids in zip(
        corpus_pipeline.STAGES, target_ids_by_stage, strict=False
    ):
        input_df = docs.filter(
            F.col("doc_id").isin(*clean_ids, *target_ids)
            | (F.col("doc_id").isNull() & F.lit(None in target_ids))
        )
        output_df = stage(spark, input_df, small_dir)
        assert output_df.dtypes == docs.dtypes
        assert {(row["doc_id"], row["score"]) for row in records(output_df)} == {
            (doc_id, "extra") for doc_id in clean_ids
        }


def test_all_stages_handle_empty_input(spark, tiny_dir):
    docs = read_corpus_table(spark, tiny_dir, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, tiny_dir))
    assert docs.isEmpty()


def test_packed_corpus_excludes_low_quality_and_duplicate_documents(spark, small_dir):
    packed_ids = {
        row["doc_id"] for row in records(corpus_pipeline.run(spark, small_dir))
    }
    texts = collect_by_key(
        read_corpus_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    labels = collect_by_key(
        read_corpus_table(spark, small_dir, "labels"), "doc_id", "quality"
    )
    packed_texts = {texts[key] for key in packed_ids}
    high_quality_texts = {texts[key] for key in labels if labels[key]}
    assert len(packed_texts) == len(packed_ids)
    assert all(labels.get(doc_id, 1) for doc_id in packed_ids)
    assert len(high_quality_texts & packed_texts) > 0.97 * len(high_quality_texts)

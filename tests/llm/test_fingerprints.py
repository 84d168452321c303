"""Tests for consistent weighted sampling against exact weighted Jaccard similarity."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    count_shingles,
    weighted_jaccard,
    with_conflicting_columns,
    words,
)
from tests.support import collect_by_key, get_executed_plan
from wardflow.llm.fingerprints import fingerprint, fingerprints, fingerprint_similarity
from wardflow.llm.weighted_sampling import weighted_samples
from wardflow.llm.words import Bags, mix64


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1.0], [3.0]),
        ([0.01, 5.0], [0.02, 4.0]),
        ([100.0, 1.0, 1.0], [1.0, 100.0, 1.0]),
        ([1.0, 2.0] * 300, [2.5, 1.5] * 300),
        ([1.0, 2.0] * 3000, [2.5, 1.0] * 3000),
    ],
)
def test_collision_rate_matches_weighted_jaccard(one, other):
    trials = 300
    terms = mix64(np.arange(trials * len(one)))
    bounds = np.arange(trials + 1) * len(one)
    left, right = (
        weighted_samples(Bags(terms, np.tile(weights, trials), bounds), 128)
        for weights in (one, other)
    )
    similarity = sum(np.minimum(one, other)) / sum(np.maximum(one, other))
    assert (left == right).mean() == pytest.approx(similarity, abs=0.01)


def test_fingerprint_similarity_approximates_full_text_jaccard(spark):
    rng = random.Random(2)
    base = words(rng, 20_000)
    texts = [
        " ".join(base[:prefix_len] + words(rng, len(base) - prefix_len, "ab cd ef gh"))
        for prefix_len in range(0, 20_001, 4000)
    ]
    df = documents(spark, texts).withColumns(
        {"own": fingerprint("text"), "base": fingerprint(F.lit(texts[-1]))}
    )
    actual = collect_by_key(
        df.withColumn("near", fingerprint_similarity(F.col("own"), F.col("base"))),
        "doc_id",
        "near",
    )
    expected = {
        i: weighted_jaccard(count_shingles(text, 2), count_shingles(texts[-1], 2))
        for i, text in enumerate(texts)
    }
    assert actual == pytest.approx(expected, abs=0.13)
    assert (actual[0], actual[5]) == (0, 1)


def test_fingerprint_depends_only_on_normalized_text(spark):
    texts = [*EDGE_CASE_TEXTS, "One  two\n", "one two", "two one"]
    docs = with_conflicting_columns(documents(spark, texts))
    coalesced, repartitioned = (
        collect_by_key(df.withColumn("print", fingerprint("text")), "doc_id", "print")
        for df in (docs.coalesce(1), docs.repartition(5))
    )
    multi_column = collect_by_key(
        docs.withColumn("print", fingerprints(F.lit("one two"), "text")[1]),
        "doc_id",
        "print",
    )
    assert coalesced == repartitioned == multi_column
    assert len({coalesced[blank_id] for blank_id in range(4)}) == 1
    assert len(set(coalesced.values())) == len(texts) - 4
    assert {len(value) for value in coalesced.values()} == {512}


def test_similarity_is_null_for_length_mismatch_or_null_fingerprint(spark):
    pairs_df = spark.sql(
        "VALUES ('00aa00bb', '00aa00cc'), ('00aa', '00aa00bb'), (NULL, '00aa') AS given (one, other)"
    )
    assert [
        row[0]
        for row in pairs_df.select(
            fingerprint_similarity(F.col("one"), F.col("other"))
        ).collect()
    ] == [0.5, None, None]


def test_fingerprint_avoids_shuffle_and_handles_empty_input(spark):
    assert "Exchange" not in get_executed_plan(
        documents(spark, ["a"]).select(fingerprint("text"))
    )
    assert documents(spark, []).select(fingerprint("text")).collect() == []

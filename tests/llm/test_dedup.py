"""Tests for exact and near deduplication against SQL and brute-force references."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    count_shingles,
    weighted_jaccard,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, collect_by_key, records
from wardflow.llm import near_dedup, queries
from wardflow.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from wardflow.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    mark_near_duplicates,
)
from wardflow.llm.shingle_weights import TfIdf, summarize_weighted_texts
from wardflow.llm.words import as_lists
from wardflow.sources.tables import table_path

LONG_TEXT = "0123456789" * 100_000
EXACT_CASES = [
    (1, "a b", 2),
    (2, " a\t\n\v\f\rb", 2),
    (3, "ab", 2),
    (4, "a\u00a0b", 4),
    (5, "AB", 5),
    (6, None, 8),
    (7, "", 8),
    (8, "  ", 8),
    (10, "tie d", 9),
    (9, "ti ed", 9),
    (None, "t ied", 9),
    (11, LONG_TEXT + "x", 13),
    (12, LONG_TEXT + "y", 12),
    (13, LONG_TEXT + " x", 13),
    (14, "twice", 14),
    (14, "twice", 14),
]


def tf_idf(texts):
    counts = {text or "": count_shingles(text, 5) for text in texts}
    doc_freq = Counter(shingle for bag in counts.values() for shingle in bag)
    prior = 1 + 0.01 * len(counts)
    idf = {
        shingle: 1 + math.log((prior + len(counts)) / (prior + freq))
        for shingle, freq in doc_freq.items()
    }
    return [
        {shingle: tf * idf[shingle] for shingle, tf in counts[text or ""].items()}
        for text in texts
    ]


def cluster_by_brute_force(texts):
    vectors, cluster_ids = tf_idf(texts), list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if (
            cluster_ids[i] != cluster_ids[j]
            and weighted_jaccard(vectors[i], vectors[j]) >= 0.8
        ):
            low, high = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return dict(enumerate(cluster_ids))


@pytest.fixture(scope="module")
def families():
    """Generate chains of successive edits, variants around the similarity threshold, and texts sharing a passage."""
    rng = random.Random(4)

    def mutate(tokens, num_edits):
        mutated = list(tokens)
        for position in rng.sample(range(len(tokens)), num_edits):
            mutated[position] = f"edit{rng.random()}"
        return mutated

    texts = [words(rng, rng.randint(1, 80)) for _ in range(30)]
    for _ in range(4):
        texts.append(words(rng, 150))
        texts += (mutate(texts[-1], 2) for _ in range(14))
    original = words(rng, 200)
    passage = words(rng, 120)
    texts += [
        original,
        original,
        *(mutate(original, rng.randint(1, 5)) for _ in range(60)),
    ]
    for _ in range(15):
        texts.append(passage + words(rng, 25))
        texts.append(mutate(texts[-1], 1))
    rng.shuffle(texts)
    return [" ".join(tokens) for tokens in texts]


def test_exact_dedup_keeps_longest_text_then_lowest_id(spark):
    ids, texts, keep_ids = zip(*EXACT_CASES, strict=True)
    docs = with_conflicting_columns(documents(spark, texts, ids).repartition(3))
    marked = records(mark_exact_duplicates(docs, ["doc_id", "kept", "`a.b`"]))
    group_sizes = Counter(keep_ids)
    assert Counter(
        (row["doc_id"], row["keep_id"], row["group_size"]) for row in marked
    ) == Counter(
        (doc_id, keep_id, group_sizes[keep_id]) for doc_id, _, keep_id in EXACT_CASES
    )
    assert sorted(row["doc_id"] for row in marked if row["kept"] is True) == sorted(
        group_sizes
    )
    assert_same_rows(
        drop_exact_duplicates(docs),
        docs.filter(F.col("doc_id").isin(*group_sizes)).distinct(),
    )


def test_exact_dedup_matches_reference_sql(spark, small_dir, large_plans):
    with duckdb.connect() as conn:
        conn.read_parquet(table_path(small_dir, "documents")).create_view("documents")
        expected = conn.sql(queries.EXACT_DUPLICATES_SQL).to_arrow_table()
    assert_same_rows(queries.exact_duplicates(spark, small_dir), expected)


def test_tf_idf_uses_document_frequencies_from_all_blocks(spark, families):
    def extract_weights(keys, bags, is_shared):
        return pa.table({"key": keys, "weights": as_lists(bags.weights, bags.bounds)})

    texts_df = documents(spark, families).select(
        F.col("text").cast("binary").alias("key"), "text"
    )
    weighting = TfIdf(5, len(set(families)), 0.01)
    weights_df = summarize_weighted_texts(
        texts_df, weighting, 13, extract_weights, "key binary, weights array<float>"
    )
    weights_by_text = collect_by_key(weights_df, "key", "weights")
    for text, expected in zip(families, tf_idf(families), strict=True):
        assert sorted(weights_by_text[text.encode()]) == pytest.approx(
            sorted(expected.values())
        )


@pytest.mark.parametrize(
    "rule", [NearDedupConfig(), NearDedupConfig(block_bytes=20_000, tile_shingles=1500)]
)
def test_near_duplicate_clusters_match_brute_force(spark, families, rule):
    expected = cluster_by_brute_force(families)
    marked = collect_by_key(
        mark_near_duplicates(documents(spark, families), rule), "doc_id"
    )
    assert {doc_id: row["class_id"] for doc_id, row in marked.items()} == expected
    assert {
        doc_id: row["class_size"] for doc_id, row in marked.items() if row["kept"]
    } == Counter(expected.values())


def test_shared_template_does_not_trigger_tiled_comparison(spark, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("a bucket was compared in tiles")

    monkeypatch.setattr(near_dedup, "_links_across_classes", fail_if_called)
    template = " ".join(words(random.Random(3), 400))
    texts = [
        template + "".join(f" own{doc_id}-{position}" for position in range(14))
        for doc_id in range(600)
    ]
    assert 0.7 < weighted_jaccard(*tf_idf(texts)[:2]) < 0.8
    assert mark_near_duplicates(documents(spark, texts)).filter("kept").count() == len(
        texts
    )


def test_near_dedup_handles_edge_cases(spark):
    long_text = " ".join(words(random.Random(5), 60_000))
    cases = [
        (3, None, 1),
        (1, " \n", 1),
        (2, "", 1),
        (None, "Two  WORDS", 4),
        (4, "two words", 4),
        (5, "words two", 5),
        (5, "words two", 5),
        (6, long_text, 6),
        (7, "a new start " + long_text, 6),
        (8, long_text[: len(long_text) // 2], 8),
    ]
    ids, texts, cluster_ids = zip(*cases, strict=True)
    docs = with_conflicting_columns(documents(spark, texts, ids))
    marked = records(mark_near_duplicates(docs, carry=["doc_id", "class_id", "key"]))
    assert Counter((row["doc_id"], row["class_id"]) for row in marked) == Counter(
        zip(ids, cluster_ids, strict=True)
    )
    assert sorted(row["doc_id"] for row in marked if row["kept"]) == sorted(
        set(cluster_ids)
    )
    assert_same_rows(
        drop_near_duplicates(docs),
        docs.filter(F.col("doc_id").isin(*cluster_ids)).distinct(),
    )


def test_sample_document_clusters_match_brute_force(spark, tiny_dir):
    texts = [
        row["text"]
        for row in records(
            spark.read.parquet(table_path(tiny_dir, "documents")).sort("doc_id")
        )
    ]
    assert collect_by_key(
        queries.near_duplicates(spark, tiny_dir), "doc_id", "class_id"
    ) == cluster_by_brute_force(texts)


@pytest.mark.parametrize("operator", [mark_exact_duplicates, mark_near_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).isEmpty()

"""Tests for text batching, shingling, caching, salted aggregation and connected components."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import count_shingles
from tests.support import collect_by_key, records, override_spark_conf
from wardflow.llm.chunks import BoundedCache, split_into_chunks
from wardflow.llm.components import connected_components
from wardflow.llm.groups import with_row_id, with_group_aggregates
from wardflow.llm.tasks import (
    ARROW_BATCH_BYTES,
    ARROW_BATCH_SETTING,
    map_texts,
    text_slices,
    use_small_batches,
)
from wardflow.llm.words import shingle_bags
from wardflow.session import create_literal_df

TEXT_LISTS = st.lists(st.text("aAbé \n\v\u00a0", max_size=30), min_size=1, max_size=6)
deterministic_settings = hypothesis_settings(
    deadline=None, database=None, derandomize=True
)


@deterministic_settings
@given(TEXT_LISTS, st.integers(1, 40))
def test_slices_contain_each_text_exactly_once(texts, slice_bytes):
    slices = [
        batch.to_pylist()
        for batch in text_slices(pa.array(texts, pa.large_string()), slice_bytes)
    ]
    assert [text for batch in slices for text in batch] == texts
    assert all(len("".join(batch[:-1]).encode()) <= slice_bytes for batch in slices)


@deterministic_settings
@given(TEXT_LISTS, st.integers(1, 5))
def test_shingle_counts_are_independent_of_other_texts_in_batch(texts, width):
    for text, (terms, counts) in zip(
        texts, shingle_bags(pa.array(["x", *texts])[1:], width), strict=True
    ):
        assert sorted(counts) == sorted(count_shingles(text, width).values())
        assert list(terms) == list(shingle_bags(pa.array([text]), width).terms)


@deterministic_settings
@given(TEXT_LISTS)
def test_chunks_concatenate_to_original_text(texts):
    chunks, bounds = split_into_chunks(pa.array(["x", *texts])[1:])
    assert [
        "".join(chunks[bounds[i] : bounds[i + 1]].to_pylist())
        for i in range(len(texts))
    ] == texts


def test_full_cache_returns_correct_values_and_retains_hot_keys():
    cache_misses = Counter()

    def compute_lengths(strings):
        cache_misses.update(strings.to_pylist())
        return pa.array([len(string) for string in strings.to_pylist()], pa.int64())

    cache = BoundedCache(compute_lengths, capacity=20)
    for batch in range(30):
        strings = [
            "common",
            *(f"rare{batch}-{i}" for i in range(7)),
            "common",
            "long" * 100,
        ]
        assert cache(pa.array(strings)).to_pylist() == list(map(len, strings))
        assert len(cache) <= 20
    assert (cache_misses["common"], cache_misses["long" * 100]) == (1, 30)


def test_map_texts_replaces_nulls_and_invalid_utf8(spark):
    # The second value is deliberately invalid UTF-8.
    df = spark.sql("VALUES (1, NULL), (2, string(X'61FF')) AS given (id, text)")
    assert collect_by_key(
        df.select("id", map_texts(lambda texts: texts, "string", "text").alias("seen")),
        "id",
        "seen",
    ) == {
        1: "",
        2: "a\ufffd",
    }


def test_group_aggregates_spread_skewed_key_across_partitions(spark, large_plans):
    df = with_row_id(
        spark.range(0, 3000, 1, 24).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    )
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        aggregated_df = with_group_aggregates(
            df, ["key"], size=(F.sum, F.lit(1)), last=(F.max, F.col("id"))
        )
        hot_key_rows = records(
            aggregated_df.withColumn("task", F.spark_partition_id()).filter("key = -1")
        )
    assert Counter((row["size"], row["last"]) for row in hot_key_rows) == {
        (1000, 2997): 1000
    }
    assert max(Counter(row["task"] for row in hot_key_rows).values()) < 400


@pytest.mark.parametrize("links_per_task", [40, 500_000])
def test_connected_components_handles_chains_stars_and_self_loops(
    spark, links_per_task
):
    rng = random.Random(1)
    nodes = rng.sample(range(-500, 500), 140)
    chain, star = nodes[:40], nodes[40:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((leaf, max(star)) for leaf in star),
        (777, 777),
        chain[:2],
    ]
    rng.shuffle(edges)
    edges_df = create_literal_df(
        spark, ({"a": a, "b": b} for a, b in edges), "a long, b long"
    ).repartition(4)
    expected = {
        node: min(component)
        for component in (chain, star)
        for node in component
        if node != min(component)
    }
    assert (
        collect_by_key(connected_components(edges_df, links_per_task), "node", "parent")
        == expected
    )


@pytest.mark.parametrize("chosen", [None, "1000000"])
def test_limits_arrow_batch_size_unless_already_configured(spark, chosen):
    with override_spark_conf(spark, {ARROW_BATCH_SETTING: "1000000"}):
        if chosen is None:
            spark.conf.unset(ARROW_BATCH_SETTING)
        use_small_batches(spark)
        assert spark.conf.get(ARROW_BATCH_SETTING) == (chosen or str(ARROW_BATCH_BYTES))

"""Tests that chunking and packing place every token exactly once, in a near-minimal number of sequences."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import collect_by_key, records
from wardflow.llm import queries
from wardflow.llm.chunks import tokenizer_file
from wardflow.llm.packing import (
    PackingConfig,
    assemble_sequences,
    best_fit,
    split_into_pieces,
    pack_pieces,
)
from wardflow.llm.tables import read_corpus_table
from wardflow.session import create_literal_df


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(tokenizer_file(queries.WORD_TOKENIZER)))
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )


def make_chunks_df(spark, lengths):
    return create_literal_df(
        spark, ({"length": length} for length in lengths), "length long"
    )


def validate_and_count_sequences(rows, capacity):
    """Assert that each sequence is contiguous and within capacity, then return the number of sequences."""
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@hypothesis_settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 20), max_size=40))
def test_best_fit_selects_fullest_bin_with_enough_space(lengths):
    bin_loads = Counter()
    for length, bin_id, offset in zip(lengths, *best_fit(lengths, 20), strict=True):
        assert (
            offset
            == bin_loads[bin_id]
            == max(
                (load for load in bin_loads.values() if load + length <= 20), default=0
            )
        )
        bin_loads[bin_id] += length


def test_merge_rounds_consolidate_underfilled_bins(spark):
    rng = random.Random(6)
    lengths = [rng.randint(1, 6) for _ in range(600)]
    config = PackingConfig(capacity=1000, group_items=20, fan_in=4)
    rows = records(
        pack_pieces(with_conflicting_columns(make_chunks_df(spark, lengths)), config)
    )
    assert sorted(row["length"] for row in rows) == sorted(lengths)
    assert validate_and_count_sequences(rows, 1000) == math.ceil(sum(lengths) / 1000)


def test_unmergeable_bins_retain_their_chunks(spark):
    rows = records(
        pack_pieces(
            make_chunks_df(spark, [60] * 300),
            PackingConfig(capacity=100, group_items=40, fan_in=4),
        )
    )
    assert len(rows) == validate_and_count_sequences(rows, 100) == 300


def test_invalid_lengths_get_null_offsets(spark):
    offsets = collect_by_key(
        pack_pieces(
            make_chunks_df(spark, [None, 0, 11, 10]), PackingConfig(capacity=10)
        ),
        "length",
        "offset",
    )
    assert offsets == {None: None, 0: None, 11: None, 10: 0}


def test_packing_preserves_tokens_of_edge_case_documents(spark, ids_of):
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, "same", "same", "no id"]
    doc_ids = [*range(len(texts) - 3), 99, 99, None]
    config = PackingConfig(capacity=64)
    docs = with_conflicting_columns(documents(spark, texts, doc_ids))
    packed_df = pack_pieces(
        split_into_pieces(docs, tokenizer_file(queries.WORD_TOKENIZER), config), config
    )
    rows = records(packed_df)
    sequences = collect_by_key(assemble_sequences(packed_df), "sequence_id", "ids")
    assert validate_and_count_sequences(rows, 64) == len(sequences)
    assert all(
        sequences[row["sequence_id"]][4 * row["offset"] :][: 4 * row["length"]]
        == row["ids"]
        for row in rows
    )
    assert Counter(
        (row["doc_id"], row["piece"], row["start"], row["ids"]) for row in rows
    ) == Counter(
        (doc_id, start // 64, start, tokens[start : start + 64].tobytes())
        for doc_id, tokens in zip(doc_ids, map(ids_of, texts), strict=True)
        for start in range(0, len(tokens), 64)
    )


def test_packing_is_near_optimal_on_sample_documents(spark, tiny_dir, ids_of):
    texts = collect_by_key(
        read_corpus_table(spark, tiny_dir, "documents"), "doc_id", "text"
    )
    tokens = {doc_id: ids_of(text) for doc_id, text in texts.items()}
    rows = records(queries.packed_sequences(spark, tiny_dir))
    total_tokens = sum(map(len, tokens.values()))
    assert sum(row["length"] for row in rows) == total_tokens
    assert (
        validate_and_count_sequences(rows, 2048) <= math.ceil(total_tokens / 2048) + 1
    )
    for row in rows:
        assert row["ids_crc32"] == zlib.crc32(
            tokens[row["doc_id"]][row["start"] :][: row["length"]]
        )


def test_config_rejects_non_terminating_fan_in():
    with pytest.raises(ValueError, match="fan_in"):
        PackingConfig(fan_in=1)

"""Tests comparing token counts and byte-level token IDs with the reference libraries."""

from __future__ import annotations

import hashlib
import json

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import collect_by_key, get_executed_plan, records
from wardflow.llm import queries
from wardflow.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairCodec,
    Vocabulary,
    merge_bytes,
    read_ranks,
)
from wardflow.llm.chunks import read_tokenizer, tokenizer_file
from wardflow.llm.tables import read_corpus_table
from wardflow.llm.token_counts import TokenCounter, count_merges, token_count
from wardflow.llm.token_ids import TokenIds
from wardflow.llm.words import as_lists

TEXTS = st.lists(
    st.text(max_size=20) | st.text("aab., 'sl\n\t1!é\u00a0\u2003", max_size=40),
    min_size=1,
    max_size=4,
)
deterministic_settings = hypothesis_settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(tokenizer_file(queries.BYTE_RANKS))


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return Vocabulary(ranks)


@pytest.fixture(scope="module")
def encode(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def counting(request):
    path = tokenizer_file(request.param)
    reference = Tokenizer.from_file(str(path))
    return (
        path,
        TokenCounter(read_tokenizer(path)),
        lambda text: len(reference.encode(text, add_special_tokens=False)),
    )


def test_merges_leftmost_pair_first_on_tie():
    assert count_merges(list("aaab"), {("a", "a"): 0, ("a", "b"): 1}) == 2
    assert merge_bytes(b"aaab", {b"a": 0, b"b": 1, b"aa": 2, b"ab": 3}) == [2, 3]


@deterministic_settings
@given(texts=TEXTS)
def test_token_counts_match_reference_tokenizer(counting, texts):
    _, counter, reference_count = counting
    assert counter.count(pa.array(texts)).to_pylist() == list(
        map(reference_count, texts)
    )


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_packing_token_ids_match_reference_tokenizer(name):
    reference = Tokenizer.from_file(str(tokenizer_file(name)))
    encoder = TokenIds(read_tokenizer(tokenizer_file(name)))

    @deterministic_settings
    @given(
        TEXTS
        | st.lists(st.text(st.characters(max_codepoint=255), max_size=8), min_size=1)
    )
    def assert_ids_match(texts):
        actual = as_lists(*encoder.encode(pa.array(texts))).to_pylist()
        assert actual == [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_ids_match()


@deterministic_settings
@given(texts=TEXTS)
def test_token_ids_match_tiktoken_and_round_trip(vocabulary, encode, texts):
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(encode, texts))
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_counts_tokens_in_edge_case_and_duplicate_texts_without_shuffle(
    spark, counting
):
    path, _, reference_count = counting
    counts_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2)
    ).withColumn("n", token_count("text", path))
    assert collect_by_key(counts_df, "doc_id", "n") == {
        i: reference_count(text or "") for i, text in enumerate(EDGE_CASE_TEXTS * 2)
    }
    assert "Exchange" not in get_executed_plan(counts_df)
    assert documents(spark, []).select(token_count("text", path)).collect() == []


def test_edge_case_and_duplicate_texts_round_trip(spark, encode):
    codec = BytePairCodec(spark, tokenizer_file(queries.BYTE_RANKS))
    encoded_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2)
    ).withColumn("ids", codec.encode("text"))
    rows = records(encoded_df.withColumn("decoded", codec.decode("ids")))
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS)
    for row in rows:
        assert (row["ids"], row["decoded"].decode()) == (
            encode(row["text"] or ""),
            row["text"] or "",
        )
    assert documents(spark, []).select(codec.round_trip("text")).collect() == []


def test_unknown_and_null_ids_decode_to_null(vocabulary, ranks):
    id_lists = pa.array(
        [[ranks[b"a"]], None, [], [-1], [10**6, 1], [1, None], [ranks[b"\xff"]]],
        pa.list_(pa.int32()),
    )
    assert vocabulary.decode(id_lists).to_pylist() == [
        b"a",
        None,
        b"",
        None,
        None,
        None,
        b"\xff",
    ]


def test_rejects_unsupported_tokenizer_files(tmp_path):
    definition = json.loads(read_tokenizer(tokenizer_file("byte_bpe_50k.json")))
    with pytest.raises(ValueError, match="dropout"):
        TokenCounter(
            json.dumps(definition | {"model": definition["model"] | {"dropout": 0.1}})
        )
    (tmp_path / "spaced.json").write_text(
        json.dumps(definition | {"normalizer": {"type": "Prepend", "prepend": "_"}})
    )
    with pytest.raises(ValueError, match="neighbouring words"):
        read_tokenizer(tmp_path / "spaced.json")
    (tmp_path / "few.tiktoken").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="every single byte"):
        read_ranks(tmp_path / "few.tiktoken")


def test_sample_document_counts_and_digests_match_reference_tokenizers(
    spark, tiny_dir, encode
):
    reference = Tokenizer.from_file(str(tokenizer_file(queries.WORD_TOKENIZER)))
    counts = collect_by_key(queries.token_counts(spark, tiny_dir), "doc_id")
    digests = collect_by_key(queries.byte_pair_round_trip(spark, tiny_dir), "doc_id")
    for doc_id, text in collect_by_key(
        read_corpus_table(spark, tiny_dir, "documents"), "doc_id", "text"
    ).items():
        num_tokens, ids = len(reference.encode(text, add_special_tokens=False)), encode(
            text
        )
        assert list(counts[doc_id].values()) == [
            doc_id,
            len(text.encode()),
            num_tokens,
            num_tokens > 2048,
        ]
        hashes = (
            hashlib.sha256(content.encode()).hexdigest()
            for content in (",".join(map(str, ids)), text)
        )
        assert list(digests[doc_id].values()) == [doc_id, len(ids), *hashes]

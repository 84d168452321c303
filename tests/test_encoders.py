"""Tests for sentence encoders, using small synthetic models."""

from __future__ import annotations

import sys
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.support import collect_by_key
from wardflow.retrieval.encoders import embed, get_encoder
from wardflow.session import create_literal_df

WORDS = ("other", "heart", "lung")


def encode_protobuf(*fields: tuple[int, int | bytes]) -> bytes:
    """Serialize (field number, value) pairs to protobuf. Values must be small integers or short byte strings."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += bytes([field_number << 3, value])
        else:
            encoded += (
                bytes(
                    [field_number << 3 | 2, len(value) % 128 | 128, len(value) // 128]
                )
                + value
            )
    return encoded


def make_word_count_model() -> bytes:
    """Build an ONNX model that one-hot encodes each token with an identity matrix lookup."""

    def make_tensor_info(name: bytes, element_type: int) -> bytes:
        return encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, element_type)))))
        )

    gather_node = encode_protobuf(
        (1, b"table"), (1, b"input_ids"), (2, b"states"), (4, b"Gather")
    )
    embedding_table = encode_protobuf(
        (1, 3),
        (1, 3),
        (2, 1),
        (8, b"table"),
        (9, np.eye(3, dtype=np.float32).tobytes()),
    )
    io_fields = (11, make_tensor_info(b"input_ids", 7)), (
        12,
        make_tensor_info(b"states", 1),
    )
    return encode_protobuf(
        (1, 8),
        (
            7,
            encode_protobuf(
                (1, gather_node), (2, b"words"), (5, embedding_table), *io_fields
            ),
        ),
        (8, encode_protobuf((2, 13))),
    )


def make_word_tokenizer() -> Tokenizer:
    tokenizer = Tokenizer(
        models.WordLevel({word: i for i, word in enumerate(WORDS)}, unk_token="other")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    return tokenizer


def test_onnx_encoder_mean_pools_over_full_text(spark, tmp_path):
    tokenizer = make_word_tokenizer()
    tokenizer.enable_truncation(4)
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "model.onnx").write_bytes(make_word_count_model())
    texts = ["heart " * 3 + "lung " * 4, "lung", None, "heart " * 500 + "lung"]
    df = create_literal_df(
        spark,
        ({"id": i, "text": text} for i, text in enumerate(texts)),
        "id int, text string",
    )
    vectors = collect_by_key(
        embed(df.coalesce(1), "text", "vector", get_encoder(f"onnx:{tmp_path}")),
        "id",
        "vector",
    )
    assert vectors[0] == pytest.approx([0, 0.6, 0.8])
    assert (vectors[1], vectors[2]) == ([0, 0, 1], [0, 0, 0])
    assert 0 < vectors[3][2] < 0.01


def test_sentence_transformer_receives_every_passage(monkeypatch):
    received_passages = []
    max_length_text = " ".join(["heart"] * 128)

    def make_fake_model(name):
        def encode(passages):
            received_passages.extend(passages)
            return [[name in passage] for passage in passages]

        tokenizer = SimpleNamespace(backend_tokenizer=make_word_tokenizer())
        return SimpleNamespace(encode=encode, max_seq_length=128, tokenizer=tokenizer)

    monkeypatch.setitem(
        sys.modules,
        "sentence_transformers",
        SimpleNamespace(SentenceTransformer=make_fake_model),
    )
    vectors = get_encoder("sentence:lung").load()(
        pa.array(["heart " * 5000 + "lung", max_length_text, "lung"])
    )
    assert list(vectors[:, 0] > 0) == [True, False, True]
    assert received_passages[-2:] == [max_length_text, "lung"]
    assert sum(len(passage.split()) for passage in received_passages) == 5001 + 128 + 1


def test_hashing_ignores_case_and_separators():
    title_case_vector, lowercase_vector, punctuation_vector = get_encoder(
        "hashing:8"
    ).load()(pa.array(["Öl, Wasser", "öl wasser.", "?!"]))
    assert title_case_vector.any() and list(title_case_vector) == list(lowercase_vector)
    assert not punctuation_vector.any()


@pytest.mark.parametrize("name", ["magic", "hashing", "hashing:0"])
def test_rejects_unknown_encoder(name):
    with pytest.raises(ValueError, match="Unknown encoder"):
        get_encoder(name)

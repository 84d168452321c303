"""Pluggable sentence encoders, run over Arrow batches and loaded once per task."""

from __future__ import annotations

import copy
import sys
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain
from typing import TYPE_CHECKING, NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.session import register_pickle_by_value

if TYPE_CHECKING:
    from tokenizers import Tokenizer

ENCODER_SETTING = "spark.wardflow.encoder"
DEFAULT_ENCODER = "hashing:256"
# Maximum sequence length in tokens, used when the tokenizer does not define its own.
DEFAULT_TOKEN_LIMIT = 512
PASSAGE_BATCH_SIZE = 64

EncodeFn = Callable[[pa.Array], np.ndarray]


class Passage(NamedTuple):
    """A chunk of text within the model's token limit, weighted by its number of non-special tokens."""

    text: str
    ids: list[int]
    weight: int


class Encoder(Protocol):
    """A picklable model specification. ``load`` runs on the executors."""

    @property
    def name(self) -> str: ...

    def load(self) -> EncodeFn:
        """Return a function that encodes texts into a matrix with one row per text."""


@dataclass(frozen=True)
class SentenceEncoder:
    """A pretrained model from the optional ``sentence-transformers`` package, loaded by name or path."""

    model: str

    @property
    def name(self) -> str:
        return f"sentence:{self.model}"

    def load(self) -> EncodeFn:
        import sentence_transformers

        model = sentence_transformers.SentenceTransformer(self.model)
        tokenizer = copy.deepcopy(model.tokenizer.backend_tokenizer)
        tokenizer.enable_truncation(model.max_seq_length)
        return partial(
            _encode_chunked,
            tokenizer,
            lambda passages: model.encode([p.text for p in passages]),
        )


@dataclass(frozen=True)
class OnnxEncoder:
    """A pretrained transformer as ``model.onnx`` and ``tokenizer.json``, with mean pooling.

    The folder must be on every executor, for example through ``spark.archives``.
    """

    folder: str

    @property
    def name(self) -> str:
        return f"onnx:{self.folder}"

    def load(self) -> EncodeFn:
        import onnxruntime
        import tokenizers

        tokenizer = tokenizers.Tokenizer.from_file(f"{self.folder}/tokenizer.json")
        tokenizer.enable_truncation(
            (tokenizer.truncation or {}).get("max_length", DEFAULT_TOKEN_LIMIT)
        )
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        model = onnxruntime.InferenceSession(f"{self.folder}/model.onnx", options)

        def encode(passages: list[Passage]) -> np.ndarray:
            lengths = np.array([len(passage.ids) for passage in passages])
            mask = (np.arange(max(lengths.max(), 1)) < lengths[:, None]).astype(
                np.int64
            )
            input_ids = np.zeros_like(mask)
            input_ids[mask == 1] = [
                token_id for passage in passages for token_id in passage.ids
            ]
            inputs = {
                "input_ids": input_ids,
                "attention_mask": mask,
                "token_type_ids": np.zeros_like(input_ids),
            }
            hidden_states = model.run(
                None, {node.name: inputs[node.name] for node in model.get_inputs()}
            )[0]
            return (hidden_states * mask[:, :, None]).sum(axis=1) / mask.sum(
                axis=1, keepdims=True
            ).clip(1)

        return partial(_encode_chunked, tokenizer, encode)


@dataclass(frozen=True)
class HashingEncoder:
    """Signed feature hashing of words. Requires no model files, but does not capture synonyms."""

    dimensions: int

    @property
    def name(self) -> str:
        return f"hashing:{self.dimensions}"

    def load(self) -> EncodeFn:
        return self._encode

    def _encode(self, texts: pa.Array) -> np.ndarray:
        words = pc.split_pattern_regex(pc.utf8_lower(texts), r"[^\p{L}\p{N}_]+")
        dict_encoded = words.flatten().dictionary_encode()
        vocabulary = dict_encoded.dictionary.to_pylist()
        hashes = np.array([zlib.crc32(word.encode()) for word in vocabulary])
        signs = np.where(hashes >> 31, -1.0, 1.0) * np.array(
            [word != "" for word in vocabulary]
        )
        word_indices = dict_encoded.indices.to_numpy()
        row_indices = pc.list_parent_indices(words).to_numpy()
        flat_indices = (
            row_indices * self.dimensions + hashes[word_indices] % self.dimensions
        )
        sums = np.bincount(
            flat_indices, signs[word_indices], minlength=len(texts) * self.dimensions
        )
        return sums.reshape(len(texts), self.dimensions)


def get_encoder(name: str) -> Encoder:
    """Return the encoder for ``hashing:<dimensions>``, ``onnx:<folder>`` or ``sentence:<model>``."""
    match name.split(":", 1):
        case ["hashing", dimensions] if dimensions.isdigit() and int(dimensions) > 0:
            return HashingEncoder(int(dimensions))
        case ["onnx", folder]:
            return OnnxEncoder(folder)
        case ["sentence", model]:
            return SentenceEncoder(model)
    raise ValueError(
        f"Unknown encoder {name!r}; it must start with hashing:, onnx: or sentence:"
    )


def get_session_encoder(spark: SparkSession) -> Encoder:
    """Return the encoder configured for the Spark session."""
    return get_encoder(spark.conf.get(ENCODER_SETTING, DEFAULT_ENCODER))


def embed(df: DataFrame, text_col: str, output_col: str, encoder: Encoder) -> DataFrame:
    """Add the L2-normalised embedding of ``text_col``. Text that is null or has no tokens gets a zero vector."""
    register_pickle_by_value(sys.modules[__name__])

    @F.arrow_udf("array<float>")
    def embed_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = encoder.load()
        for texts in batches:
            matrix = np.array(encode(texts.fill_null("")), np.float32)
            norms = np.linalg.norm(matrix, axis=1, keepdims=True)
            np.divide(matrix, norms, out=matrix, where=norms > 0)
            offsets = np.arange(len(texts) + 1) * matrix.shape[1]
            yield pa.ListArray.from_arrays(offsets, matrix.ravel())

    return df.withColumn(output_col, embed_batches(text_col))


def _encode_chunked(
    tokenizer: Tokenizer, encode: Callable[[list[Passage]], np.ndarray], texts: pa.Array
) -> np.ndarray:
    """Split each text into passages within the token limit and sum their embeddings, weighted by token count."""
    tokenizer.no_padding()
    passages_per_text = [
        list(_split_passages(tokenizer, text)) for text in texts.to_pylist()
    ]
    passages = list(chain.from_iterable(passages_per_text))
    vectors = np.vstack(
        [encode(list(batch)) for batch in batched(passages, PASSAGE_BATCH_SIZE)]
    )
    weighted = vectors * np.array([passage.weight for passage in passages])[:, None]
    return np.add.reduceat(weighted, np.cumsum([0, *map(len, passages_per_text[:-1])]))


def _split_passages(tokenizer: Tokenizer, text: str) -> Iterator[Passage]:
    encoding = tokenizer.encode(text)
    for window in (encoding, *encoding.overflowing):
        spans = [
            span
            for span, special in zip(
                window.offsets, window.special_tokens_mask, strict=True
            )
            if not special
        ]
        yield Passage(
            text[spans[0][0] : spans[-1][1]] if spans else "", window.ids, len(spans)
        )

"""Byte-level BPE encoding and decoding using the ranks in a ``.tiktoken`` file."""

from __future__ import annotations

import base64
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from wardflow.llm.chunks import BoundedCache, split_into_chunks
from wardflow.llm.tasks import ship_package, map_texts_streaming, struct_of
from wardflow.llm.words import (
    as_lists,
    as_objects,
    byte_view,
    flatten_lists,
    from_bytes,
    segment_sums,
)

# The pre-tokenization pattern for the public 50k rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_NO_RANK = 1 << 24


class BytePairCodec:
    """BPE column functions for one rank file. All operate row by row, so no shuffle is needed."""

    def __init__(self, spark: SparkSession, ranks_path: str | Path) -> None:
        ship_package(spark)
        self._vocabulary = spark.sparkContext.broadcast(
            Vocabulary(read_ranks(ranks_path))
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids, without special tokens. Null and empty texts produce no ids."""
        vocabulary = self._vocabulary
        return map_texts_streaming(
            lambda texts: vocabulary.value.encode(texts), "array<int>", text
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Return null if the array is null or contains a null or unknown id."""
        vocabulary = self._vocabulary
        return F.arrow_udf(
            lambda id_lists: vocabulary.value.decode(id_lists), "binary"
        )(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the token ``ids`` and their ``decoded`` bytes, computed in a single Python UDF."""
        vocabulary = self._vocabulary

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = vocabulary.value.encode(texts)
            return struct_of(ids=ids, decoded=vocabulary.value.decode(ids))

        return map_texts_streaming(
            encode_and_decode, "ids array<int>, decoded binary", text
        )


def read_ranks(path: str | Path) -> dict[bytes, int]:
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if (
        any(bytes([byte]) not in ranks for byte in range(256))
        or max(ranks.values()) >= _NO_RANK
    ):
        raise ValueError(
            f"{path} must rank every single byte, with ranks below {_NO_RANK}"
        )
    return ranks


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges to one match of the split pattern and return its token ids, in O(n log n).

    Leaf ``i`` of a segment tree holds rank * n + i for the pair that starts at byte ``i``, so the root is
    the leftmost pair with the lowest rank. A merge updates three leaves: those of the two merged tokens
    and that of the preceding token.
    """
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    unmergeable = _NO_RANK * size
    leaves = [get_rank(piece[i : i + 2], _NO_RANK) * size + i for i in range(size - 1)]
    tree = [unmergeable] * size + leaves + [unmergeable]
    for node in range(size - 1, 0, -1):
        left_min = tree[2 * node]
        right_min = tree[2 * node + 1]
        tree[node] = left_min if left_min < right_min else right_min
    prev_start = list(range(-1, size))
    next_start = list(range(1, size + 1))
    while tree[1] < unmergeable:
        left = tree[1] % size
        right = next_start[left]
        end = next_start[left] = next_start[right]
        prev_start[end] = left
        _set_leaf(tree, size + right, unmergeable)
        if (previous := prev_start[left]) >= 0:
            _set_leaf(
                tree,
                size + previous,
                get_rank(piece[previous:end], _NO_RANK) * size + previous,
            )
        rank = (
            get_rank(piece[left : next_start[end]], _NO_RANK)
            if end < size
            else _NO_RANK
        )
        _set_leaf(tree, size + left, rank * size + left)
    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_start[start]]])
        start = next_start[start]
    return ids


def _set_leaf(tree: list[int], node: int, value: int) -> None:
    while node and tree[node] != value:
        tree[node] = value
        if tree[node ^ 1] < value:
            value = tree[node ^ 1]
        node >>= 1


class Vocabulary:
    """Encodes and decodes arrays of texts inside a Spark task."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = ranks

    def encode(self, texts: pa.Array) -> pa.Array:
        chunks, text_offsets = split_into_chunks(texts)
        ids, chunk_offsets = flatten_lists(self._chunk_ids(chunks))
        return as_lists(ids, chunk_offsets[text_offsets])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, list_offsets = flatten_lists(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        data, byte_offsets = byte_view(tokens)
        is_valid = as_objects(id_lists.is_valid()) & (
            segment_sums(as_objects(tokens.is_null()), list_offsets) == 0
        )
        return pc.if_else(
            is_valid, from_bytes(data, byte_offsets[list_offsets], pa.binary()), None
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        """Token bytes indexed by id, with a trailing null sentinel for unknown ids."""
        tokens_by_id = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 2)],
            pa.binary(),
        )

    @cached_property
    def _chunk_ids(self) -> BoundedCache:
        return BoundedCache(self._encode_chunks, capacity=1 << 19)

    @cached_property
    def _piece_ids(self) -> BoundedCache:
        return BoundedCache(self._encode_pieces)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Pre-tokenize and encode each chunk.

        The ``tokenizers`` regex engine matches the same letters and digits as tiktoken's, whereas the
        ``regex`` package uses a newer Unicode version.
        """
        pre_tokenize = pre_tokenizers.Split(
            Regex(SPLIT_PATTERN), "isolated"
        ).pre_tokenize_str
        pieces, chunk_offsets = [], [0]
        for chunk in as_objects(chunks):
            pieces += [piece for piece, _ in pre_tokenize(chunk)]
            chunk_offsets.append(len(pieces))
        ids, piece_offsets = flatten_lists(
            self._piece_ids(pa.array(pieces, pa.string()))
        )
        return as_lists(ids, piece_offsets[chunk_offsets])

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        id_lists = (
            merge_bytes(piece, self._ranks)
            for piece in as_objects(pieces.cast(pa.binary()))
        )
        return pa.array(id_lists, pa.list_(pa.int32()), size=len(pieces))

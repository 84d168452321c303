"""Count byte-pair encoding (BPE) tokens without materializing the token sequence."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from wardflow.llm.chunks import BoundedCache, split_into_chunks, read_tokenizer
from wardflow.llm.tasks import map_texts
from wardflow.llm.words import as_objects, sizes_to_bounds, segment_sums


def token_count(text: Column | str, tokenizer_path: str | Path) -> Column:
    """Count the tokens in ``text`` using the byte-level BPE tokenizer in a ``tokenizers`` JSON file.

    No special tokens, padding or truncation are applied. A special token that appears in the text counts
    as one token, and null or empty texts count as 0. The count depends only on the text and needs no shuffle.
    """
    counter = SparkSession.active().sparkContext.broadcast(
        TokenCounter(read_tokenizer(tokenizer_path))
    )
    return map_texts(lambda texts: counter.value.count(texts), "long", text)


def count_merges(symbols: list[str], ranks: Mapping[tuple[str, str], int]) -> int:
    """Count the BPE merges applied to a word's symbols, in O(n log n).

    A min-heap yields the lowest-ranked adjacent pair, leftmost first, and a doubly linked list tracks its
    neighbours. Stale heap entries, whose pair has changed since the push, fail the rank check and are skipped.
    """
    get_rank = ranks.get
    heap = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, pairwise(symbols)))
        if rank is not None
    ]
    heapify(heap)
    # The trailing None sentinel also serves as the first symbol's left neighbour, at index -1.
    tokens = [*symbols, None]
    prev_index = list(range(-1, len(symbols)))
    next_index = list(range(1, len(tokens)))
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((tokens[left], tokens[right])) != rank:
            continue
        num_merges += 1
        merged = tokens[left] = tokens[left] + tokens[right]
        tokens[right] = None
        successor = next_index[left] = next_index[right]
        prev_index[successor] = left
        if (rank := get_rank((tokens[prev_index[left]], merged))) is not None:
            heappush(heap, (rank, prev_index[left]))
        if (rank := get_rank((merged, tokens[successor]))) is not None:
            heappush(heap, (rank, left))
    return num_merges


class TokenCounter:
    """Counts tokens for one tokenizer, using its normalizer and pre-tokenizer to split text into words."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        _require_plain_bpe(config)
        self._definition = tokenizer_json
        self._word_end = config["model"]["end_of_word_suffix"] or ""
        self._ranks = {
            tuple(pair): rank for rank, pair in enumerate(config["model"]["merges"])
        }
        longest_first = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

    def count(self, texts: pa.Array) -> pa.Array:
        chunks, bounds = split_into_chunks(texts)
        return pa.array(segment_sums(self._chunk_counts(chunks).to_numpy(), bounds))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _chunk_counts(self) -> BoundedCache:
        return BoundedCache(self._count_chunks)

    @cached_property
    def _word_counts(self) -> BoundedCache:
        return BoundedCache(self._count_words)

    def _count_chunks(self, chunks: pa.Array) -> pa.Array:
        normalizer = self._tokenizer.normalizer
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        normalize = str if normalizer is None else normalizer.normalize_str
        words, sizes, special_token_counts = [], [], []
        for chunk in as_objects(chunks):
            segments = self._special.split(chunk)
            chunk_words = [
                word
                for segment in segments
                for word, _ in pre_tokenize(normalize(segment))
            ]
            words += chunk_words
            sizes.append(len(chunk_words))
            special_token_counts.append(len(segments) - 1)
        counts = self._word_counts(pa.array(words, pa.string())).to_numpy()
        return pa.array(
            segment_sums(counts, sizes_to_bounds(sizes))
            + np.array(special_token_counts, np.int64)
        )

    def _count_words(self, words: pa.Array) -> pa.Array:
        ranks, suffix = self._ranks, self._word_end
        counts = [
            len(word) - count_merges([*word[:-1], word[-1:] + suffix], ranks)
            for word in as_objects(words)
        ]
        return pa.array(counts, pa.int32())


def _require_plain_bpe(config: Mapping) -> None:
    model = config["model"]
    if model["type"] != "BPE" or '"ByteLevel"' not in json.dumps(
        config["pre_tokenizer"]
    ):
        raise ValueError("Only byte-level BPE tokenizers can be counted")
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    token_options = [
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if config["normalizer"] else []),
    ]
    unsupported += [
        name
        for name in token_options
        if any(token[name] for token in config["added_tokens"])
    ]
    if unsupported:
        raise ValueError(
            f"Tokenizer options that cannot be counted: {', '.join(unsupported)}"
        )

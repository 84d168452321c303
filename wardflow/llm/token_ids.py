"""Batch encoding of text arrays into token ids, using a ``tokenizers`` JSON definition."""

from __future__ import annotations

import re
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wardflow.llm.chunks import BoundedCache, split_into_chunks
from wardflow.llm.words import as_lists, as_objects, sizes_to_bounds, flatten_lists

_CHUNKS_PER_CALL = 512
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PLAIN_WORD = f"^ ?[{_LATIN_LETTERS}]+$"


class TokenIds:
    """Encodes texts without adding special tokens, caching the ids of each distinct chunk.

    ``tokenizers`` spends most of its time tracking offsets through the normalizer and pre-tokenizer. When
    those reduce to a per-character mapping for Latin-letter words, a fast path calls the model directly.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._definition = tokenizer_json

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the bounds of each text."""
        chunks, bounds = split_into_chunks(texts)
        ids, chunk_bounds = flatten_lists(self._chunk_ids(chunks))
        return ids.to_numpy(), chunk_bounds[bounds]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _chunk_ids(self) -> BoundedCache:
        return BoundedCache(self._encode_chunks)

    @cached_property
    def _respelling(self) -> dict[int, str]:
        """Translation table from letters and a leading space to model input; empty if that is context-dependent."""
        letter_map = {
            letter: "".join(self._model_inputs(letter)) for letter in _LATIN_LETTERS
        }
        table = str.maketrans(
            letter_map
            | {" ": "".join(self._model_inputs(" a")).removesuffix(letter_map["a"])}
        )
        probes = (_LATIN_LETTERS, " " + _LATIN_LETTERS[::-1], " aaaAAa")
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probes_match = all(
            self._model_inputs(probe) == [probe.translate(table)] for probe in probes
        )
        return (
            table
            if probes_match
            and not any(re.match(_PLAIN_WORD, token) for token in added_tokens)
            else {}
        )

    def _model_inputs(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        use_fast_path = as_objects(
            pc.match_substring_regex(chunks, _PLAIN_WORD)
        ) & bool(self._respelling)
        tokenize = self._tokenizer.model.tokenize
        table = self._respelling
        ids, sizes = [], []
        for batch in batched(
            as_objects(chunks.filter(~use_fast_path)), _CHUNKS_PER_CALL
        ):
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoded.ids
            sizes += np.bincount(
                np.array(encoded.word_ids, np.int64), minlength=len(batch)
            ).tolist()
        for word in as_objects(chunks.filter(use_fast_path)):
            word_token_ids = [token.id for token in tokenize(word.translate(table))]
            ids += word_token_ids
            sizes.append(len(word_token_ids))
        inverse_order = np.argsort(np.argsort(use_fast_path, kind="stable"))
        return as_lists(pa.array(ids, pa.uint32()), sizes_to_bounds(sizes)).take(
            inverse_order
        )

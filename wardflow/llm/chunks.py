"""Word-level chunking and caching for corpus tokenization.

BPE tokenizers never merge across the whitespace before a word, or merge a word with a trailing comma
or period. Texts are split into chunks at these boundaries. Most chunks repeat, so each is tokenized
once and cached.
"""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wardflow.llm.words import byte_view, from_bytes

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# These UTF-8 lead bytes may start a non-ASCII whitespace character, such as U+00A0 or U+3000.
_MAY_BE_SPACE = _IS_SPACE | np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
_IS_PERIOD_OR_COMMA = np.isin(np.arange(256), list(b".,"))
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_CHUNKING_PROBE_TEXT = "One two,  three\nfour 5 67 .\n\n it's.\t'll (é) e.g. a,b "
_MAX_CACHE_KEY_BYTES = 48


def tokenizer_file(name: str) -> Path:
    """Resolve a file name against the directory in the TOKENIZER_DIR environment variable."""
    tokenizer_dir = os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise FileNotFoundError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return Path(tokenizer_dir, name)


def read_tokenizer(path: str | Path) -> str:
    """Return a tokenizer's JSON with truncation and padding disabled. Raise if chunking changes its tokens."""
    tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    probe = _CHUNKING_PROBE_TEXT + " ".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    chunks = split_into_chunks(pa.array([probe]))[0].to_pylist()
    expected = tokenizer.encode(probe, add_special_tokens=False)
    if (
        expected.ids
        != tokenizer.encode(chunks, is_pretokenized=True, add_special_tokens=False).ids
    ):
        raise ValueError(f"The tokens of {path} depend on neighbouring words")
    return tokenizer.to_str()


def split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly and return the chunks and each text's offset into them.

    A new chunk starts at the last whitespace character before a word and at a period or comma after one.
    """
    data, text_offsets = byte_view(texts)
    positions = np.flatnonzero(data[:-1] <= ord("."))
    previous = data[positions - 1]
    current = data[positions]
    following = data[positions + 1]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = (_IS_SPACE[current] & ~_MAY_BE_SPACE[following]) | (
        _IS_PERIOD_OR_COMMA[current] & _IS_LETTER[previous]
    )
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    return from_bytes(data, chunk_offsets, pa.string()), np.searchsorted(
        chunk_offsets, text_offsets
    )


class BoundedCache:
    """Memoizes a vectorized string function for up to ``capacity`` short keys.

    When over capacity, it evicts entries that were not reused and shrinks to at most half its capacity.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 1 << 20
    ) -> None:
        self._compute = compute
        self._capacity = capacity
        self._keys = pa.array([], pa.string())
        self._values = compute(self._keys)
        self._reused = np.zeros(0, bool)

    def __len__(self) -> int:
        return len(self._keys)

    def __call__(self, keys: pa.Array) -> pa.Array:
        encoded = keys.dictionary_encode()
        dictionary_indices = (
            pc.index_in(self._keys, encoded.dictionary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(dictionary_indices >= 0)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[dictionary_indices[hits]] = hits
        is_miss = cache_indices < 0
        new_keys = encoded.dictionary.filter(is_miss)
        cache_indices[is_miss] = len(self) + np.arange(len(new_keys))

        self._values = pa.concat_arrays([self._values, self._compute(new_keys)])
        self._keys = pa.concat_arrays([self._keys, new_keys])
        self._reused = np.concatenate(
            [self._reused | (dictionary_indices >= 0), np.zeros(len(new_keys), bool)]
        )
        values = self._values.take(cache_indices).take(encoded.indices)
        self._make_room()
        return values

    def _make_room(self) -> None:
        keep_mask = pc.binary_length(self._keys).to_numpy() <= _MAX_CACHE_KEY_BYTES
        if len(self) > self._capacity:
            keep_mask &= self._reused
            keep_mask &= np.cumsum(keep_mask) <= self._capacity // 2
            self._reused[:] = False
        if not keep_mask.all():
            self._keys, self._values = self._keys.filter(
                keep_mask
            ), self._values.filter(keep_mask)
            self._reused = self._reused[keep_mask]

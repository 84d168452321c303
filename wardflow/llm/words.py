"""Vectorized word splitting and shingling for batches of texts, stored as flat arrays.

Throughout, ``bounds`` is an offsets array: the entries of text ``i`` are at ``bounds[i]:bounds[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


@dataclass(frozen=True)
class Bags:
    """One bag of terms per text, stored as distinct 64-bit hashes in ascending order with their weights."""

    terms: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for start, stop in pairwise(self.bounds.tolist()):
            yield self.terms[start:stop], self.weights[start:stop]

    def only_texts(self, mask: np.ndarray) -> Bags:
        sizes = np.diff(self.bounds)
        term_mask = np.repeat(mask, sizes)
        return Bags(
            self.terms[term_mask], self.weights[term_mask], sizes_to_bounds(sizes[mask])
        )

    def only_terms(self, mask: np.ndarray) -> Bags:
        return Bags(
            self.terms[mask], self.weights[mask], sizes_to_bounds(mask)[self.bounds]
        )


def sizes_to_bounds(sizes: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def segment_sums(counts: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum integer or boolean values per text. A text with no entries sums to 0."""
    return np.diff(sizes_to_bounds(counts)[bounds])


def as_lists(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Flatten a list array into values and bounds, treating null lists as empty. Inverse of ``as_lists``."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten(), sizes_to_bounds(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the underlying bytes and the bounds of each text."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int32)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_bytes(
    data: np.ndarray, bounds: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow array from bytes and bounds. Inverse of ``byte_view``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(bounds) - 1, buffers)


def as_objects(values: pa.Array) -> np.ndarray:
    """Convert to a NumPy array, with strings and bytes as Python objects. Several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the non-empty words and the bounds of each text."""
    return drop_empty_strings(*flatten_lists(pc.ascii_split_whitespace(texts)))


def drop_empty_strings(
    strings: pa.Array, bounds: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    data, offsets = byte_view(strings)
    empty_idx = np.flatnonzero(offsets[1:] == offsets[:-1])
    return from_bytes(
        data, np.delete(offsets, empty_idx), pa.string()
    ), bounds - np.searchsorted(empty_idx, bounds)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 mixing function."""
    mixed = values.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)


def shingle_bags(texts: pa.Array, width: int) -> Bags:
    """Count the shingles of ``width`` words in each text, ignoring case."""
    words, bounds = split_words(texts)
    encoded = words.dictionary_encode()
    vocabulary = as_objects(pc.utf8_lower(encoded.dictionary).cast(pa.binary()))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return count_shingles(
        hashes.view(np.int64)[encoded.indices.to_numpy()], bounds, width
    )


def count_shingles(hashes: np.ndarray, bounds: np.ndarray, width: int) -> Bags:
    """Count the shingles of ``width`` consecutive hashed items in each text.

    Shorter texts, including empty ones, are zero-padded to a single shingle, so no bag is empty.
    """
    sizes = np.diff(bounds)
    pad_sizes = np.maximum(width - sizes, 0)
    padded = np.insert(hashes, np.repeat(bounds[1:], pad_sizes), 0)
    shingles = padded[: len(padded) - width + 1].copy()
    for offset, factor in enumerate(mix64(np.arange(1, width)) | 1, start=1):
        shingles += padded[offset : offset + len(shingles)] * factor
    cross_text_indices = np.cumsum(sizes + pad_sizes)[:-1, None] - np.arange(1, width)
    shingles = mix64(np.delete(shingles, cross_text_indices.ravel()))

    shingle_bounds = sizes_to_bounds(sizes + pad_sizes - width + 1)
    for start, stop in pairwise(shingle_bounds.tolist()):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[shingle_bounds[:-1]] = True
    first_idx = np.flatnonzero(is_first)
    return Bags(
        shingles[first_idx],
        np.diff(first_idx, append=len(shingles)),
        np.searchsorted(first_idx, shingle_bounds),
    )

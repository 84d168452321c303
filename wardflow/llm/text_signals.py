"""Language-agnostic, document-level quality signals for separating prose from low-quality text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardflow.llm.words import (
    Bags,
    byte_view,
    count_shingles,
    flatten_lists,
    mix64,
    split_words,
    segment_sums,
    drop_empty_strings,
)

SIGNALS = (
    "log_bytes",
    "letter_share",
    "capital_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "byte_entropy",
    "mean_word_length",
    "short_word_share",
    "wordless_share",
    "echo_share",
    "top_word_share",
    "repeated_word_share",
    "repeated_phrase_share",
    "log_words_per_line",
    "closed_line_share",
    "repeated_line_share",
)

_BYTES = np.arange(256)
_CAPITAL = np.isin(_BYTES, list(string.ascii_uppercase.encode()))
_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode())) | (_BYTES >= 0x80)
_DIGIT = np.isin(_BYTES, list(string.digits.encode()))
_PUNCTUATION = np.isin(_BYTES, list(b".,;:?'\"()-"))
_SYMBOL = np.isin(_BYTES, list(string.punctuation.encode())) & ~_PUNCTUATION
_SENTENCE_END = np.isin(_BYTES, list(b'.!?"'))


def text_signals(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and one column per name in ``SIGNALS``.

    Ratios with a zero denominator are 0.
    """
    words, bounds = split_words(texts)
    signals = (
        _byte_signals(texts)
        | _word_signals(words, bounds)
        | _line_signals(texts, np.diff(bounds))
    )
    return np.column_stack([signals[name] for name in SIGNALS]).astype(np.float32)


def _byte_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    data, byte_offsets = byte_view(texts)
    histograms = np.array(
        [
            np.bincount(text, minlength=256)
            for text in np.split(data, byte_offsets[1:-1])
        ],
        np.int32,
    )
    sizes = np.diff(byte_offsets)
    letters, capitals, digits, punctuation, symbols = (
        histograms[:, mask].sum(axis=1)
        for mask in (_LETTER, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL)
    )
    rows, byte_values = histograms.nonzero()
    frequencies = histograms[rows, byte_values] / sizes[rows]
    return {
        "log_bytes": np.log1p(sizes),
        "letter_share": _safe_ratio(letters, sizes),
        "capital_share": _safe_ratio(capitals, letters),
        "digit_share": _safe_ratio(digits, sizes),
        "punctuation_share": _safe_ratio(punctuation, sizes),
        "symbol_share": _safe_ratio(symbols, sizes),
        "byte_entropy": np.bincount(
            rows, -frequencies * np.log2(frequencies), len(texts)
        ),
    }


def _word_signals(words: pa.Array, bounds: np.ndarray) -> dict[str, np.ndarray]:
    data, byte_offsets = byte_view(words)
    word_lengths = np.diff(byte_offsets)
    word_counts = np.diff(bounds)
    hashes = _hashed_string_ids(words)
    repeats_previous = hashes == np.roll(hashes, 1)
    repeats_previous[bounds[:-1][word_counts > 0]] = False
    word_bags = count_shingles(hashes, bounds, 1)
    return {
        "mean_word_length": _safe_ratio(np.diff(byte_offsets[bounds]), word_counts),
        "short_word_share": _safe_ratio(
            segment_sums(word_lengths <= 3, bounds), word_counts
        ),
        "wordless_share": _safe_ratio(
            segment_sums(~_LETTER[data[byte_offsets[:-1]]], bounds), word_counts
        ),
        "echo_share": _safe_ratio(segment_sums(repeats_previous, bounds), word_counts),
        "top_word_share": _safe_ratio(
            np.maximum.reduceat(word_bags.weights, word_bags.bounds[:-1]) - 1,
            word_counts,
        ),
        "repeated_word_share": _duplicate_ratio(word_bags),
        "repeated_phrase_share": _duplicate_ratio(count_shingles(hashes, bounds, 3)),
    }


def _line_signals(texts: pa.Array, word_counts: np.ndarray) -> dict[str, np.ndarray]:
    lines, bounds = flatten_lists(pc.split_pattern(texts, "\n"))
    lines, bounds = drop_empty_strings(pc.ascii_trim_whitespace(lines), bounds)
    data, byte_offsets = byte_view(lines)
    line_counts = np.diff(bounds)
    return {
        "log_words_per_line": np.log1p(_safe_ratio(word_counts, line_counts)),
        "closed_line_share": _safe_ratio(
            segment_sums(_SENTENCE_END[data[byte_offsets[1:] - 1]], bounds), line_counts
        ),
        "repeated_line_share": _duplicate_ratio(
            count_shingles(_hashed_string_ids(lines), bounds, 1)
        ),
    }


def _hashed_string_ids(strings: pa.Array) -> np.ndarray:
    return mix64(strings.dictionary_encode().indices.to_numpy().astype(np.int64))


def _duplicate_ratio(bags: Bags) -> np.ndarray:
    return 1 - np.diff(bags.bounds) / segment_sums(bags.weights, bags.bounds)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)

"""Count the words in a corpus and map them to the network's small symbol vocabulary.

Texts are split on ASCII whitespace, ASCII letters are lowercased, and one end token is appended to each
text. The most frequent words get dedicated symbols. Every other word shares a symbol with words of the
same shape, defined by its first two bytes and its trailing punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.recurrent import END
from wardflow.llm.tasks import sanitize_text, ship_package, text_slices
from wardflow.llm.words import as_lists, sizes_to_bounds, byte_view, split_words
from wardflow.storage.intermediates import materialize

PSEUDO_COUNT = 0.5

_END_WORD = ""
_OTHER = 1
_SHAPES = 3 << 16
_MAX_LISTED_WORD_BYTES = 64
_END_PUNCTUATION_CLASS = np.isin(np.arange(256), list(b".!?")) + 2 * np.isin(
    np.arange(256), list(b",;:")
)


class TokenizedTexts(NamedTuple):
    """A batch of tokenized texts. ``counts`` is 0 for ``unlisted`` tokens; look those up in the word count table."""

    symbols: np.ndarray
    counts: np.ndarray
    bounds: np.ndarray
    unlisted: pa.ListArray


@dataclass(frozen=True)
class Lexicon:
    """A size-bounded vocabulary broadcast to tasks, with counts of frequent words and per-symbol totals.

    ``symbol_mass`` is the sum of the smoothed counts of a symbol's words, plus a pseudocount for unseen words.
    """

    words: pa.Array
    word_counts: np.ndarray
    word_symbols: np.ndarray
    shape_symbols: np.ndarray
    symbol_counts: np.ndarray
    symbol_mass: np.ndarray
    distinct_tokens: int

    @property
    def tokens(self) -> int:
        return int(self.symbol_counts.sum())

    def read(self, texts: pa.Array) -> TokenizedTexts:
        words, bounds = _tokenize(texts)
        word_indices = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        is_unlisted = word_indices < 0
        unlisted = words.filter(is_unlisted)
        symbols = np.append(self.word_symbols, np.int32(_OTHER))[word_indices]
        symbols[is_unlisted] = self.shape_symbols[_word_shapes(unlisted)]
        return TokenizedTexts(
            np.insert(symbols, bounds[1:], END),
            np.insert(
                np.append(self.word_counts, 0)[word_indices],
                bounds[1:],
                self.symbol_counts[END],
            ),
            bounds + np.arange(len(bounds)),
            as_lists(unlisted, sizes_to_bounds(is_unlisted)[bounds]),
        )


def count_words(docs: DataFrame) -> DataFrame:
    """Return a materialized table of word, shape and count per distinct token. The end token is the empty string."""
    ship_package(docs.sparkSession)
    batch_counts = docs.select(sanitize_text("text")).mapInArrow(
        _count_batches, "word string, shape int, count long"
    )
    return materialize(
        batch_counts.groupBy("word").agg(
            F.max("shape").alias("shape"), F.sum("count").alias("count")
        )
    )


def build_lexicon(counts: DataFrame, num_symbols: int, max_words: int) -> Lexicon:
    """Assign up to half of ``num_symbols`` to words and the rest to shapes, with ids ordered by frequency."""
    shapes = (
        counts.groupBy("shape")
        .agg(F.sum("count").alias("tokens"), F.count("*").alias("words"))
        .toArrow()
    )
    # The end token has shape -1, which indexes the extra last element.
    shape_counts, words_per_shape = np.zeros((2, _SHAPES + 1), np.int64)
    shape_counts[shapes["shape"].to_numpy()] = shapes["tokens"].to_numpy()
    words_per_shape[shapes["shape"].to_numpy()] = shapes["words"].to_numpy()
    distinct_tokens = int(words_per_shape.sum())

    vocabulary = _most_frequent_words(counts, max_words)
    words = vocabulary["word"].combine_chunks().cast(pa.string())
    word_counts = vocabulary["count"].to_numpy()
    word_shapes = vocabulary["shape"].to_numpy()
    top_k = min(len(words), (num_symbols - 2) // 2)
    np.subtract.at(shape_counts, word_shapes[:top_k], word_counts[:top_k])
    np.subtract.at(words_per_shape, word_shapes[:top_k], 1)
    common_shapes = np.argsort(-shape_counts[:-1], kind="stable")[
        : num_symbols - 2 - top_k
    ]
    by_frequency = np.argsort(
        -np.concatenate([word_counts[:top_k], shape_counts[common_shapes]]),
        kind="stable",
    )
    symbol_ids = 2 + np.argsort(by_frequency)

    shape_symbols = np.full(_SHAPES + 1, _OTHER, np.int32)
    shape_symbols[common_shapes], shape_symbols[-1] = symbol_ids[top_k:], END
    word_symbols = shape_symbols[word_shapes]
    word_symbols[:top_k] = symbol_ids[:top_k]
    symbol_counts = np.bincount(shape_symbols, shape_counts, num_symbols).astype(
        np.int64
    )
    symbol_counts[symbol_ids[:top_k]] = word_counts[:top_k]
    mass = symbol_counts + PSEUDO_COUNT * (
        1 + np.bincount(shape_symbols[:-1], words_per_shape[:-1], num_symbols)
    )
    return Lexicon(
        words,
        word_counts,
        word_symbols,
        shape_symbols,
        symbol_counts,
        mass,
        distinct_tokens,
    )


def _most_frequent_words(counts: DataFrame, max_words: int) -> pa.Table:
    """Return up to ``max_words`` short words, most frequent first. A histogram-based cutoff avoids a global sort."""
    short_words = counts.filter(
        F.octet_length("word").between(1, _MAX_LISTED_WORD_BYTES)
    )
    binned = short_words.withColumn("band", F.floor(F.log2("count") * 16))
    histogram = (
        binned.groupBy("band").count().toArrow().sort_by([("band", "descending")])
    )
    excluded_bins = histogram["band"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > max_words
    ]
    top_words = binned.filter(F.col("band") > int(excluded_bins.max(initial=-1)))
    return (
        top_words.drop("band")
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return split_words(pc.ascii_lower(texts))


def _word_shapes(words: pa.Array) -> np.ndarray:
    data, offsets = byte_view(words)
    first, last = offsets[:-1], offsets[1:] - 1
    prefix = data[first].astype(np.int32) << 8 | data[np.minimum(first + 1, last)]
    return (_END_PUNCTUATION_CLASS[data[last]] << 16 | prefix).astype(np.int32)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = pa.chunked_array(
            [_tokenize(texts)[0] for texts in text_slices(batch[0])], pa.string()
        )
        words, counts = tokens.value_counts().flatten()
        yield pa.record_batch(
            {"word": words, "shape": _word_shapes(words), "count": counts}
        )
        yield pa.record_batch(
            {
                "word": [_END_WORD],
                "shape": pa.array([-1], pa.int32()),
                "count": [len(batch)],
            }
        )

"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character 1- to 4-grams of a text or a language. A text's distance to a
language is the out-of-place measure: the sum of its n-grams' rank differences between the two profiles.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.tasks import (
    map_texts,
    sanitize_text,
    ship_package,
    struct_of,
    text_slices,
    with_fields,
)
from wardflow.llm.words import as_objects
from wardflow.storage.intermediates import materialize

UNDETERMINED = "und"
MAX_PROFILE_ENTRIES = 2_000_000

_WORD_SEPARATOR = ord(" ")
_UNIT_BITS = np.uint64(16)
_UNIT_MASK = np.uint64(0xFFFF)
_COUNTED_AT_ONCE = 1 << 20

Counts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageProfiles:
    """``ranks[i, j]`` is the rank of ``grams[i]`` in the profile of ``languages[j]``, or -1 if it is absent.

    ``grams`` is sorted in ascending order. The last row of ``ranks`` is a sentinel for unknown n-grams.
    """

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    size: int


def fit_language_profiles(docs: DataFrame, size: int = 4000) -> LanguageProfiles:
    """Build a profile of the ``size`` most frequent n-grams per ``lang``, counted over each full ``text``.

    Rows with no language or no letters are ignored, and duplicate rows are all counted. Ties are broken
    by n-gram. Counts are pre-aggregated before the shuffle, so a dominant language does not cause skew.
    """
    if not 0 < size <= np.iinfo(np.int16).max:
        raise ValueError("A profile holds between 1 and 32,767 n-grams")
    ship_package(docs.sparkSession)
    labelled = (
        docs.filter(F.col("lang").isNotNull())
        .select(sanitize_text("lang"), sanitize_text("text"))
        .toDF("lang", "text")
    )
    partial_counts = labelled.mapInArrow(
        _count_by_language, "lang string, gram long, count long"
    )
    counts = _candidate_grams(
        materialize(
            partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
        ),
        size,
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    )
    entries = (
        counts.withColumn("place", rank)
        .filter(F.col("place") <= size)
        .limit(MAX_PROFILE_ENTRIES + 1)
        .toArrow()
    )
    if len(entries) > MAX_PROFILE_ENTRIES:
        raise ValueError(
            f"Too many languages for profiles of {size} n-grams; choose a smaller size"
        )
    languages, language_indices = np.unique(
        entries["lang"].to_numpy(), return_inverse=True
    )
    grams, gram_indices = np.unique(
        entries["gram"].to_numpy().view(np.uint64), return_inverse=True
    )
    ranks = np.full((len(grams) + 1, len(languages)), -1, np.int16)
    ranks[gram_indices, language_indices] = entries["place"].to_numpy() - 1
    return LanguageProfiles(tuple(languages), grams, ranks, size)


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, text_grams: int = 400
) -> DataFrame:
    """Add lang_pred, score and margin to ``docs``, using the top ``text_grams`` n-grams of each full text.

    The score is 1 - distance / maximum possible distance, and the margin is the difference between the
    top two scores. Ties are broken alphabetically. The result is ``und`` with zero score and margin if the
    text is null or has no letters, or if ``profiles`` is empty. Each prediction depends only on the row's
    text, and the output columns overwrite existing columns of the same name.
    """
    return with_fields(
        docs,
        _language_prediction(profiles, text_grams),
        ["lang_pred", "score", "margin"],
    )


def keep_identified(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.1,
    text_grams: int = 400,
) -> DataFrame:
    """Filter to rows that match a known language or, if ``profiles`` is empty, to rows containing a letter."""
    if not profiles.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions = F.array(_language_prediction(profiles, text_grams))
    return docs.filter(
        F.exists(
            predictions,
            lambda pred: (pred["lang_pred"] != UNDETERMINED)
            & (pred["score"] >= min_score),
        )
    )


def count_grams(units: np.ndarray) -> Counts:
    """Return the sorted distinct 1- to 4-grams of 16-bit code units, each packed into 64 bits, and their counts.

    Texts are separated by three zero units, which never appear in an n-gram. Long inputs are counted in batches.
    """
    padded = np.concatenate([units, np.zeros(3, np.uint16)]).astype(">u2")
    four_grams = np.ndarray(len(units), ">u8", padded, strides=2)
    starts = range(0, len(four_grams), _COUNTED_AT_ONCE)
    return reduce(
        _add_counts,
        (
            _count_prefixes(four_grams[start : start + _COUNTED_AT_ONCE])
            for start in starts
        ),
    )


def _add_counts(one: Counts, other: Counts) -> Counts:
    grams, gram_indices = np.unique(
        np.concatenate([one[0], other[0]]), return_inverse=True
    )
    return grams, np.bincount(gram_indices, np.concatenate([one[1], other[1]])).astype(
        np.int64
    )


def _count_prefixes(four_grams: np.ndarray) -> Counts:
    """Count all prefixes of the 4-grams with a single sort.

    Dropping the last code unit preserves the sort order, so shorter n-grams can be counted by run length.
    """
    grams = four_grams.astype(np.uint64)
    grams.sort()
    run_ends = np.arange(1, len(grams) + 1)
    gram_arrays, count_arrays = [], []
    for _ in range(4):
        is_run_end = np.ones(len(grams), bool)
        np.not_equal(grams[1:], grams[:-1], out=is_run_end[:-1])
        end_indices = is_run_end.nonzero()[0]
        grams = grams[end_indices]
        run_ends = run_ends[end_indices]
        counts = run_ends.copy()
        counts[1:] -= run_ends[:-1]
        gram_arrays.append(grams)
        count_arrays.append(counts)
        grams = grams >> _UNIT_BITS
    grams = np.concatenate(gram_arrays[::-1])
    counts = np.concatenate(count_arrays[::-1])
    first_unit_offsets = np.repeat(
        np.arange(4, dtype=np.uint64), [len(array) for array in gram_arrays[::-1]]
    )
    is_within_text = (grams & _UNIT_MASK != 0) & (
        grams >> (first_unit_offsets * _UNIT_BITS) != 0
    )
    return grams[is_within_text], counts[is_within_text]


def letter_units(text: str) -> np.ndarray:
    """Encode letters and marks as lowercase code units, with one separator around each word.

    Return an empty array if the text has no letters.
    """
    if not any(map(str.isalpha, text)):
        return np.zeros(0, np.uint16)
    units = _unit_table().take(np.frombuffer(f" {text} ".encode("utf-32-le"), "<i4"))
    is_separator = units == _WORD_SEPARATOR
    is_repeated_separator = np.zeros(len(units), bool)
    np.logical_and(is_separator[1:], is_separator[:-1], out=is_repeated_separator[1:])
    return units[~is_repeated_separator]


@cache
def _unit_table() -> np.ndarray:
    """Build a lookup table from code point to code unit. Non-BMP letters share the 2,048 surrogate values."""
    table = np.full(sys.maxunicode + 1, _WORD_SEPARATOR, np.uint16)
    for character in filter(str.isprintable, map(chr, range(len(table)))):
        if unicodedata.category(character)[0] in "LM":
            code_point = ord(character.lower()[0])
            table[ord(character)] = (
                code_point if code_point <= 0xFFFF else 0xD800 + code_point % 2048
            )
    return table


def _candidate_grams(counts: DataFrame, size: int) -> DataFrame:
    """Prefilter to possible top-``size`` n-grams using a count histogram, so no task sorts an entire language."""
    binned = counts.withColumn("band", F.floor(F.log2("count") * 16))
    histogram = binned.groupBy("lang", "band").agg(F.count("*").alias("grams"))
    preceding_count = F.sum("grams").over(
        Window.partitionBy("lang").orderBy(F.desc("band"))
    ) - F.col("grams")
    candidate_bins = (
        histogram.withColumn("ahead", preceding_count)
        .filter(F.col("ahead") < size)
        .select("lang", "band")
    )
    return binned.join(materialize(candidate_bins), ["lang", "band"], "left_semi").drop(
        "band"
    )


def _count_texts(texts: pa.Array) -> Counts:
    separator = np.zeros(3, np.uint16)
    return count_grams(
        np.concatenate(
            [
                part
                for text in as_objects(texts)
                for part in (letter_units(text), separator)
            ]
        )
    )


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            grams, counts = reduce(_add_counts, map(_count_texts, text_slices(texts)))
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(grams)),
                    "gram": grams.view(np.int64),
                    "count": counts,
                }
            )


def _language_prediction(profiles: LanguageProfiles, text_grams: int) -> Column:
    def predict_batch(texts: pa.Array) -> pa.Array:
        predictions = [
            _nearest_language(text, profiles, text_grams) for text in as_objects(texts)
        ]
        languages, scores, margins = map(list, zip(*predictions, strict=True))
        return struct_of(lang_pred=languages, score=scores, margin=margins)

    return map_texts(
        predict_batch, "lang_pred string, score double, margin double", "text"
    )


def _nearest_language(
    text: str, profiles: LanguageProfiles, text_grams: int
) -> tuple[str, float, float]:
    units = letter_units(text)
    if not len(units) or not profiles.languages:
        return UNDETERMINED, 0.0, 0.0
    grams, counts = count_grams(units)
    top_indices = (
        np.sort((-counts << 32) + np.arange(len(grams)))[
            : min(text_grams, profiles.size)
        ]
        & 0xFFFFFFFF
    )
    top_grams = grams[top_indices]
    gram_indices = np.searchsorted(profiles.grams[:-1], top_grams)
    ranks = profiles.ranks.take(
        np.where(profiles.grams[gram_indices] == top_grams, gram_indices, -1), axis=0
    ).T.copy()
    rank_distances = np.where(
        ranks < 0, profiles.size, np.abs(ranks - np.arange(len(top_grams)))
    )
    scores = 1 - rank_distances.sum(axis=1) / (len(top_grams) * profiles.size)
    best_score, second_score = [*sorted(scores.tolist(), reverse=True), 0.0][:2]
    return profiles.languages[scores.argmax()], best_score, best_score - second_score

"""Bounded-size Bloom filters for pre-filtering a large table without shuffling it.

Each value sets three bits in one 64-bit word. Filters are capped at ``MAX_WORDS`` words; beyond eight
million values, the false positive rate increases instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_WORDS = 1 << 21


def bloom_semi_join(df: DataFrame, value: Column, keys_df: DataFrame) -> DataFrame:
    """Return all rows whose ``value`` is in the single-column ``keys_df``, plus rare false positives.

    Only non-zero words are broadcast, so the cost scales with the number of keys.
    """
    words_df = _build_bloom_words(
        keys_df.select(*_word_and_bits(keys_df[0], MAX_WORDS))
    )
    index, mask = _word_and_bits(value, MAX_WORDS)
    return df.join(
        F.broadcast(words_df),
        (index == words_df["_word"]) & _has_all_bits(words_df["_bits"], mask),
        "left_semi",
    )


def bloom_might_contain(value: Column, keys_df: DataFrame) -> Column:
    """Test membership in the materialized, single-column ``keys_df``, with a false positive rate of about 1%."""
    num_words = min(keys_df.count() // 4 + 1, MAX_WORDS)
    zero_words_df = keys_df.sparkSession.range(num_words).select(
        "id", F.lit(0).cast("long")
    )
    words_df = _build_bloom_words(
        keys_df.select(*_word_and_bits(keys_df[0], num_words)).union(zero_words_df)
    )
    bitset = words_df.agg(
        F.sort_array(F.collect_list(F.struct("_word", "_bits")))["_bits"]
    ).scalar()
    index, mask = _word_and_bits(value, num_words)
    return _has_all_bits(F.get(bitset, index), mask)


def _word_and_bits(value: Column, num_words: int) -> tuple[Column, Column]:
    value_hash = F.xxhash64(value)
    one = F.lit(1).cast("long")
    positions = (
        F.shiftright(value_hash, shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12)
    )
    mask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (F.call_function("shiftleft", one, pos) for pos in positions),
    )
    return F.pmod(F.shiftright(value_hash, 18), F.lit(num_words)).cast("int"), mask


def _build_bloom_words(masks_df: DataFrame) -> DataFrame:
    return (
        masks_df.toDF("_word", "_bits")
        .groupBy("_word")
        .agg(F.bit_or("_bits").alias("_bits"))
    )


def _has_all_bits(word: Column, mask: Column) -> Column:
    return word.bitwiseAND(mask) == mask

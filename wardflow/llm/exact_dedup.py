"""Exact deduplication in three stages: length, prefix hash, then full hash.

Texts are duplicates if they are identical after removing all ASCII whitespace; null is treated as empty.
The first two stages shuffle only a few bytes per row. Only the remaining duplicate candidates are hashed
in full and grouped by that hash, so the texts of all other rows are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.groups import first_per_group, with_row_id, with_group_aggregates
from wardflow.llm.tasks import select_with_carried
from wardflow.operators.membership import bloom_might_contain
from wardflow.storage.intermediates import materialize

WHITE_SPACE = " \t\n\v\f\r"
PREFIX_CHARACTERS = 64


def remove_white_space(text: Column | str) -> Column:
    content = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        content = F.replace(content, F.lit(character))
    return content


def content_digest(text: Column | str) -> Column:
    """Return the SHA-256 hex digest of the text with ASCII whitespace removed."""
    return F.sha2(remove_white_space(text), 256)


def mark_exact_duplicates(
    docs: DataFrame, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``carry`` columns, keep_id, group_size and kept for each row of ``docs`` (doc_id, text).

    Each duplicate group keeps its longest text, breaking ties by lowest doc_id, nulls last. Exactly one row
    is kept even if rows are identical. Null, empty and blank texts form one group, and long texts are
    compared in full. Other columns are ignored, and output columns overwrite ``carry`` columns of the same name.
    """
    digest = F.when(_is_duplicate_candidate(docs), F.unhex(content_digest("text")))
    hashed = with_row_id(
        docs.select(
            F.struct(*carry).alias("carried"),
            _dedup_sort_key().alias("own"),
            digest.alias("digest"),
        )
    )
    sort_key = F.struct("own", "row_id")
    candidates = with_group_aggregates(
        hashed.filter("digest IS NOT NULL"),
        ["digest"],
        first=(F.min, sort_key),
        group_size=(F.sum, F.lit(1)),
    )
    singletons = hashed.filter("digest IS NULL").withColumns(
        {"first": sort_key, "group_size": F.lit(1).cast("long")}
    )
    return select_with_carried(
        candidates.unionByName(singletons),
        keep_id=F.col("first.own.doc_id"),
        group_size=F.col("group_size"),
        kept=F.col("first.row_id") == F.col("row_id"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` marks as kept, with all their columns."""
    is_candidate = _is_duplicate_candidate(docs)
    deduplicated = first_per_group(
        docs.filter(is_candidate), content_digest("text"), _dedup_sort_key()
    )
    return docs.filter(~is_candidate).union(deduplicated)


def _dedup_sort_key() -> Column:
    return F.struct(
        (-F.coalesce(F.length("text"), F.lit(0))).alias("brevity"),
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("spelling"),
    )


def _is_duplicate_candidate(docs: DataFrame) -> Column:
    """Build a Bloom filter predicate on doc_id that matches every row sharing its length and prefix with another."""
    normalized = docs.select("doc_id", remove_white_space("text").alias("content"))
    candidates = with_row_id(
        normalized.select(
            "doc_id",
            F.octet_length("content").alias("length"),
            F.xxhash64(F.substring("content", 1, PREFIX_CHARACTERS)).alias("prefix"),
        )
    )
    for keys in (["length"], ["length", "prefix"]):
        with_counts = with_group_aggregates(candidates, keys, alike=(F.sum, F.lit(1)))
        candidates = materialize(with_counts.filter("alike > 1").drop("alike"))
    return bloom_might_contain(F.col("doc_id"), candidates.select("doc_id"))

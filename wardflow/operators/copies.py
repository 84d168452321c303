"""Deduplication for extracts that have no version column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.operators.joins import lookup_join
from wardflow.storage.intermediates import materialize


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize and return the keys that occur more than once, reading only the key columns."""
    return materialize(df.groupBy(*keys).count().filter("count > 1").select(*keys))


def collapse_duplicates(
    df: DataFrame, duplicate_keys_df: DataFrame, lineage_cols: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate identical rows to one per non-null key, with the original row count in ``copies``.

    Keys with conflicting rows are dropped. Only rows matching ``duplicate_keys_df`` are aggregated and
    compared by a 128-bit hash; the rest just pass through the join. ``lineage_cols`` are excluded from
    the comparison and taken from the duplicate that sorts first by those columns.
    """
    keys = duplicate_keys_df.columns
    value_cols = [name for name in df.columns if name not in (*keys, *lineage_cols)]
    flagged_df = lookup_join(
        df, duplicate_keys_df.withColumn("_repeated", F.lit(True)), keys, "left"
    )
    # xxhash64 skips nulls, so hash each value together with a null indicator.
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in value_cols)
    hashed_df = flagged_df.filter("_repeated").selectExpr(
        "*",
        f"xxhash64(1, {hash_inputs}) AS _high",
        f"xxhash64(2, {hash_inputs}) AS _low",
    )
    deduplicated_df = hashed_df.groupBy(*keys).agg(
        F.expr("min(_high) = max(_high) AND min(_low) = max(_low) AS _agree"),
        F.expr("count(*) AS copies"),
        *(F.expr(f"first({name}) AS {name}") for name in value_cols),
        *min_row_aggregates(lineage_cols),
    )
    unique_df = flagged_df.filter("_repeated IS NULL").selectExpr(
        *df.columns, "1L AS copies"
    )
    return unique_df.union(deduplicated_df.filter("_agree").select(*unique_df.columns))


def min_row_aggregates(columns: Sequence[str]) -> list[Column]:
    """Build aggregates that take all ``columns`` from the row that sorts first by them in each group."""
    return [F.min(F.struct(*columns))[name].alias(name) for name in columns]

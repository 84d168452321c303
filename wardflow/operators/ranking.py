"""Top-N selection and deduplication per key.

Spark applies a constant rank limit both before and after the shuffle, so a hot key shuffles
at most that many rows from each input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    rank: str = "_rank",
) -> DataFrame:
    """Return the first ``limit`` rows per key by SQL sort expressions, numbered from 1 in column ``rank``."""
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
    ranked_df = df.selectExpr("*", f"row_number() OVER ({window}) AS {rank}")
    return ranked_df.filter(f"{rank} <= {limit}")


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to the SQL sort expressions in ``order_by``."""
    return top_n_per_key(df, keys, order_by, 1).drop("_rank")


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest values in the ``order_by`` columns."""
    return keep_first(df, keys, [f"{column} DESC" for column in order_by])

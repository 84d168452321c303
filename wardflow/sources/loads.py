"""Split a backlog into consecutive batches so that a long backfill commits incrementally."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.types import TimestampType


def split_into_batches(
    df: DataFrame, column: str, num_batches: int = 2
) -> list[DataFrame]:
    """Split ``df`` into equal-width ranges of a non-null integer or timestamp column.

    Every row belongs to exactly one batch, and rows with the same value share a batch.
    """
    is_timestamp = isinstance(df.schema[column].dataType, TimestampType)
    to_number, from_number = (
        ("unix_micros", "timestamp_micros") if is_timestamp else ("bigint", "bigint")
    )
    min_value, max_value = df.selectExpr(
        f"{to_number}(min({column}))", f"{to_number}(max({column}))"
    ).first()
    if min_value is None:
        return [df]
    bounds = sorted(
        {
            min_value + (max_value + 1 - min_value) * i // num_batches
            for i in range(num_batches + 1)
        }
    )
    return [
        df.filter(
            f"{column} BETWEEN {from_number}({start}) AND {from_number}({end - 1})"
        )
        for start, end in pairwise(bounds)
    ]

"""DataFrame projection and union helpers."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, without re-evaluating expensive expressions in downstream filters.

    Predicate pushdown inlines a projected expression into every predicate that references it. Emitting
    the values from a single-row generator ensures they are evaluated once per row.
    """
    output_cols = list(dict.fromkeys([*rows.columns, *columns]))
    passthrough_cols = [name for name in rows.columns if name not in columns]
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select(*passthrough_cols, F.inline(F.array(values))).select(
        *output_cols
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)

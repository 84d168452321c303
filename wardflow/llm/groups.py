"""Group operations that keep partitions balanced when keys are heavily skewed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardflow.llm.tasks import temp_column_name
from wardflow.storage.intermediates import materialize


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a unique ``row_id`` and materialize the result so that the ids stay stable when tasks rerun."""
    return materialize(df.withColumn("row_id", F.monotonically_increasing_id()))


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    **aggregations: tuple[Callable[[Column], Column], Column],
) -> DataFrame:
    """Add group sums, minima or maxima to each row. Requires ids from ``with_row_id`` and non-null ``keys``.

    Rows are salted with the partition id encoded in ``row_id``. Each group is pre-aggregated per salt and
    the final aggregates are joined back on keys and salt, so each salted key covers no more rows of a
    group than one source partition held.
    """
    salted = df.withColumn("salt", F.shiftright("row_id", 33))
    partial_aggs = salted.groupBy(*keys, "salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregations.items())
    )
    window = Window.partitionBy(*keys)
    final_aggs = partial_aggs.withColumns(
        {
            name: agg_fn(F.col(name)).over(window)
            for name, (agg_fn, _) in aggregations.items()
        }
    )
    return salted.join(final_aggs, [*keys, "salt"]).drop("salt")


def first_per_group(df: DataFrame, group_key: Column, sort_key: Column) -> DataFrame:
    """Return the first row of each group. Spark also applies the limit before the shuffle, which reduces skew."""
    rank_col = temp_column_name()
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(group_key).orderBy(sort_key))
    )
    return ranked.filter(F.col(rank_col) == 1).drop(rank_col)

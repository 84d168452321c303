"""Joins that tolerate key skew on the left side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.storage.intermediates import materialize


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``df`` to a lookup table with one or a few rows per key.

    Spark broadcasts the lookup table if it is small enough. Otherwise AQE splits skewed partitions, which
    requires that both sides are freshly shuffled and no downstream operator relies on the join's
    partitioning. A table just deduplicated on the join key would prevent that, so the join also
    compares a hash of the keys, giving it a partitioning that no other operator shares.
    """
    aliases = {key: f"_table_{key}" for key in join_keys}
    right_df = lookup_df.dropna(subset=list(join_keys)).withColumnsRenamed(aliases)
    common_types = df.select(*join_keys).union(lookup_df.select(*join_keys)).dtypes
    left_keys = ", ".join(
        f"cast({key} AS {data_type})" for key, data_type in common_types
    )
    right_keys = ", ".join(
        f"cast({aliases[key]} AS {data_type})" for key, data_type in common_types
    )
    key_conditions = (f"{key} = {alias}" for key, alias in aliases.items())
    condition = " AND ".join(
        [f"xxhash64({left_keys}) = xxhash64({right_keys})", *key_conditions]
    )
    return df.join(right_df, F.expr(condition), how).drop(*aliases.values())


def semi_join(df: DataFrame, filter_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match a row of ``filter_df`` on all of its columns.

    The distinct keys are materialized first, so Spark knows whether it can broadcast them and avoid shuffling ``df``.
    """
    return lookup_join(
        df, materialize(filter_df.distinct()), filter_df.columns, "left_semi"
    )


def versions_of_matching_keys(
    versions_df: DataFrame, keys: Sequence[str], filter_df: DataFrame
) -> DataFrame:
    """Return all versions of each key that has at least one version matching ``filter_df``.

    A correction can reassign a stay to another patient, so finding a patient's current stays
    requires all versions of every stay ever assigned to that patient.
    """
    return semi_join(versions_df, semi_join(versions_df, filter_df).select(*keys))

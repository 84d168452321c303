"""Depth-limited traversal of linked rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardflow.operators.joins import lookup_join
from wardflow.storage.intermediates import materialize


def follow_links(links_df: DataFrame, max_steps: int) -> DataFrame:
    """Return the ``path`` of at most ``max_steps`` steps from each ``node`` flagged ``is_start``.

    ``links_df`` has one row per ``node``, with the ``step`` to add to the path and the ``next`` node,
    which is null at the end of a chain. Cycles are followed up to the limit. Pointer jumping doubles
    the path length on each iteration, so 20 steps take 5 joins. Completed paths skip the lookup.
    """
    paths_df = links_df.selectExpr("node", "is_start", "array(step) AS path", "next")
    for _ in range((max_steps - 1).bit_length()):
        paths_df = materialize(paths_df)
        successors_df = paths_df.selectExpr(
            "node AS next", "path AS more", "next AS after"
        )
        extended_df = lookup_join(
            paths_df.filter("next IS NOT NULL"), successors_df, ["next"], "left"
        ).selectExpr(
            "node",
            "is_start",
            "coalesce(concat(path, more), path) AS path",
            "after AS next",
        )
        paths_df = paths_df.filter("next IS NULL").union(extended_df)
    return paths_df.filter("is_start").selectExpr(
        "node", f"slice(path, 1, {max_steps}) AS path"
    )

"""Connected components of an edge list, computed by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Between iterations, each
task contracts the edges in its partition, which resolves short chains immediately.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.llm.tasks import ship_package
from wardflow.storage.intermediates import materialize

LINK_SCHEMA = "node long, parent long"


def connected_components(
    input_edges: DataFrame, edges_per_task: int = 500_000
) -> DataFrame:
    """Map each ``node`` to the minimum node of its component as ``parent``, given edges as two long columns.

    Component roots have no output row. Duplicate edges and self-loops do not affect the result.
    """
    ship_package(input_edges.sparkSession)
    endpoint_cols = input_edges.columns
    edges = input_edges.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("parent"),
    )
    while True:
        edges = materialize(edges)
        coalesced = edges.coalesce(edges.count() // edges_per_task + 1)
        edges = materialize(
            coalesced.mapInArrow(
                partial(_contract_batches, edges_per_task), LINK_SCHEMA
            )
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges)))


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (member, as_child)")
    return (
        endpoints.groupBy("member")
        .agg(F.expr("max(as_child) = 1 AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )


def _min_parents(edges: DataFrame) -> DataFrame:
    """Return each node's minimum parent.

    The result is materialized because Spark's skew join handling requires a plain shuffle on both sides.
    """
    return materialize(edges.groupBy("node").agg(F.min("parent").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return (
        edges.join(grandparents, "parent", "left")
        .selectExpr("node", "coalesce(least, parent) AS parent")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    with_min_parent = edges.join(_min_parents(edges), "node")
    return with_min_parent.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    ).distinct()


def _contract_batches(
    run_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= run_length:
            yield _contract(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _contract(pa.concat_batches(buffer))


def _contract(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.stack([column.to_numpy() for column in edges.columns]), return_inverse=True
    )
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    is_child = nodes[root] != nodes
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[root[is_child]]})

"""Approximate nearest neighbour search with an inverted file (IVF) index.

Vectors are partitioned into cells by nearest centroid, and a query probes only the cells with the
closest centroids. An index of n vectors has about sqrt(n) cells. Spark runs k-means on all vectors,
collecting only the centroids to the driver on each iteration. The number of cells to probe (nprobe)
is calibrated once at build time, so a query's hits do not depend on the other queries in its batch.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.retrieval import kernel
from wardflow.retrieval.kernel import DOCUMENT_IDS, as_matrix, find_nearest_indices
from wardflow.retrieval.nearest import find_nearest_neighbours, search_shards
from wardflow.retrieval.questions import MAX_LIMIT
from wardflow.retrieval.versions import (
    index_metadata_path,
    new_index_folder,
    publish_index,
    require_documents,
)
from wardflow.session import register_pickle_by_value
from wardflow.storage.lake import Lake

INDEX_KIND = "cells"
KMEANS_ITERATIONS = 3
CALIBRATION_QUERY_COUNT = 200
TARGET_RECALL = 0.98


@dataclass(frozen=True)
class IVFIndex:
    """IVF index holding unit vectors (cell ID in ``shard``), centroids, cell sizes and the probe count."""

    vectors: DataFrame
    centroids: np.ndarray
    sizes: np.ndarray
    probes: int

    @classmethod
    def build(
        cls, lake: Lake, vectors: DataFrame, target_recall: float = TARGET_RECALL
    ) -> IVFIndex:
        """Cluster a stored vector index into cells and publish the result as the current IVF index."""
        register_pickle_by_value(kernel)
        document_count = require_documents(vectors.count())
        centroids = _init_centroids(vectors, math.isqrt(document_count))
        for _ in range(KMEANS_ITERATIONS):
            centroids = _update_centroids(vectors, centroids)
        assigned_df = vectors.select(
            *DOCUMENT_IDS, "vector", _assign_cell(centroids).alias("shard")
        )
        folder = new_index_folder(INDEX_KIND)
        # Sorting by cell enables data skipping at search time, and a skewed cell can span multiple files.
        index_df = lake.write(
            f"{folder}/vectors",
            assigned_df.hint("rebalance", "shard").sortWithinPartitions("shard"),
        )
        counts = index_df.groupBy("shard").count().toArrow()
        sizes = np.bincount(
            counts["shard"].to_numpy(), counts["count"].to_numpy(), len(centroids)
        )
        nprobe = _calibrate_nprobe(index_df, centroids, target_recall)
        lake.write_array(f"{folder}/centroids.npy", centroids)
        lake.write_array(f"{folder}/sizes.npy", sizes)
        publish_index(
            lake,
            INDEX_KIND,
            folder,
            document_count,
            cells=len(centroids),
            probes=nprobe,
        )
        return cls(index_df, centroids, sizes, nprobe)

    @classmethod
    def load(cls, lake: Lake) -> IVFIndex:
        metadata = lake.read_json(index_metadata_path(INDEX_KIND))
        arrays = (
            lake.read_array(f"{metadata['folder']}/{name}.npy")
            for name in ("centroids", "sizes")
        )
        return cls(
            lake.read(f"{metadata['folder']}/vectors"), *arrays, metadata["probes"]
        )

    def search(self, questions: DataFrame, limit: int) -> DataFrame:
        """Return the approximate ``limit`` nearest documents for each encoded question."""
        if not 1 <= limit <= MAX_LIMIT:
            raise ValueError(f"limit must be 1 to {MAX_LIMIT}, not {limit}")
        queries = questions.withColumns(
            {"effective_limit": F.lit(limit), "shards": self._probed_cells(limit)}
        )
        return search_shards(queries, self.vectors)

    def _probed_cells(self, limit: int) -> Column:
        """Select each query's ``probes`` nearest cells, adding more if needed to cover ``limit`` documents."""
        register_pickle_by_value(kernel)
        centroids = self.centroids
        sizes = self.sizes
        nprobe = self.probes

        def select_cells(vector: np.ndarray) -> list[int]:
            ranked_cells = np.argsort(-centroids @ vector, kind="stable")
            return ranked_cells[
                : max(nprobe, np.searchsorted(sizes[ranked_cells].cumsum(), limit) + 1)
            ].tolist()

        return F.arrow_udf(
            lambda vectors: pa.array(map(select_cells, as_matrix(vectors))),
            "array<bigint>",
        )("vector")


def _init_centroids(vectors: DataFrame, num_cells: int) -> np.ndarray:
    """Choose initial centroids by hash, so they are deterministic across partitionings and reruns."""
    buckets = vectors.groupBy(F.expr(f"pmod(xxhash64(hadm_id), {num_cells}) AS cell"))
    seeds = buckets.agg(F.expr("min_by(vector, xxhash64(hadm_id)) AS vector")).toArrow()
    return np.unique(as_matrix(seeds["vector"].combine_chunks()), axis=0)


def _update_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one spherical k-means iteration. Sums are fixed-point (scale 1e6), so addition order does not matter."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(centroids.shape, np.int64)
        for batch in filter(len, batches):
            matrix = as_matrix(batch["vector"])
            np.add.at(
                sums,
                find_nearest_indices(matrix, centroids),
                np.rint(matrix * 1e6).astype(np.int64),
            )
        nonzero_indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {"place": nonzero_indices, "amount": sums.ravel()[nonzero_indices]}
        )

    partial_sums = vectors.select("vector").mapInArrow(
        compute_partial_sums, "place bigint, amount bigint"
    )
    totals = (
        partial_sums.groupBy("place").agg(F.expr("sum(amount) AS amount")).toArrow()
    )
    sums = np.zeros(centroids.shape)
    sums.flat[totals["place"].to_numpy()] = totals["amount"].to_numpy()
    norms = np.linalg.norm(sums, axis=1, keepdims=True)
    return np.divide(sums, norms, out=centroids.astype(float), where=norms > 0)


def _assign_cell(centroids: np.ndarray) -> Column:
    return F.arrow_udf(
        lambda vectors: pa.array(find_nearest_indices(as_matrix(vectors), centroids)),
        "bigint",
    )("vector")


def _calibrate_nprobe(
    index_df: DataFrame, centroids: np.ndarray, target_recall: float
) -> int:
    """Return the smallest nprobe that reaches ``target_recall`` against exact search on synthetic queries.

    Real queries rarely fall inside a cluster, so each synthetic query is the mean of three centroids.
    """
    query_vectors = centroids[
        np.random.default_rng(0).integers(
            len(centroids), size=(CALIBRATION_QUERY_COUNT, 3)
        )
    ].mean(axis=1)
    queries = index_df.sparkSession.createDataFrame(
        pa.table(
            {"request_id": range(len(query_vectors)), "vector": list(query_vectors)}
        )
    )
    single_shard_df = index_df.withColumn("shard", F.lit(0))
    exact_hits = find_nearest_neighbours(
        queries.withColumns({"wanted": F.lit(MAX_LIMIT), "shards": F.lit([0])}),
        single_shard_df,
    )
    neighbours = (
        exact_hits.join(index_df.select("hadm_id", "shard"), "hadm_id")
        .select("request_id", "shard")
        .toArrow()
    )
    cell_ranks = np.argsort(np.argsort(-query_vectors @ centroids.T, kind="stable"))
    neighbour_cell_ranks = cell_ranks[
        neighbours["request_id"].to_numpy(), neighbours["shard"].to_numpy()
    ]
    return int(np.quantile(neighbour_cell_ranks, target_recall, method="higher")) + 1

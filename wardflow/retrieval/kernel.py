"""Per-task search kernel: score documents against queries by matrix multiplication and keep the top k.

Queries and documents are Arrow tables with a ``vector`` column. It holds either a dense unit vector
or a sparse list of weighted terms, which is L2-normalised here. Matrices are multiplied in tiles
that fit the CPU cache.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SCORE_DECIMALS = 9
TILE_QUESTIONS = 256
TILE_DOCUMENTS = 1024
TILE_TERMS = 1024
DOCUMENT_IDS = ("hadm_id", "subject_id")
_MATCH_DTYPE = np.dtype(
    [
        ("question", "i8"),
        ("hadm_id", "i8"),
        ("subject_id", "i8"),
        ("score", "f8"),
        ("level", "i8"),
    ]
)


def find_top_k_matches(
    questions: pa.Table, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Return each query's top ``wanted`` documents from each of its ``shards``."""
    queries_by_shard = defaultdict(list)
    for query_index, shards in enumerate(questions["shards"].to_pylist()):
        for shard in shards:
            queries_by_shard[shard].append(query_index)
    questions = questions.drop_columns("shards").combine_chunks()
    accumulators: dict[int, list[TopKAccumulator]] = {}
    for batch in batches:
        for shard, documents in _split_by_shard(batch):
            if shard not in accumulators:
                starts = range(0, len(queries_by_shard[shard]), TILE_QUESTIONS)
                query_tiles = (
                    queries_by_shard[shard][start : start + TILE_QUESTIONS]
                    for start in starts
                )
                accumulators[shard] = [
                    TopKAccumulator(questions.take(tile).to_batches()[0])
                    for tile in query_tiles
                ]
            for accumulator in accumulators[shard]:
                accumulator.offer(documents)
    return (
        accumulator.matches()
        for shard_accumulators in accumulators.values()
        for accumulator in shard_accumulators
    )


class TopKAccumulator:
    """Tracks the running top-k documents for each query in a tile."""

    def __init__(self, questions: pa.RecordBatch) -> None:
        self.questions = questions
        self.wanted = questions["wanted"].to_numpy()
        self.best = np.empty(0, _MATCH_DTYPE)
        self.last_levels = np.full(len(questions), -np.inf)
        self.last_ids = np.zeros(len(questions), np.int64)

    def offer(self, documents: pa.RecordBatch) -> None:
        """Merge documents that reach a query's current k-th score into its top k.

        This threshold soon prunes most documents. Ties go to the lower ID, so if all IDs in the
        batch exceed that of the k-th match, a document needs a strictly higher score.
        """
        scores = _cosine_similarities(self.questions["vector"], documents["vector"])
        loses_ties = self.last_ids < pc.min(documents["hadm_id"]).as_py()
        thresholds = (
            self.last_levels + np.where(loses_ties, 0.25, -1)
        ) / 10**SCORE_DECIMALS
        max_k = self.wanted.max()
        if len(documents) > max_k and np.isinf(thresholds).any():
            thresholds = np.partition(scores, -max_k)[:, -max_k] - 10.0**-SCORE_DECIMALS
        query_indices, document_indices = np.nonzero(scores >= thresholds[:, None])
        candidates = np.empty(len(query_indices), _MATCH_DTYPE)
        candidates["question"], candidates["score"] = (
            query_indices,
            scores[query_indices, document_indices],
        )
        # Rank by rounded scores so that floating-point summation order does not break ties.
        candidates["level"] = np.rint(candidates["score"] * 10**SCORE_DECIMALS)
        for name in DOCUMENT_IDS:
            candidates[name] = documents[name].to_numpy()[document_indices]
        self._keep_best(np.concatenate([self.best, candidates]))

    def matches(self) -> pa.RecordBatch:
        queries = self.questions.drop_columns("vector").take(self.best["question"])
        names = _MATCH_DTYPE.names[1:]
        return pa.record_batch(
            [*queries.columns, *(self.best[name] for name in names)],
            [*queries.schema.names, *names],
        )

    def _keep_best(self, matches: np.ndarray) -> None:
        ranked = matches.take(
            np.lexsort((matches["hadm_id"], -matches["level"], matches["question"]))
        )
        ranks = (
            np.arange(len(ranked))
            - np.searchsorted(ranked["question"], ranked["question"])
            + 1
        )
        limits = self.wanted[ranked["question"]]
        self.best, kth = ranked.compress(ranks <= limits), ranked.compress(
            ranks == limits
        )
        self.last_levels[kth["question"]], self.last_ids[kth["question"]] = (
            kth["level"],
            kth["hadm_id"],
        )


def _split_by_shard(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    sorted_batch = batch.sort_by([("shard", "ascending"), ("hadm_id", "ascending")])
    shard_ranges = np.unique(
        sorted_batch["shard"].to_numpy(), return_index=True, return_counts=True
    )
    for shard, start, count in zip(*shard_ranges, strict=True):
        for offset in range(0, count, TILE_DOCUMENTS):
            yield shard, sorted_batch.slice(start, count).slice(offset, TILE_DOCUMENTS)


def _cosine_similarities(
    questions: pa.ListArray, documents: pa.ListArray
) -> np.ndarray:
    if not pa.types.is_struct(questions.type.value_type):
        return as_matrix(questions) @ as_matrix(documents).T
    # Only query terms contribute to the dot product, so densify both sides over them, one tile at a time.
    terms = pc.unique(questions.flatten().field("term"))
    similarities = np.zeros((len(questions), len(documents)))
    for start in range(0, len(terms), TILE_TERMS):
        tile = terms.slice(start, TILE_TERMS)
        similarities += (
            _build_term_matrix(questions, tile) @ _build_term_matrix(documents, tile).T
        )
    return similarities


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert one or more dense vectors of equal dimension to a matrix with one row per vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def find_nearest_indices(vectors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return the index of the candidate with the largest inner product for each vector."""
    tiles = np.array_split(vectors, len(vectors) // TILE_DOCUMENTS + 1)
    return np.concatenate([np.argmax(tile @ candidates.T, axis=1) for tile in tiles])


def _build_term_matrix(vectors: pa.ListArray, terms: pa.Array) -> np.ndarray:
    entries = vectors.flatten()
    columns = pc.index_in(entries.field("term"), terms).fill_null(-1).to_numpy()
    rows = pc.list_parent_indices(vectors).to_numpy()
    weights = entries.field("weight").to_numpy()
    normalised = weights / np.sqrt(np.bincount(rows, weights**2))[rows]
    in_terms = columns >= 0
    matrix = np.zeros((len(vectors), len(terms)))
    matrix[rows[in_terms], columns[in_terms]] = normalised[in_terms]
    return matrix

"""Exact top-k search by cosine similarity, for query batches of any size.

Query-document pairs are never materialized as rows, and documents are never shuffled. Each batch of
queries is broadcast to the document partitions, each task multiplies matrices and emits only its local
top k per query, and a rank filter merges the partial results.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardflow.operators.columns import union_all
from wardflow.operators.ranking import top_n_per_key
from wardflow.retrieval import kernel
from wardflow.retrieval.documents import DOCUMENT_ID_EXPR
from wardflow.retrieval.kernel import DOCUMENT_IDS, find_top_k_matches
from wardflow.retrieval.questions import MAX_LIMIT
from wardflow.session import register_pickle_by_value
from wardflow.storage.intermediates import materialize

# Limits on the number and total size of the queries handled in one scan of the documents.
QUERIES_PER_TASK_SETTING = "spark.wardflow.questionsPerTask"
DEFAULT_QUERIES_PER_TASK = 20_000
MAX_QUERY_BATCH_BYTES = 32 * 2**20
MERGE_TASKS = 64
# A patient-scoped query fetches this multiple of its limit before the patient filter is applied.
OVERFETCH_FACTOR = 10


def search_all(queries: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each query's top hits across all documents, applying any patient filter after over-fetching.

    Both inputs have a ``vector``; queries also have ``request_id``, ``effective_limit`` and
    a nullable ``subject_id``. A patient-scoped query may return fewer hits than its limit.
    """
    knn_queries = queries.selectExpr(
        "request_id",
        "effective_limit",
        "subject_id AS about",
        f"effective_limit * if(subject_id IS NULL, 1, {OVERFETCH_FACTOR}) AS wanted",
        "array(0L) AS shards",
        "vector",
    )
    candidates = find_nearest_neighbours(
        knn_queries, documents.withColumn("shard", F.lit(0))
    )
    filtered_candidates = candidates.where("about IS NULL OR about = subject_id")
    hits = top_n_per_key(
        filtered_candidates, ["request_id"], ["rank"], MAX_LIMIT, rank="hit_rank"
    )
    return _format_hits(hits.where("hit_rank <= effective_limit"))


def search_by_patient(queries: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each patient-scoped query's top hits among that patient's documents."""
    patient_queries = queries.where("subject_id IS NOT NULL")
    return search_shards(
        patient_queries.selectExpr("*", "array(subject_id) AS shards"),
        documents.selectExpr("*", "subject_id AS shard"),
    )


def search_shards(queries: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each query's top hits among the documents whose ``shard`` is in its ``shards``."""
    knn_queries = queries.selectExpr(
        "request_id", "effective_limit AS wanted", "shards", "vector"
    )
    return _format_hits(
        find_nearest_neighbours(knn_queries, documents).withColumnRenamed(
            "rank", "hit_rank"
        )
    )


def find_nearest_neighbours(queries: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each query's top ``wanted`` documents in its shards, with ``score`` and ``rank``.

    ``wanted`` is at most 200. Scores equal to nine decimal places are ordered by ascending ``hadm_id``.
    """
    register_pickle_by_value(kernel)
    documents = documents.select("shard", *DOCUMENT_IDS, "vector")
    match_schema = StructType.fromDDL(
        "hadm_id bigint, subject_id bigint, score double, level bigint"
    )
    schema = StructType(
        [*queries.drop("shards", "vector").schema, *match_schema]
    ).toNullable()
    return union_all(
        _scan(batch, documents, schema) for batch in _batch_queries(queries)
    )


def _batch_queries(queries: DataFrame) -> Iterator[pa.Table]:
    max_queries = int(
        queries.sparkSession.conf.get(
            QUERIES_PER_TASK_SETTING, str(DEFAULT_QUERIES_PER_TASK)
        )
    )
    schema = to_arrow_schema(queries.schema.toNullable())
    batch, batch_bytes = [], 0
    for query in queries.toLocalIterator(prefetchPartitions=True):
        if len(batch) == max_queries or batch_bytes >= MAX_QUERY_BATCH_BYTES:
            yield pa.Table.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
        batch.append(query.asDict(recursive=True))
        batch_bytes += len(pickle.dumps(batch[-1]))
    yield pa.Table.from_pylist(batch, schema)


def _scan(queries: pa.Table, documents: DataFrame, schema: StructType) -> DataFrame:
    """Broadcast one query batch, materialize its hits, then destroy the broadcast."""
    shards = pc.unique(pc.list_flatten(queries["shards"])).to_pylist()
    shard_documents = documents.where(
        f"shard IN ({', '.join(map(str, shards))})" if shards else "false"
    )
    broadcast_queries = documents.sparkSession.sparkContext.broadcast(queries)
    matches = shard_documents.mapInArrow(
        lambda batches: find_top_k_matches(broadcast_queries.value, batches), schema
    )
    order_by = ["level DESC", "hadm_id"]
    max_k = OVERFETCH_FACTOR * MAX_LIMIT
    # Merge in two stages, salting the first, so no single task receives a query's hits from every scan task.
    partial_top_k = top_n_per_key(
        matches,
        ["request_id", f"pmod(xxhash64(hadm_id), {MERGE_TASKS})"],
        order_by,
        max_k,
    )
    ranked = top_n_per_key(
        partial_top_k.where("_rank <= wanted").drop("_rank"),
        ["request_id"],
        order_by,
        max_k,
        rank="rank",
    )
    try:
        return materialize(ranked.where("rank <= wanted"))
    finally:
        broadcast_queries.destroy()


def _format_hits(ranked: DataFrame) -> DataFrame:
    return ranked.selectExpr(
        "request_id",
        "hit_rank",
        DOCUMENT_ID_EXPR,
        *DOCUMENT_IDS,
        "greatest(-1D, least(score, 1D)) AS score",
    )

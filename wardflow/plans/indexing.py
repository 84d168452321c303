"""Jobs that build, store and evaluate a search index over Silver admissions.

Each build returns one row with the size of the stored index and its mean retrieval metrics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.plans.answering import load_index
from wardflow.retrieval.dense import DenseIndex, index_precomputed_vectors
from wardflow.retrieval.documents import build_documents
from wardflow.retrieval.encoders import Encoder
from wardflow.retrieval.evaluation import (
    REPORT_SCHEMA,
    evaluate_retrieval,
    compute_mean_metrics,
    report_evaluation,
    build_admission_type_queries,
    with_request_vectors,
)
from wardflow.retrieval.lexical import LexicalIndex
from wardflow.retrieval.semantic import SemanticIndex
from wardflow.retrieval.versions import SearchIndex, index_metadata_path
from wardflow.session import create_literal_df
from wardflow.storage.audit import Run, logged_run
from wardflow.storage.lake import Lake

INDEX_SCHEMA = "documents bigint, dimensions int"


def build_lexical_index(lake: Lake, admissions_df: DataFrame) -> DataFrame:
    """Build and evaluate a lexical index of document unigrams and bigrams."""
    with logged_run(lake, "index") as run:
        index = LexicalIndex.store(lake, build_documents(admissions_df))
        return _evaluate(
            lake, run, index, build_admission_type_queries(index.documents)
        )


def index_with_encoder(
    lake: Lake, admissions_df: DataFrame, encoder: Encoder
) -> DataFrame:
    """Build and evaluate an index of document embeddings generated by ``encoder``."""
    with logged_run(lake, "index") as run:
        index = SemanticIndex.store(lake, build_documents(admissions_df), encoder)
        return _evaluate(
            lake, run, index, build_admission_type_queries(index.documents)
        )


def index_with_vectors(
    lake: Lake, admissions_df: DataFrame, vectors_df: DataFrame, requests: DataFrame
) -> DataFrame:
    """Build and evaluate an index of precomputed vectors; ``requests`` holds query vectors from the same encoder."""
    with logged_run(lake, "index") as run:
        index = index_precomputed_vectors(
            lake, build_documents(admissions_df), vectors_df
        )
        queries_df = with_request_vectors(
            build_admission_type_queries(index.documents), index.encode(requests)
        )
        return _evaluate(lake, run, index, queries_df)


def evaluate_index(
    lake: Lake, retriever: str, limits: Sequence[int], requests: DataFrame | None = None
) -> DataFrame:
    """Write and return mean metrics for a retriever's stored index at each top-k cutoff in ``limits``.

    An index of precomputed vectors also requires ``requests`` with query vectors from the same encoder.
    """
    index = load_index(lake, retriever)
    queries_df = build_admission_type_queries(index.documents)
    if isinstance(index, DenseIndex):
        if requests is None:
            raise ValueError(
                "Evaluating delivered vectors takes questions with their vectors"
            )
        queries_df = with_request_vectors(queries_df, index.encode(requests))
    mean_metrics_df = compute_mean_metrics(
        evaluate_retrieval(index, queries_df, limits), limits
    )
    report_df = mean_metrics_df.select(F.lit(retriever).alias("retriever"), "*")
    return lake.replace(f"retrieval/{index.kind}/evaluation_by_limit", report_df)


def _evaluate(
    lake: Lake, run: Run, index: SearchIndex, queries_df: DataFrame
) -> DataFrame:
    metrics = report_evaluation(lake, index.kind, evaluate_retrieval(index, queries_df))
    summary = lake.read_json(index_metadata_path(index.kind)) | metrics
    run.records_processed = summary["documents"]
    return create_literal_df(lake.spark, [summary], f"{INDEX_SCHEMA}, {REPORT_SCHEMA}")

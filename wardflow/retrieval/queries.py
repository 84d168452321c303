"""Search jobs over a folder of raw tables. Each stores its results in a new scratch data root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.layers import Layers
from wardflow.retrieval.cells import IVFIndex
from wardflow.retrieval.dense import DenseIndex, index_precomputed_vectors
from wardflow.retrieval.documents import DOCUMENT_ID_EXPR, DOCUMENT_TABLE
from wardflow.retrieval.encoders import embed, get_session_encoder
from wardflow.retrieval.evaluation import (
    select_default_k_metrics,
    evaluate_retrieval,
    report_evaluation,
    build_admission_type_queries,
)
from wardflow.retrieval.lexical import LexicalIndex
from wardflow.retrieval.nearest import search_all, search_by_patient
from wardflow.retrieval.questions import filter_valid_requests, validate_requests
from wardflow.retrieval.semantic import SemanticIndex
from wardflow.retrieval.terms import compute_term_statistics, compute_term_frequencies
from wardflow.session import run_concurrently
from wardflow.storage.intermediates import materialize
from wardflow.storage.lake import Lake

NEIGHBOURS = 10


def _build_tfidf_vectors(layers: Layers) -> tuple[DataFrame, DataFrame]:
    index, queries = run_concurrently(
        layers.spark,
        lambda: LexicalIndex.build(layers.stored_documents),
        lambda: filter_valid_requests(
            Lake.scratch(layers.spark), layers.raw("search_requests")
        ),
    )
    return index.encode(queries), index.vectors


def _build_dense_index(layers: Layers) -> DenseIndex:
    return DenseIndex.build(layers.documents, layers.raw("admission_vectors"))


def admission_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one text document per Silver admission, including its provenance."""
    return Lake.scratch(spark).replace(
        DOCUMENT_TABLE, Layers(spark, data_dir).documents
    )


def term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequencies and IDF of every unigram and bigram in the documents."""
    documents = Layers(spark, data_dir).stored_documents
    return compute_term_statistics(
        compute_term_frequencies(documents, ["hadm_id"], "text"), documents.count()
    )


def tfidf_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lexical index and return each document's terms with their counts and TF-IDF weights."""
    index = LexicalIndex.store(Lake.scratch(spark), Layers(spark, data_dir).documents)
    return index.vectors.selectExpr(DOCUMENT_ID_EXPR, "inline(vector)")


def search_request_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's effective limit and whether it is valid for search and for the assistant."""
    return validate_requests(Layers(spark, data_dir).raw("search_requests")).select(
        "request_id", "text_length", "effective_limit", "search_valid", "agent_valid"
    )


def lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's top admissions by TF-IDF similarity."""
    return search_all(*_build_tfidf_vectors(Layers(spark, data_dir)))


def patient_scoped_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient's top admissions by TF-IDF similarity for each patient-scoped query."""
    return search_by_patient(*_build_tfidf_vectors(Layers(spark, data_dir)))


def lexical_retrieval_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well lexical search retrieves the admissions of each admission type."""
    lake = Lake.scratch(spark)
    index = LexicalIndex.build(Layers(spark, data_dir).stored_documents)
    query_metrics = evaluate_retrieval(
        index, build_admission_type_queries(index.documents)
    )
    stored_metrics = lake.replace(
        f"retrieval/{index.kind}/judged_questions", query_metrics
    )
    report_evaluation(lake, index.kind, stored_metrics)
    return select_default_k_metrics(stored_metrics)


def embed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's L2-normalised embedding with the session's encoder."""
    documents = Layers(spark, data_dir).documents
    encoder = get_session_encoder(spark)
    return embed(documents, "text", "embedding", encoder).select(
        "document_id",
        "hadm_id",
        "subject_id",
        F.lit(encoder.name).alias("encoder"),
        "embedding",
    )


def semantic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's nearest admissions, embedding both with the session's encoder."""
    lake = Lake.scratch(spark)
    layers = Layers(spark, data_dir)
    index, queries = run_concurrently(
        spark,
        lambda: SemanticIndex.store(lake, layers.documents, get_session_encoder(spark)),
        lambda: filter_valid_requests(lake, layers.raw("search_requests")),
    )
    return search_all(index.encode(queries), index.vectors)


def dense_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dense index and return each document's latest valid embedding, L2-normalised."""
    layers = Layers(spark, data_dir)
    index = index_precomputed_vectors(
        Lake.scratch(spark), layers.documents, layers.raw("admission_vectors")
    )
    return index.vectors.selectExpr(
        "document_id",
        "hadm_id",
        "subject_id",
        "admission_type",
        "vector_id",
        "norm",
        "vector AS embedding",
    )


def dense_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run exact nearest-neighbour search over admissions for each query with a precomputed vector."""
    layers = Layers(spark, data_dir)
    index = _build_dense_index(layers)
    is_valid = F.col("search_valid") & index.can_encode()
    queries = filter_valid_requests(
        Lake.scratch(spark), layers.raw("search_requests"), is_valid
    )
    return search_all(index.encode(queries), index.vectors)


def approx_dense_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate ten nearest admissions for each query vector by probing a few IVF cells."""
    layers = Layers(spark, data_dir)
    index = _build_dense_index(layers)
    vectors = materialize(index.vectors.select("hadm_id", "subject_id", "vector"))
    ivf_index = IVFIndex.build(Lake.scratch(spark), vectors)
    return ivf_index.search(index.encode(layers.raw("search_requests")), NEIGHBOURS)

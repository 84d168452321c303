"""End-to-end jobs over a directory of raw tables. Each runs in a new scratch data root."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.layers import Layers
from wardflow.operators.columns import union_all
from wardflow.plans.answering import (
    answer_questions,
    answer_assistant_requests,
    retrieve_documents,
    load_index,
)
from wardflow.plans.clinical import ALL_DATASETS, build_clinical_features
from wardflow.plans.indexing import (
    evaluate_index,
    index_with_encoder,
    index_with_vectors,
)
from wardflow.plans.lineage import process_deliveries
from wardflow.retrieval.dense import DenseIndex
from wardflow.retrieval.encoders import get_session_encoder
from wardflow.retrieval.lexical import LexicalIndex
from wardflow.retrieval.questions import MAX_LIMIT
from wardflow.session import run_concurrently
from wardflow.storage.lake import Lake

_RETRIEVERS = ("lexical", "vector")
_PROVENANCE_COLUMNS = ("source", "subject_id", "hadm_id", "admission_type")


def _store_vector_index(lake: Lake, layers: Layers) -> None:
    DenseIndex.build(layers.documents, layers.raw("admission_vectors")).save(lake)


def _build_indexed_lake(layers: Layers) -> Lake:
    lake = Lake.scratch(layers.spark)
    run_concurrently(
        layers.spark,
        lambda: LexicalIndex.store(lake, layers.documents),
        lambda: _store_vector_index(lake, layers),
    )
    return lake


def clinical_feature_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build admission, diagnosis, medication and lab features per live discharge from stored Silver tables."""
    layers = Layers(spark, data_dir)
    return build_clinical_features(
        Lake.scratch(spark), {name: layers.raw(name) for name in ALL_DATASETS}
    )


def silver_lineage_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineage of each ingested patient and admission record: destination, file, checksum and run."""
    return process_deliveries(
        Lake.scratch(spark), Layers(spark, data_dir).raw("source_files")
    )


def retrieval_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the vector index, then evaluate retrieval by admission type."""
    layers = Layers(spark, data_dir)
    vectors = layers.raw("admission_vectors")
    requests = layers.raw("search_requests")
    return index_with_vectors(Lake.scratch(spark), layers.admissions, vectors, requests)


def semantic_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed and index documents with the session's encoder, then evaluate retrieval by admission type."""
    admissions = Layers(spark, data_dir).admissions
    return index_with_encoder(
        Lake.scratch(spark), admissions, get_session_encoder(spark)
    )


def grounded_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each question with quoted evidence and citations, or report insufficient evidence."""
    layers = Layers(spark, data_dir)
    index = LexicalIndex.build(layers.stored_documents)
    answers = answer_questions(
        Lake.scratch(spark), index, layers.raw("search_requests")
    )
    fields_to_drop = ("score", "source", "admission_type")
    return answers.withColumn(
        "citations", F.transform("citations", lambda c: c.dropFields(*fields_to_drop))
    )


def assistant_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a grounded answer to each question, with the requested patient's summary."""
    layers = Layers(spark, data_dir)
    index = LexicalIndex.build(layers.stored_documents)
    return answer_assistant_requests(
        Lake.scratch(spark), index, layers.raw("search_requests"), layers.patient_360
    )


def dense_grounded_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each encoded question from the stored vector index, including provenance for each citation."""
    lake = Lake.scratch(spark)
    layers = Layers(spark, data_dir)
    _store_vector_index(lake, layers)
    answers = answer_questions(
        lake, load_index(lake, "vector"), layers.raw("search_requests")
    )
    citation_fields = ", ".join(
        f"one.{name}" for name in ("document_id", *_PROVENANCE_COLUMNS)
    )
    return answers.withColumn(
        "citations", F.expr(f"transform(citations, one -> struct({citation_fields}))")
    )


def search_with_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's hits from the stored lexical and vector indexes, with full text and provenance."""
    layers = Layers(spark, data_dir)
    lake = _build_indexed_lake(layers)
    return union_all(
        retrieve_documents(
            lake, load_index(lake, retriever), layers.raw("search_requests")
        ).select(
            F.lit(retriever).alias("retriever"),
            "request_id",
            "hit_rank",
            "document_id",
            "text",
            "score",
            F.struct(*_PROVENANCE_COLUMNS).alias("metadata"),
        )
        for retriever in _RETRIEVERS
    )


def retrieval_evaluation_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate lexical and vector retrieval by admission type at every k from 1 to ``MAX_LIMIT``."""
    layers = Layers(spark, data_dir)
    lake = _build_indexed_lake(layers)
    k_values = range(1, MAX_LIMIT + 1)
    requests = layers.raw("search_requests")
    return union_all(
        run_concurrently(
            spark,
            *(
                partial(evaluate_index, lake, name, k_values, requests)
                for name in _RETRIEVERS
            ),
        )
    )

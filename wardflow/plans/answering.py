"""Batch jobs that write search hits and cited answers for questions, using any index type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.gold.patients import SUMMARY_TABLE
from wardflow.quality.gate import read_published_table
from wardflow.retrieval.answers import compose_answers, with_patient_context
from wardflow.retrieval.dense import DenseIndex
from wardflow.retrieval.lexical import LexicalIndex
from wardflow.retrieval.nearest import search_all
from wardflow.retrieval.questions import DEFAULT_LIMIT, filter_valid_requests
from wardflow.retrieval.semantic import SemanticIndex
from wardflow.retrieval.versions import SearchIndex
from wardflow.storage.audit import new_run_id
from wardflow.storage.lake import Lake

HIT_TABLE = "retrieval/hits"
ANSWER_TABLE = "retrieval/answers"
ASSISTANT_TABLE = "retrieval/assistant_answers"
INDEXES = {index.kind: index for index in (LexicalIndex, SemanticIndex, DenseIndex)}
RETRIEVERS = {**INDEXES, "vector": DenseIndex}


def load_index(lake: Lake, retriever: str) -> SearchIndex:
    """Load a retriever's current index. Raises if the retriever is unknown or the index is missing or incomplete."""
    if retriever not in RETRIEVERS:
        raise ValueError(
            f"Unknown retriever {retriever!r}; available: {', '.join(sorted(RETRIEVERS))}"
        )
    return RETRIEVERS[retriever].load(lake)


def retrieve_documents(
    lake: Lake, index: SearchIndex, requests: DataFrame
) -> DataFrame:
    """Write and return the hits for each valid request, with document text and provenance."""
    hits_df = search_all(
        index.encode(_accept_valid_requests(lake, index, requests)), index.vectors
    )
    document_cols = ("text", "source", "admission_type")
    enriched_df = hits_df.join(
        index.documents.select("hadm_id", *document_cols), "hadm_id"
    )
    return lake.replace(HIT_TABLE, enriched_df.select(*hits_df.columns, *document_cols))


def answer_questions(lake: Lake, index: SearchIndex, requests: DataFrame) -> DataFrame:
    """Write and return an answer to each valid request; invalid requests go to a separate table."""
    return lake.replace(
        ANSWER_TABLE,
        _build_answers(index, _accept_valid_requests(lake, index, requests)),
    )


def answer_assistant_requests(
    lake: Lake,
    index: SearchIndex,
    requests: DataFrame,
    summaries: DataFrame | None = None,
) -> DataFrame:
    """Answer requests like ``answer_questions``, adding the requested patient's summary and an audit trail.

    The assistant accepts longer questions and always uses the default number of hits. Patient
    ``summaries`` default to the published Gold table.
    """
    valid_df = _accept_valid_requests(lake, index, requests, "agent_valid")
    questions_df = valid_df.withColumn("effective_limit", F.lit(DEFAULT_LIMIT))
    summaries = (
        read_published_table(lake, SUMMARY_TABLE) if summaries is None else summaries
    )
    answers_df = with_patient_context(
        _build_answers(index, questions_df), questions_df, summaries, new_run_id()
    )
    return lake.replace(ASSISTANT_TABLE, answers_df)


def _accept_valid_requests(
    lake: Lake,
    index: SearchIndex,
    requests: DataFrame,
    validity_col: str = "search_valid",
) -> DataFrame:
    return filter_valid_requests(
        lake, requests, F.col(validity_col) & index.can_encode()
    )


def _build_answers(index: SearchIndex, questions_df: DataFrame) -> DataFrame:
    hits_df = search_all(index.encode(questions_df), index.vectors)
    return compose_answers(questions_df, hits_df, index.documents)

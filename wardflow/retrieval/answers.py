"""Extractive answers that only quote retrieved documents and cite all supporting evidence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.operators.joins import lookup_join

# Minimum evidence score, maximum number of quoted documents, and fixed answer text.
MIN_SCORE = 0.2
MAX_QUOTED_DOCUMENTS = 3
ANSWER_PREFIX = "Relevant indexed evidence: "
NO_EVIDENCE_ANSWER = "Insufficient indexed evidence to answer this question."
# Assistant tool names.
PATIENT_TOOL = "get_patient_context"
SEARCH_TOOL = "retrieve_clinical_context"


def compose_answers(
    questions: DataFrame,
    hits: DataFrame,
    documents: DataFrame,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Build one answer per question. Each question has at most 20 hits, which bounds the citations array."""
    relevant_hits = hits.filter(F.col("score") >= min_score)
    evidence = (
        documents.join(
            relevant_hits.select("request_id", "hit_rank", "hadm_id", "score"),
            "hadm_id",
        )
        .groupBy("request_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(hit_rank, text, struct(document_id, subject_id,"
                " hadm_id, score, source, admission_type) AS citation))) AS evidence"
            )
        )
    )
    answer_text = F.concat(
        F.lit(ANSWER_PREFIX),
        F.array_join(F.slice("evidence.text", 1, MAX_QUOTED_DOCUMENTS), " "),
    )
    return questions.join(evidence, "request_id", "left").select(
        "request_id",
        F.isnotnull("evidence").alias("grounded"),
        F.coalesce(answer_text, F.lit(NO_EVIDENCE_ANSWER)).alias("answer"),
        F.expr("coalesce(evidence.citation, array()) AS citations"),
        F.expr("evidence[0].citation.score AS top_score"),
        F.expr("if(evidence IS NULL, NULL, query_text) AS query"),
    )


def with_patient_context(
    answers: DataFrame, questions: DataFrame, patient_summaries: DataFrame, run_id: str
) -> DataFrame:
    """Add the requested ``patient`` summary (null if unknown) and the assistant's audit trail.

    ``audit_id`` is derived from the run and request IDs, so it is stable across task retries.
    """
    patients = patient_summaries.selectExpr("subject_id", "struct(*) AS patient")
    patient_context = lookup_join(
        questions.select("request_id", "subject_id"), patients, ["subject_id"], "left"
    )
    tools = F.when(F.isnull("subject_id"), F.lit([SEARCH_TOOL]))
    return answers.join(patient_context, "request_id").withColumns(
        {
            "tools_executed": tools.otherwise(F.lit([PATIENT_TOOL, SEARCH_TOOL])),
            "iterations": F.lit(1),
            "audit_id": F.md5(F.concat_ws(":", F.lit(run_id), "request_id")),
        }
    )

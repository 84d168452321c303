"""Retrieval evaluation with one query per admission type. Admissions of that type count as relevant."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.operators.ranking import keep_first
from wardflow.retrieval.nearest import search_all
from wardflow.retrieval.questions import MAX_LIMIT
from wardflow.retrieval.versions import SearchIndex
from wardflow.session import create_literal_df
from wardflow.storage.audit import RETRIEVAL_EVALUATIONS, log_if_absent, new_run_id
from wardflow.storage.intermediates import materialize
from wardflow.storage.lake import Lake

# Text prefix of the admission type queries, and the cutoff k used in an index's evaluation report.
QUERY_PREFIX = "hospital admissions with admission type "
DEFAULT_K = 5
REPORT_SCHEMA = (
    f"queries bigint, precision_at_{DEFAULT_K} double, recall_at_{DEFAULT_K} double, mrr double,"
    f" ndcg_at_{DEFAULT_K} double"
)


def evaluation_report_path(kind: str) -> str:
    return f"retrieval/{kind}/evaluation.json"


def build_admission_type_queries(documents: DataFrame) -> DataFrame:
    """Build one query per admission type, with the type as ``request_id`` and its ``relevant`` document count."""
    type_counts = (
        documents.filter("admission_type IS NOT NULL").groupBy("admission_type").count()
    )
    return type_counts.selectExpr(
        "admission_type AS request_id",
        "count AS relevant",
        f"concat('{QUERY_PREFIX}', admission_type) AS query_text",
        "bigint(NULL) AS subject_id",
    )


def with_request_vectors(queries: DataFrame, requests: DataFrame) -> DataFrame:
    """Add the vector of the first request with the same ``query_text``, dropping unmatched queries."""
    first_requests = keep_first(requests, ["query_text"], ["request_id"])
    return queries.join(
        first_requests.select("query_text", "query_vector"), "query_text"
    )


def evaluate_retrieval(
    index: SearchIndex, queries: DataFrame, k_values: Sequence[int] = (DEFAULT_K,)
) -> DataFrame:
    """Compute precision, recall, reciprocal rank and nDCG for each admission type query at each cutoff ``k``.

    The search runs once, at the largest ``k``, and its results are reused for the other cutoffs.
    """
    if not k_values or not all(1 <= k <= MAX_LIMIT for k in k_values):
        raise ValueError(f"Every k must be 1 to {MAX_LIMIT}")
    queries = materialize(queries.withColumn("effective_limit", F.lit(max(k_values))))
    hits = search_all(index.encode(queries), index.vectors)
    relevant_ranks = (
        index.documents.select("hadm_id", "admission_type")
        .join(hits, "hadm_id")
        .groupBy("request_id")
        .agg(
            F.expr(
                "sort_array(collect_list(hit_rank) FILTER (WHERE admission_type = request_id)) AS ranks"
            )
        )
    )
    ranks_by_k = relevant_ranks.join(queries, "request_id").withColumn(
        "k", F.explode(F.lit(sorted(set(k_values))))
    )
    return ranks_by_k.withColumn(
        "found", F.expr("filter(ranks, rank -> rank <= k)")
    ).selectExpr(
        "request_id AS admission_type",
        "k",
        "relevant",
        "size(found) AS hits",
        "size(found) / k AS precision_at_k",
        "size(found) / relevant AS recall_at_k",
        "coalesce(1 / get(found, 0), 0) AS reciprocal_rank",
        f"{_dcg_sql('found')} / {_dcg_sql('sequence(1, least(relevant, k))')} AS ndcg_at_k",
    )


def compute_mean_metrics(
    query_metrics: DataFrame, k_values: Sequence[int]
) -> DataFrame:
    """Return the query count and mean metrics for each ``k``. The means are null if there are no queries."""
    means = query_metrics.groupBy("k").agg(
        F.expr("count(*) AS queries"),
        F.expr("avg(precision_at_k) AS precision_at_k"),
        F.expr("avg(recall_at_k) AS recall_at_k"),
        F.expr("avg(reciprocal_rank) AS mrr"),
        F.expr("avg(ndcg_at_k) AS ndcg_at_k"),
    )
    cutoffs = create_literal_df(
        query_metrics.sparkSession, ({"k": k} for k in set(k_values)), "k int"
    )
    return cutoffs.join(means, "k", "left").fillna({"queries": 0})


def select_default_k_metrics(metrics: DataFrame) -> DataFrame:
    """Select the metrics at ``DEFAULT_K`` and substitute its value into the ``_at_k`` column names."""
    at_default_k = metrics.filter(F.col("k") == DEFAULT_K).drop("k")
    return at_default_k.toDF(
        *(name.replace("_at_k", f"_at_{DEFAULT_K}") for name in at_default_k.columns)
    )


def report_evaluation(
    lake: Lake, kind: str, query_metrics: DataFrame
) -> dict[str, Any]:
    """Write and log the mean metrics over all queries as the index's evaluation report."""
    report = {
        "index": kind,
        **select_default_k_metrics(compute_mean_metrics(query_metrics, [DEFAULT_K]))
        .first()
        .asDict(),
    }
    log_if_absent(lake, RETRIEVAL_EVALUATIONS, new_run_id(), report)
    lake.write_json(evaluation_report_path(kind), report)
    return report


def _dcg_sql(ranks_expr: str) -> str:
    return f"aggregate({ranks_expr}, 0D, (sum, rank) -> sum + 1 / log2(rank + 1))"

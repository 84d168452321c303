"""Operational summary of the latest batch, training and indexing runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.gold.patients import SUMMARY_TABLE
from wardflow.gold.readmission import FEATURE_TABLE
from wardflow.model.store import MODEL_REPORT, read_model_report
from wardflow.plans.indexing import INDEX_SCHEMA
from wardflow.plans.medallion import BATCH_REPORT, BATCH_REPORT_SCHEMA
from wardflow.retrieval.dense import DenseIndex
from wardflow.retrieval.evaluation import (
    DEFAULT_K,
    REPORT_SCHEMA,
    evaluation_report_path,
)
from wardflow.retrieval.versions import index_metadata_path
from wardflow.session import create_literal_df
from wardflow.storage.audit import read_records
from wardflow.storage.lake import Lake


def check_ready(lake: Lake, index_kind: str = DenseIndex.kind) -> None:
    """Raise an error listing any missing reports, then do the same for the model, index and Gold tables."""
    lake.require(
        BATCH_REPORT,
        MODEL_REPORT,
        index_metadata_path(index_kind),
        evaluation_report_path(index_kind),
    )
    lake.require(
        lake.read_json(MODEL_REPORT)["model_path"],
        lake.read_json(index_metadata_path(index_kind))["folder"],
        FEATURE_TABLE,
        SUMMARY_TABLE,
    )


def summarise_operations(lake: Lake, index_kind: str = DenseIndex.kind) -> DataFrame:
    """Build a single-row summary using only the latest stored reports. Raise if they are missing or incomplete."""
    check_ready(lake, index_kind)
    reports = read_records(lake, BATCH_REPORT, BATCH_REPORT_SCHEMA).selectExpr(
        "status AS run_status",
        f"{_row_count_sql('silver', 'patients')} AS patients",
        f"{_row_count_sql('silver', 'admissions')} AS admissions",
        f"{_row_count_sql('gold', 'readmission_features')} AS eligible_admissions",
        "array_size(details.quality) AS quality_rules",
        "forall(details.quality, rule -> rule.status = 'PASS') AS quality_passed",
    )
    other_reports = (
        read_model_report(lake).selectExpr(
            "run_id AS model_run_id", "selected_c", "threshold", "pr_auc AS test_pr_auc"
        ),
        read_records(lake, index_metadata_path(index_kind), INDEX_SCHEMA).selectExpr(
            "documents AS indexed_documents"
        ),
        read_records(lake, evaluation_report_path(index_kind), REPORT_SCHEMA).select(
            f"precision_at_{DEFAULT_K}", "mrr"
        ),
    )
    for report in other_reports:
        reports = reports.unionByName(report, allowMissingColumns=True)
    summary = reports.select(
        *(F.max(name).alias(name) for name in reports.columns)
    ).first()
    if summary.run_status != "SUCCESS":
        raise RuntimeError(f"The batch run in {BATCH_REPORT} is {summary.run_status}")
    if summary.test_pr_auc is None:
        raise RuntimeError(
            f"The model in {MODEL_REPORT} was never evaluated on test data"
        )
    return create_literal_df(lake.spark, [summary.asDict()], reports.schema)


def _row_count_sql(layer: str, dataset: str) -> str:
    predicate = f"one.layer = '{layer}' AND one.dataset = '{dataset}'"
    return f"get(filter(details.tables, one -> {predicate}), 0).row_count"

"""Save and load the readmission model as JSON, which is human-readable and safe to deserialise."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame

from wardflow.model.logistic import ReadmissionModel
from wardflow.model.preprocessing import FeatureStats, Preprocessing
from wardflow.model.splits import SPLITS
from wardflow.storage.audit import MODEL_RUNS, log_if_absent, read_records
from wardflow.storage.lake import Lake

MODEL_NAME = "readmission_logistic"
MODEL_REPORT = f"models/{MODEL_NAME}/metadata.json"
_SPLIT_SIZE = "struct<rows: bigint, patients: bigint, positives: bigint>"
_REPORT_SCHEMA = (
    "run_id string, trained_at timestamp, data_fingerprint string, selected_c double, threshold double,"
    f" splits struct<train: {_SPLIT_SIZE}, validation: {_SPLIT_SIZE}, test: {_SPLIT_SIZE}>,"
    " test_metrics struct<pr_auc: double, roc_auc: double, precision: double, recall: double,"
    " specificity: double, f1: double, brier_score: double, true_negatives: bigint,"
    " false_positives: bigint, false_negatives: bigint, true_positives: bigint>"
)


def model_path(run_id: str) -> str:
    return f"models/{MODEL_NAME}/{run_id}.json"


def save_model(
    lake: Lake, model: ReadmissionModel, metadata: Mapping[str, Any] | None = None
) -> dict[str, Any]:
    """Save the model and log its run before promoting it to the current version. Return its report."""
    report = {
        "run_id": model.run_id,
        "model_path": model_path(model.run_id),
        "trained_at": datetime.now(UTC).isoformat(),
        "selected_c": model.c_value,
        "threshold": model.threshold,
        **(metadata or {}),
    }
    lake.write_json(report["model_path"], asdict(model))
    log_if_absent(lake, MODEL_RUNS, model.run_id, report)
    lake.write_json(MODEL_REPORT, report)
    return report


def load_model(lake: Lake, run_id: str | None = None) -> ReadmissionModel:
    """Load the model for ``run_id`` (default: the current model). Raise if it or its metadata is missing."""
    model_data = lake.read_json(
        model_path(run_id or lake.read_json(MODEL_REPORT)["run_id"])
    )
    raw_stats = model_data.pop("preprocessing")["constants"]
    stats_by_feature = {
        name: FeatureStats(**values) for name, values in raw_stats.items()
    }
    return ReadmissionModel(preprocessing=Preprocessing(stats_by_feature), **model_data)


def read_model_report(lake: Lake) -> DataFrame:
    """Return the current model's report as one flattened row, with metrics from the test split."""
    report = read_records(lake, MODEL_REPORT, _REPORT_SCHEMA)
    row_count_exprs = (f"splits.{split}.rows AS {split}_rows" for split in SPLITS)
    return report.selectExpr("*", *row_count_exprs, "test_metrics.*").drop(
        "splits", "test_metrics"
    )

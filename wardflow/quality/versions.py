"""Content-based dataset versioning, so that a model run can be traced to its exact training data."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame

from wardflow.operators.fingerprint import fingerprint
from wardflow.storage.audit import DATASET_VERSIONS, log_if_absent
from wardflow.storage.lake import Lake

VERSION_SCHEMA = "dataset string, row_count bigint, fingerprint string"


def record_version(lake: Lake, dataset: str, rows: DataFrame) -> dict[str, Any]:
    """Fingerprint a table and log that version, unless the same content is already logged."""
    version = {"dataset": dataset, **fingerprint(rows).first().asDict()}
    log_if_absent(
        lake, DATASET_VERSIONS, f"{dataset}@{version['fingerprint']}", version
    )
    return version

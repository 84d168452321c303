"""Audit logs with one small JSON record per run or version, readable as tables."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame

from wardflow.storage.lake import Lake

RUN_LOG = "audit/job_runs"
RUN_SCHEMA = (
    "run_id string, job string, status string, started_at timestamp, completed_at timestamp,"
    " records_processed bigint, records_failed bigint, error string"
)
DATASET_VERSIONS = "audit/dataset_versions"
MODEL_RUNS = "audit/model_runs"
RETRIEVAL_EVALUATIONS = "audit/retrieval_evaluations"
ENTRY_SCHEMA = "external_id string, payload string, created_at timestamp"


def new_run_id() -> str:
    return str(uuid.uuid4())


@dataclass
class Run:
    """One execution of a job. The job populates the counts and details as it runs."""

    run_id: str
    job: str
    started_at: datetime
    status: str = "RUNNING"
    completed_at: datetime | None = None
    records_processed: int = 0
    records_failed: int = 0
    error: str | None = None
    details: Mapping[str, Any] | None = None


@contextmanager
def logged_run(lake: Lake, job: str, report: str | None = None) -> Iterator[Run]:
    """Log a job as RUNNING, then as SUCCESS or FAILED, re-raising any exception.

    Only the exception class is logged, since its message may contain patient data. If ``report``
    is given, the final run record also overwrites the file at that path.
    """
    run = Run(new_run_id(), job, datetime.now(UTC))
    record_path = f"{RUN_LOG}/{run.run_id}.json"
    lake.write_json(record_path, asdict(run))
    try:
        yield run
        run.status = "SUCCESS"
    except BaseException as error:
        run.status, run.error = "FAILED", type(error).__name__
        raise
    finally:
        run.completed_at = datetime.now(UTC)
        lake.write_json(record_path, asdict(run))
        if report:
            lake.write_json(report, asdict(run))


def read_runs(lake: Lake) -> DataFrame:
    """Return every logged run with its latest status."""
    return read_records(lake, RUN_LOG, RUN_SCHEMA)


def log_if_absent(
    lake: Lake, log_dir: str, external_id: str, payload: Mapping[str, Any]
) -> bool:
    """Append an entry unless its id is already logged, and return whether it was appended."""
    record_path = f"{log_dir}/{hashlib.sha256(external_id.encode()).hexdigest()}.json"
    if lake.exists(record_path):
        return False
    payload_json = json.dumps(payload, allow_nan=False, default=str)
    lake.write_json(
        record_path,
        {
            "external_id": external_id,
            "payload": payload_json,
            "created_at": datetime.now(UTC),
        },
    )
    return True


def read_records(lake: Lake, name: str, schema: str = ENTRY_SCHEMA) -> DataFrame:
    """Read a log or a single report as a DataFrame, failing on records that do not match the schema."""
    lake.require(name)
    return lake.spark.read.json(lake.path(name), schema, mode="FAILFAST")

"""Incremental ingestion of delivered files, with a version log per dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.bronze.deliveries import inspect_files, explode_records
from wardflow.bronze.lineage import with_lineage
from wardflow.operators.joins import lookup_join
from wardflow.operators.ranking import keep_first
from wardflow.operators.sequence import (
    hourly_slices,
    with_window_measures,
    group_row_number,
    running_sum,
)
from wardflow.sources.registry import HOSPITAL_REGISTRY, Registry
from wardflow.storage.audit import new_run_id
from wardflow.storage.incremental import AppendTable, StateTable
from wardflow.storage.lake import Lake
from wardflow.streaming.job import StreamJob

_CONTENT_KEY = ("dataset", "sha256")
_DELIVERY_ORDER = ("delivered_at", "file_id")


class DatasetVersionStream(StreamJob):
    """Appends new files to Bronze and logs each as its dataset's next version.

    Files are deduplicated by dataset and content hash. Headers may change between files, so Bronze
    stores each record as a map of column names to string values.
    """

    def __init__(self, lake: Lake, registry: Registry = HOSPITAL_REGISTRY) -> None:
        super().__init__(lake, "dataset_version_stream")
        self.registry = registry
        self.log = AppendTable(self.progress, "audit/file_versions", _CONTENT_KEY)
        self._latest = StateTable(self.progress, "state/latest_file_versions")
        self.bronze = AppendTable(
            self.progress, "bronze/versioned", partition_by=["dataset"]
        )

    def write(self, batch: DataFrame) -> None:
        valid_files = inspect_files(batch, self.registry).filter("failure IS NULL")
        file_metadata = valid_files.select(
            *_DELIVERY_ORDER, *_CONTENT_KEY, "records_processed"
        )
        new_files = self.log.unseen(
            keep_first(file_metadata, _CONTENT_KEY, _DELIVERY_ORDER)
        )
        previous_state = self._latest.read()
        new_versions = self.log.write(
            _assign_version_numbers(new_files, previous_state)
        )
        self._latest.write(_get_latest_versions(new_versions, previous_state))
        records = explode_records(
            lookup_join(
                valid_files, new_versions.select("file_id", "version"), ["file_id"]
            )
        )
        bronze_records = records.selectExpr(
            "record",
            "version AS _version",
            "record_number AS _record_number",
            "file_name AS _source_file",
            "sha256 AS _source_sha256",
            "dataset",
        )
        self.bronze.write(with_lineage(bronze_records, new_run_id()))

    def read(self) -> DataFrame:
        return self.log.read()


def _assign_version_numbers(
    files: DataFrame, previous_state: DataFrame | None
) -> DataFrame:
    numbered_files = with_window_measures(
        files,
        ["dataset"],
        _DELIVERY_ORDER,
        hourly_slices("delivered_at"),
        number=group_row_number(),
        records=running_sum("records_processed"),
    )
    if previous_state is None:
        files_with_offsets = numbered_files.selectExpr(
            "*", "0 AS last_version", "0 AS last_total"
        )
    else:
        files_with_offsets = lookup_join(
            numbered_files, previous_state, ["dataset"], "left"
        ).fillna(0)
    return files_with_offsets.selectExpr(
        "file_id",
        "dataset",
        "delivered_at",
        "last_version + number AS version",
        "sha256",
        "records_processed",
        "last_total + records AS total_records",
    )


def _get_latest_versions(
    new_versions: DataFrame, previous_state: DataFrame | None
) -> DataFrame:
    """Return the latest version and total record count per dataset, so numbering never scans the log."""
    updates = new_versions.selectExpr(
        "dataset", "version AS last_version", "total_records AS last_total"
    )
    return (
        (updates if previous_state is None else updates.union(previous_state))
        .groupBy("dataset")
        .agg(
            F.expr("max(last_version) AS last_version"),
            F.expr("max(last_total) AS last_total"),
        )
    )

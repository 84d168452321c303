"""Upsert patient deliveries into a Silver table and report row counts for each delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.operators.joins import lookup_join
from wardflow.operators.ranking import keep_latest
from wardflow.operators.sequence import (
    hourly_slices,
    with_window_measures,
    lag_value,
    running_sum,
)
from wardflow.session import run_concurrently
from wardflow.silver.patients import (
    ATTRIBUTES,
    VALID_CONDITION,
    clean_patients,
    get_rejected_patients,
)
from wardflow.storage.incremental import AppendTable, MergeTable, CommitMarker
from wardflow.storage.intermediates import materialize
from wardflow.storage.lake import Lake

_CHANGE_TYPES = ("inserted", "updated", "unchanged")


class PatientUpsertJob:
    """Incrementally upserts Silver patients. A delivery is the set of rows with the same ``ingested_at``."""

    def __init__(self, lake: Lake) -> None:
        self.progress = CommitMarker(lake, "patient_deliveries")
        self.patients = MergeTable(
            self.progress, "silver/patients_current", clean_patients, ["subject_id"]
        )
        self.quarantine = AppendTable(self.progress, "quarantine/patient_deliveries")
        self.report = AppendTable(self.progress, "audit/patient_deliveries")

    def merge(self, raw: DataFrame) -> None:
        """Upsert all deliveries not yet recorded in the report.

        Deliveries are processed in a single pass, with the same result as merging them sequentially. They
        may arrive out of order; rows older than the patient's existing row are counted as superseded.
        """
        existing, existing_count = clean_patients(raw).limit(0), 0
        if not self.report.is_new:
            processed = self.report.read()
            raw = lookup_join(
                raw, processed.select("ingested_at"), ["ingested_at"], "left_anti"
            )
            existing = materialize(self.patients.read_matching(raw))
            existing_count = processed.selectExpr("coalesce(sum(inserted), 0)").first()[
                0
            ]
        latest = keep_latest(
            raw.filter(VALID_CONDITION), ["subject_id", "ingested_at"], ["src_seq"]
        )
        joined = lookup_join(
            latest,
            existing.selectExpr("subject_id", "ingested_at AS _stored_at"),
            ["subject_id"],
            "left",
        )
        upserts = materialize(
            joined.filter("_stored_at IS NULL OR _stored_at < ingested_at").drop(
                "_stored_at"
            )
        )
        run_concurrently(
            raw.sparkSession,
            lambda: self.patients.write(upserts),
            lambda: self.quarantine.write(get_rejected_patients(raw, upserts)),
            lambda: self.report.write(
                _build_upsert_report(
                    raw, _classify_changes(upserts, existing), existing_count
                )
            ),
        )
        self.progress.commit()


def _classify_changes(upserts: DataFrame, existing: DataFrame) -> DataFrame:
    """Label each upsert as inserted, updated or unchanged relative to the patient's previous version."""
    versions = upserts.withColumn("_delivered", F.lit(True)).unionByName(
        existing.withColumn("_delivered", F.lit(False))
    )
    with_previous = with_window_measures(
        versions.select(
            "subject_id",
            "ingested_at",
            "_delivered",
            F.struct(*ATTRIBUTES).alias("content"),
        ),
        ["subject_id"],
        ["ingested_at"],
        hourly_slices("ingested_at"),
        previous=lag_value("content"),
    )
    return with_previous.filter("_delivered").selectExpr(
        "ingested_at",
        "CASE WHEN previous IS NULL THEN 'inserted' WHEN previous = content THEN 'unchanged'"
        " ELSE 'updated' END AS change",
    )


def _build_upsert_report(
    raw: DataFrame, classified: DataFrame, existing_count: int
) -> DataFrame:
    received_counts = raw.groupBy("ingested_at").agg(
        F.expr("count(*) AS received"), F.expr(f"count_if({VALID_CONDITION}) AS valid")
    )
    change_counts = classified.groupBy("ingested_at").agg(
        *(
            F.expr(f"count_if(change = '{change_type}') AS {change_type}")
            for change_type in _CHANGE_TYPES
        )
    )
    delivery_counts = received_counts.join(change_counts, "ingested_at", "left").fillna(
        0
    )
    with_totals = with_window_measures(
        delivery_counts,
        [],
        ["ingested_at"],
        hourly_slices("ingested_at"),
        added=running_sum("inserted"),
    )
    return with_totals.selectExpr(
        "ingested_at",
        "received",
        "received - valid AS invalid",
        "valid - inserted - updated - unchanged AS superseded",
        *_CHANGE_TYPES,
        f"added + {existing_count} AS table_rows",
    )

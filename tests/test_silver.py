"""Tests that the silver layer keeps or quarantines every input row."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.rows import make_patient, make_admission
from tests.support import assert_same_rows, timestamp_at, collect_by_key, table
from wardflow.silver.patient_deliveries import PatientUpsertJob
from wardflow.silver.patients import clean_patients
from wardflow.silver.publish import publish_silver
from wardflow.sources.tables import read_table


def test_patients_with_nulls_are_quarantined_and_do_not_overwrite_valid_records(
    spark, lake
):
    rows = [
        make_patient(1, 1),
        make_patient(2, 1),
        make_patient(3, 1, gender=None, ingested_at=timestamp_at(5)),
        make_patient(4, 2, anchor_age=None),
        make_patient(5, 3, anchor_age=120, ingested_at=timestamp_at(1)),
        make_patient(6, 3),
        make_patient(7, None),
    ]
    silver = publish_silver(lake, "patients", table(spark, "patients", rows))
    assert collect_by_key(silver.clean, "subject_id", "src_seq") == {1: 2, 3: 5}
    assert collect_by_key(silver.quarantine, "src_seq", "rejection_reason") == {
        **dict.fromkeys([1, 6], "DUPLICATE_SUBJECT_ID"),
        **dict.fromkeys([3, 4, 7], "INVALID_PATIENT_DOMAIN"),
    }


def test_correction_can_reassign_admission_to_another_patient(spark, lake):
    rows = [
        make_admission(1, 1, 10),
        make_admission(2, 2, 10),
        make_admission(3, 3, 10, start=5, end=4),
        make_admission(4, 1, 11, end=0),
    ]
    silver = publish_silver(lake, "admissions", table(spark, "admissions", rows))
    assert collect_by_key(silver.clean, "hadm_id", "subject_id") == {10: 2, 11: 1}
    reasons = collect_by_key(silver.quarantine, "src_seq", "rejection_reason")
    assert reasons == {1: "DUPLICATE_HADM_ID", 3: "INVALID_ADMISSION_DOMAIN"}


def test_lab_events_are_deduplicated_after_type_casting(spark, lake, both_plans):
    def make_lab_event(labevent_id, charttime, valuenum):
        return {
            "labevent_id": labevent_id,
            "subject_id": 1,
            "itemid": 1,
            "charttime": charttime,
            "valuenum": valuenum,
        }

    rows = [
        make_lab_event(1, "2024-01-01", math.nan),
        make_lab_event(1, "2024-01-01T00:00:00Z", None),
        make_lab_event(1, "never", 3.0),
    ]
    rows += [
        make_lab_event(2, "2024-01-01", 1.0),
        make_lab_event(2, "2024-01-01", 2.0),
        make_lab_event(None, "2024-01-01", 4.0),
    ]
    silver = publish_silver(lake, "labevents", table(spark, "labevents", rows))
    assert collect_by_key(silver.clean, "labevent_id", "copies") == {1: 2}
    assert collect_by_key(silver.quarantine, "valuenum", "rejection_reason") == {
        **dict.fromkeys([1.0, 2.0], "CONFLICTING_LABEVENT"),
        **dict.fromkeys([3.0, 4.0], "INVALID_LABEVENT_DOMAIN"),
    }


@pytest.mark.parametrize("dataset", ["diagnoses_icd", "labevents", "prescriptions"])
def test_silver_and_quarantine_counts_reconcile_with_input(
    spark, lake, skewed_dir, dataset
):
    raw_df = read_table(spark, skewed_dir, dataset)
    silver = publish_silver(lake, dataset, raw_df)
    assert (
        silver.clean.agg(F.sum("copies")).first()[0] + silver.quarantine.count()
        == raw_df.count()
    )


def test_upsert_is_incremental_and_idempotent(spark, lake):
    rows = [
        make_patient(1, 1),
        make_patient(2, 1, anchor_age=51),
        make_patient(3, 2, gender="x"),
    ]
    rows += [
        make_patient(4, 1, anchor_age=51, ingested_at=timestamp_at(1)),
        make_patient(5, 2, ingested_at=timestamp_at(1)),
    ]
    rows += [make_patient(6, 2, dod="2024-01-01", ingested_at=timestamp_at(2))]
    for source_rows in (rows[:3], rows, rows):
        PatientUpsertJob(lake).merge(table(spark, "patients", source_rows))
    job = PatientUpsertJob(lake)
    assert job.report.read().sort("ingested_at").drop("ingested_at").collect() == [
        (3, 1, 1, 1, 0, 0, 1),
        (2, 0, 0, 1, 0, 1, 2),
        (1, 0, 0, 0, 1, 0, 2),
    ]
    assert set(collect_by_key(job.quarantine.read(), "src_seq")) == {1, 3}
    assert_same_rows(
        job.patients.read(), clean_patients(table(spark, "patients", rows))
    )


def test_late_arriving_delivery_is_merged_and_reported(spark, lake):
    newer_rows = [make_patient(3, 1, anchor_age=51, ingested_at=timestamp_at(1))]
    older_rows = [make_patient(1, 1), make_patient(2, 2)]
    for delivery in (newer_rows, older_rows, older_rows):
        PatientUpsertJob(lake).merge(table(spark, "patients", delivery))
    job = PatientUpsertJob(lake)
    assert collect_by_key(job.patients.read(), "subject_id", "src_seq") == {1: 3, 2: 2}
    assert collect_by_key(job.quarantine.read(), "src_seq", "rejection_reason") == {
        1: "DUPLICATE_SUBJECT_ID"
    }
    assert list(
        collect_by_key(job.report.read(), "ingested_at")[timestamp_at()].values()
    )[1:] == [2, 0, 1, 1, 0, 0, 2]

"""Stage the core Gold tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from wardflow.gold.patients import (
    SUMMARY_TABLE,
    TIMELINE_TABLE,
    build_patient_360,
    build_sorted_timelines,
)
from wardflow.gold.readmission import FEATURE_TABLE, build_features
from wardflow.session import run_concurrently
from wardflow.storage.lake import Lake, Version


class GoldTables(NamedTuple):
    """The staged Gold tables."""

    readmission_features: Version
    patient_360: Version
    patient_timeline: Version


def stage_gold(lake: Lake, patients: DataFrame, admissions: DataFrame) -> GoldTables:
    """Stage new versions of the feature, patient summary and timeline tables from the Silver tables.

    Summaries and timelines are range-partitioned by patient, so a single-patient read skips most files.
    """
    staged = run_concurrently(
        lake.spark,
        lambda: lake.stage(FEATURE_TABLE, build_features(patients, admissions)),
        lambda: lake.stage(
            SUMMARY_TABLE, build_patient_360(patients, admissions).sort("subject_id")
        ),
        lambda: lake.stage(TIMELINE_TABLE, build_sorted_timelines(admissions)),
    )
    return GoldTables(*staged)

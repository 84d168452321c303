"""Per-patient views: the summary, the timeline, lookups and the overview page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.times import utc_date
from wardflow.operators.joins import lookup_join
from wardflow.operators.sequence import (
    hourly_slices,
    group_total,
    with_window_measures,
    group_row_number,
)
from wardflow.quality.gate import read_published_table
from wardflow.silver.patients import ATTRIBUTES
from wardflow.storage.lake import Lake

SUMMARY_TABLE = "gold/patient_360"
TIMELINE_TABLE = "gold/patient_timeline"
DEFAULT_PAGE_SIZE = 20
MAX_PAGE_SIZE = 100


def summarise_stays(admissions: DataFrame) -> DataFrame:
    """Compute each patient's stay counts and date range from Silver admissions, which are unique by ``hadm_id``."""
    return admissions.groupBy("subject_id").agg(
        F.expr("count(*) AS admission_count"),
        F.expr("min(admittime) AS first_admission_at"),
        F.expr("max(dischtime) AS latest_discharge_at"),
        F.expr("sum(hospital_expire_flag) AS in_hospital_death_count"),
    )


def build_patient_360(patients: DataFrame, admissions: DataFrame) -> DataFrame:
    """Join each patient's demographics to their stay summary, which is null for patients with no stays."""
    demographics = patients.select("subject_id", *ATTRIBUTES)
    return demographics.join(summarise_stays(admissions), "subject_id", "left")


def build_timelines(admissions: DataFrame) -> DataFrame:
    """Number each patient's stays in chronological order."""
    detail_columns = (
        "hadm_id",
        "admittime",
        "dischtime",
        "admission_type",
        "admission_location",
        "discharge_location",
        "hospital_expire_flag",
    )
    numbered = with_window_measures(
        admissions.select("subject_id", *detail_columns),
        ["subject_id"],
        ["admittime", "hadm_id"],
        hourly_slices("admittime"),
        position=group_row_number(),
        timeline_length=group_total("1L"),
    )
    return numbered.select("subject_id", "position", "timeline_length", *detail_columns)


def build_sorted_timelines(admissions: DataFrame) -> DataFrame:
    """Build timelines sorted by patient so lookups on the stored table can skip unrelated row groups.

    Range partitioning, unlike hash partitioning, lets one long timeline span many files.
    """
    return build_timelines(admissions).sort("subject_id", "position")


def read_timeline(lake: Lake, subject_id: int) -> DataFrame:
    """Read a patient's published stays in chronological order."""
    return (
        read_published_table(lake, TIMELINE_TABLE)
        .filter(F.col("subject_id") == subject_id)
        .sort("position")
    )


def read_patient(lake: Lake, subject_id: int) -> DataFrame:
    """Read a patient's published summary. The result is empty if the patient is not found."""
    return read_published_table(lake, SUMMARY_TABLE).filter(
        F.col("subject_id") == subject_id
    )


def look_up_patients(requests: DataFrame, summaries: DataFrame) -> DataFrame:
    """Left-join requests with a non-null ``subject_id`` to patient summaries and add a ``found`` flag."""
    valid_requests = requests.select("request_id", "subject_id").filter(
        "subject_id IS NOT NULL"
    )
    flagged_summaries = summaries.selectExpr("true AS found", "*")
    return lookup_join(
        valid_requests, flagged_summaries, ["subject_id"], "left"
    ).fillna({"found": False})


def list_patients(
    summaries: DataFrame, page_size: int = DEFAULT_PAGE_SIZE
) -> DataFrame:
    """Return the first page of patients, ordered by ``subject_id``."""
    if not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError(f"page_size must be 1 to {MAX_PAGE_SIZE}, not {page_size}")
    page = summaries.sort("subject_id").limit(page_size)
    return page.select(
        F.expr("row_number() OVER (ORDER BY subject_id) AS position"),
        "subject_id",
        "gender",
        "anchor_age",
        "admission_count",
        utc_date("latest_discharge_at").cast("string").alias("last_discharge"),
    )

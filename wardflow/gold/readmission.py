"""The readmission cohort: live discharges with their features and the 30-day label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.times import utc_date, utc_month
from wardflow.operators.joins import lookup_join
from wardflow.operators.sequence import (
    hourly_slices,
    lead_value,
    with_window_measures,
    group_row_number,
)

FEATURE_TABLE = "gold/readmission_features"
LABEL = "readmitted_30d"
READMISSION_DAYS = 30
STAY_ORDER = ("admittime", "hadm_id")
SUBGROUPS = ("gender", "admission_type", "insurance")
_DISCHARGED_ALIVE = "hospital_expire_flag = 0"


def live_discharges(patients: DataFrame, admissions: DataFrame) -> DataFrame:
    """Return only the cohort's stay keys and prediction cutoffs, for jobs that do not need ordered stays."""
    stays = admissions.filter(_DISCHARGED_ALIVE).selectExpr(
        "subject_id", "hadm_id", "dischtime AS prediction_cutoff"
    )
    return lookup_join(
        stays, patients.select("subject_id"), ["subject_id"], "left_semi"
    )


def build_features(patients: DataFrame, admissions: DataFrame) -> DataFrame:
    """Build one feature row per live discharge with a matching patient, from the two Silver tables.

    Day counts are differences between UTC calendar dates. In-hospital deaths are filtered out last
    because they still count as a patient's next or prior admission. ``days_to_next_admission`` leaks
    the label and must never be a model input.
    """
    stays = admissions.select(
        "subject_id",
        *STAY_ORDER,
        "dischtime",
        "admission_type",
        "insurance",
        "hospital_expire_flag",
        utc_date("admittime").alias("admit_day"),
        utc_date("dischtime").alias("discharge_day"),
    )
    history = with_window_measures(
        stays,
        ["subject_id"],
        STAY_ORDER,
        hourly_slices("admittime"),
        number=group_row_number(),
        next_day=lead_value("admit_day"),
    )
    demographics = patients.select("subject_id", "gender", "anchor_age", "anchor_year")
    gap_days = "datediff(next_day, discharge_day)"
    return lookup_join(
        history.filter(_DISCHARGED_ALIVE), demographics, ["subject_id"]
    ).selectExpr(
        "subject_id",
        "hadm_id",
        "dischtime AS prediction_cutoff",
        *SUBGROUPS,
        "bigint(anchor_age) + year(admit_day) - anchor_year AS age_at_admission",
        "datediff(discharge_day, admit_day) AS length_of_stay_days",
        "number - 1 AS prior_admissions",
        f"if({gap_days} BETWEEN 0 AND {READMISSION_DAYS}, 1, 0) AS {LABEL}",
        f"{gap_days} AS days_to_next_admission",
    )


def cohort_rates(features: DataFrame) -> DataFrame:
    """Compute the readmission rate and mean length of stay, overall and by subgroup and discharge month."""
    cohort = features.withColumns(
        {"discharge_month": utc_month("prediction_cutoff"), "all": F.lit("all")}
    )
    unpivoted = cohort.unpivot(
        ["subject_id", "readmitted_30d", "length_of_stay_days"],
        [*SUBGROUPS, "discharge_month", "all"],
        "dimension",
        "group_value",
    )
    return unpivoted.groupBy("dimension", "group_value").agg(
        F.expr("count(*) AS admissions"),
        F.expr("count(DISTINCT subject_id) AS patients"),
        F.expr("sum(readmitted_30d) AS readmissions"),
        F.expr("avg(readmitted_30d) AS readmission_rate"),
        F.expr("avg(length_of_stay_days) AS mean_stay_days"),
    )

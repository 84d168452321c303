"""Audits for cohort attrition, timestamp parsing and feature leakage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.times import parse_timestamp
from wardflow.operators.columns import compute_once
from wardflow.operators.joins import lookup_join
from wardflow.operators.rules import first_failed_rule
from wardflow.session import create_literal_df
from wardflow.silver.admissions import VALID_CONDITION, parse_admissions

_COHORT_FILTERS = {
    "invalid": VALID_CONDITION,
    "duplicate": "is_newest",
    "no_patient": "is_patient",
    "died": "hospital_expire_flag = 0",
}
_ATTRITION_STAGES = (*_COHORT_FILTERS, "eligible")


def compute_attrition(
    raw_admissions: DataFrame, patients: DataFrame, admissions: DataFrame
) -> DataFrame:
    """Count the raw admission rows excluded and remaining at each cohort selection stage."""
    parsed_df = parse_admissions(raw_admissions).join(
        admissions.selectExpr("src_seq", "true AS is_newest"), "src_seq", "left"
    )
    known_patients = patients.selectExpr("subject_id", "true AS is_patient")
    attrition_stage = F.coalesce(
        first_failed_rule(_COHORT_FILTERS), F.lit("eligible")
    ).alias("fate")
    counts = (
        lookup_join(parsed_df, known_patients, ["subject_id"], "left")
        .groupBy(attrition_stage)
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT subject_id) AS patients"),
        )
    )
    stages = create_literal_df(
        raw_admissions.sparkSession,
        (
            {"stage": stage, "fate": name}
            for stage, name in enumerate(_ATTRITION_STAGES, 1)
        ),
        "stage int, fate string",
    )
    remaining_sql = "sum(row_count) OVER (ORDER BY stage ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)"
    return (
        stages.join(counts, "fate", "left")
        .fillna(0)
        .selectExpr(
            "stage",
            "fate",
            "row_count",
            "patients",
            f"coalesce({remaining_sql}, row_count) AS remaining",
        )
    )


def audit_timestamp_parsing(
    dataset: str, raw_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """For each string timestamp column, count the values that parse and those that would silently become null."""
    unpivoted_df = raw_df.unpivot([], list(columns), "column_name", "text")
    parsed_df = compute_once(unpivoted_df, time=parse_timestamp("text"))
    # All parseable values share one group, so only distinct unparseable strings are shuffled.
    partial_counts = parsed_df.groupBy(
        "column_name", F.expr("if(time IS NULL, text, NULL) AS junk")
    ).agg(
        F.expr("count_if(text IS NULL) AS nulls"),
        F.expr("count(time) AS readable"),
        F.expr("count(text) - count(time) AS unreadable"),
        F.expr("min(time) AS earliest"),
        F.expr("max(time) AS latest"),
    )
    counts = partial_counts.groupBy("column_name").agg(
        F.expr("sum(nulls) AS null_values"),
        F.expr("sum(readable) AS readable_values"),
        F.expr("sum(unreadable) AS unreadable_values"),
        F.expr("count(junk) AS distinct_unreadable"),
        F.expr("min(earliest) AS earliest"),
        F.expr("max(latest) AS latest"),
    )
    audited_columns = create_literal_df(
        raw_df.sparkSession,
        ({"dataset": dataset, "column_name": name} for name in columns),
        "dataset string, column_name string",
    )
    return (
        audited_columns.join(counts, "column_name", "left")
        .fillna(0)
        .select("dataset", *counts.columns)
    )


def audit_feature_leakage(
    discharges: DataFrame, labs: DataFrame, prescriptions: DataFrame
) -> DataFrame:
    """For each source, find admissions with records that only became available after the prediction cutoff."""
    events = labs.selectExpr(
        "'labevents' AS source", "hadm_id", "subject_id", "known_at"
    ).union(
        prescriptions.selectExpr(
            "'prescriptions'", "hadm_id", "subject_id", "starttime"
        )
    )
    joined_df = lookup_join(events, discharges, ["hadm_id", "subject_id"]).withColumn(
        "late_at", F.expr("if(known_at > prediction_cutoff, known_at, NULL)")
    )
    admission_stats = joined_df.groupBy(
        "source", "hadm_id", "subject_id", "prediction_cutoff"
    ).agg(
        F.expr("count(*) AS linked_rows"),
        F.expr("count(late_at) AS late_rows"),
        F.expr("min(late_at) AS first_late_at"),
        F.expr("max(late_at) AS last_late_at"),
    )
    return admission_stats.filter("late_rows > 0")

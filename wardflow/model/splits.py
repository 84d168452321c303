"""Patient-level train, validation and test splits. Each patient belongs to exactly one split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.gold.readmission import LABEL
from wardflow.operators.joins import lookup_join
from wardflow.operators.sequence import (
    hourly_slices,
    group_total,
    with_window_measures,
    group_row_number,
)
from wardflow.session import create_literal_df

SPLITS = ("train", "validation", "test")
SPLIT_TABLE = "gold/patient_split"
SEED = 42
# Fraction of patients in each of the validation and test splits. SQL parses it as an exact decimal.
HELD_OUT_SHARE = "0.15"


def split_at_random(features: DataFrame, seed: int = SEED) -> DataFrame:
    """Assign patients to random splits, stratified by whether they were ever readmitted.

    Patients are ordered by a seeded hash of their ID, so split sizes are exact and the
    assignment is independent of row order and cluster configuration.
    """
    patients = features.groupBy("subject_id").agg(
        F.expr(f"max({LABEL}) AS patient_label"), F.expr("count(*) AS admissions")
    )
    ranked_df = with_window_measures(
        patients.withColumn("lot", F.xxhash64(F.lit(seed), "subject_id")),
        ["patient_label"],
        ["lot", "subject_id"],
        "shiftright(lot, 48)",
        position=group_row_number(),
        patients=group_total("1L"),
    )
    return ranked_df.selectExpr(*patients.columns, _split_case_expr("position"))


def split_by_time(features: DataFrame) -> DataFrame:
    """Assign patients to splits by first discharge time, holding out the most recent."""
    patients = features.groupBy("subject_id").agg(
        F.expr("min(prediction_cutoff) AS first_cutoff"),
        F.expr("count(*) AS admissions"),
        F.expr(f"sum({LABEL}) AS positives"),
    )
    ranked_df = with_window_measures(
        patients,
        [],
        ["first_cutoff", "subject_id"],
        hourly_slices("first_cutoff"),
        position=group_row_number(),
        patients=group_total("1L"),
    )
    return ranked_df.selectExpr(
        *patients.columns, "position", _split_case_expr("patients + 1 - position")
    )


def with_split(features: DataFrame, assignment: DataFrame) -> DataFrame:
    """Add the patient's ``split`` to each stay by joining on ``subject_id``."""
    return lookup_join(
        features, assignment.select("subject_id", "split"), ["subject_id"]
    )


def summarise_splits(features: DataFrame, assignment: DataFrame) -> DataFrame:
    """Return each split's size, its patient overlap with other splits, and whether it has both classes."""
    patients = features.groupBy("subject_id").agg(
        F.expr("count(*) AS stays"), F.expr(f"sum({LABEL}) AS readmissions")
    )
    counts = (
        patients.join(assignment.select("subject_id", "split"), "subject_id")
        .selectExpr("*", "count(*) OVER (PARTITION BY subject_id) AS splits")
        .groupBy("split")
        .agg(
            F.expr("count(*) AS patients"),
            F.expr("count_if(readmissions > 0) AS positive_patients"),
            F.expr("count_if(splits > 1) AS shared_patients"),
            F.expr("sum(stays) AS row_count"),
            F.expr("sum(readmissions) AS positives"),
        )
    )
    split_names = create_literal_df(
        features.sparkSession, ({"split": name} for name in SPLITS), "split string"
    )
    return (
        split_names.join(counts, "split", "left")
        .fillna(0)
        .selectExpr("*", "positives > 0 AND positives < row_count AS has_both_classes")
    )


def _split_case_expr(rank_expr: str) -> str:
    holdout_size = f"greatest(1, bround({HELD_OUT_SHARE} * patients))"
    return (
        f"CASE WHEN {rank_expr} <= {holdout_size} THEN 'test'"
        f" WHEN {rank_expr} <= 2 * {holdout_size} THEN 'validation' ELSE 'train' END AS split"
    )

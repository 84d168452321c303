"""Join model risk scores to observed outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardflow.gold.readmission import LABEL
from wardflow.operators.ranking import keep_latest

MODEL_KEYS = ("model_name", "model_version")
RISK_TYPE = "readmission_30d"
# Spark treats NaN as greater than any number, so the upper bound also filters out NaN.
VALID_SCORE_CONDITION = "risk_probability BETWEEN 0 AND 1"


def join_outcomes(scores: DataFrame, features: DataFrame) -> DataFrame:
    """Join the latest valid score per model and cohort stay to that stay's features and label.

    ``positives`` and ``negatives`` encode the label as counts for metric aggregation.
    """
    join_keys = ["hadm_id", "subject_id"]
    valid_scores = scores.filter(
        f"risk_type = '{RISK_TYPE}' AND {VALID_SCORE_CONDITION}"
    ).withColumnsRenamed({"encounter_id": "hadm_id", "patient_id": "subject_id"})
    latest_scores = keep_latest(
        valid_scores, [*MODEL_KEYS, *join_keys], ["prediction_time", "score_id"]
    )
    return latest_scores.join(features, join_keys).selectExpr(
        "*", f"{LABEL} AS positives", f"1 - {LABEL} AS negatives"
    )

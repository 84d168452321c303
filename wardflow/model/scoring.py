"""Score requests and the cohort with the saved readmission model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.times import current_timestamp_literal
from wardflow.model.requests import validate_requests
from wardflow.model.store import MODEL_NAME, load_model
from wardflow.monitoring.outcomes import RISK_TYPE
from wardflow.session import run_concurrently
from wardflow.storage.incremental import CommitMarker, UpsertTable
from wardflow.storage.lake import Lake

# Included with every scored request.
DISCLAIMER = "Research decision support only; not a diagnosis."


def process_scoring_requests(lake: Lake, requests: DataFrame) -> DataFrame:
    """Write and return a score for each valid request, and quarantine invalid requests."""
    validated_df = validate_requests(requests)
    scores = (
        load_model(lake)
        .score(validated_df.filter("valid"))
        .select(
            "request_id",
            "subject_id",
            "hadm_id",
            "risk_probability",
            "risk_level",
            "threshold",
            "model_run_id",
            F.lit(DISCLAIMER).alias("disclaimer"),
        )
    )
    stored_scores, _ = run_concurrently(
        lake.spark,
        lambda: lake.replace("scores/requests", scores),
        lambda: lake.replace(
            "quarantine/scoring_requests", validated_df.filter("NOT valid")
        ),
    )
    return stored_scores


def score_discharges(lake: Lake, features: DataFrame) -> DataFrame:
    """Upsert scores and feature contributions by encounter and model version; return that version's rows."""
    model = load_model(lake)
    contributions = (value.alias(name) for name, value in model.contributions().items())
    scores = model.score(features).select(
        F.col("hadm_id").alias("encounter_id"),
        F.col("subject_id").alias("patient_id"),
        F.lit(MODEL_NAME).alias("model_name"),
        F.col("model_run_id").alias("model_version"),
        F.lit(RISK_TYPE).alias("risk_type"),
        "risk_probability",
        "threshold",
        "risk_level",
        current_timestamp_literal().alias("prediction_time"),
        F.to_json(F.struct(*contributions)).alias("explanation"),
    )
    table = risk_score_table(lake)
    table.write(scores)
    table.progress.commit()
    return table.read().filter(F.col("model_version") == model.run_id)


def risk_score_table(lake: Lake) -> UpsertTable:
    """Return the upsert table that stores risk scores for all model versions."""
    commit_marker = CommitMarker(lake, "cohort_scores")
    return UpsertTable(
        commit_marker, "scores/patient_risk", ["encounter_id", "model_version"]
    )

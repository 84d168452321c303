"""Validation and idempotent audit logging for readmission scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.numbers import finite_or_null
from wardflow.model.preprocessing import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from wardflow.operators.ranking import keep_first
from wardflow.operators.rules import failed_rules, is_true
from wardflow.session import run_concurrently
from wardflow.storage.incremental import AppendTable, CommitMarker
from wardflow.storage.lake import Lake

# Valid ranges (inclusive) for the six model features.
VALIDATION_RULES = {
    "age_at_admission": "age_at_admission BETWEEN 0 AND 120",
    "length_of_stay_days": "length_of_stay_days BETWEEN 0 AND 365",
    "prior_admissions": "prior_admissions BETWEEN 0 AND 1000 AND prior_admissions % 1 = 0",
    "gender": "length(gender) BETWEEN 1 AND 20",
    "admission_type": "length(admission_type) BETWEEN 1 AND 100",
    "insurance": "length(insurance) BETWEEN 1 AND 100",
}
VALID_ID_CONDITION = "length(external_id) BETWEEN 1 AND 200"


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add a ``valid`` flag and a ``reasons`` array listing the features that fail validation."""
    validated_df = requests.withColumn("reasons", failed_rules(VALIDATION_RULES))
    return validated_df.withColumn("valid", F.size("reasons") == 0)


class RequestAudit:
    """An append-only audit log, deduplicated by ``external_id`` across retries and reloads."""

    def __init__(self, lake: Lake) -> None:
        self.progress = CommitMarker(lake, "prediction_audit")
        self.log = AppendTable(self.progress, "audit/predictions", ["external_id"])
        self.set_aside = AppendTable(
            self.progress, "quarantine/prediction_audit", ["request_id"]
        )

    def append(self, requests: DataFrame) -> None:
        """Log the first request for each new ``external_id``; quarantine requests with a missing or invalid ID."""
        payload = F.struct(
            *(finite_or_null(name).alias(name) for name in NUMERIC_FEATURES),
            *CATEGORICAL_FEATURES,
        )
        entries = keep_first(
            requests.filter(VALID_ID_CONDITION), ["external_id"], ["request_id"]
        ).select(
            "external_id",
            "request_id",
            "subject_id",
            "hadm_id",
            F.col("requested_at").alias("created_at"),
            F.to_json(payload, {"ignoreNullFields": "false"}).alias("payload"),
        )
        invalid_id_df = requests.filter(~is_true(VALID_ID_CONDITION))
        run_concurrently(
            requests.sparkSession,
            lambda: self.log.write(self.log.unseen(entries)),
            lambda: self.set_aside.write(self.set_aside.unseen(invalid_id_df)),
        )
        self.progress.commit()

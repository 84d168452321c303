"""Event handlers that maintain derived tables. Each shares the consumer's commit marker, ``progress``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.events.contract import (
    ADMISSION_CREATED,
    LAB_OBSERVED,
    PREDICTION_REQUESTED,
)
from wardflow.functions.json_values import as_number, as_string, member, parse_object
from wardflow.functions.times import utc_date
from wardflow.model.logistic import ReadmissionModel
from wardflow.model.preprocessing import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from wardflow.model.requests import validate_requests
from wardflow.operators.columns import compute_once
from wardflow.operators.joins import lookup_join
from wardflow.operators.ranking import keep_first
from wardflow.storage.incremental import (
    AppendTable,
    MergeTable,
    CommitMarker,
    UpsertTable,
)

_DAILY_KEY = ("event_day", "event_type")
_DAILY_COUNT_COLUMNS = ("events", "patients", "arrived_later")
_TYPE_COUNTS = {
    "admissions_created": ADMISSION_CREATED,
    "labs_observed": LAB_OBSERVED,
    "predictions_requested": PREDICTION_REQUESTED,
}


class DailyCounts:
    """Counts events and distinct patients per day and type. There is no watermark, so late events are included."""

    def __init__(self, progress: CommitMarker) -> None:
        self.table = MergeTable(progress, "gold/daily_event_counts", self._add_up)
        self._counted = AppendTable(
            progress, "state/daily_event_patients", [*_DAILY_KEY, "subject_id"]
        )

    def __call__(self, events: DataFrame) -> None:
        dated_events = events.withColumn("event_day", utc_date("occurred_at"))
        patient_keys = dated_events.select(*_DAILY_KEY, "subject_id").distinct()
        new_patient_keys = self._counted.write(self._counted.unseen(patient_keys))
        is_late = utc_date("received_at") > F.col("event_day")
        event_counts = dated_events.select(
            *_DAILY_KEY,
            F.lit(1).alias("events"),
            is_late.cast("int").alias("arrived_later"),
        )
        patient_counts = new_patient_keys.selectExpr(*_DAILY_KEY, "1 AS patients")
        self.table.write(
            event_counts.unionByName(patient_counts, allowMissingColumns=True).fillna(0)
        )

    @staticmethod
    def _add_up(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*_DAILY_KEY).agg(
            *(F.sum(name).alias(name) for name in _DAILY_COUNT_COLUMNS)
        )


class PatientActivity:
    """Maintains each patient's event counts, first and last event times, and most recent admission."""

    def __init__(self, progress: CommitMarker) -> None:
        self._table = MergeTable(progress, "gold/patient_activity", self._merge)

    def __call__(self, events: DataFrame) -> None:
        self._table.write(
            events.selectExpr(
                "subject_id",
                *(
                    f"int(event_type = '{event_type}') AS {name}"
                    for name, event_type in _TYPE_COUNTS.items()
                ),
                "occurred_at AS first_event_at",
                "occurred_at AS last_event_at",
                f"if(event_type = '{ADMISSION_CREATED}' AND hadm_id IS NOT NULL,"
                " struct(occurred_at, message_id, hadm_id), NULL) AS latest_stay",
            )
        )

    def read(self) -> DataFrame:
        activity = self._table.read().selectExpr(
            "*", "latest_stay.hadm_id AS latest_hadm_id"
        )
        return activity.drop("latest_stay")

    @staticmethod
    def _merge(activity: DataFrame) -> DataFrame:
        return activity.groupBy("subject_id").agg(
            *(F.sum(name).alias(name) for name in _TYPE_COUNTS),
            F.expr("min(first_event_at) AS first_event_at"),
            F.expr("max(last_event_at) AS last_event_at"),
            F.expr("max(latest_stay) AS latest_stay"),
        )


class RequestCorrelations:
    """Joins each prediction request to the earliest admission event with the same correlation id.

    Either side may arrive first. A stored request is updated when its matching admission arrives or changes.
    """

    def __init__(self, progress: CommitMarker) -> None:
        self.table = UpsertTable(
            progress, "gold/linked_requests", ["correlation_id", "message_id"]
        )
        self._partners = MergeTable(
            progress,
            "state/correlated_admissions",
            lambda df: keep_first(
                df, ["correlation_id"], ["admitted_at", "admission_message_id"]
            ),
            ["correlation_id"],
        )

    def __call__(self, events: DataFrame) -> None:
        requests = events.filter(
            F.col("event_type") == PREDICTION_REQUESTED
        ).selectExpr(
            "message_id", "correlation_id", "subject_id", "occurred_at AS requested_at"
        )
        admissions = events.filter(F.col("event_type") == ADMISSION_CREATED).selectExpr(
            "correlation_id",
            "message_id AS admission_message_id",
            "occurred_at AS admitted_at",
            "subject_id AS admitted_subject",
        )
        earliest_admissions = new_admissions = self._partners.write(
            admissions.filter("correlation_id IS NOT NULL")
        )
        candidates = requests.withColumn("stored", F.lit(None))
        if not self._partners.is_new:
            affected_keys = requests.select("correlation_id").union(
                new_admissions.select("correlation_id")
            )
            earliest_admissions = self._partners.read_matching(
                affected_keys, pending=new_admissions
            )
            existing_requests = self.table.read_matching(
                new_admissions.select("correlation_id")
            )
            existing_links = existing_requests.selectExpr(
                *requests.columns, "struct(admission_message_id) AS stored"
            )
            candidates = candidates.unionByName(existing_links)
        joined_df = lookup_join(
            candidates, earliest_admissions, ["correlation_id"], "left"
        )
        self.table.write(
            joined_df.filter(
                "stored IS DISTINCT FROM struct(admission_message_id)"
            ).selectExpr(
                *requests.columns,
                "admission_message_id",
                "admitted_at",
                "subject_id = admitted_subject AS same_subject",
            )
        )


class RequestScores:
    """Scores each prediction request, or records which features failed validation."""

    def __init__(self, progress: CommitMarker, model: ReadmissionModel) -> None:
        self.table = AppendTable(progress, "scores/event_requests")
        self._model = model

    def __call__(self, events: DataFrame) -> None:
        requests = events.filter(F.col("event_type") == PREDICTION_REQUESTED)
        features = compute_once(
            requests, sent=F.expr(parse_object("payload"))
        ).selectExpr(
            "*",
            *(
                f"{as_number(member('sent', name))} AS {name}"
                for name in NUMERIC_FEATURES
            ),
            *(
                f"{as_string(member('sent', name))} AS {name}"
                for name in CATEGORICAL_FEATURES
            ),
        )
        self.table.write(
            self._model.score(validate_requests(features)).selectExpr(
                "message_id",
                "event_id",
                "subject_id",
                "hadm_id",
                "valid AS scored",
                "reasons",
                "if(valid, risk_probability, NULL) AS risk_probability",
                "if(valid, risk_level, NULL) AS risk_level",
                "model_run_id",
            )
        )

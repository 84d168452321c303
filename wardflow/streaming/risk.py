"""Streaming updates to each patient's latest risk score, with support for late-arriving scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.monitoring.outcomes import VALID_SCORE_CONDITION
from wardflow.operators.rules import is_true
from wardflow.session import run_concurrently
from wardflow.storage.incremental import AppendTable, MergeTable
from wardflow.storage.lake import Lake
from wardflow.streaming.job import StreamJob

_KEY = ("patient_id", "risk_type")
_SCORE_COLUMNS = (
    "score_id",
    "encounter_id",
    "model_name",
    "model_version",
    "risk_probability",
    "prediction_time",
)


class CurrentRiskStream(StreamJob):
    """Maintains the latest valid score per patient and risk type, across all models."""

    def __init__(self, lake: Lake) -> None:
        super().__init__(lake, "current_risk_stream")
        self.current = MergeTable(
            self.progress, "gold/current_risk", _get_latest_scores
        )
        self.unusable = AppendTable(self.progress, "quarantine/risk_scores")

    def write(self, batch: DataFrame) -> None:
        valid_df = batch.filter(VALID_SCORE_CONDITION).selectExpr(
            *_KEY, *_SCORE_COLUMNS, "1L AS scores_seen"
        )
        run_concurrently(
            batch.sparkSession,
            lambda: self.current.write(valid_df),
            lambda: self.unusable.write(batch.filter(~is_true(VALID_SCORE_CONDITION))),
        )

    def read(self) -> DataFrame:
        return self.current.read()


def _get_latest_scores(scores: DataFrame) -> DataFrame:
    merged_df = scores.groupBy(*_KEY).agg(
        F.max_by(
            F.struct(*_SCORE_COLUMNS), F.struct("prediction_time", "score_id")
        ).alias("latest"),
        F.expr("sum(scores_seen) AS scores_seen"),
    )
    return merged_df.select(*_KEY, "latest.*", "scores_seen")

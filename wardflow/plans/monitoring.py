"""Monitoring job that evaluates issued risk scores against the published cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardflow.gold.readmission import FEATURE_TABLE, SUBGROUPS
from wardflow.monitoring.outcomes import MODEL_KEYS, join_outcomes
from wardflow.monitoring.ranking import curve_areas, subgroup_performance
from wardflow.monitoring.thresholds import best_thresholds, calibration
from wardflow.quality.gate import read_published_table
from wardflow.session import run_concurrently
from wardflow.storage.audit import logged_run
from wardflow.storage.lake import Lake


def run_monitoring(lake: Lake, scores: DataFrame) -> DataFrame:
    """Overwrite the monitoring tables and return each model's ranking and confusion matrix metrics."""
    with logged_run(lake, "monitoring") as run:
        outcomes = lake.replace(
            "monitoring/outcomes",
            join_outcomes(scores, read_published_table(lake, FEATURE_TABLE)),
        )
        ranking_metrics, confusion_metrics, _, _ = run_concurrently(
            lake.spark,
            lambda: lake.replace(
                "monitoring/ranking", curve_areas(outcomes, MODEL_KEYS)
            ),
            lambda: lake.replace(
                "monitoring/confusion", best_thresholds(outcomes, MODEL_KEYS)
            ),
            lambda: lake.replace(
                "monitoring/calibration", calibration(outcomes, MODEL_KEYS)
            ),
            lambda: lake.replace(
                "monitoring/subgroups",
                subgroup_performance(outcomes, MODEL_KEYS, SUBGROUPS),
            ),
        )
        run.records_processed = outcomes.count()
    return ranking_metrics.join(confusion_metrics, list(MODEL_KEYS))

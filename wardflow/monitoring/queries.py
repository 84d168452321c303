"""Monitoring queries for the risk scores in a directory of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.gold.readmission import LABEL, SUBGROUPS
from wardflow.layers import Layers
from wardflow.monitoring import ranking, thresholds
from wardflow.monitoring.outcomes import MODEL_KEYS, join_outcomes


def _outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return join_outcomes(layers.raw("risk_scores"), layers.features)


def scored_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid score per model and stay, with the readmission label."""
    return _outcomes(spark, data_dir).select(
        *MODEL_KEYS, "hadm_id", "subject_id", "score_id", "risk_probability", LABEL
    )


def threshold_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's F1 score at 81 thresholds and flag the best threshold."""
    count_columns = ("true_positives", "false_positives", "false_negatives")
    threshold_metrics = thresholds.evaluate_thresholds(
        _outcomes(spark, data_dir), MODEL_KEYS
    )
    return threshold_metrics.select(
        *MODEL_KEYS, "threshold_percent", *count_columns, "f1", "chosen"
    )


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's confusion matrix counts and rates at its best threshold."""
    return thresholds.best_thresholds(_outcomes(spark, data_dir), MODEL_KEYS)


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's predicted and observed readmission rates in ten calibration bins."""
    return thresholds.calibration(_outcomes(spark, data_dir), MODEL_KEYS)


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact average precision and ROC AUC."""
    return ranking.curve_areas(_outcomes(spark, data_dir), MODEL_KEYS)


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's average precision and ROC AUC from a sketch of its score distribution."""
    return ranking.estimate_curve_areas(_outcomes(spark, data_dir), MODEL_KEYS)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's precision, recall and false positive rate at every distinct score."""
    return ranking.curve_points(_outcomes(spark, data_dir), MODEL_KEYS).select(
        *MODEL_KEYS,
        "point",
        "risk_probability",
        "true_positives",
        "false_positives",
        "precision",
        "recall",
        "false_positive_rate",
    )


def subgroup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's performance metrics for every gender, admission type and insurance subgroup."""
    return ranking.subgroup_performance(
        _outcomes(spark, data_dir), MODEL_KEYS, SUBGROUPS
    )

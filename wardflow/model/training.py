"""Train candidate models, select the best on the validation split, and evaluate it on the test split."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.gold.readmission import FEATURE_TABLE
from wardflow.model.logistic import ReadmissionModel, fit_models
from wardflow.model.preprocessing import Preprocessing, count_patterns
from wardflow.model.splits import (
    SEED,
    SPLIT_TABLE,
    split_at_random,
    split_by_time,
    summarise_splits,
    with_split,
)
from wardflow.model.store import save_model
from wardflow.monitoring.ranking import curve_areas
from wardflow.monitoring.thresholds import (
    CONFUSION_METRICS,
    best_thresholds,
    evaluate_thresholds,
)
from wardflow.operators.columns import union_all
from wardflow.quality.gate import read_published_table
from wardflow.quality.versions import record_version
from wardflow.session import run_concurrently
from wardflow.storage.audit import logged_run, new_run_id
from wardflow.storage.intermediates import materialize
from wardflow.storage.lake import Lake

# Search grid for the inverse regularisation strength C, and the default when not tuning.
C_VALUES = (0.1, 1.0, 10.0)
DEFAULT_C = 1.0


@dataclass(frozen=True)
class Candidate:
    """A model with its tuned threshold and validation metrics."""

    model: ReadmissionModel
    validation_rows: int
    validation_positives: int
    validation_pr_auc: float
    validation_f1: float


class ModelComparison(NamedTuple):
    """Candidate models in ascending order of C, and the pattern counts used to fit them."""

    candidates: list[Candidate]
    patterns: DataFrame

    @property
    def best(self) -> Candidate:
        """The candidate with the highest validation average precision, breaking ties by smallest C."""
        return max(self.candidates, key=lambda candidate: candidate.validation_pr_auc)


class TrainingRun(NamedTuple):
    """The saved model, its report, and the cohort with split assignments."""

    model: ReadmissionModel
    report: dict[str, Any]
    cohort: DataFrame


def fit_preprocessing(patterns: DataFrame) -> tuple[Preprocessing, tuple[int, int]]:
    """Return the fitted preprocessing and the (positive, negative) training row counts."""
    class_counts_df = patterns.filter("split = 'train'").selectExpr(
        "sum(positives)", "sum(negatives)"
    )
    preprocessing, class_counts = run_concurrently(
        patterns.sparkSession,
        lambda: Preprocessing.learn(patterns),
        class_counts_df.first,
    )
    return preprocessing, tuple(class_counts)


def tune_regularisation(
    cohort: DataFrame, c_values: Sequence[float], run_id: str
) -> ModelComparison:
    """Fit one model per C on the training split and evaluate on validation, scanning the cohort once."""
    patterns = materialize(count_patterns(cohort))
    preprocessing, class_counts = fit_preprocessing(patterns)
    if not all(class_counts):
        raise ValueError("The training rows must hold both outcome classes")
    train_df, validation_df = (
        patterns.filter(F.col("split") == name) for name in ("train", "validation")
    )
    models = fit_models(train_df, preprocessing, class_counts, sorted(c_values), run_id)
    scored = union_all(
        model.score(validation_df).withColumn("c", F.lit(model.c_value))
        for model in models
    )
    auc_rows, threshold_rows = run_concurrently(
        cohort.sparkSession,
        lambda: sorted(curve_areas(scored, ["c"]).collect()),
        lambda: sorted(best_thresholds(scored, ["c"]).collect()),
    )
    candidates = [
        Candidate(
            replace(model, threshold=threshold_row.threshold_percent / 100),
            auc_row.row_count,
            auc_row.positives,
            auc_row.pr_auc,
            threshold_row.f1,
        )
        for model, auc_row, threshold_row in zip(
            models, auc_rows, threshold_rows, strict=True
        )
    ]
    return ModelComparison(candidates, patterns)


def train_with_temporal_split(
    lake: Lake, features: DataFrame, c_values: Sequence[float] = (DEFAULT_C,)
) -> ModelComparison:
    """Train on earlier patients, validate on more recent patients, and save the best model."""
    cohort = with_split(features, split_by_time(features))
    comparison = tune_regularisation(cohort, c_values, new_run_id())
    save_model(lake, comparison.best.model, {"split": "temporal"})
    return comparison


def train_model(lake: Lake, seed: int = SEED) -> TrainingRun:
    """Train on the published Gold features with a random patient split, then test the best model once and save it."""
    with logged_run(lake, "train") as run:
        features = read_published_table(lake, FEATURE_TABLE)
        assignment = lake.replace(SPLIT_TABLE, split_at_random(features, seed))
        cohort = with_split(features, assignment)
        split_sizes, comparison, version = run_concurrently(
            lake.spark,
            lambda: _validate_splits(features, assignment),
            lambda: tune_regularisation(cohort, C_VALUES, run.run_id),
            lambda: record_version(lake, "readmission_features", features),
        )
        model = comparison.best.model
        metadata = {
            "split": "random",
            "seed": seed,
            "splits": split_sizes,
            "data_fingerprint": version["fingerprint"],
            "test_metrics": evaluate(
                model, comparison.patterns.filter("split = 'test'")
            ),
        }
        run.records_processed = version["row_count"]
        return TrainingRun(model, save_model(lake, model, metadata), cohort)


def evaluate(model: ReadmissionModel, patterns: DataFrame) -> dict[str, Any]:
    """Return PR AUC, ROC AUC, and the confusion matrix metrics at the model's threshold."""
    scored = model.score(patterns)
    threshold_metrics = evaluate_thresholds(scored, ["threshold"]).filter(
        "threshold_percent / 100D = threshold"
    )
    auc_row, confusion_row = run_concurrently(
        patterns.sparkSession,
        curve_areas(scored, ["threshold"]).select("pr_auc", "roc_auc").first,
        threshold_metrics.select(*CONFUSION_METRICS).first,
    )
    return auc_row.asDict() | confusion_row.asDict()


def _validate_splits(
    features: DataFrame, assignment: DataFrame
) -> dict[str, dict[str, int]]:
    summary = summarise_splits(features, assignment).collect()
    invalid_splits = sorted(row.split for row in summary if not row.has_both_classes)
    if invalid_splits:
        raise ValueError(
            f"Every split must hold both outcome classes; {', '.join(invalid_splits)} do not"
        )
    return {
        row.split: {
            "rows": row.row_count,
            "patients": row.patients,
            "positives": row.positives,
        }
        for row in summary
    }

"""Walk-forward backtesting of the readmission model: each year is scored by a model trained on prior years."""

from __future__ import annotations

from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardflow.functions.times import utc_date
from wardflow.gold.readmission import LABEL, READMISSION_DAYS
from wardflow.model.logistic import fit_models
from wardflow.model.preprocessing import MODEL_FEATURES, Preprocessing
from wardflow.model.training import DEFAULT_C
from wardflow.monitoring.ranking import curve_areas
from wardflow.monitoring.thresholds import SQUARED_ERROR
from wardflow.operators.columns import union_all
from wardflow.operators.joins import lookup_join
from wardflow.quality.versions import record_version
from wardflow.session import create_literal_df, run_concurrently
from wardflow.storage.audit import logged_run
from wardflow.storage.intermediates import materialize
from wardflow.storage.lake import Lake

PREDICTION_TABLE = "monitoring/backtest_predictions"
REPORT_TABLE = "monitoring/backtest"
MAX_CONCURRENT_FITS = 4


def run_backtest(lake: Lake, features: DataFrame) -> DataFrame:
    """Write a prediction for each test discharge, then write and return a report with one row per year.

    Each year's model is trained on discharges whose label window closed before the start of that year,
    and evaluated on that year's discharges for patients absent from the training set. Years that lack
    either class in training, or have no test rows, are reported with counts and null metrics.
    """
    with logged_run(lake, "backtest") as run:
        cutoff_date = utc_date("prediction_cutoff")
        discharges = features.withColumns(
            {
                "test_year": F.year(cutoff_date),
                "trains_from": F.year(F.date_add(cutoff_date, READMISSION_DAYS)) + 1,
                "positives": F.col(LABEL),
                "negatives": 1 - F.col(LABEL),
            }
        )
        patterns, test_df, version = run_concurrently(
            lake.spark,
            lambda: materialize(
                _add_up(discharges, "test_year", "trains_from", *MODEL_FEATURES)
            ),
            lambda: materialize(
                _unseen_patients(discharges), partition_by=["test_year"]
            ),
            lambda: record_version(lake, "readmission_features", features),
        )
        fold_sizes = _sizes_by_year(patterns, test_df)
        folds = [row.asDict() for row in fold_sizes.collect()]
        scored = lake.replace(
            PREDICTION_TABLE, _predict(patterns, test_df, folds, run.run_id)
        )
        report = create_literal_df(lake.spark, folds, fold_sizes.schema).join(
            _metrics_by_year(scored), "test_year", "left"
        )
        run.records_processed = version["row_count"]
        audit_columns = {
            "run_id": F.lit(run.run_id),
            "data_fingerprint": F.lit(version["fingerprint"]),
        }
        return lake.replace(REPORT_TABLE, report.withColumns(audit_columns))


def _add_up(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.expr("sum(positives) AS positives"), F.expr("sum(negatives) AS negatives")
    )


def _unseen_patients(discharges: DataFrame) -> DataFrame:
    first_train_years = discharges.groupBy("subject_id").agg(
        F.expr("min(trains_from) AS seen_from")
    )
    return lookup_join(discharges, first_train_years, ["subject_id"]).filter(
        "test_year < seen_from"
    )


def _sizes_by_year(patterns: DataFrame, test_df: DataFrame) -> DataFrame:
    """Return train and test counts per discharge year. The unpartitioned window has only one row per year."""
    row_count_expr = "positives + negatives"
    counts = (
        test_df.selectExpr("test_year", "true", "0", "0", row_count_expr, "positives")
        .union(
            patterns.selectExpr(
                "trains_from", "false", row_count_expr, "positives", "0", "0"
            )
        )
        .union(patterns.selectExpr("test_year", "true", "0", "0", "0", "0"))
        .toDF(
            "test_year",
            "occurs",
            "train_rows",
            "train_positives",
            "test_rows",
            "test_positives",
        )
    )
    yearly_counts = counts.groupBy("test_year").agg(
        F.expr("bool_or(occurs) AS occurs"),
        *(F.sum(name).alias(name) for name in counts.columns[2:]),
    )
    running_sums = {
        name: F.sum(name).over(Window.orderBy("test_year"))
        for name in ("train_rows", "train_positives")
    }
    return yearly_counts.withColumns(running_sums).filter("occurs").drop("occurs")


def _predict(
    patterns: DataFrame, test_df: DataFrame, folds: list[dict[str, int]], run_id: str
) -> DataFrame:
    columns = ("test_year", "hadm_id", "subject_id", LABEL)

    def fit_and_score(fold: dict[str, int]) -> DataFrame:
        train_df = patterns.filter(
            F.col("trains_from") <= fold["test_year"]
        ).withColumn("split", F.lit("train"))
        class_counts = (
            fold["train_positives"],
            fold["train_rows"] - fold["train_positives"],
        )
        (model,) = fit_models(
            train_df, Preprocessing.learn(train_df), class_counts, [DEFAULT_C], run_id
        )
        return model.score(
            test_df.filter(F.col("test_year") == fold["test_year"])
        ).select(*columns, "risk_probability")

    valid_folds = (
        fold
        for fold in folds
        if fold["test_rows"] and 0 < fold["train_positives"] < fold["train_rows"]
    )
    predictions = [
        test_df.limit(0).selectExpr(*columns, "double(NULL) AS risk_probability")
    ]
    for batch in batched(valid_folds, MAX_CONCURRENT_FITS):
        predictions += run_concurrently(
            test_df.sparkSession, *(partial(fit_and_score, fold) for fold in batch)
        )
    return union_all(predictions)


def _metrics_by_year(predictions: DataFrame) -> DataFrame:
    scored = predictions.selectExpr(
        "*", f"{LABEL} AS positives", f"1 - {LABEL} AS negatives"
    )
    means = scored.groupBy("test_year").agg(
        F.expr("avg(risk_probability) AS mean_probability"),
        F.expr(f"avg({SQUARED_ERROR}) AS brier_score"),
    )
    return means.join(
        curve_areas(scored, ["test_year"]).select("test_year", "pr_auc", "roc_auc"),
        "test_year",
    )

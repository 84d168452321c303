"""Model jobs that read a directory of raw tables. Each writes its output to a new scratch data root."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.gold.readmission import FEATURE_TABLE, LABEL
from wardflow.layers import Layers
from wardflow.model import preprocessing, splits
from wardflow.model.backtest import run_backtest
from wardflow.model.logistic import coefficient_table
from wardflow.model.preprocessing import Preprocessing, count_patterns
from wardflow.model.requests import RequestAudit, validate_requests
from wardflow.model.scoring import process_scoring_requests, score_discharges
from wardflow.model.store import load_model, read_model_report
from wardflow.model.training import (
    C_VALUES,
    train_model,
    train_with_temporal_split,
    fit_preprocessing,
)
from wardflow.quality.gate import publish_table
from wardflow.session import create_literal_df
from wardflow.sources.loads import split_into_batches
from wardflow.sources.tables import read_table
from wardflow.storage.lake import Lake


def _cohort_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    features = Layers(spark, data_dir).stored_features
    return splits.with_split(features, splits.split_by_time(features))


def _lake_with_features(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    publish_table(lake, FEATURE_TABLE, Layers(spark, data_dir).features, "hadm_id")
    return lake


def patient_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign patients to reproducible random splits, stratified by whether they were ever readmitted."""
    assignment = splits.split_at_random(Layers(spark, data_dir).features)
    return Lake.scratch(spark).replace(splits.SPLIT_TABLE, assignment)


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the size, patient overlap and class coverage of each random split."""
    features = Layers(spark, data_dir).stored_features
    return splits.summarise_splits(features, splits.split_at_random(features))


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign patients to splits by first discharge time, holding out the most recent."""
    return splits.split_by_time(Layers(spark, data_dir).features)


def preprocessing_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputation values, scaling parameters and categories fitted on the training split."""
    preprocessor = Preprocessing.learn(count_patterns(_cohort_by_time(spark, data_dir)))
    rows = map(asdict, preprocessor.constants.values())
    return create_literal_df(spark, rows, preprocessing.CONSTANTS_SCHEMA)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of the numeric features per outcome class."""
    return preprocessing.estimate_quantiles(Layers(spark, data_dir).features)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model inputs for every cohort stay, preprocessed with training-split statistics."""
    cohort = _cohort_by_time(spark, data_dir)
    preprocessor, class_counts = fit_preprocessing(count_patterns(cohort))
    weight = F.when(
        F.col("split") == "train", preprocessing.class_weight(*class_counts)
    )
    return preprocessor.apply(cohort).select(
        "hadm_id",
        "split",
        LABEL,
        *preprocessing.NUMERIC_FEATURES.values(),
        "indicators",
        weight.alias("class_weight"),
    )


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then return each term's coefficient and training row count."""
    lake = Lake.scratch(spark)
    patterns = train_with_temporal_split(
        lake, Layers(spark, data_dir).stored_features
    ).patterns
    return coefficient_table(load_model(lake), patterns.filter("split = 'train'"))


def model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three regularisation strengths on the validation split and save the best model."""
    features = Layers(spark, data_dir).stored_features
    comparison = train_with_temporal_split(Lake.scratch(spark), features, C_VALUES)
    rows = (
        {
            **vars(candidate),
            "candidate": index,
            "c_value": candidate.model.c_value,
            "threshold": candidate.model.threshold,
            "selected": candidate is comparison.best,
        }
        for index, candidate in enumerate(comparison.candidates, 1)
    )
    return create_literal_df(
        spark,
        rows,
        "candidate int, c_value double, validation_rows bigint, validation_positives bigint,"
        " validation_pr_auc double, threshold double, validation_f1 double, selected boolean",
    )


def train_readmission_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job on the stored Gold features and score the cohort with the resulting model."""
    run = train_model(_lake_with_features(spark, data_dir))
    return run.model.score(run.cohort).select(
        "hadm_id",
        "subject_id",
        LABEL,
        "split",
        "risk_probability",
        F.lit(run.model.c_value).alias("selected_c"),
        "threshold",
    )


def model_training_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and return its saved report, including test-split metrics."""
    lake = _lake_with_features(spark, data_dir)
    train_model(lake)
    return read_model_report(lake)


def readmission_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly metrics on unseen patients, using models trained on prior years."""
    return run_backtest(
        Lake.scratch(spark), Layers(spark, data_dir).stored_features
    ).drop("run_id", "data_fingerprint")


def scoring_request_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each scoring request and list the features that fail validation."""
    requests = read_table(spark, data_dir, "scoring_requests")
    return validate_requests(requests).select("request_id", "valid", "reasons")


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then return the probability and risk level for each valid request."""
    lake = Lake.scratch(spark)
    layers = Layers(spark, data_dir)
    train_with_temporal_split(lake, layers.stored_features)
    return process_scoring_requests(lake, layers.raw("scoring_requests"))


def score_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then return the score and feature contributions for every live discharge."""
    lake = Lake.scratch(spark)
    features = Layers(spark, data_dir).stored_features
    train_with_temporal_split(lake, features)
    return score_discharges(lake, features)


def prediction_audit_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the audit log of scoring requests, deduplicated by ``external_id``."""
    audit = RequestAudit(Lake.scratch(spark))
    for batch in split_into_batches(
        read_table(spark, data_dir, "scoring_requests"), "request_id"
    ):
        audit.append(batch)
    return audit.log.read()

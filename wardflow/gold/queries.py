"""Gold jobs over a directory of raw tables. Each job writes its tables to a new scratch data root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.gold.diagnoses import DIAGNOSIS_TABLE, diagnosis_history
from wardflow.gold.labs import TREND_TABLE, lab_history, lab_trends
from wardflow.gold.medications import MEDICATION_TABLE, medication_summary
from wardflow.gold.patients import (
    SUMMARY_TABLE,
    TIMELINE_TABLE,
    list_patients,
    look_up_patients,
    build_sorted_timelines,
)
from wardflow.gold.readmission import FEATURE_TABLE, cohort_rates
from wardflow.gold.refresh import FeatureRefresh
from wardflow.layers import Layers
from wardflow.storage.lake import Lake


def readmission_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time features and the 30-day readmission label for live discharges."""
    return Lake.scratch(spark).replace(FEATURE_TABLE, Layers(spark, data_dir).features)


def patient_360(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a summary of each patient's demographics and the count and date range of their stays."""
    return Lake.scratch(spark).replace(
        SUMMARY_TABLE, Layers(spark, data_dir).patient_360
    )


def patient_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each patient's stays in chronological order, sorted for lookups by patient."""
    return Lake.scratch(spark).replace(
        TIMELINE_TABLE, build_sorted_timelines(Layers(spark, data_dir).admissions)
    )


def patient_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored patient summary for each scoring request."""
    requests = Layers(spark, data_dir).raw("scoring_requests")
    return look_up_patients(requests, patient_360(spark, data_dir))


def patient_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of the patient overview."""
    return list_patients(Layers(spark, data_dir).patient_360)


def readmission_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute readmission rates overall and by gender, admission type, insurance and month."""
    return cohort_rates(Layers(spark, data_dir).features)


def readmission_features_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature rows inserted, updated or deleted by the latest ingestion batch."""
    layers = Layers(spark, data_dir)
    patients = layers.raw("patients")
    admissions = layers.raw("admissions")
    ingestion_times = patients.select("ingested_at").union(
        admissions.select("ingested_at")
    )
    latest_micros = ingestion_times.selectExpr(
        "coalesce(unix_micros(max(ingested_at)), 0)"
    ).first()[0]
    is_prior_batch = f"ingested_at < timestamp_micros({latest_micros})"
    refresh = FeatureRefresh(Lake.scratch(spark))
    refresh.initialise(
        patients.filter(is_prior_batch), admissions.filter(is_prior_batch)
    )
    return refresh.apply(patients, admissions, is_new=f"NOT {is_prior_batch}")


def lab_trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build trend features per stay and lab test, as of discharge."""
    layers = Layers(spark, data_dir)
    trends = lab_trends(layers.discharges, layers.labs)
    return Lake.scratch(spark).replace(TREND_TABLE, trends)


def prior_lab_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the patient's lab activity over the 30 days up to each discharge."""
    layers = Layers(spark, data_dir)
    return lab_history(layers.discharges, layers.labs)


def diagnosis_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute diagnosis counts, the primary code and the prior code count for each discharge."""
    layers = Layers(spark, data_dir)
    history = diagnosis_history(layers.patients, layers.admissions, layers.diagnoses)
    return Lake.scratch(spark).replace(DIAGNOSIS_TABLE, history)


def medication_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order counts, drug counts and active drugs for each discharge."""
    layers = Layers(spark, data_dir)
    summary = medication_summary(layers.discharges, layers.prescriptions)
    return Lake.scratch(spark).replace(MEDICATION_TABLE, summary)

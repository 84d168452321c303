"""Silver jobs over a directory of raw tables. Each writes its tables to a new scratch data root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.silver.patient_deliveries import PatientUpsertJob
from wardflow.silver.publish import SilverTables, publish_silver
from wardflow.sources.loads import split_into_batches
from wardflow.sources.tables import read_table
from wardflow.storage.lake import Lake


def _publish(spark: SparkSession, data_dir: str, dataset: str) -> SilverTables:
    return publish_silver(
        Lake.scratch(spark), dataset, read_table(spark, data_dir, dataset)
    )


def silver_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid row for each patient."""
    return _publish(spark, data_dir, "patients").clean


def quarantine_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid or superseded patient rows with their rejection reason."""
    return _publish(spark, data_dir, "patients").quarantine


def silver_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid row for each admission, with parsed timestamps."""
    return _publish(spark, data_dir, "admissions").clean


def quarantine_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid or superseded admission rows with their rejection reason."""
    return _publish(spark, data_dir, "admissions").quarantine


def silver_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one normalised diagnosis code per admission and sequence number."""
    return _publish(spark, data_dir, "diagnoses_icd").clean


def silver_labevents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed laboratory result per id, with the time it became available."""
    return _publish(spark, data_dir, "labevents").clean


def silver_prescriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct valid prescriptions with normalised drug names."""
    return _publish(spark, data_dir, "prescriptions").clean


def silver_patients_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert patients in batches and return the inserted, updated and unchanged counts per delivery."""
    job = PatientUpsertJob(Lake.scratch(spark))
    for batch in split_into_batches(
        read_table(spark, data_dir, "patients"), "ingested_at"
    ):
        job.merge(batch)
    return job.report.read()

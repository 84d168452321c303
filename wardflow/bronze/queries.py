"""Bronze jobs that read a directory of raw tables. Each writes its tables to a new scratch data root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.bronze.deliveries import MANIFEST_TABLE, inspect_files, preflight
from wardflow.bronze.inference import infer_column_types
from wardflow.bronze.ingest import ingest_files
from wardflow.bronze.typed import load_typed
from wardflow.sources.tables import read_table
from wardflow.storage.audit import read_runs
from wardflow.storage.lake import Lake


def _read_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_files")


def _load_typed(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    records_df = load_typed(
        Lake.scratch(spark), _read_source_files(spark, data_dir), dataset
    ).records.drop("_delivered_at")
    return records_df.toDF(*(name.removeprefix("_") for name in records_df.columns))


def source_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a manifest of each source file's size, checksum and preflight error, if any."""
    manifest_df = preflight(_read_source_files(spark, data_dir)).select(
        "file_id", "dataset", "size_bytes", "sha256", "problem"
    )
    return Lake.scratch(spark).replace(MANIFEST_TABLE, manifest_df)


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing required columns for each file that passes preflight."""
    inspected_df = inspect_files(_read_source_files(spark, data_dir)).filter(
        "problem IS NULL"
    )
    return inspected_df.selectExpr(
        "file_id",
        "dataset",
        "size(header) AS column_count",
        "missing_columns",
        "size(missing_columns) = 0 AS passed",
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source column's inferred type and the number of values that parse as each type."""
    return infer_column_types(inspect_files(_read_source_files(spark, data_dir))).drop(
        "position"
    )


def registry_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all registered datasets into Bronze and return each file's ingestion status."""
    return ingest_files(Lake.scratch(spark), _read_source_files(spark, data_dir))


def ingest_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all registered datasets into Bronze and return the run log."""
    lake = Lake.scratch(spark)
    ingest_files(lake, _read_source_files(spark, data_dir))
    return read_runs(lake)


def bronze_admissions_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid admission files and return typed records with lineage columns."""
    return _load_typed(spark, data_dir, "admissions")


def bronze_patients_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid patient files and return typed records with lineage columns."""
    return _load_typed(spark, data_dir, "patients")

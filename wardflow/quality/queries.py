"""Data-quality jobs over a directory of raw tables. Each writes its logs to a new scratch data root."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardflow.gold.publish import stage_gold
from wardflow.layers import Layers
from wardflow.operators.columns import union_all
from wardflow.quality import keys
from wardflow.quality.audits import (
    compute_attrition,
    audit_timestamp_parsing,
    audit_feature_leakage,
)
from wardflow.quality.gate import evaluate_layer_status, to_keyed_table, publish_layers
from wardflow.quality.keys import KeyedTable
from wardflow.quality.relations import (
    check_referential_integrity,
    find_duplicate_parent_keys,
)
from wardflow.quality.versions import VERSION_SCHEMA, record_version
from wardflow.session import create_literal_df, run_concurrently
from wardflow.silver import admissions, labs, prescriptions
from wardflow.sources.registry import HOSPITAL_REGISTRY
from wardflow.storage.audit import new_run_id
from wardflow.storage.lake import Lake

_CORE_TABLES = ("patients", "admissions")
_CHILD_TABLES = ("diagnoses_icd", "labevents", "prescriptions")
_STRING_TIMESTAMP_COLUMNS = {
    "admissions": admissions.REQUIRED_TIMESTAMP_COLUMNS
    + admissions.OPTIONAL_TIMESTAMP_COLUMNS,
    "labevents": labs.TIMESTAMP_COLUMNS,
    "prescriptions": prescriptions.TIMES,
}


def _get_raw_tables(layers: Layers, names: tuple[str, ...]) -> list[KeyedTable]:
    return [
        KeyedTable(
            "bronze", name, layers.raw(name), HOSPITAL_REGISTRY[name].primary_keys
        )
        for name in names
    ]


def dq_key_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every raw table for null and duplicate keys, then log and return the results."""
    run_id = new_run_id()
    tables = _get_raw_tables(Layers(spark, data_dir), _CORE_TABLES + _CHILD_TABLES)
    results = keys.evaluate_key_rules(keys.profile_tables(tables), run_id)
    return keys.log_results(Lake.scratch(spark), results, run_id).drop("layer")


def dq_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the key rules, publish only the layers that pass, and return each layer's status."""
    lake = Lake.scratch(spark)
    layers = Layers(spark, data_dir)
    run_id = new_run_id()
    sources = {
        **{f"bronze/{name}": layers.raw(name) for name in _CORE_TABLES},
        "silver/patients": layers.patients,
        "silver/admissions": layers.admissions,
    }
    staged_versions = run_concurrently(
        spark, *(partial(lake.stage, *source) for source in sources.items())
    )
    bronze_patients, bronze_admissions, silver_patients, silver_admissions = (
        staged_versions
    )
    gold = stage_gold(lake, silver_patients.rows, silver_admissions.rows)
    tables = [
        to_keyed_table(bronze_patients, "subject_id"),
        to_keyed_table(bronze_admissions, "hadm_id"),
        KeyedTable("silver", "silver_patients", silver_patients.rows, ["subject_id"]),
        KeyedTable("silver", "silver_admissions", silver_admissions.rows, ["hadm_id"]),
        to_keyed_table(gold.patient_360, "subject_id"),
        to_keyed_table(gold.readmission_features, "hadm_id"),
    ]
    profiles = [row.asDict() for row in keys.profile_tables(tables).collect()]
    results = keys.evaluate_key_rules(
        create_literal_df(spark, profiles, keys.PROFILE_SCHEMA), run_id
    )
    logged_results = keys.log_results(lake, results, run_id)
    publish_layers(lake, [*staged_versions, *gold], profiles)
    return evaluate_layer_status(logged_results)


def dataset_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact row, column, null key and duplicate key counts for every raw table."""
    tables = _get_raw_tables(Layers(spark, data_dir), _CORE_TABLES + _CHILD_TABLES)
    return keys.profile_tables(tables).drop("layer")


def approx_dataset_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact row counts and approximate distinct key and patient counts for the raw tables."""
    tables = _get_raw_tables(Layers(spark, data_dir), _CORE_TABLES + _CHILD_TABLES)
    return keys.estimate_profiles(tables)


def cohort_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw admission rows excluded and remaining at each stage of readmission cohort selection."""
    layers = Layers(spark, data_dir)
    return compute_attrition(
        layers.raw("admissions"), layers.patients, layers.admissions
    )


def timestamp_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count parseable, unparseable and null values in every string timestamp column."""
    layers = Layers(spark, data_dir)
    return union_all(
        audit_timestamp_parsing(name, layers.raw(name), columns)
        for name, columns in _STRING_TIMESTAMP_COLUMNS.items()
    )


def join_cardinality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw join keys that would cause fan-out when joining admissions to patients or labs to admissions."""
    read_raw = Layers(spark, data_dir).raw
    raw_admissions = read_raw("admissions")
    return find_duplicate_parent_keys(
        "admissions_patients", raw_admissions, read_raw("patients"), "subject_id"
    ).union(
        find_duplicate_parent_keys(
            "labevents_admissions", read_raw("labevents"), raw_admissions, "hadm_id"
        )
    )


def referential_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count diagnoses, lab results and prescriptions with no matching Silver patient or admission."""
    lake = Lake.scratch(spark)
    layers = Layers(spark, data_dir)
    run_id = new_run_id()
    child_tables = {name: layers.raw(name) for name in _CHILD_TABLES}
    return check_referential_integrity(
        lake, child_tables, layers.patients, layers.admissions, run_id
    )


def feature_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find admissions with lab results or prescriptions that only became available after discharge."""
    layers = Layers(spark, data_dir)
    return audit_feature_leakage(layers.discharges, layers.labs, layers.prescriptions)


def dataset_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a content fingerprint for each Silver and Gold table and log it as the dataset version."""
    lake = Lake.scratch(spark)
    layers = Layers(spark, data_dir)
    tables = {
        "silver_patients": layers.patients,
        "silver_admissions": layers.admissions,
        "readmission_features": layers.features,
        "patient_360": layers.patient_360,
    }
    versions = run_concurrently(
        spark, *(partial(record_version, lake, *t) for t in tables.items())
    )
    return create_literal_df(spark, versions, VERSION_SCHEMA)

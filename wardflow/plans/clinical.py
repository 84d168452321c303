"""Batch job that builds Silver tables and a combined Gold clinical feature table from all five hospital extracts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.bronze.extracts import load_extract
from wardflow.gold.clinical import CLINICAL_TABLE, combine_features
from wardflow.gold.diagnoses import DIAGNOSIS_TABLE, diagnosis_history
from wardflow.gold.labs import HISTORY_TABLE, TREND_TABLE, lab_history, lab_trends
from wardflow.gold.medications import MEDICATION_TABLE, medication_summary
from wardflow.gold.readmission import FEATURE_TABLE, build_features, live_discharges
from wardflow.quality.gate import (
    to_keyed_table,
    read_published_table,
    publish_layers_or_raise,
)
from wardflow.quality.keys import profile_tables
from wardflow.quality.relations import check_referential_integrity
from wardflow.session import run_concurrently
from wardflow.silver.publish import SILVER_KEYS, stage_silver
from wardflow.sources.csv_files import check_sources
from wardflow.sources.registry import HOSPITAL_REGISTRY, Registry
from wardflow.sources.schemas import table_schema
from wardflow.storage.audit import Run, logged_run
from wardflow.storage.lake import Lake, Version

DATASETS = ("diagnoses_icd", "labevents", "prescriptions")
ALL_DATASETS = ("patients", "admissions", *DATASETS)
CLINICAL_REPORT = "audit/reports/clinical_features.json"


def build_clinical_features(lake: Lake, raw_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Build Silver, quarantine and Gold from raw extracts keyed by dataset name; return the combined table.

    Omitted datasets are read from the published Silver tables. The run report, with the row count of
    every table written, is saved even if the run fails.
    """
    with logged_run(lake, "clinical_features", report=CLINICAL_REPORT) as run:
        return _build_silver_and_gold(lake, run, raw_dfs)


def run_clinical_features(
    lake: Lake, registry: Registry = HOSPITAL_REGISTRY
) -> DataFrame:
    """Like ``build_clinical_features``, but read the diagnosis, lab and prescription files under the data root.

    Returns referential integrity results per extract: how many rows match a stay and why the others do not.
    """
    with logged_run(lake, "clinical_features", report=CLINICAL_REPORT) as run:
        check_sources(lake, registry, DATASETS)
        patients_df = read_published_table(lake, "silver/patients")
        admissions_df = read_published_table(lake, "silver/admissions")
        load_tasks = (
            partial(load_extract, lake, registry[name], run.run_id, table_schema(name))
            for name in DATASETS
        )
        bronze_dfs = dict(
            zip(DATASETS, run_concurrently(lake.spark, *load_tasks), strict=True)
        )
        _build_silver_and_gold(lake, run, bronze_dfs)
        return check_referential_integrity(
            lake, bronze_dfs, patients_df, admissions_df, run.run_id
        )


def _build_silver_and_gold(
    lake: Lake, run: Run, raw_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    staging_tasks = (
        partial(stage_silver, lake, name, df) for name, df in raw_dfs.items()
    )
    silver = dict(
        zip(raw_dfs, run_concurrently(lake.spark, *staging_tasks), strict=True)
    )
    clean_dfs = (
        (
            silver[name].clean.rows
            if name in raw_dfs
            else read_published_table(lake, f"silver/{name}")
        )
        for name in ALL_DATASETS
    )
    gold = _stage_features(lake, *clean_dfs)
    combined_df = combine_features(*(version.rows for version in gold)).withColumn(
        "run_id", F.lit(run.run_id)
    )
    gold.append(lake.stage(CLINICAL_TABLE, combined_df))

    keyed_tables = [
        to_keyed_table(silver[name].clean, *SILVER_KEYS[name])
        for name in raw_dfs
        if name in SILVER_KEYS
    ]
    staged_versions = [
        *(version for tables in silver.values() for version in tables),
        *gold,
    ]
    profiles, *counts = run_concurrently(
        lake.spark,
        profile_tables([*keyed_tables, to_keyed_table(gold[-1], "hadm_id")]).collect,
        *(version.rows.count for version in staged_versions),
    )
    row_counts = {
        version.name: count
        for version, count in zip(staged_versions, counts, strict=True)
    }
    run.details = {"row_counts": row_counts}
    run.records_processed = sum(row_counts[f"silver/{name}"] for name in raw_dfs)
    run.records_failed = sum(row_counts[f"quarantine/{name}"] for name in raw_dfs)
    publish_layers_or_raise(lake, staged_versions, profiles)
    return gold[-1].rows


def _stage_features(
    lake: Lake,
    patients_df: DataFrame,
    admissions_df: DataFrame,
    diagnoses_df: DataFrame,
    labs_df: DataFrame,
    prescriptions_df: DataFrame,
) -> list[Version]:
    discharges_df = live_discharges(patients_df, admissions_df)
    return run_concurrently(
        lake.spark,
        lambda: lake.stage(FEATURE_TABLE, build_features(patients_df, admissions_df)),
        lambda: lake.stage(
            DIAGNOSIS_TABLE, diagnosis_history(patients_df, admissions_df, diagnoses_df)
        ),
        lambda: lake.stage(
            MEDICATION_TABLE, medication_summary(discharges_df, prescriptions_df)
        ),
        lambda: lake.stage(HISTORY_TABLE, lab_history(discharges_df, labs_df)),
        lambda: lake.stage(TREND_TABLE, lab_trends(discharges_df, labs_df)),
    )

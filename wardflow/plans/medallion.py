"""Batch job that builds Bronze, Silver, quarantine and Gold tables from raw patient and admission files."""

from __future__ import annotations

from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from wardflow.bronze.extracts import load_extract
from wardflow.gold.publish import GoldTables, stage_gold
from wardflow.quality.gate import to_keyed_table, publish_layers_or_raise
from wardflow.quality.keys import (
    PROFILE_SCHEMA,
    KeyedTable,
    evaluate_key_rules,
    log_results,
    profile_tables,
)
from wardflow.session import create_literal_df, run_concurrently
from wardflow.silver.publish import stage_silver
from wardflow.sources.csv_files import check_sources
from wardflow.sources.registry import HOSPITAL_REGISTRY, Registry
from wardflow.sources.schemas import get_csv_schema
from wardflow.storage.audit import RUN_SCHEMA, logged_run
from wardflow.storage.lake import Lake, Version

DATASETS = ("patients", "admissions")
BATCH_REPORT = "audit/reports/medallion.json"
_TABLE_REPORT_SCHEMA = (
    "struct<layer: string, dataset: string, row_count: bigint, column_count: int,"
    " duplicate_rows: bigint, quarantined_rows: bigint, source_bytes: bigint>"
)
_RULE_REPORT_SCHEMA = "struct<dataset: string, rule: string, status: string>"
BATCH_REPORT_SCHEMA = f"{RUN_SCHEMA}, details struct<tables: array<{_TABLE_REPORT_SCHEMA}>, quality: array<{_RULE_REPORT_SCHEMA}>>"


class _StagedDataset(NamedTuple):
    bronze: KeyedTable
    silver: Version
    quarantine: Version


def run_medallion(
    lake: Lake, registry: Registry = HOSPITAL_REGISTRY, sequenced: bool = False
) -> DataFrame:
    """Rebuild every layer under the data root, and return a profile of each stored table.

    In ``sequenced`` files, ``src_seq`` and ``ingested_at`` determine the latest version of a row;
    otherwise the last in file order is used. Silver and Gold are published only if their key checks
    pass; until then, readers see the previous versions. The report is saved even on failure.
    """
    with logged_run(lake, "medallion", report=BATCH_REPORT) as run:
        source_bytes = check_sources(lake, registry, DATASETS)
        stage = partial(_stage_dataset, lake, registry, run.run_id, sequenced)
        patients, admissions = run_concurrently(
            lake.spark, *(partial(stage, name) for name in DATASETS)
        )
        gold = stage_gold(lake, patients.silver.rows, admissions.silver.rows)
        profiles = _build_table_reports([patients, admissions], gold, source_bytes)
        run.records_processed = sum(
            profile["row_count"] for profile in profiles if profile["layer"] == "bronze"
        )
        run.records_failed = sum(
            profile.get("quarantined_rows", 0) for profile in profiles
        )
        run.details = {
            "tables": profiles,
            "quality": _log_silver_rules(lake, profiles, run.run_id),
        }
        profiles_to_validate = (
            profile for profile in profiles if profile["layer"] != "bronze"
        )
        publish_layers_or_raise(
            lake, [patients.silver, admissions.silver, *gold], profiles_to_validate
        )
    return create_literal_df(lake.spark, profiles, _TABLE_REPORT_SCHEMA)


def _stage_dataset(
    lake: Lake, registry: Registry, run_id: str, sequenced: bool, name: str
) -> _StagedDataset:
    dataset = registry[name]
    raw_df = bronze_df = load_extract(
        lake, dataset, run_id, get_csv_schema(name, sequenced), numbered=not sequenced
    )
    if not sequenced:
        raw_df = bronze_df.withColumnRenamed("_source_order", "src_seq").selectExpr(
            "*", "_loaded_at AS ingested_at"
        )
    return _StagedDataset(
        KeyedTable("bronze", name, bronze_df, dataset.primary_keys),
        *stage_silver(lake, name, raw_df),
    )


def _build_table_reports(
    staged_datasets: list[_StagedDataset],
    gold: GoldTables,
    source_bytes: dict[str, int],
) -> list[dict[str, Any]]:
    """Profile each stored table, adding source size for Bronze and quarantined row counts for Silver."""
    profiles_df = profile_tables(
        [
            *(dataset.bronze for dataset in staged_datasets),
            *(
                to_keyed_table(dataset.silver, *dataset.bronze.key)
                for dataset in staged_datasets
            ),
            to_keyed_table(gold.readmission_features, "hadm_id"),
            to_keyed_table(gold.patient_360, "subject_id"),
        ]
    )
    count_tasks = (dataset.quarantine.rows.count for dataset in staged_datasets)
    profile_rows, *quarantine_counts = run_concurrently(
        profiles_df.sparkSession, profiles_df.collect, *count_tasks
    )
    reports = {(row.layer, row.dataset): row.asDict() for row in profile_rows}
    for name, quarantined_rows in zip(DATASETS, quarantine_counts, strict=True):
        reports["bronze", name]["source_bytes"] = source_bytes[name]
        reports["silver", name]["quarantined_rows"] = quarantined_rows
    return list(reports.values())


def _log_silver_rules(
    lake: Lake, profiles: list[dict[str, Any]], run_id: str
) -> list[dict[str, Any]]:
    silver_profiles_df = create_literal_df(
        lake.spark,
        (profile for profile in profiles if profile["layer"] == "silver"),
        PROFILE_SCHEMA,
    )
    results_df = log_results(
        lake, evaluate_key_rules(silver_profiles_df, run_id), run_id
    )
    return [
        row.asDict() for row in results_df.select("dataset", "rule", "status").collect()
    ]

"""End-to-end tests for the jobs and CLI, starting from CSV files in a data root."""

from __future__ import annotations

import gzip
import hashlib
import json
from dataclasses import replace

import pytest

from tests.rows import make_csv_file, make_event_body
from tests.support import (
    assert_same_rows,
    timestamp_at,
    collect_by_key,
    run_sql,
    override_spark_conf,
    table,
)
from wardflow.bronze.extracts import load_extract
from wardflow.cli import main
from wardflow.definitions import expand_sql, sql_definition
from wardflow.plans import clinical
from wardflow.plans.answering import load_index
from wardflow.plans.lineage import process_deliveries
from wardflow.plans.medallion import BATCH_REPORT, DATASETS, run_medallion
from wardflow.plans.operations import summarise_operations
from wardflow.plans.queries import clinical_feature_run, silver_lineage_run
from wardflow.quality.gate import read_published_table
from wardflow.sources.csv_files import write_csv
from wardflow.sources.registry import HOSPITAL_REGISTRY
from wardflow.sources.schemas import get_csv_schema
from wardflow.sources.tables import read_table, table_path
from wardflow.storage.lake import Lake
from wardflow.streaming.consumer import EventConsumer

ADMISSION_LINE_TEMPLATE = (
    "1,10,2024-01-01 08:00:00,2024-01-03 09:00:00,,URGENT,,,,{insurance},,,,,,0"
)


def write_raw_csv(lake, dataset, *lines, header=None):
    content = gzip.compress(
        "\n".join([header or ",".join(get_csv_schema(dataset).names), *lines]).encode()
    )
    lake.files.write_bytes(lake.path(HOSPITAL_REGISTRY[dataset].source_path), content)
    return content


def test_medallion_keeps_last_row_per_key_and_is_idempotent(lake, both_plans):
    content = write_raw_csv(
        lake, "patients", "1,F,50,2020,,", "2,,50,2020,,", "1,F,51,2020,,"
    )
    write_raw_csv(
        lake,
        "admissions",
        ADMISSION_LINE_TEMPLATE.format(insurance="Old"),
        ADMISSION_LINE_TEMPLATE.format(insurance="New"),
    )
    first_report = run_medallion(lake).toArrow()
    report_df = run_medallion(lake)
    assert_same_rows(report_df, first_report)
    assert report_df.select(
        "layer", "row_count", "duplicate_rows", "quarantined_rows"
    ).collect() == [
        ("bronze", 3, 1, None),
        ("bronze", 2, 1, None),
        ("silver", 1, 0, 2),
        ("silver", 1, 0, 1),
        ("gold", 1, 0, None),
        ("gold", 1, 0, None),
    ]
    assert lake.read("gold/readmission_features").select(
        "age_at_admission", "insurance"
    ).collect() == [(55, "New")]
    lineage_df = (
        lake.read("bronze/patients")
        .select("_source_file", "_source_sha256", "_run_id")
        .distinct()
    )
    run_id = lake.read_json(BATCH_REPORT)["run_id"]
    assert lineage_df.collect() == [
        ("patients.csv.gz", hashlib.sha256(content).hexdigest(), run_id)
    ]


@pytest.mark.parametrize(
    ("line", "header"),
    [
        ("1,F,fifty,2020,,", None),
        ("1,F,50", None),
        ("1,F,2020,50,,", "subject_id,gender,anchor_year,anchor_age,x,dod"),
    ],
)
def test_malformed_file_fails_run_and_reports_failed_status(lake, line, header):
    write_raw_csv(lake, "patients", line, header=header)
    write_raw_csv(lake, "admissions", ADMISSION_LINE_TEMPLATE.format(insurance=""))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run_medallion(lake)
    assert lake.read_json(BATCH_REPORT)["status"] == "FAILED"
    assert not lake.exists("gold")


def test_failed_rerun_preserves_existing_tables_and_lineage(lake):
    write_raw_csv(lake, "patients", "1,F,50,2020,,", "2,,50,2020,,")
    write_raw_csv(lake, "admissions", ADMISSION_LINE_TEMPLATE.format(insurance=""))
    run_medallion(lake)
    run_id = lake.read_json(BATCH_REPORT)["run_id"]
    write_raw_csv(lake, "patients", "1,F,fifty,2020,,")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run_medallion(lake)
    assert (
        lake.read("bronze/patients").count(),
        read_published_table(lake, "gold/patient_360").count(),
    ) == (2, 1)
    for stored_df in (
        read_published_table(lake, "silver/patients"),
        lake.read("quarantine/patients"),
    ):
        assert stored_df.select("_source_file", "_run_id").collect() == [
            ("patients.csv.gz", run_id)
        ]


def test_uncompressed_csv_is_read_in_parallel_and_preserves_row_order(spark, lake):
    dataset = replace(
        HOSPITAL_REGISTRY["patients"], source_file="patients.csv", multi_line=False
    )
    lines = [
        ",".join(get_csv_schema("patients").names),
        *(f"1,F,50,{year},," for year in range(20_000)),
    ]
    lake.files.write_bytes(lake.path(dataset.source_path), "\n".join(lines).encode())
    with override_spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "50k"}):
        bronze_df = load_extract(
            lake, dataset, "run", get_csv_schema("patients"), numbered=True
        )
    assert len(bronze_df.inputFiles()) > 4
    assert bronze_df.sort("_source_order").toArrow()["anchor_year"].to_pylist() == list(
        range(20_000)
    )


def test_redelivered_file_supersedes_earlier_delivery(spark, lake):
    content = "\n".join(
        [
            ",".join(get_csv_schema("patients").names),
            "1,F,50,2020,,",
            "1,F,51,2020,,",
            "2,,50,2020,,",
        ]
    )
    files = [
        make_csv_file(1, "patients", content, delivered_at=timestamp_at(9)),
        make_csv_file(2, "patients", content),
    ]
    files += [
        make_csv_file(3, "patients", "subject_id\n1"),
        make_csv_file(4, "labevents", content),
    ]
    for _ in range(2):
        lineage_df = process_deliveries(lake, table(spark, "source_files", files))
    duplicate = "DUPLICATE_SUBJECT_ID"
    invalid = "INVALID_PATIENT_DOMAIN"
    reasons = [
        row.rejection_reason
        for row in lineage_df.sort("source_file", "record_number").collect()
    ]
    assert reasons == [duplicate, None, invalid, duplicate, duplicate, invalid]
    assert collect_by_key(
        read_published_table(lake, "silver/patients"), "_source_file", "anchor_age"
    ) == {"1.csv": 51}


def test_lineage_traces_every_admission_to_silver_or_quarantine(spark, small_dir):
    lineage_df = silver_lineage_run(spark, small_dir)
    columns = [
        "file_id",
        "record_number",
        "subject_id",
        "hadm_id",
        "source_file",
        "source_sha256",
    ]
    expected = run_sql(small_dir, sql_definition("typed_admission_records"))
    assert_same_rows(
        lineage_df.filter("dataset = 'admissions'").select(*columns),
        expected.select(columns),
    )
    latest_records_sql = """-- uses: typed_admission_records
        SELECT file_id, record_number FROM typed_admission_records JOIN source_files USING (file_id)
        WHERE subject_id + hadm_id IS NOT NULL AND hospital_expire_flag IN (0, 1)
            AND read_time(dischtime) >= read_time(admittime)
        QUALIFY rank() OVER (PARTITION BY hadm_id ORDER BY delivered_at DESC, file_id DESC, record_number DESC) = 1
    """
    silver_df = lineage_df.filter("dataset = 'admissions' AND layer = 'silver'")
    assert_same_rows(
        silver_df.select(*columns[:2]),
        run_sql(small_dir, expand_sql(latest_records_sql)),
    )
    assert lineage_df.selectExpr(
        "count(DISTINCT run_id)", "count(*) - count(run_id, loaded_at)"
    ).first() == (1, 0)


@pytest.mark.parametrize("folder", ["tiny_dir", "skewed_dir"])
def test_combined_clinical_features_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = run_sql(data_dir, sql_definition("combined_clinical_features"))
    assert_same_rows(clinical_feature_run(spark, data_dir).drop("run_id"), expected)


def test_load_index_raises_for_unknown_retriever_or_missing_index(lake):
    with pytest.raises(ValueError, match="available: dense, lexical"):
        load_index(lake, "psychic")
    with pytest.raises(FileNotFoundError, match="retrieval/dense"):
        load_index(lake, "vector")


def test_errors_list_missing_sources_and_reports(lake):
    with pytest.raises(
        FileNotFoundError,
        match="patients.csv.gz is missing.*admissions.csv.gz is missing",
    ):
        run_medallion(lake)
    assert not lake.exists("bronze")
    with pytest.raises(
        FileNotFoundError,
        match="models/.*metadata.json.*retrieval/dense/evaluation.json",
    ):
        summarise_operations(lake)
    with pytest.raises(SystemExit, match="gold/readmission_features"):
        main(["train", lake.root])


@pytest.fixture(scope="module")
def hospital(spark, tiny_dir) -> Lake:
    """Return a lake populated by the batch command."""
    lake = Lake.scratch(spark)
    for name in (*DATASETS, *clinical.DATASETS):
        write_csv(
            lake,
            HOSPITAL_REGISTRY[name].source_path,
            read_table(spark, tiny_dir, name).repartition(3),
        )
    main(["batch", lake.root, "--sequenced"])
    return lake


def assert_tables_match_sql(lake, data_dir, **tables):
    for definition, table_name in tables.items():
        expected = run_sql(data_dir, sql_definition(definition))
        assert_same_rows(lake.read(table_name).select(*expected.column_names), expected)


def test_cli_builds_gold_tables_from_raw_files(hospital, tiny_dir, capsys):
    main(["ingest", hospital.root, "labevents"])
    main(["features", hospital.root])
    assert_tables_match_sql(
        hospital,
        tiny_dir,
        readmission_features="gold/readmission_features",
        patient_360="gold/patient_360",
        diagnosis_features="gold/diagnosis_features",
        lab_trend_features="gold/lab_features",
        prior_lab_history="gold/lab_history",
        medication_features="gold/medication_features",
        referential_checks="audit/referential_checks",
    )
    assert hospital.read("silver/labevents").filter("_source_sha256 IS NULL").isEmpty()
    assert (
        len(hospital.read_json(clinical.CLINICAL_REPORT)["details"]["row_counts"]) == 12
    )
    main(["quality", hospital.root])
    main(["runs", hospital.root])
    output = capsys.readouterr().out
    assert all(
        text in output
        for text in ("UNIQUE(hadm_id)", "KNOWN_STAY(hadm_id)", "ingest:labevents")
    )


def test_cli_prints_patient_and_admission_timeline(hospital, capsys):
    subject_id, hadm_id = map(
        str, hospital.read("gold/readmission_features").sort("subject_id").first()[:2]
    )
    for options in ([], ["--subject", subject_id]):
        main(["patients", hospital.root, *options])
        assert subject_id in capsys.readouterr().out
    main(["timeline", hospital.root, subject_id])
    assert hadm_id in capsys.readouterr().out


def test_cli_processes_risk_scores_and_fhir_responses(hospital, tiny_dir):
    main(["monitor", hospital.root, table_path(tiny_dir, "risk_scores")])
    main(["harvest", hospital.root, table_path(tiny_dir, "fhir_responses")])
    main(["resources", hospital.root, table_path(tiny_dir, "fhir_responses")])
    assert_tables_match_sql(
        hospital,
        tiny_dir,
        ranking_metrics="monitoring/ranking",
        confusion_metrics="monitoring/confusion",
        calibration_bins="monitoring/calibration",
        subgroup_metrics="monitoring/subgroups",
        fhir_search_harvest="fhir/harvested_resources",
        fhir_patient_summary="fhir/patient_summary",
    )


def test_operations_summary_reflects_latest_reports(hospital, tiny_dir):
    for command, *options in (
        ["train"],
        ["backtest"],
        ["score"],
        ["score", "--requests", table_path(tiny_dir, "scoring_requests")],
        ["index", "--index", "semantic", "--encoder", "hashing:64"],
        ["summary", "--index", "semantic"],
    ):
        main([command, hospital.root, *options])
    summary = summarise_operations(hospital, "semantic").first()
    assert summary.eligible_admissions == len(
        run_sql(tiny_dir, sql_definition("readmission_features"))
    )
    assert (summary.quality_rules, summary.quality_passed) == (4, True)
    assert summary.indexed_documents == summary.admissions
    assert summary.mrr > 0.5

    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        main(["batch", hospital.root])
    with pytest.raises(RuntimeError, match="is FAILED"):
        summarise_operations(hospital, "semantic")


def test_consume_command_resumes_from_checkpoint(lake):
    for message_id, event_id in enumerate([1, 1, 2]):
        message = {
            "message_id": message_id,
            "topic": "care",
            "received_at": "2024-01-01",
            "body": make_event_body(event_id),
        }
        lake.files.write_bytes(
            lake.path(f"landing/{message_id}.json"), json.dumps(message).encode()
        )
        if message_id != 1:
            main(["consume", lake.root, lake.path("landing")])
    assert set(collect_by_key(EventConsumer(lake).read(), "message_id")) == {0, 2}

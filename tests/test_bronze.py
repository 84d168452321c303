"""Tests for bronze ingestion of source files. The malformed files are synthetic."""

from __future__ import annotations

import csv
import re

import pytest

from tests.rows import make_csv_file
from tests.support import (
    assert_same_rows,
    timestamp_at,
    collect_by_key,
    records,
    run_sql,
    table,
)
from wardflow.bronze.deliveries import preflight
from wardflow.bronze.extracts import ingest_dataset
from wardflow.bronze.ingest import OTHER_FIELDS_COLUMN, ingest_files
from wardflow.bronze.monthly import (
    overwrite_month_partitions,
    summarise_month_partitions,
)
from wardflow.bronze.queries import (
    bronze_admissions_load,
    bronze_patients_load,
    ingest_run_log,
)
from wardflow.bronze.typed import load_typed
from wardflow.definitions import expand_sql, sql_definition
from wardflow.sources.registry import Registry
from wardflow.sources.schemas import CSV_SCHEMAS, get_csv_schema
from wardflow.storage.audit import read_runs

PATIENT_HEADER = "subject_id,gender,anchor_age,anchor_year"
ADMISSION_HEADER = ",".join(
    column.split()[0] for column in CSV_SCHEMAS["admissions"].split(",")
)


def make_admission_line(subject_id="1", location="", flag="0"):
    return f"{subject_id},2,a,b,,,,{location},,,,,,,,{flag}"


def test_preflight_reports_first_problem_per_file(spark):
    files = [
        make_csv_file(1, "Patients", None, file_path="/x"),
        make_csv_file(2, "patients", None, file_path="a/.."),
        make_csv_file(3, "patients", None),
        make_csv_file(4, "patients", ""),
        make_csv_file(5, "patients", " ", file_path="a..b/...csv"),
    ]
    problems = collect_by_key(
        preflight(table(spark, "source_files", files)), "file_id", "problem"
    )
    assert problems == {
        1: "UNKNOWN_DATASET",
        2: "UNSAFE_PATH",
        3: "MISSING",
        4: "EMPTY",
        5: None,
    }


def test_ingest_matches_columns_by_name_and_overwrites_on_rerun(spark, lake):
    files_df = table(
        spark,
        "source_files",
        [
            make_csv_file(
                1,
                "patients",
                f"{PATIENT_HEADER},a.b\r\n1,F,50,2020,2024-01-01,surplus\r\n\n2,M\n",
            ),
            make_csv_file(
                2,
                "patients",
                'gender,subject_id,anchor_age,anchor_year,gender,,A.B\n"X,Y",3,1.5,,Z,9,hi',
            ),
            make_csv_file(3, "patients", "subject_id\n4"),
            make_csv_file(4, "patients", PATIENT_HEADER),
            make_csv_file(5, "labevents", "ignored"),
        ],
    )
    ingest_files(lake, files_df, ["patients"])
    report = ingest_files(lake, files_df, ["patients"])
    assert collect_by_key(report, "file_id", "records_processed") == {
        1: 2,
        2: 1,
        3: 0,
        4: 0,
    }
    assert collect_by_key(report, "file_id", "failure")[3] == "MISSING_COLUMNS"
    patients_by_id = collect_by_key(lake.read("bronze/patients"), "subject_id")
    columns = ("gender", "anchor_age", "anchor_year", "a.b", "A.B_", "_source_file")
    assert {
        key: tuple(row[name] for name in columns) for key, row in patients_by_id.items()
    } == {
        1: ("F", 50.0, 2020, timestamp_at(), None, "1.csv"),
        2: ("M", None, None, None, None, "1.csv"),
        3: ("X,Y", 1.5, None, None, "hi", "2.csv"),
    }
    runs = (
        read_runs(lake)
        .select("job", "status", "records_processed", "records_failed")
        .collect()
    )
    assert (
        sorted(runs)
        == [("ingest", "SUCCESS", 3, 1)] * 2
        + [("ingest:patients", "SUCCESS", 3, 1)] * 2
    )


def test_wide_file_retains_all_fields_without_blocking_other_files(spark, lake):
    numbers = [str(number) for number in range(20_001)]
    wide_csv = (
        f"{PATIENT_HEADER},c{',c'.join(numbers)}\n1,F,50,2020,{','.join(numbers)}"
    )
    labs_csv = "subject_id,labevent_id,itemid,charttime\n1,2,3,2024-01-01"
    files_df = table(
        spark,
        "source_files",
        [
            make_csv_file(1, "patients", wide_csv),
            make_csv_file(2, "labevents", labs_csv),
        ],
    )
    assert collect_by_key(
        ingest_files(lake, files_df), "file_id", "records_processed"
    ) == {1: 1, 2: 1}
    (row,) = records(lake.read("bronze/patients"))
    fields = row | dict(row[OTHER_FIELDS_COLUMN])
    assert [str(fields[f"c{number}"]) for number in numbers] == numbers
    assert (row["anchor_age"], lake.read("bronze/labevents").count()) == (50, 1)


def test_unknown_dataset_error_lists_available_datasets(spark, lake):
    with pytest.raises(KeyError, match="available: admissions, diagnoses_icd"):
        ingest_files(lake, table(spark, "source_files", []), ["beds"])


def test_malformed_record_rejects_entire_file(spark, lake):
    contents = [
        [
            ADMISSION_HEADER.upper(),
            make_admission_line("+7", '"A, ""B"" "'),
            "  ",
            make_admission_line('""', '""', ""),
        ],
        [ADMISSION_HEADER, make_admission_line(), make_admission_line(flag=str(2**31))],
        [
            ADMISSION_HEADER,
            make_admission_line(),
            make_admission_line(),
            make_admission_line() + ",",
        ],
        [
            ADMISSION_HEADER.replace("subject_id,hadm_id", "hadm_id,subject_id"),
            make_admission_line(),
        ],
        [ADMISSION_HEADER, make_admission_line(" 1")],
        [ADMISSION_HEADER],
        [],
    ]
    files = (
        make_csv_file(i, "admissions", "\n".join(lines))
        for i, lines in enumerate(contents)
    )
    result = load_typed(lake, table(spark, "source_files", files), "admissions")
    loaded_df = result.records.select(
        "_file_id", "_record_number", "subject_id", "admission_location"
    )
    assert sorted(loaded_df.collect()) == [(0, 1, 7, 'A, "B" '), (0, 2, None, None)]
    assert sorted(result.rejected_files.drop("file_path").collect()) == [
        (1, 2, "BAD_INTEGER(hospital_expire_flag)"),
        (2, 3, "BAD_FIELD_COUNT"),
        (3, 0, "BAD_HEADER"),
        (4, 1, "BAD_INTEGER(subject_id)"),
        (6, 0, "EMPTY"),
    ]


def test_typed_load_requires_explicit_schema(spark, lake):
    with pytest.raises(ValueError, match="no explicit schema"):
        load_typed(lake, table(spark, "source_files", []), "labevents")


def test_typed_admissions_match_reference_sql(spark, small_dir, both_plans):
    loaded_df = bronze_admissions_load(spark, small_dir)
    expected = run_sql(small_dir, sql_definition("typed_admission_records"))
    assert_same_rows(loaded_df.drop("run_id", "loaded_at"), expected)
    (load_metadata,) = loaded_df.select("run_id", "loaded_at").distinct().collect()
    assert None not in load_metadata


def test_typed_patients_match_csv_module(spark, small_dir):
    columns = get_csv_schema("patients").names
    int_indices = (0, 2, 3)
    valid_files_sql = "FROM source_files NATURAL JOIN source_preflight WHERE dataset = 'patients' AND problem IS NULL"
    expected = []
    for file in run_sql(
        small_dir, expand_sql(f"-- uses: source_preflight\n{valid_files_sql}\n")
    ).to_pylist():
        header, *rows = csv.reader(
            line for line in file["content"].splitlines() if line.strip(" ")
        )
        matches_schema = all(
            len(row) == 6
            and all(re.fullmatch(r"([+-]?\d+)?", row[i]) for i in int_indices)
            for row in rows
        )
        if matches_schema and [name.lower() for name in header] == columns:
            typed_rows = (
                [
                    (int(x) if i in int_indices else x) if x else None
                    for i, x in enumerate(row)
                ]
                for row in rows
            )
            expected += [
                (file["file_id"], record_number, *row)
                for record_number, row in enumerate(typed_rows, 1)
            ]
    loaded_df = bronze_patients_load(spark, small_dir).select(
        "file_id", "record_number", *columns
    )
    assert expected
    assert sorted(loaded_df.collect()) == sorted(expected)


def test_run_log_counts_records_per_dataset(spark, small_dir):
    totals_sql = """-- uses: registry_ingest
        SELECT concat_ws(':', 'ingest', dataset) AS job, 'SUCCESS' AS status,
            sum(records_processed)::BIGINT AS records_processed
        FROM registry_ingest
        WHERE failure IS DISTINCT FROM 'UNKNOWN_DATASET'
        GROUP BY ROLLUP (dataset)
    """
    expected = run_sql(small_dir, expand_sql(totals_sql))
    assert_same_rows(
        ingest_run_log(spark, small_dir).select(*expected.column_names), expected
    )


def test_ingests_raw_file_into_configured_partitions(lake):
    settings = {
        "source_module": "site",
        "source_file": "beds.csv",
        "format": "csv",
        "bronze_path": "bronze/beds",
        "primary_keys": ["bed"],
        "required_columns": ["bed", "ward"],
        "partition_columns": ["ward"],
    }
    registry = Registry.from_settings({"beds": settings})
    lake.files.write_bytes(
        lake.path("raw/site/beds.csv"), b"bed,ward\n1,east\n2,west\n"
    )
    assert collect_by_key(ingest_dataset(lake, "beds", registry), "bed", "ward") == {
        1: "east",
        2: "west",
    }
    assert any("/ward=east/" in path for path in lake.read("bronze/beds").inputFiles())

    lake.files.write_bytes(lake.path("raw/site/beds.csv"), b"room\n1\n")
    with pytest.raises(ValueError, match="bed, ward"):
        ingest_dataset(lake, "beds", registry)
    assert collect_by_key(read_runs(lake), "status", "records_processed") == {
        "SUCCESS": 2,
        "FAILED": 0,
    }
    assert lake.read("bronze/beds").count() == 2


def test_overwriting_month_preserves_other_partitions(spark, lake, both_plans):
    def make_labs_df(*chart_times):
        return table(
            spark,
            "labevents",
            ({"subject_id": 1, "charttime": chart_time} for chart_time in chart_times),
        )

    first_df = overwrite_month_partitions(
        lake,
        make_labs_df("2024-01-31 23:30:00-01:00", "2024-01-05", "soon", None),
        "first",
    )
    unaffected_files = {path for path in first_df.inputFiles() if "2024-02" not in path}
    second_df = overwrite_month_partitions(
        lake, make_labs_df("2024-02-02", "2024-02-03"), "second"
    )
    assert unaffected_files < set(second_df.inputFiles())
    months = {
        row["chart_month"]: (row["run_id"], row["row_count"])
        for row in records(summarise_month_partitions(second_df))
    }
    assert months == {
        "2024-01": ("first", 1),
        "2024-02": ("second", 2),
        "unknown": ("first", 2),
    }

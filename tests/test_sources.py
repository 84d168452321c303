"""Tests for the dataset registry, CSV files and message sources."""

from __future__ import annotations

import gzip
import hashlib

import pytest
import yaml

from tests.rows import make_admission
from tests.support import (
    assert_same_rows,
    timestamp_at,
    collect_by_key,
    records,
    override_spark_conf,
    table,
)
from wardflow.session import create_literal_df
from wardflow.sources.csv_files import (
    check_sources,
    build_file_manifest,
    read_csv,
    write_csv,
)
from wardflow.sources.loads import split_into_batches
from wardflow.sources.messages import from_kafka_records
from wardflow.sources.registry import HOSPITAL_REGISTRY, Registry
from wardflow.sources.schemas import get_csv_schema

WARDS_CONFIG = {
    "source_module": "hosp",
    "source_file": "wards.csv",
    "format": "csv",
    "bronze_path": "bronze/wards",
    "primary_keys": ["ward"],
    "required_columns": ["ward"],
}


def test_registry_loads_from_yaml_and_lists_available_datasets(tmp_path):
    path = tmp_path / "registry.yaml"
    path.write_text(yaml.safe_dump({"datasets": {"wards": WARDS_CONFIG}}))
    registry = Registry.from_file(path)
    assert registry["wards"].source_path == "raw/hosp/wards.csv"
    with pytest.raises(KeyError, match="available: wards"):
        registry["beds"]


@pytest.mark.parametrize(
    "change",
    [
        {"format": "json"},
        {"bronze_path": "../outside"},
        {"bronze_path": "raw/hosp"},
        {"bronze_path": "bronze"},
        {"source_file": "/etc/wards.csv"},
        {"primary_keys": []},
        {"required_columns": "ward"},
        {"colour": "red"},
    ],
)
def test_registry_validation_error_identifies_invalid_setting(change):
    with pytest.raises(ValueError, match=next(iter(change))):
        Registry.from_settings({"wards": WARDS_CONFIG | change})


def test_all_source_errors_are_reported_together(lake):
    lake.files.write_bytes(lake.path("raw/hosp/patients.csv.gz"), b"")
    with pytest.raises(
        FileNotFoundError,
        match="patients.csv.gz is empty.*admissions.csv.gz is missing.*beds",
    ):
        check_sources(lake, HOSPITAL_REGISTRY, ["patients", "admissions", "beds"])


def test_csv_round_trip_preserves_nulls_and_special_characters(spark, lake):
    texts = [
        None,
        "",
        " padded ",
        'a "b", c',
        "two\nlines",
        "back\\slash",
        "#1",
        "Ünï 🙂",
        "null",
        "\0",
    ]
    expected_df = table(
        spark,
        "admissions",
        (make_admission(i, 1, i, race=text) for i, text in enumerate(texts)),
    )
    write_csv(lake, "raw/stays", expected_df)
    actual_df = read_csv(
        lake, "raw/stays", get_csv_schema("admissions", sequenced=True)
    )
    assert_same_rows(actual_df.drop("_file_path", "_split_start"), expected_df)


def test_manifest_checksums_match_raw_file_bytes(lake):
    files = {"a b.csv.gz": gzip.compress(bytes(range(200))), "c.csv": b"x\n1\n"}
    files |= {
        "d+%.csv": b"\xef\xbb\xbfx\r\n\n\n",
        "e": b"\n",
        "f.csv": b"\xef\xbb\xbfx",
        "g.csv": b"12\r\n" * 300_000,
    }
    for name, content in files.items():
        lake.files.write_bytes(lake.path(f"raw/{name}"), content)
    with override_spark_conf(lake.spark, {"spark.sql.files.maxPartitionBytes": "100k"}):
        checksums = collect_by_key(
            build_file_manifest(lake, "raw"), "_source_file", "_source_sha256"
        )
    assert checksums == {
        name: hashlib.sha256(content).hexdigest() for name, content in files.items()
    }


def test_split_into_batches_returns_all_rows_in_order(spark):
    sequence_numbers = [-(2**63), -1, 0, 0, 5, 2**63 - 1]
    batches = split_into_batches(
        create_literal_df(spark, ({"n": n} for n in sequence_numbers), "n bigint"),
        "n",
        3,
    )
    assert len(batches) == 3
    assert [
        row["n"] for batch_df in batches for row in records(batch_df)
    ] == sequence_numbers


def test_kafka_records_get_unique_ids_in_offset_order(spark):
    topic_partition_offsets = [("a", 0, 0), ("a", 1, 0), ("b", 0, 0), ("a", 0, 1)]
    rows = (
        {
            "topic": t,
            "partition": p,
            "offset": o,
            "timestamp": timestamp_at(),
            "value": b"{}",
        }
        for t, p, o in topic_partition_offsets
    )
    schema = (
        "topic string, partition int, offset bigint, timestamp timestamp, value binary"
    )
    messages_df = from_kafka_records(create_literal_df(spark, rows, schema), ["a", "b"])
    ids = list(collect_by_key(messages_df, "message_id"))
    assert ids == sorted(ids)
    assert messages_df.dtypes == table(spark, "clinical_events", []).dtypes

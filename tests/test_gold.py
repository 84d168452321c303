"""Tests for labels, cutoffs and incremental refresh of the Gold tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.rows import make_patient, make_admission, format_timestamp
from tests.support import (
    assert_same_rows,
    timestamp_at,
    collect_by_key,
    get_executed_plan,
    run_sql,
    override_spark_conf,
    table,
)
from wardflow.definitions import sql_definition
from wardflow.gold.labs import lab_history
from wardflow.gold.patients import list_patients, read_patient, read_timeline
from wardflow.gold.publish import stage_gold
from wardflow.gold.queries import readmission_features_refresh
from wardflow.gold.readmission import build_features, live_discharges
from wardflow.gold.refresh import FeatureRefresh
from wardflow.layers import Layers
from wardflow.quality.gate import to_keyed_table, publish_layers_or_raise
from wardflow.quality.keys import profile_tables
from wardflow.silver.admissions import clean_admissions
from wardflow.silver.labs import clean_labs
from wardflow.silver.patients import clean_patients

HOURS_PER_DAY = 24


def silver(spark, patients, admissions):
    return clean_patients(table(spark, "patients", patients)), clean_admissions(
        table(spark, "admissions", admissions)
    )


def publish_gold(lake, patients, admissions):
    gold = stage_gold(lake, patients, admissions)
    publish_layers_or_raise(
        lake,
        gold,
        profile_tables([to_keyed_table(gold.patient_360, "subject_id")]).collect(),
    )
    return gold


def test_labels_use_calendar_days_and_count_readmission_ending_in_death(spark):
    admissions = [
        make_admission(1, 1, 1, 23, 25),
        make_admission(2, 1, 2, 31 * HOURS_PER_DAY + 23, 33 * HOURS_PER_DAY),
        make_admission(3, 1, 3, 64 * HOURS_PER_DAY, 70 * HOURS_PER_DAY),
        make_admission(4, 1, 4, 69 * HOURS_PER_DAY, 71 * HOURS_PER_DAY),
        make_admission(
            5, 1, 5, 71 * HOURS_PER_DAY + 1, 72 * HOURS_PER_DAY, hospital_expire_flag=1
        ),
        make_admission(6, 99, 6),
    ]
    features_df = build_features(*silver(spark, [make_patient(1, 1)], admissions)).sort(
        "hadm_id"
    )
    columns = (
        "length_of_stay_days",
        "prior_admissions",
        "days_to_next_admission",
        "readmitted_30d",
    )
    assert features_df.select(*columns).collect() == [
        (1, 0, 30, 1),
        (2, 1, 31, 0),
        (6, 2, -1, 0),
        (2, 3, 0, 1),
    ]
    assert features_df.first().age_at_admission == 54


def test_lab_history_counts_only_results_stored_in_30_day_lookback(spark):
    cutoff = 40 * HOURS_PER_DAY
    stored_at = [
        cutoff - 30 * HOURS_PER_DAY,
        cutoff - 30 * HOURS_PER_DAY + 1,
        cutoff,
        cutoff,
        cutoff + 1,
    ]
    lab_events = (
        {
            "labevent_id": i,
            "subject_id": 1,
            "itemid": 1,
            "charttime": format_timestamp(0),
            "storetime": format_timestamp(hours),
        }
        for i, hours in enumerate(stored_at)
    )
    admissions = [make_admission(1, 1, 1, 0, cutoff), make_admission(2, 1, 2, 0, 1)]
    discharges_df = live_discharges(*silver(spark, [make_patient(1, 1)], admissions))
    history_df = lab_history(
        discharges_df, clean_labs(table(spark, "labevents", lab_events))
    )
    assert history_df.sort("hadm_id").select(
        "labs_30d", "last_labevent_id"
    ).collect() == [(3, 3), (0, None)]


def test_patient_lookup_uses_predicate_pushdown(spark, lake):
    patients, admissions = silver(
        spark,
        [make_patient(1, 1), make_patient(2, 2)],
        [make_admission(1, 1, 8, 5), make_admission(2, 1, 9, 1)],
    )
    publish_gold(lake, patients, admissions)
    assert [row.hadm_id for row in read_timeline(lake, 1).collect()] == [9, 8]
    assert "EqualTo(subject_id,1)" in get_executed_plan(read_timeline(lake, 1))
    assert read_patient(lake, 2).first().admission_count is None
    assert read_patient(lake, 3).isEmpty()


def test_patient_table_files_are_range_partitioned_by_subject_id(spark, lake, tiny_dir):
    layers = Layers(spark, tiny_dir)
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        gold = publish_gold(lake, layers.patients, layers.admissions)
    for gold_table in (gold.patient_360, gold.patient_timeline):
        file_ranges_df = gold_table.rows.groupBy("_metadata.file_name").agg(
            F.min("subject_id"), F.max("subject_id")
        )
        bounds = [
            bound
            for id_range in sorted(row[1:] for row in file_ranges_df.collect())
            for bound in id_range
        ]
        assert len(bounds) == 16
        assert bounds == sorted(bounds)


def test_feature_plan_prunes_unused_columns(spark, tiny_dir):
    plan = get_executed_plan(Layers(spark, tiny_dir).features)
    assert "edregtime" not in plan
    assert "admission_location" not in plan


@pytest.mark.parametrize("page_size", [0, 101])
def test_rejects_out_of_range_page_size(spark, page_size):
    with pytest.raises(ValueError, match="1 to 100"):
        list_patients(spark.range(0), page_size)


def test_refresh_updates_adjacent_admissions_and_is_idempotent(spark, lake):
    patients_df = table(spark, "patients", [make_patient(1, 1), make_patient(2, 2)])
    initial_rows = [
        make_admission(1, 1, 1),
        make_admission(2, 1, 2, 48, 72),
        make_admission(3, 2, 3),
        make_admission(4, 2, 4, 9000, 9001),
    ]
    reassigned_rows = [
        make_admission(5, 2, 2, 48, 72, ingested_at=timestamp_at(1)),
        make_admission(6, 99, 4, ingested_at=timestamp_at(1)),
    ]
    admissions_df = table(spark, "admissions", initial_rows + reassigned_rows)
    FeatureRefresh(lake).initialise(
        patients_df, table(spark, "admissions", initial_rows)
    )
    is_new = "ingested_at > TIMESTAMP'2024-01-01T00:00:00Z'"
    changes = collect_by_key(
        FeatureRefresh(lake).apply(patients_df, admissions_df, is_new),
        "hadm_id",
        "change_type",
    )
    assert changes == {1: "update", 2: "update", 3: "update", 4: "delete"}
    assert FeatureRefresh(lake).apply(patients_df, admissions_df, is_new).isEmpty()
    rebuilt_df = build_features(
        clean_patients(patients_df), clean_admissions(admissions_df)
    )
    assert_same_rows(FeatureRefresh(lake).features.read(), rebuilt_df)


@pytest.mark.parametrize("folder", ["small_dir", "skewed_dir"])
def test_refresh_changes_match_diff_between_full_rebuilds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    max_ingested_at_sql = "(SELECT max(ingested_at) FROM (FROM main.patients UNION ALL BY NAME FROM main.admissions))"
    prior_snapshot_ctes = ", ".join(
        f"{t} AS (FROM main.{t} WHERE ingested_at < {max_ingested_at_sql})"
        for t in ("patients", "admissions")
    )
    features_sql = sql_definition("readmission_features")
    before, after = (
        {row["hadm_id"]: row for row in run_sql(data_dir, sql).to_pylist()}
        for sql in (f"WITH {prior_snapshot_ctes} FROM ({features_sql})", features_sql)
    )
    columns = (
        "subject_id",
        "prior_admissions",
        "readmitted_30d",
        "days_to_next_admission",
    )
    expected = {
        key: {
            "hadm_id": key,
            "change_type": (
                "insert"
                if key not in before
                else "update" if key in after else "delete"
            ),
            **{name: (after.get(key) or before[key])[name] for name in columns},
            "previous_label": before.get(key, {}).get("readmitted_30d"),
        }
        for key in before | after
        if before.get(key) != after.get(key)
    }
    assert expected
    assert (
        collect_by_key(readmission_features_refresh(spark, data_dir), "hadm_id")
        == expected
    )

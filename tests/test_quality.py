"""Tests for key rules, the quality gate, approximate profiles and dataset versioning."""

from __future__ import annotations

import pytest

from tests.support import assert_same_rows, collect_by_key, records, run_sql
from wardflow.definitions import sql_definition
from wardflow.quality import keys, queries
from wardflow.quality.gate import (
    to_keyed_table,
    read_published_table,
    publish_layers,
    publish_table,
)
from wardflow.quality.relations import find_duplicate_parent_keys
from wardflow.quality.versions import record_version
from wardflow.sources.registry import HOSPITAL_REGISTRY
from wardflow.storage.audit import DATASET_VERSIONS, read_records


@pytest.mark.parametrize("folder", ["skewed_dir", "empty_dir"])
def test_key_rules_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    results_df = queries.dq_key_rules(spark, data_dir)
    expected = run_sql(data_dir, sql_definition("key_rule_counts"))
    assert_same_rows(results_df.drop("run_id", "execution_timestamp"), expected)
    (run_metadata,) = (
        results_df.select("run_id", "execution_timestamp").distinct().collect()
    )
    assert None not in run_metadata


def test_unvalidated_or_failing_version_is_not_published(spark, lake):
    def validate_and_publish(df, run_id):
        version = lake.stage("gold/numbers", df)
        profiles_df = keys.profile_tables([to_keyed_table(version, "id")])
        keys.log_results(lake, keys.evaluate_key_rules(profiles_df, run_id), run_id)
        return publish_layers(lake, [version], profiles_df.collect())

    duplicate_key_df = spark.range(3).union(spark.range(1))
    lake.replace("gold/numbers", duplicate_key_df)
    with pytest.raises(FileNotFoundError, match="gold/numbers has passed"):
        read_published_table(lake, "gold/numbers")
    assert (
        validate_and_publish(spark.range(3), "first"),
        validate_and_publish(duplicate_key_df, "second"),
    ) == ([], ["gold"])
    with pytest.raises(ValueError, match="released: gold"):
        publish_table(lake, "gold/numbers", duplicate_key_df, "id")
    assert lake.read("gold/numbers").count() == 3
    lake.replace("gold/numbers", duplicate_key_df)
    assert read_published_table(lake, "gold/numbers").count() == 3
    assert collect_by_key(keys.read_latest_results(lake), "rule", "status") == {
        "NOT_NULL(id)": "PASS",
        "UNIQUE(id)": "FAIL",
    }
    assert lake.read(keys.QUALITY_LOG).count() == 4


@pytest.mark.parametrize("folder", ["small_dir", "skewed_dir", "empty_dir"])
def test_approximate_profiles_are_close_to_exact_counts(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    profiles = records(queries.approx_dataset_profiles(spark, data_dir))
    assert len(profiles) == 5
    for profile in profiles:
        key_expr = " || ':' || ".join(
            HOSPITAL_REGISTRY[profile["dataset"]].primary_keys
        )
        (exact_counts,) = run_sql(
            data_dir,
            f"SELECT count(*) AS total, count({key_expr}) AS keyed, count(DISTINCT {key_expr}) AS distinct_keys,"
            f" count(DISTINCT subject_id) AS distinct_patients FROM {profile['dataset']}",
        ).to_pylist()
        assert (profile["row_count"], profile["null_key_rows"]) == (
            exact_counts["total"],
            exact_counts["total"] - exact_counts["keyed"],
        )
        for metric in ("distinct_keys", "distinct_patients"):
            assert profile[metric] == pytest.approx(exact_counts[metric], rel=0.03)


def test_strict_cardinality_check_raises_on_duplicate_parent_key(spark):
    child_df = spark.range(5)
    assert find_duplicate_parent_keys(
        "pairs", child_df, spark.range(3), "id", strict=True
    ).isEmpty()
    with pytest.raises(ValueError, match="not many-to-one"):
        find_duplicate_parent_keys(
            "pairs", child_df, spark.range(3).union(spark.range(1)), "id", strict=True
        )


def test_record_version_skips_unchanged_content(spark, lake):
    for df in (spark.range(3), spark.range(3).repartition(2), spark.range(4)):
        record_version(lake, "numbers", df)
    assert read_records(lake, DATASET_VERSIONS).count() == 2


def test_fingerprints_are_independent_of_plan_and_time_zone(spark, tiny_dir, request):
    baseline_df = queries.dataset_fingerprint(spark, tiny_dir)
    request.getfixturevalue("large_plans")
    assert_same_rows(queries.dataset_fingerprint(spark, tiny_dir), baseline_df)
    for dataset, row_count in collect_by_key(
        baseline_df, "dataset", "row_count"
    ).items():
        assert row_count == len(run_sql(tiny_dir, sql_definition(dataset)))

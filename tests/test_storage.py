"""Tests for the data lake, incremental tables and audit logs."""

from __future__ import annotations

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import collect_by_key, records
from wardflow.session import create_literal_df, run_concurrently
from wardflow.storage import incremental
from wardflow.storage.audit import log_if_absent, logged_run, read_records, read_runs
from wardflow.storage.incremental import (
    AppendTable,
    MergeTable,
    CommitMarker,
    StateTable,
    UpsertTable,
)
from wardflow.storage.intermediates import materialize, intermediate_scope
from wardflow.storage.lake import Lake


def pairs(spark, values):
    return create_literal_df(
        spark,
        ({"key": k, "value": v} for k, v in values.items()),
        "key int, value bigint",
    )


@pytest.mark.parametrize(
    "name", ["../out", "/abs", "a/../../b", "", ".", "a\\..\\..\\b", "file:/x"]
)
def test_rejects_paths_outside_data_root(spark, lake, name):
    with pytest.raises(ValueError, match="inside the data root"):
        lake.replace(name, spark.range(1))


def test_scratch_root_is_under_checkpoint_dir(spark):
    assert Lake.scratch(spark).root.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        Lake.scratch(SimpleNamespace(sparkContext=context, conf={}))


def test_intermediate_scope_cleans_up_only_its_own_tables(spark, lake):
    before_df = materialize(spark.range(1))
    with intermediate_scope():
        scoped_dfs = [
            materialize(spark.range(1)),
            *run_concurrently(spark, lambda: materialize(spark.range(1))),
        ]
        published_df = lake.replace("kept", scoped_dfs[0])
    after_df = materialize(spark.range(1))
    assert not any(
        lake.files.exists(path) for df in scoped_dfs for path in df.inputFiles()
    )
    assert [df.count() for df in (before_df, published_df, after_df)] == [1, 1, 1]


def test_require_reports_all_missing_tables(lake):
    with pytest.raises(FileNotFoundError, match="gold/a, gold/b"):
        lake.require("gold/a", "gold/b")


def test_uncommitted_batch_is_discarded(spark, lake):
    def open_tables():
        marker = CommitMarker(lake, "job")
        return marker, AppendTable(marker, "log"), StateTable(marker, "state")

    def write_and_read(values, commit):
        marker, log, state = open_tables()
        log.write(pairs(spark, values))
        state.write(pairs(spark, values))
        if commit:
            marker.commit()
        return [
            collect_by_key(table.read(), "key", "value") for table in open_tables()[1:]
        ]

    assert write_and_read({1: 1}, commit=True) == [{1: 1}, {1: 1}]
    assert write_and_read({2: 2}, commit=False) == [{1: 1}, {1: 1}]
    assert write_and_read({3: 3}, commit=True) == [{1: 1, 3: 3}, {3: 3}]


def test_compaction_preserves_result_and_limits_directories_read(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(incremental, "FAN_IN", 2)
    marker = CommitMarker(lake, "job")
    sums = MergeTable(
        marker, "sums", lambda df: df.groupBy("key").agg(F.sum("value").alias("value"))
    )
    for batch_id in range(5):
        sums.write(pairs(spark, {0: 1, batch_id + 1: batch_id}))
        marker.commit()
    assert collect_by_key(sums.read(), "key", "value") == {
        0: 5,
        1: 0,
        2: 1,
        3: 2,
        4: 3,
        5: 4,
    }
    assert len({path.rsplit("/", 1)[0] for path in sums.read().inputFiles()}) == 2


def test_upsert_applies_updates_and_deletes(spark, lake):
    table = UpsertTable(CommitMarker(lake, "job"), "current", ["key"])
    table.write(pairs(spark, {1: 1, 2: 2, 3: 3}))
    table.progress.commit()
    table.write(
        pairs(spark, {2: 20, 4: 4}), deleted=pairs(spark, {1: 0, 2: 0}).select("key")
    )
    table.progress.commit()
    assert collect_by_key(table.read(), "key", "value") == {2: 20, 3: 3, 4: 4}
    assert records(table.read_matching(pairs(spark, {1: 0, 2: 0}))) == [
        {"key": 2, "value": 20}
    ]


def test_compaction_drops_tombstones_and_preserves_lookups(spark, lake, monkeypatch):
    monkeypatch.setattr(incremental, "FAN_IN", 2)
    table = UpsertTable(CommitMarker(lake, "job"), "current", ["key"])
    for batch_id in range(4):
        table.write(
            pairs(spark, {batch_id: batch_id}),
            deleted=pairs(spark, {batch_id - 2: 0}).select("key"),
        )
        table.progress.commit()
    assert collect_by_key(
        table.read_matching(spark.range(3).toDF("key")), "key", "value"
    ) == {2: 2}
    assert lake.read("current/batches=0-to-3").count() == 2


def test_failed_overwrite_preserves_table_and_existing_readers(spark, lake):
    original_df = lake.replace("numbers", spark.range(3))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        lake.replace("numbers", spark.range(3).selectExpr("1 DIV id AS id"))
    lake.replace("numbers", lake.read("numbers").union(original_df))
    assert (original_df.count(), lake.read("numbers").count()) == (3, 6)


def test_run_logs_running_then_failed_without_exception_message(lake):
    with pytest.raises(KeyError), logged_run(lake, "job"):
        assert read_runs(lake).first().status == "RUNNING"
        raise KeyError("private detail")
    (run,) = records(read_runs(lake))
    assert (run["status"], run["error"]) == ("FAILED", "KeyError")
    assert run["completed_at"] >= run["started_at"]


def test_log_if_absent_skips_duplicate_ids(lake):
    entries = [("a/../b", 1), ("a/../b", 2), ("c", 3)]
    assert [
        log_if_absent(lake, "log", external_id, {"n": n}) for external_id, n in entries
    ] == [True, False, True]
    assert collect_by_key(read_records(lake, "log"), "external_id", "payload") == {
        "a/../b": '{"n": 1}',
        "c": '{"n": 3}',
    }


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(3).count())
        )
    assert finished == [3]

"""Tests for streaming jobs under restarts, failures, replayed batches and out-of-order data."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from tests.rows import (
    make_csv_file,
    make_event_body,
    make_message,
    make_admission,
    uuid,
)
from tests.support import (
    assert_same_rows,
    timestamp_at,
    collect_by_key,
    records,
    table,
    measure_task_io,
)
from wardflow.events.contract import validate_messages
from wardflow.events.delivery import classify_attempts
from wardflow.gold.patients import summarise_stays
from wardflow.model.logistic import ReadmissionModel
from wardflow.model.preprocessing import (
    CATEGORICAL_FEATURES,
    MODEL_FEATURES,
    NUMERIC_FEATURES,
    FeatureStats,
    Preprocessing,
)
from wardflow.silver.admissions import clean_admissions
from wardflow.sources.messages import read_file_messages
from wardflow.storage.incremental import CommitMarker
from wardflow.storage.lake import Lake
from wardflow.streaming.admissions import AdmissionStream, AdmissionSummaryStream
from wardflow.streaming.consumer import EventConsumer
from wardflow.streaming.deduplication import TtlDeduplication
from wardflow.streaming.handlers import DailyCounts, RequestCorrelations, RequestScores
from wardflow.streaming.risk import CurrentRiskStream
from wardflow.streaming.versions import DatasetVersionStream


def run_batches_with_restarts(job_factory, table_name, *batches):
    """Apply each batch twice, with a new job each time, to simulate a crash after every commit."""
    for batch_id, rows in enumerate(batches):
        for _ in range(2):
            job = job_factory()
            job.apply(table(job.lake.spark, table_name, rows), batch_id)
    return job_factory()


def test_handler_failure_skips_commit_and_stream_resumes(spark, lake):
    bodies = [
        make_event_body(1),
        "not json",
        make_event_body(2),
        make_event_body(1),
        make_event_body(3),
        make_event_body(2),
    ]
    messages_df = table(
        spark,
        "clinical_events",
        (make_message(i, body) for i, body in enumerate(bodies)),
    )
    processed_ids = []

    def consume(handler):
        consumer = EventConsumer(lake)
        counts = consumer.subscribe(DailyCounts(consumer.progress))
        consumer.subscribe(handler)
        return consumer.replay(messages_df, "message_id"), counts

    def fail_on_second_batch(events_df):
        if 2 in collect_by_key(events_df, "message_id"):
            raise ConnectionError("downstream is away")

    with pytest.raises(Exception, match="downstream is away"):
        consume(fail_on_second_batch)
    assert set(collect_by_key(EventConsumer(lake).read(), "message_id")) == {0}

    consumer, counts = consume(
        lambda events_df: processed_ids.extend(collect_by_key(events_df, "message_id"))
    )
    assert processed_ids == [2, 4]
    assert set(collect_by_key(consumer.read(), "message_id")) == {0, 2, 4}
    assert collect_by_key(consumer.dead_letters.read(), "message_id", "raw_body") == {
        1: "not json"
    }
    assert counts.table.read().select("events", "patients").collect() == [(3, 1)]


def test_crash_after_commit_does_not_reprocess_batch(spark, lake, monkeypatch):
    admissions_df = table(
        spark, "admissions", (make_admission(i, 1, 10) for i in range(3))
    )
    original_commit = CommitMarker.commit

    def commit_and_crash(marker):
        original_commit(marker)
        raise InterruptedError("stopped")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(CommitMarker, "commit", commit_and_crash)
        AdmissionStream(lake).replay(admissions_df, "src_seq")
    assert collect_by_key(
        AdmissionStream(lake).replay(admissions_df, "src_seq").read(),
        "src_seq",
        "versions",
    ) == {2: 3}


def test_resumed_backfill_loses_no_rows_when_source_grows(spark, lake, monkeypatch):
    admissions_df = table(
        spark, "admissions", (make_admission(i, 1, i) for i in range(60))
    )
    original_write = AdmissionStream.write

    def crash_after_first_batch(job, batch_df):
        if job.progress.next_batch:
            raise InterruptedError("stopped")
        original_write(job, batch_df)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(AdmissionStream, "write", crash_after_first_batch)
        AdmissionStream(lake).replay(
            admissions_df.filter("src_seq BETWEEN 1 AND 30"), "src_seq"
        )
    resumed_job = AdmissionStream(lake).replay(admissions_df, "src_seq")
    assert collect_by_key(resumed_job.read(), "hadm_id", "versions") == dict.fromkeys(
        range(60), 1
    )


def test_malformed_lines_are_dead_lettered_with_raw_text(spark, lake):
    # Lines that are deliberately corrupted for the test.
    malformed_lines = [
        '{"message_id": 1, "bo',
        "???",
        "???",
        '{"message_id": "one"}',
        "{}",
    ]
    valid_line = json.dumps(
        {
            "message_id": 5,
            "topic": "care",
            "received_at": "2024-01-01",
            "body": make_event_body(),
        }
    )
    lake.files.write_bytes(
        lake.path("landing/a.json"),
        "\n".join([*malformed_lines, "", valid_line]).encode(),
    )
    consumer = EventConsumer(lake)
    consumer.start(read_file_messages(spark, lake.path("landing"))).awaitTermination()
    dead_letters = collect_by_key(consumer.dead_letters.read(), "message_id").values()
    assert sorted(
        (row["raw_body"], row["source_topic"]) for row in dead_letters
    ) == sorted((x, "a.json") for x in malformed_lines)
    assert set(collect_by_key(consumer.read(), "message_id")) == {5}


def test_batch_io_scales_sublinearly_with_history_size(spark, tmp_path, large_plans):
    event_id_expr = f"concat('{uuid(0)[:-12]}', left(md5(string(id)), 12))"

    def make_events(start, stop):
        body_expr = (
            f"replace('{make_event_body(0)}', '{uuid(0)}', {event_id_expr}) AS body"
        )
        received_at_expr = "timestamp_seconds(id) AS received_at"
        return spark.range(start, stop, 1, 2).selectExpr(
            f"id + {stop * 10**6} AS message_id",
            "'care' AS topic",
            received_at_expr,
            body_expr,
            "string(NULL) AS handler_fault",
        )

    def measure_batch_io(history_size):
        consumer = EventConsumer(Lake.scratch(spark))
        attempts_df = classify_attempts(validate_messages(make_events(0, 1)))
        template_row = attempts_df.first()
        constant_columns = {
            field.name: F.lit(template_row[field.name]).cast(field.dataType)
            for field in attempts_df.schema
        }
        key_columns = {"message_id": F.col("id"), "event_key": F.expr(event_id_expr)}
        consumer.ledger.write(
            spark.range(0, history_size, 1, 1)
            .withColumns(constant_columns | key_columns)
            .drop("id")
        )
        consumer.progress.commit()
        metrics = measure_task_io(
            spark,
            tmp_path,
            lambda: consumer.apply(make_events(history_size - 5, history_size + 15), 1),
        )
        assert consumer.read().count() == history_size + 15
        return metrics

    baseline_io = measure_batch_io(150_000)
    scaled_io = measure_batch_io(1_500_000)
    assert scaled_io["shuffled"] < 1.2 * baseline_io["shuffled"]
    assert scaled_io["read"] < 4 * baseline_io["read"]


def test_rejects_mismatched_or_missing_checkpoint(spark, lake):
    with pytest.raises(RuntimeError, match="does not belong"):
        AdmissionStream(lake).apply(table(spark, "admissions", []), 4)
    job = run_batches_with_restarts(lambda: AdmissionStream(lake), "admissions", [])
    with pytest.raises(FileNotFoundError, match="checkpoints"):
        job.start(spark.readStream.format("rate").load())


def test_late_arriving_row_does_not_overwrite_newer_version(lake):
    batches = [make_admission(2, 2, 10, ingested_at=timestamp_at(1))], [
        make_admission(3, 1, 10),
        make_admission(4, 3, 10, end=-1, ingested_at=timestamp_at(2)),
    ]
    job = run_batches_with_restarts(
        lambda: AdmissionStream(lake), "admissions", *batches
    )
    (latest,) = records(job.read())
    assert (latest["subject_id"], latest["versions"], latest["first_ingested_at"]) == (
        2,
        2,
        timestamp_at(),
    )
    assert set(collect_by_key(job.quarantine.read(), "src_seq")) == {4}


def test_corrections_retract_superseded_rows_from_summary(lake):
    initial_rows = [
        make_admission(1, 1, 10, 0, 99),
        make_admission(2, 1, 11, 5, 6),
        make_admission(3, 2, 12),
    ]
    corrections = [
        make_admission(4, 3, 10, 0, 99),
        make_admission(5, 3, 12),
        make_admission(0, 4, 11),
    ]
    job = run_batches_with_restarts(
        lambda: AdmissionSummaryStream(lake), "admissions", initial_rows, corrections
    )
    summaries = {
        key: tuple(row.values())[1:4]
        for key, row in collect_by_key(job.read(), "subject_id").items()
    }
    assert summaries == {
        1: (1, timestamp_at(5), timestamp_at(6)),
        3: (2, timestamp_at(0), timestamp_at(99)),
    }


def test_out_of_order_corrections_match_batch_summary(spark, lake):
    rng = random.Random(3)
    rows = [
        make_admission(
            src_seq,
            rng.choice([0, rng.randrange(40)]),
            rng.randrange(200),
            rng.randrange(100),
            rng.randrange(90, 200),
            hospital_expire_flag=rng.randrange(2),
            ingested_at=timestamp_at(rng.randrange(3)),
        )
        for src_seq in rng.sample(range(400), 400)
    ]
    job = run_batches_with_restarts(
        lambda: AdmissionSummaryStream(lake),
        "admissions",
        rows[:250],
        rows[250:380],
        [],
        rows[380:],
    )
    assert_same_rows(
        job.read(), summarise_stays(clean_admissions(table(spark, "admissions", rows)))
    )


def test_invalid_and_late_scores_do_not_replace_current_score(lake):
    def make_score(score_id, probability, hours):
        key_fields = {"patient_id": 1, "risk_type": "any"}
        return {
            **key_fields,
            "score_id": score_id,
            "risk_probability": probability,
            "prediction_time": timestamp_at(hours),
        }

    batches = [make_score(1, 0.4, 5)], [
        make_score(2, 0.9, 1),
        make_score(3, float("nan"), 9),
    ]
    job = run_batches_with_restarts(
        lambda: CurrentRiskStream(lake), "risk_scores", *batches
    )
    assert collect_by_key(job.read(), "score_id", "scores_seen") == {1: 2}
    assert set(collect_by_key(job.unusable.read(), "score_id")) == {3}


def test_redelivered_file_is_loaded_once(lake):
    content = "subject_id,gender,anchor_age,anchor_year\n1,F,50,2020\n2,M,,2020"
    initial_files = [
        make_csv_file(1, "patients", content),
        make_csv_file(2, "patients", "subject_id\n1"),
    ]
    later_files = [
        make_csv_file(3, "patients", content),
        make_csv_file(4, "patients", content + "\n"),
    ]
    job = run_batches_with_restarts(
        lambda: DatasetVersionStream(lake),
        "source_files",
        initial_files,
        [],
        later_files,
    )
    assert sorted(
        job.read().select("file_id", "version", "total_records").collect()
    ) == [(1, 1, 2), (4, 2, 4)]
    bronze_df = job.bronze.read().selectExpr("dataset", "_version", "record.subject_id")
    assert sorted(bronze_df.collect()) == [
        ("patients", version, subject) for version in (1, 2) for subject in "12"
    ]


def test_deduplication_state_survives_restarts_and_expires_after_ttl(lake):
    def make_event_message(message_id, event_number, hours):
        return make_message(message_id, make_event_body(event_number), hours=hours)

    batches = (
        [make_event_message(1, 1, 0), make_event_message(2, 2, 0)],
        [make_event_message(3, 1, 23.9)],
        [],
        [make_event_message(4, 1, 24), make_event_message(5, 1, 47)],
    )
    job = run_batches_with_restarts(
        lambda: TtlDeduplication(lake), "clinical_events", *batches
    )
    assert set(collect_by_key(job.read(), "message_id")) == {1, 2, 4}
    next_batch_df = validate_messages(
        table(
            lake.spark,
            "clinical_events",
            [make_event_message(6, 1, 47), make_event_message(7, 2, 47)],
        )
    )
    assert collect_by_key(job.remembered(next_batch_df), "event_id", "expires_at") == {
        uuid(1): timestamp_at(48)
    }


def test_later_admission_events_update_request_correlations(lake):
    def make_correlated_message(message_id, event_type, hours, **overrides):
        fields = {
            "event_type": event_type,
            "occurred_at": timestamp_at(hours).isoformat(),
            "correlation_id": uuid(0),
        }
        return make_message(
            message_id, make_event_body(message_id, **fields, **overrides)
        )

    def make_consumer():
        consumer = EventConsumer(lake)
        consumer.subscribe(RequestCorrelations(consumer.progress))
        return consumer

    uncorrelated = make_message(
        2, make_event_body(2, event_type="prediction.requested")
    )
    batches = (
        [make_correlated_message(1, "prediction.requested", 9), uncorrelated],
        [make_correlated_message(3, "admission.created", 5)],
        [
            make_correlated_message(4, "admission.created", 4, subject_id=2),
            make_correlated_message(5, "prediction.requested", 9, subject_id=2),
        ],
    )
    correlations_df = RequestCorrelations(
        run_batches_with_restarts(make_consumer, "clinical_events", *batches).progress
    ).table.read()
    actual_df = correlations_df.select(
        "message_id", "admission_message_id", "same_subject"
    )
    assert sorted(actual_df.collect()) == [(1, 4, False), (2, None, None), (5, 4, True)]


def test_requests_with_wrong_json_feature_types_are_not_scored(spark, lake):
    feature_stats = {
        name: FeatureStats(name, 0, 0.0, 0.0, 1.0, None, []) for name in MODEL_FEATURES
    }
    model = ReadmissionModel(
        "run",
        Preprocessing(feature_stats),
        0.0,
        dict.fromkeys(NUMERIC_FEATURES, 0.0),
        1.0,
    )
    valid_payload = {
        **dict.fromkeys(NUMERIC_FEATURES, 1),
        **dict.fromkeys(CATEGORICAL_FEATURES, "x"),
        "remark": "ignored",
    }
    payloads = [
        valid_payload,
        valid_payload
        | {"age_at_admission": "65", "prior_admissions": True, "gender": 1},
    ]
    bodies = (
        make_event_body(i, event_type="prediction.requested", payload=p)
        for i, p in enumerate(payloads)
    )
    consumer = EventConsumer(lake)
    scores = consumer.subscribe(RequestScores(consumer.progress, model))
    consumer.apply(
        table(
            spark,
            "clinical_events",
            (make_message(i, body) for i, body in enumerate(bodies)),
        ),
        0,
    )
    assert scores.table.read().sort("message_id").select(
        "reasons", "risk_probability", "risk_level"
    ).collect() == [
        ([], 0.5, "high"),
        (["age_at_admission", "gender", "prior_admissions"], None, None),
    ]

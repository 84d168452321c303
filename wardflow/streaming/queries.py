"""Queries that replay raw tables through streaming jobs, each writing to a new scratch data root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.layers import Layers
from wardflow.model.store import load_model
from wardflow.model.training import train_with_temporal_split
from wardflow.sources.tables import read_table
from wardflow.storage.lake import Lake
from wardflow.streaming.admissions import AdmissionStream, AdmissionSummaryStream
from wardflow.streaming.consumer import EventConsumer
from wardflow.streaming.deduplication import TtlDeduplication
from wardflow.streaming.handlers import (
    DailyCounts,
    PatientActivity,
    RequestCorrelations,
    RequestScores,
)
from wardflow.streaming.job import StreamJob
from wardflow.streaming.risk import CurrentRiskStream
from wardflow.streaming.versions import DatasetVersionStream


def _replay(job: StreamJob, data_dir: str, table: str, order_by: str) -> DataFrame:
    return job.replay(read_table(job.lake.spark, data_dir, table), order_by).read()


def _replay_events(job: StreamJob, data_dir: str) -> DataFrame:
    return _replay(job, data_dir, "clinical_events", "received_at")


def silver_admissions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid record and version count for each admission."""
    admissions = _replay(
        AdmissionStream(Lake.scratch(spark)), data_dir, "admissions", "src_seq"
    )
    return admissions.select(
        "hadm_id",
        "src_seq",
        "subject_id",
        "admittime",
        "dischtime",
        "admission_type",
        "insurance",
        "hospital_expire_flag",
        "ingested_at",
        "versions",
        "first_ingested_at",
    )


def admission_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's admission summary, with superseded records retracted from the totals."""
    return _replay(
        AdmissionSummaryStream(Lake.scratch(spark)), data_dir, "admissions", "src_seq"
    )


def current_risk_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid score per patient and risk type."""
    return _replay(
        CurrentRiskStream(Lake.scratch(spark)), data_dir, "risk_scores", "score_id"
    )


def dataset_version_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a dataset version for each file with new content, with running record counts."""
    job = DatasetVersionStream(Lake.scratch(spark))
    return _replay(job, data_dir, "source_files", "delivered_at")


def event_consumer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the applied events, each exactly once."""
    return _replay_events(EventConsumer(Lake.scratch(spark)), data_dir).drop(
        "received_at"
    )


def event_dedup_expiry_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages deduplicated by event id with a 24-hour TTL."""
    return _replay_events(TtlDeduplication(Lake.scratch(spark)), data_dir)


def event_daily_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of applied events and distinct patients per day and event type."""
    consumer = EventConsumer(Lake.scratch(spark))
    counts = consumer.subscribe(DailyCounts(consumer.progress))
    _replay_events(consumer, data_dir)
    return counts.table.read()


def patient_event_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's event counts, latest activity and most recent admission."""
    consumer = EventConsumer(Lake.scratch(spark))
    activity = consumer.subscribe(PatientActivity(consumer.progress))
    _replay_events(consumer, data_dir)
    return activity.read()


def event_correlation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prediction request joined to its admission event on correlation id."""
    consumer = EventConsumer(Lake.scratch(spark))
    correlations = consumer.subscribe(RequestCorrelations(consumer.progress))
    _replay_events(consumer, data_dir)
    return correlations.table.read()


def prediction_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model, then score each prediction request in the event stream."""
    lake = Lake.scratch(spark)
    train_with_temporal_split(lake, Layers(spark, data_dir).stored_features)
    consumer = EventConsumer(lake)
    scores = consumer.subscribe(RequestScores(consumer.progress, load_model(lake)))
    _replay_events(consumer, data_dir)
    return scores.table.read().drop("model_run_id")

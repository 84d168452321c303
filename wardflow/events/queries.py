"""Event jobs over a directory of raw tables. Each writes its tables to a new scratch data root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.events import publish
from wardflow.events.contract import validate_messages, filter_valid_events
from wardflow.events.lateness import route_by_lateness
from wardflow.sources.tables import read_table
from wardflow.storage.lake import Lake


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "clinical_events")


def event_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each message against the event contract and list the fields that fail."""
    return validate_messages(_read_messages(spark, data_dir)).select(
        "message_id", "valid", "reasons"
    )


def typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid messages with canonical ids, UTC timestamps and defaults applied."""
    return publish.publish_events(Lake.scratch(spark), _read_messages(spark, data_dir))


def event_delivery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delivery as handled, retried, dead-lettered, duplicate or invalid."""
    return publish.replay_deliveries(
        Lake.scratch(spark), _read_messages(spark, data_dir)
    )


def event_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dead-lettered messages with their raw bodies."""
    return publish.append_dead_letters(
        Lake.scratch(spark), _read_messages(spark, data_dir)
    )


def event_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that have only failed transiently and still have attempts left."""
    return publish.publish_retry_queue(
        Lake.scratch(spark), _read_messages(spark, data_dir)
    )


def event_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that arrived behind the one-hour watermark."""
    events = filter_valid_events(validate_messages(_read_messages(spark, data_dir)))
    return route_by_lateness(Lake.scratch(spark), events).select(
        "message_id",
        "event_id",
        "occurred_at",
        "arrival_hour",
        "horizon",
        "seconds_late",
    )

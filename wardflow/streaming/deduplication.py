"""Streaming deduplication of event deliveries, with state bounded by a TTL."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.events.contract import validate_messages, filter_valid_events
from wardflow.events.expiry import DEDUP_TTL, deduplicate_with_ttl
from wardflow.functions.times import to_microseconds, shift_timestamp
from wardflow.session import cached
from wardflow.sources.messages import with_message_ids
from wardflow.storage.incremental import AppendTable
from wardflow.storage.lake import Lake
from wardflow.streaming.job import StreamJob


class TtlDeduplication(StreamJob):
    """Emits each valid message unless an emitted message with the same event id arrived less than ``ttl`` earlier.

    ``dropDuplicatesWithinWatermark`` evicts state only between batches, so its result depends on
    batch boundaries. This job's result does not. It uses its own recent output as state: each batch
    looks up only its own event ids, and older files are skipped based on their timestamp range.
    """

    def __init__(self, lake: Lake, ttl: timedelta = DEDUP_TTL) -> None:
        super().__init__(lake, "expiring_deduplication")
        self.memory = ttl
        self.passed = AppendTable(self.progress, "events/deduplicated", ["event_id"])

    def write(self, batch: DataFrame) -> None:
        events = filter_valid_events(
            validate_messages(with_message_ids(batch, self.progress.next_batch))
        )
        with cached(
            events.select(
                "message_id", "event_id", "event_type", "subject_id", "received_at"
            )
        ) as deliveries:
            state_df = None if self.passed.is_new else self.remembered(deliveries)
            self.passed.write(deduplicate_with_ttl(deliveries, state_df, self.memory))

    def read(self) -> DataFrame:
        return self.passed.read()

    def remembered(self, deliveries: DataFrame) -> DataFrame:
        """Return expiry times for the event ids in ``deliveries`` that are unexpired as of the earliest delivery."""
        start_micros = deliveries.selectExpr(
            "coalesce(unix_micros(min(received_at)), 0)"
        ).first()[0]
        history = self.passed.around(deliveries.filter("event_id IS NOT NULL"))
        unexpired_df = history.filter(
            f"received_at > timestamp_micros({start_micros - to_microseconds(self.memory)})"
        )
        return unexpired_df.groupBy("event_id").agg(
            F.max(shift_timestamp("received_at", self.memory)).alias("expires_at")
        )

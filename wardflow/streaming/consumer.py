"""Consumer for the clinical event stream."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.events.contract import validate_messages
from wardflow.events.delivery import AttemptStore, applied_events, dead_letters
from wardflow.session import cached, run_concurrently
from wardflow.sources.messages import with_message_ids
from wardflow.storage.incremental import AppendTable
from wardflow.storage.lake import Lake
from wardflow.streaming.job import StreamJob

Handler = TypeVar("Handler", bound=Callable[[DataFrame], None])


class EventConsumer(StreamJob):
    """Validates messages, applies each event exactly once, and dead-letters unprocessable messages.

    Messages must be in arrival order across batches; order within a batch does not matter.
    """

    def __init__(self, lake: Lake, name: str = "event_consumer") -> None:
        super().__init__(lake, name)
        self.ledger = AttemptStore(self.progress, f"events/{name}/attempts")
        self.dead_letters = AppendTable(self.progress, f"events/{name}/dead_letters")
        self._handlers: list[Callable[[DataFrame], None]] = []

    def subscribe(self, handler: Handler) -> Handler:
        """Register ``handler`` to receive each batch's newly applied events, and return it.

        If it raises, no event in the batch is marked as processed and the batch is redelivered.
        Tables written under this consumer's ``progress`` commit atomically with the processed state,
        so those writes are exactly-once; other side effects are at-least-once. A handler with such
        tables must subscribe before the first batch; use a separate consumer to add one later.
        """
        self._handlers.append(handler)
        return handler

    def write(self, batch: DataFrame) -> None:
        # Keep the raw body only for messages that may be dead-lettered.
        raw_body = F.expr("if(valid AND handler_fault IS NULL, NULL, body)")
        messages = with_message_ids(batch, self.progress.next_batch)
        with cached(
            validate_messages(messages).withColumn("body", raw_body)
        ) as validated_df:
            attempts = self.ledger.record(validated_df)
        run_concurrently(
            batch.sparkSession,
            lambda: self.dead_letters.write(dead_letters(attempts)),
            *(partial(handler, applied_events(attempts)) for handler in self._handlers),
        )

    def read(self) -> DataFrame:
        return applied_events(self.ledger.read())

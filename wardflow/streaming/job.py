"""Base class for streaming jobs that apply each micro-batch to their tables exactly once."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Any, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardflow.sources.loads import split_into_batches
from wardflow.storage.incremental import CommitMarker
from wardflow.storage.intermediates import intermediate_scope
from wardflow.storage.lake import Lake

REPLAY_BATCHES = 3


class StreamJob(ABC):
    """A job that incrementally updates tables from a stream. ``name`` identifies it across restarts."""

    def __init__(self, lake: Lake, name: str) -> None:
        self.lake = lake
        self.name = name
        self.progress = CommitMarker(lake, name)

    @abstractmethod
    def write(self, batch: DataFrame) -> None:
        """Write a micro-batch to each of the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's main table as of the last committed batch."""

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write and commit a micro-batch, skipping the last committed batch if Spark replays it on restart."""
        expected_batch_id = self.progress.next_batch
        if batch_id == expected_batch_id:
            with intermediate_scope():
                self.write(batch)
            self.progress.commit()
        elif batch_id != expected_batch_id - 1:
            raise RuntimeError(
                f"{self.name} expects batch {expected_batch_id} but got batch {batch_id}:"
                " its stream checkpoint does not belong to its tables"
            )

    def start(self, stream: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start or resume the query. The default ``availableNow`` trigger stops it once it has caught up."""
        checkpoint = f"checkpoints/{self.name}"
        if self.progress.next_batch:
            self.lake.require(checkpoint)
        return (
            stream.writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", self.lake.path(checkpoint))
            .trigger(**(trigger or {"availableNow": True}))
            .start()
        )

    def replay(
        self, df: DataFrame, order_by: str, num_batches: int = REPLAY_BATCHES
    ) -> Self:
        """Backfill a new job by streaming a stored table in batches ordered by the ``order_by`` column.

        The file source does not order the files of a single write, so each batch is landed only after
        the previous one is consumed. Calling this again, after an interruption or when the table has grown,
        resumes with exactly the rows that have not been landed yet.
        """
        landing_dir, num_landed = f"inbox/{self.name}", self.progress.next_batch

        def process_landed_files() -> None:
            reader = self.lake.spark.readStream.schema(df.schema)
            self.start(
                reader.parquet(self.lake.path(f"{landing_dir}/*"))
            ).awaitTermination()

        if self.lake.exists(f"{landing_dir}/{num_landed}/_SUCCESS"):
            process_landed_files()
            num_landed += 1
        if num_landed:
            folders = (
                self.lake.path(f"{landing_dir}/{batch_id}")
                for batch_id in range(num_landed)
            )
            df = _get_new_rows(
                df, self.lake.spark.read.schema(df.schema).parquet(*folders), order_by
            )
            if df.isEmpty():
                return self
        for batch_id, batch in enumerate(
            split_into_batches(df, order_by, max(num_batches - num_landed, 1)),
            num_landed,
        ):
            # Rebalance because a batch's range may span only a few source files, leaving most tasks idle.
            self.lake.write(f"{landing_dir}/{batch_id}", batch.hint("rebalance"))
            process_landed_files()
        return self


def _get_new_rows(df: DataFrame, landed_df: DataFrame, order_by: str) -> DataFrame:
    """Return rows not yet landed. A full diff runs only if row counts up to the high-water mark differ."""
    in_landed_range = (
        F.col(order_by) <= landed_df.select(F.max(order_by)).scalar()
    ).eqNullSafe(True)
    overlap_df = df.filter(in_landed_range)
    new_df = df.filter(~in_landed_range)
    return (
        new_df
        if overlap_df.count() == landed_df.count()
        else new_df.union(overlap_df.exceptAll(landed_df))
    )

"""Incremental Parquet tables with exactly-once batch commits.

Plain Parquet has no MERGE and no transactions, so a job writes each batch to a separate folder in
every table it maintains, then advances a single commit marker. Readers see only committed batches.
If a job fails mid-batch, its tables are unchanged and the retry overwrites the same folders.

Tables that support key lookups sort their files by key hash and use small Parquet pages. A lookup
pushes hash ranges down to Parquet to skip most pages, and a Bloom filter on the keys drops the
remaining non-matching rows during the scan. The full history is never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardflow.operators.joins import lookup_join
from wardflow.operators.membership import bloom_semi_join
from wardflow.operators.ranking import keep_latest
from wardflow.session import run_concurrently
from wardflow.storage.lake import Lake

# Every FAN_IN folders are compacted into one, so a read scans O(log batches) folders.
FAN_IN = 16
# File systems read ahead by tens of kilobytes, so smaller pages would not reduce I/O.
PAGE_ROWS = 1024
# A lookup pushes down at most 2 ** RANGE_BITS hash ranges. Larger key sets share wider ranges.
RANGE_BITS = 11


class CommitMarker:
    """The commit marker shared by all of a job's tables. Batches are numbered from 0."""

    def __init__(self, lake: Lake, job: str) -> None:
        self.lake = lake
        self.job = job
        self._marker = f"progress/{job}.json"
        state = lake.read_json(self._marker) if lake.exists(self._marker) else {}
        self.next_batch: int = state.get("next_batch", 0)
        self.schemas: dict[str, dict] = state.get("schemas", {})

    def commit(self) -> None:
        """Atomically make all writes for the current batch visible."""
        state = {"next_batch": self.next_batch + 1, "schemas": self.schemas}
        self.lake.write_json(self._marker, state)
        self.next_batch += 1


class AppendTable:
    """An append-only table that supports key lookups on the ``looked_up_by`` columns."""

    def __init__(
        self,
        progress: CommitMarker,
        name: str,
        looked_up_by: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> None:
        self.progress = progress
        self.name = name
        self.looked_up_by = looked_up_by
        self.partition_by = partition_by

    @property
    def is_new(self) -> bool:
        """True until the first batch is committed."""
        return self.progress.next_batch == 0

    def write(self, rows: DataFrame) -> DataFrame:
        """Write the current batch's rows and return them; readers see them after the commit."""
        end = self.progress.next_batch + 1
        self.progress.schemas[self.name] = rows.schema.jsonValue()
        written_df = self._store(range(end - 1, end), rows)
        latest_range = _get_batch_ranges(end)[-1]
        if len(latest_range) > 1:
            to_compact = [
                batches
                for batches in _get_batch_ranges(end - 1)
                if batches.start >= latest_range.start
            ]
            self._store(
                latest_range,
                self._compact(
                    self._scan(to_compact).drop("_digest").unionByName(written_df),
                    latest_range,
                ),
            )
        return written_df

    def read(self) -> DataFrame:
        return self._compact(
            self._committed().drop("_digest"), range(self.progress.next_batch)
        )

    def around(self, wanted: DataFrame) -> DataFrame:
        """Return all committed rows that match ``wanted`` on ``looked_up_by``, plus rare false positives."""
        history = self._committed()
        hashes = wanted.select(self._digest().alias("digest"))
        bounds_df = hashes.groupBy(F.shiftright("digest", 64 - RANGE_BITS)).agg(
            F.min("digest"), F.max("digest")
        )
        row_count, bounds = run_concurrently(
            history.sparkSession, history.count, bounds_df.collect
        )
        page_width = 2**64 * PAGE_ROWS // (row_count + 1)
        pruned_df = history.filter(
            _build_range_predicate(
                _merge_ranges(sorted(row[1:] for row in bounds), 2 * page_width)
            )
        )
        return bloom_semi_join(pruned_df, F.col("_digest"), hashes).drop("_digest")

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose keys are not in the table yet. ``rows`` must be unique on ``looked_up_by``."""
        if self.is_new:
            return rows
        existing_keys = self.around(rows).select(*self.looked_up_by)
        return rows.join(existing_keys, list(self.looked_up_by), "left_anti").select(
            *rows.columns
        )

    def _compact(self, rows: DataFrame, batch_range: range) -> DataFrame:
        """Compact the rows written by the batches in ``batch_range`` to the smallest equivalent set."""
        return rows

    def _committed(self) -> DataFrame:
        if self.is_new:
            raise FileNotFoundError(f"No batch has been committed to {self.name}")
        return self._scan(_get_batch_ranges(self.progress.next_batch))

    def _schema(self) -> StructType:
        return StructType.fromJson(self.progress.schemas[self.name])

    def _digest(self) -> Column:
        return F.xxhash64(
            *(
                F.col(key).cast(self._schema()[key].dataType)
                for key in self.looked_up_by
            )
        )

    def _folder(self, batch_range: range) -> str:
        return f"{self.name}/batches={batch_range[0]}-to-{batch_range[-1]}"

    def _store(self, batch_range: range, rows: DataFrame) -> DataFrame:
        lake = self.progress.lake
        if not self.looked_up_by:
            return lake.write(self._folder(batch_range), rows, self.partition_by)
        hashed_df = rows.withColumn("_digest", self._digest())
        if len(batch_range) > 1:
            hashed_df = hashed_df.repartitionByRange(
                "_digest", F.xxhash64(*rows.columns)
            )
        sorted_df = hashed_df.sortWithinPartitions(*self.partition_by, "_digest")
        page_options = {
            "parquet.page.row.count.limit": str(PAGE_ROWS),
            "parquet.page.size.row.check.min": "1",
        }
        return lake.write(
            self._folder(batch_range), sorted_df, self.partition_by, page_options
        ).drop("_digest")

    def _scan(self, batch_ranges: Sequence[range]) -> DataFrame:
        lake = self.progress.lake
        schema = self._schema().add("_digest", "long")
        reader = lake.spark.read.schema(schema).option("basePath", lake.path(self.name))
        folders = [lake.path(self._folder(batch_range)) for batch_range in batch_ranges]
        return reader.parquet(*folders).select(*schema.names)


class MergeTable(AppendTable):
    """A merge-on-read table with one row per key. Upsert cost depends only on the batch size.

    ``combine`` reduces all rows for a key to one row with the same schema. Its result must not
    depend on how rows are split across batches; sums, minimums and latest-record selection qualify.
    ``looked_up_by`` must be a subset of the key columns.
    """

    def __init__(
        self,
        progress: CommitMarker,
        name: str,
        combine: Callable[[DataFrame], DataFrame],
        looked_up_by: Sequence[str] = (),
    ) -> None:
        super().__init__(progress, name, looked_up_by)
        self.combine = combine

    def write(self, rows: DataFrame) -> DataFrame:
        """Upsert the current batch, and return it reduced to one row per key."""
        return super().write(self.combine(rows))

    def read_matching(
        self, wanted: DataFrame, pending: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows that match ``wanted`` on ``looked_up_by``, merging only those keys.

        Pass the result of ``write`` as ``pending`` to get the rows as of the next commit.
        """
        versions = self.around(wanted)
        if pending is not None:
            versions = versions.unionByName(pending)
        keys = wanted.select(*self.looked_up_by).distinct()
        return self.combine(lookup_join(versions, keys, self.looked_up_by, "left_semi"))

    def _compact(self, rows: DataFrame, batch_range: range) -> DataFrame:
        return self.combine(rows)


class _ChangeLog(MergeTable):
    def _compact(self, rows: DataFrame, batch_range: range) -> DataFrame:
        """Merge changes, dropping tombstones once there is no earlier batch for them to override."""
        return self.combine(rows).filter(
            "_present" if batch_range.start == 0 else "true"
        )


class UpsertTable:
    """A table with one row per key that supports upserts and deletes.

    Lookups use the first column in ``keys``.
    """

    def __init__(self, progress: CommitMarker, name: str, keys: Sequence[str]) -> None:
        self.progress = progress
        self._changes = _ChangeLog(
            progress,
            name,
            lambda rows: keep_latest(rows, keys, ["_batch", "_present"]),
            keys[:1],
        )

    def write(self, rows: DataFrame, deleted: DataFrame | None = None) -> None:
        """Delete the keys in ``deleted``, then upsert ``rows``, as part of the current batch."""
        changes = rows.withColumn("_present", F.lit(True))
        if deleted is not None:
            tombstones = deleted.withColumn("_present", F.lit(False))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._changes.write(
            changes.withColumn("_batch", F.lit(self.progress.next_batch))
        )

    def read(self) -> DataFrame:
        return self._present(self._changes.read())

    def read_matching(self, wanted: DataFrame) -> DataFrame:
        return self._present(self._changes.read_matching(wanted))

    @staticmethod
    def _present(changes: DataFrame) -> DataFrame:
        return changes.filter("_present").drop("_present", "_batch")


class StateTable:
    """A small table overwritten by each batch. Writes alternate between two folders to protect committed data."""

    def __init__(self, progress: CommitMarker, name: str) -> None:
        self.progress = progress
        self.name = name

    def write(self, rows: DataFrame) -> None:
        self.progress.schemas[self.name] = rows.schema.jsonValue()
        self.progress.lake.write(self._folder(self.progress.next_batch), rows)

    def read(self) -> DataFrame | None:
        """Return the rows of the last committed batch, or None before the first commit."""
        if self.progress.next_batch == 0:
            return None
        schema = StructType.fromJson(self.progress.schemas[self.name])
        return self.progress.lake.read(
            self._folder(self.progress.next_batch - 1), schema
        )

    def _folder(self, batch: int) -> str:
        return f"{self.name}/{'odd' if batch % 2 else 'even'}"


def _get_batch_ranges(num_batches: int) -> list[range]:
    """Return the ranges of the fewest folders that cover the first ``num_batches`` batches, oldest first."""
    batch_ranges: list[range] = []
    end = num_batches
    while end > 0:
        width = 1
        while end % (width * FAN_IN) == 0:
            width *= FAN_IN
        batch_ranges.append(range(end - width, end))
        end -= width
    return batch_ranges[::-1]


def _merge_ranges(
    ranges: Sequence[tuple[int, int]], max_gap: int
) -> list[tuple[int, int]]:
    """Merge ranges that are at most ``max_gap`` apart. ``ranges`` must be in ascending order."""
    merged: list[tuple[int, int]] = []
    for low, high in ranges:
        merged.append(
            (
                merged.pop()[0] if merged and low - merged[-1][1] <= max_gap else low,
                high,
            )
        )
    return merged


def _build_range_predicate(ranges: Sequence[tuple[int, int]]) -> str:
    """Build a SQL predicate matching ``_digest`` in any range, as a balanced OR tree to limit expression depth."""
    if len(ranges) > 1:
        return f"({_build_range_predicate(ranges[: len(ranges) // 2])} OR {_build_range_predicate(ranges[len(ranges) // 2 :])})"
    return "_digest >= {}L AND _digest <= {}L".format(*ranges[0]) if ranges else "false"

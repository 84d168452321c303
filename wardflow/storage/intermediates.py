"""Intermediate tables materialized to shared storage so that they survive executor loss.

Each table gets a new, dedicated folder. These folders are the only data the library deletes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame

from wardflow.storage.lake import Lake

_scoped_intermediates: ContextVar[list[Lake] | None] = ContextVar(
    "made_in_block", default=None
)


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Compute ``df`` once and store it until the enclosing ``intermediate_scope`` or the application exits."""
    scratch_lake = Lake.scratch(df.sparkSession)
    materialized_df = scratch_lake.write("rows", df, partition_by)
    if (scoped_lakes := _scoped_intermediates.get()) is None:
        scratch_lake.files.remove_on_exit(scratch_lake.root)
    else:
        scoped_lakes.append(scratch_lake)
    return materialized_df


@contextmanager
def intermediate_scope() -> Iterator[None]:
    """On exit, delete the intermediate tables created inside the block."""
    scoped_lakes: list[Lake] = []
    token = _scoped_intermediates.set(scoped_lakes)
    try:
        yield
    finally:
        _scoped_intermediates.reset(token)
        for scratch_lake in scoped_lakes:
            scratch_lake.files.remove(scratch_lake.root)

"""Helpers for running Arrow UDFs over a text column in batches of a few megabytes."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.storage.lake import Lake

SLICE_BYTES = 4 << 20
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 8 << 20

_shipped_to: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip file so executors can import it without installing it."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc in _shipped_to or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    scratch_lake = Lake.scratch(spark)
    zip_path = scratch_lake.path(f"{package_dir.name}-{uuid.uuid4().hex}.zip")
    scratch_lake.files.write_bytes(zip_path, zip_buffer.getvalue())
    scratch_lake.files.remove_on_exit(scratch_lake.root)
    sc.addPyFile(zip_path)
    _shipped_to.add(sc)


def use_small_batches(spark: SparkSession) -> None:
    """Lower the Arrow batch size from Spark's default of 64 MiB to 8 MiB, unless it is already configured.

    Each batch is copied several times in the executor's limited off-heap memory. The setting persists
    for the session, so call this from job entry points, never from operators.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def sanitize_text(text: Column | str) -> Column:
    """Prepare text for UDFs by replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, each exceeding ``slice_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    slice_ids = (np.cumsum(sizes) - sizes) // slice_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    for start, length in zip(starts, np.diff(starts, append=len(texts)), strict=True):
        yield texts.slice(start, length).cast(pa.string())


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to slices of ``text`` as an Arrow UDF that returns one small value per text.

    Multiple such columns share a single round trip to the Python worker. The UDF is marked
    non-deterministic only to stop Spark from re-evaluating it for each filter.
    """

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(map(func, text_slices(texts)))

    return _apply_arrow_udf(process_batch, return_type, text)


def map_texts_streaming(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Like ``map_texts``, but stream results back one slice at a time, for outputs as large as the input."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, text_slices(batch, slice_bytes))

    return _apply_arrow_udf(process_batches, return_type, text)


def _apply_arrow_udf(func: Callable, return_type: str, text: Column | str) -> Column:
    ship_package(SparkSession.active())
    return F.arrow_udf(func, return_type).asNondeterministic()(sanitize_text(text))


def struct_of(**fields: pa.Array | np.ndarray | list) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def temp_column_name() -> str:
    """Generate a unique temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_fields(df: DataFrame, struct: Column, names: Sequence[str]) -> DataFrame:
    """Add the named fields of ``struct`` to ``df`` as columns, replacing any with the same name."""
    temp_col = temp_column_name()
    return (
        df.withColumn(temp_col, struct)
        .withColumns({name: F.col(temp_col)[name] for name in names})
        .drop(temp_col)
    )


def select_with_carried(df: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``carried`` struct column and add ``results``, which take precedence on name collisions."""
    temp_col = temp_column_name()
    results_struct = F.struct(
        *(column.alias(name) for name, column in results.items())
    ).alias(temp_col)
    return with_fields(
        df.select("carried.*", results_struct), F.col(temp_col), list(results)
    ).drop(temp_col)

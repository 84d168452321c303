"""The data root: named Parquet tables and JSON documents under one shared folder.

A table is replaced by writing a new version to a separate folder and then updating a pointer. A failed
write therefore leaves the table unchanged, and readers of the previous version are unaffected.
"""

from __future__ import annotations

import io
import json
import re
import tempfile
import uuid
from collections.abc import Mapping, Sequence
from functools import cached_property
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardflow.storage.filesystem import FileSystem

_POINTER_FILE = "_current.json"


def is_safe_relative_path(path: str) -> bool:
    """Return True if ``path`` resolves strictly inside the folder it is joined to."""
    segments = path.replace("\\", "/").split("/")
    return (
        segments[0] != ""
        and ":" not in segments[0]
        and ".." not in segments
        and any(segment not in ("", ".") for segment in segments)
    )


class Version(NamedTuple):
    """An immutable snapshot of the table ``name``. Its folder is never rewritten."""

    name: str
    folder: str
    rows: DataFrame

    @property
    def address(self) -> dict[str, Any]:
        return {"folder": self.folder, "schema": self.rows.schema.jsonValue()}


class Lake:
    """A data root accessible to every executor. All writes are confined to it."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        if not self.root:
            raise ValueError("The data root must name a folder")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """A new, empty data root in the shared folder named by ``spark.checkpoint.dir``."""
        return cls(
            spark, f"{_resolve_shared_folder(spark)}/wardflow-{uuid.uuid4().hex}"
        )

    @cached_property
    def files(self) -> FileSystem:
        return FileSystem(self.spark, self.root)

    def path(self, name: str) -> str:
        return f"{self.root}/{self._inside(name)}"

    def _inside(self, name: str) -> str:
        if not is_safe_relative_path(name):
            raise ValueError(f"{name!r} does not lie inside the data root {self.root}")
        return name

    def exists(self, name: str) -> bool:
        return self.files.exists(self.path(name))

    def require(self, *names: str) -> None:
        """Raise FileNotFoundError listing all missing tables or documents, if there are any."""
        missing = [name for name in names if not self.exists(name)]
        if missing:
            raise FileNotFoundError(f"Missing from {self.root}: {', '.join(missing)}")

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table's current version, or an unversioned folder, where ``schema`` avoids a footer scan."""
        self.require(name)
        if self.exists(f"{name}/{_POINTER_FILE}"):
            return self.read_version(self.read_json(f"{name}/{_POINTER_FILE}"))
        return self.spark.read.load(self.path(name), "parquet", schema)

    def read_version(self, address: Mapping[str, Any]) -> DataFrame:
        return self.read(address["folder"], StructType.fromJson(address["schema"]))

    def stage(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> Version:
        """Write ``df`` as a new table version, invisible to readers until it is published."""
        folder = f"versions/{self._inside(name)}/{uuid.uuid4().hex}"
        return Version(name, folder, self.write(folder, df, partition_by))

    def publish(self, *versions: Version) -> None:
        for version in versions:
            self.write_json(f"{version.name}/{_POINTER_FILE}", version.address)

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the whole table with ``df`` and return the stored table."""
        version = self.stage(name, df, partition_by)
        self.publish(version)
        return version.rows

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> DataFrame:
        """In an unversioned folder, overwrite only the partitions present in ``df``; return the whole table."""
        return self.write(name, df, partition_by, {"partitionOverwriteMode": "dynamic"})

    def replace_with_side_table(
        self, name: str, df: DataFrame, side_name: str, side_condition: str
    ) -> DataFrame:
        """Write the table's ``part=main`` and ``part=<side_name>`` partitions in one pass; return all rows.

        Rows that match the SQL predicate ``side_condition`` go to the side partition.
        """
        tagged_df = df.selectExpr(
            "*", f"if({side_condition}, '{side_name}', 'main') AS part"
        )
        return self.replace(name, tagged_df, ["part"]).drop("part")

    def write(
        self,
        folder: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Write a folder in place, overwriting any earlier attempt, and read it back. It must have no readers yet."""
        path = self.path(folder)
        writer = df.write.mode("overwrite").options(
            **{"partitionOverwriteMode": "static", **(options or {})}
        )
        writer.parquet(path, partitionBy=list(partition_by) or None)
        return self.spark.read.schema(df.schema).parquet(path)

    def write_json(self, name: str, document: Mapping[str, Any]) -> None:
        """Atomically write a small JSON document. Dates and times become ISO 8601 strings; NaN is rejected."""
        text = json.dumps(
            document, allow_nan=False, default=lambda value: value.isoformat()
        )
        self.files.write_bytes(self.path(name), text.encode())

    def read_json(self, name: str) -> dict[str, Any]:
        self.require(name)
        return json.loads(self.files.read_bytes(self.path(name)))

    def write_array(self, name: str, array: np.ndarray) -> None:
        buffer = io.BytesIO()
        np.save(buffer, array)
        self.files.write_bytes(self.path(name), buffer.getvalue())

    def read_array(self, name: str) -> np.ndarray:
        self.require(name)
        return np.load(io.BytesIO(self.files.read_bytes(self.path(name))))


def _resolve_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the system temp directory only in local mode."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if re.fullmatch(r"local(\[.*\])?", sc.master):
        return f"file:{tempfile.gettempdir()}"
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share")

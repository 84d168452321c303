"""Validate, checksum, read and write CSV files in a data root."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from pathlib import PurePosixPath

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wardflow.operators.columns import union_all
from wardflow.session import register_pickle_by_value
from wardflow.sources import checksums
from wardflow.sources.registry import Registry
from wardflow.storage.lake import Lake

_DIALECT = {"header": "true", "escape": '"', "timeZone": "UTC"}
_WRITE_OPTIONS = {
    **_DIALECT,
    "compression": "gzip",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def check_sources(
    lake: Lake, registry: Registry, datasets: Sequence[str]
) -> dict[str, int]:
    """Return each dataset's source size in bytes, or raise listing all unregistered, missing or empty sources."""
    sizes, errors = {}, []
    for name in datasets:
        if name not in registry:
            errors.append(f"{name} is not registered")
        elif not lake.exists(source_path := registry[name].source_path):
            errors.append(f"{source_path} is missing")
        else:
            sizes[name] = lake.files.size(lake.path(source_path))
            if not sizes[name]:
                errors.append(f"{source_path} is empty")
    if errors:
        raise FileNotFoundError(
            f"Sources in {lake.root} are not ready: {'; '.join(errors)}"
        )
    return sizes


def read_csv(
    lake: Lake, name: str, schema: StructType | None = None, multi_line: bool = True
) -> DataFrame:
    """Read CSV with a header, adding each record's ``_file_path`` and input split offset ``_split_start``.

    With a schema, a mismatched header or a malformed record fails the job that
    consumes the rows. Without one, column types are inferred from all values.
    """
    # Use a random null marker that cannot match real data, so an empty field is null while "" stays an empty string.
    reader = lake.spark.read.options(
        **_DIALECT,
        multiLine=multi_line,
        enforceSchema=False,
        nullValue=uuid.uuid4().hex,
    )
    if schema is None:
        records = reader.csv(lake.path(name), inferSchema=True)
    else:
        records = reader.csv(lake.path(name), schema, mode="FAILFAST")
    return records.selectExpr(
        "*",
        "_metadata.file_path AS _file_path",
        "_metadata.file_block_start AS _split_start",
    )


def write_csv(lake: Lake, name: str, df: DataFrame) -> None:
    """Write a directory of gzipped CSV files that round-trip through ``read_csv``."""
    df.write.options(**_WRITE_OPTIONS).csv(lake.path(name), mode="overwrite")


def build_file_manifest(lake: Lake, name: str) -> DataFrame:
    """Return ``_file_path``, ``_source_file``, ``_file_bytes`` and ``_source_sha256`` per non-empty source file.

    Each file is hashed line by line within a task, so memory use stays low at any file size. Spark reads
    the files with the session's credentials, and Hadoop's pass-through codec prevents decompression
    and splitting.
    """
    suffixes = {
        PurePosixPath(path).suffix or path[-1]
        for path in lake.spark.read.text(lake.path(name)).inputFiles()
    }
    return union_all(
        _compute_checksums(lake, name, suffix) for suffix in sorted(suffixes)
    ).dropDuplicates(["_file_path"])


def _compute_checksums(lake: Lake, name: str, suffix: str) -> DataFrame:
    register_pickle_by_value(checksums)
    # The shaded Hadoop client that usually ships with Spark reads the extension from the shaded key, so set both.
    passthrough_options = {
        "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
        "io.compress.passthrough.extension": suffix,
        "org.apache.hadoop.shaded.io.compress.passthrough.extension": suffix,
    }
    lines = lake.spark.read.options(**passthrough_options).text(
        lake.path(name), lineSep="\n", pathGlobFilter=f"*{suffix}"
    )
    lines_with_metadata = lines.selectExpr(
        "_metadata.file_path AS _file_path",
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS _source_file",
        "_metadata.file_size AS _file_bytes",
        "binary(value) AS line",
    )
    manifest_schema = "_file_path string, _source_file string, _file_bytes bigint, _source_sha256 string"
    return lines_with_metadata.mapInArrow(
        checksums.compute_file_checksums, manifest_schema
    )

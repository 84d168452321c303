"""Quality gate: a layer version is published to consumers only after its critical rules pass."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.quality.keys import KeyedTable, profile_tables
from wardflow.storage.lake import Lake, Version

Profile = Mapping[str, Any]


def evaluate_layer_status(results: DataFrame) -> DataFrame:
    """Aggregate critical rule results into one pass/fail status per layer."""
    failed_condition = "status = 'FAIL'"
    critical_results = results.filter("severity = 'CRITICAL'")
    table_stats = critical_results.groupBy("layer", "dataset").agg(
        F.expr("count(*) AS rules"),
        F.expr(f"count_if({failed_condition}) AS failures"),
        F.expr("max(records_checked) AS records_checked"),
        F.expr("sum(records_failed) AS records_failed"),
    )
    return table_stats.groupBy("layer").agg(
        F.expr("int(sum(rules)) AS rules_checked"),
        F.expr("int(sum(failures)) AS rules_failed"),
        F.expr("sum(records_checked) AS records_checked"),
        F.expr("sum(records_failed) AS records_failed"),
        F.expr(
            "sort_array(collect_list(dataset) FILTER (WHERE failures > 0)) AS failed_tables"
        ),
        F.expr("sum(failures) = 0 AS passed"),
    )


def to_keyed_table(version: Version, *key_columns: str) -> KeyedTable:
    """Wrap a staged ``<layer>/<dataset>`` version in a ``KeyedTable`` for validation."""
    return KeyedTable(*version.name.split("/", 1), version.rows, key_columns)


def publish_layers(
    lake: Lake, staged_versions: Sequence[Version], profiles: Iterable[Profile]
) -> list[str]:
    """Publish the staged tables of each profiled layer with no null or duplicate keys; return the failed layers.

    A single manifest lists all tables in a layer, so they are updated together. A failed layer keeps its
    previous release, whose directories are immutable.
    """
    layer_passed: dict[str, bool] = {}
    for profile in profiles:
        has_valid_keys = not (profile["null_key_rows"] or profile["duplicate_rows"])
        layer_passed[profile["layer"]] = (
            layer_passed.get(profile["layer"], True) and has_valid_keys
        )
    for layer in filter(layer_passed.get, layer_passed):
        versions = [
            version
            for version in staged_versions
            if version.name.startswith(f"{layer}/")
        ]
        addresses = {version.name: version.address for version in versions}
        lake.write_json(
            _release_manifest_path(layer),
            _read_release_manifest(lake, layer) | addresses,
        )
        lake.publish(*versions)
    return [layer for layer in layer_passed if not layer_passed[layer]]


def publish_layers_or_raise(
    lake: Lake, staged_versions: Sequence[Version], profiles: Iterable[Profile]
) -> None:
    """Call ``publish_layers`` and raise ``ValueError`` if any layer fails."""
    if failed_layers := publish_layers(lake, staged_versions, profiles):
        raise ValueError(
            f"Null or repeated keys keep these layers from being released: {', '.join(failed_layers)}"
        )


def publish_table(lake: Lake, name: str, df: DataFrame, *key_columns: str) -> DataFrame:
    """Stage, validate and publish a single table, then return it."""
    version = lake.stage(name, df)
    publish_layers_or_raise(
        lake,
        [version],
        profile_tables([to_keyed_table(version, *key_columns)]).collect(),
    )
    return version.rows


def read_published_table(lake: Lake, name: str) -> DataFrame:
    """Read the latest version of ``<layer>/<dataset>`` that passed the quality gate."""
    address = _read_release_manifest(lake, name.split("/")[0]).get(name)
    if address is None:
        raise FileNotFoundError(
            f"No version of {name} has passed the quality gate in {lake.root}"
        )
    return lake.read_version(address)


def _release_manifest_path(layer: str) -> str:
    return f"releases/{layer}.json"


def _read_release_manifest(lake: Lake, layer: str) -> dict[str, Any]:
    return (
        lake.read_json(_release_manifest_path(layer))
        if lake.exists(_release_manifest_path(layer))
        else {}
    )

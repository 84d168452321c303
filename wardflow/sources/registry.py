"""The dataset registry: which extracts exist, where they go and what they must contain."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import MISSING, dataclass, fields
from pathlib import Path, PurePosixPath
from typing import Any

from wardflow.storage.lake import is_safe_relative_path

_PATH_SETTINGS = ("source_module", "source_file", "bronze_path")
_COLUMN_SETTINGS = ("primary_keys", "required_columns", "partition_columns")


@dataclass(frozen=True)
class Dataset:
    """The settings of one registered extract.

    ``multi_line`` allows line breaks inside quoted fields. Without it, many tasks share a large plain file.
    """

    source_module: str
    source_file: str
    format: str
    bronze_path: str
    primary_keys: Sequence[str]
    required_columns: Sequence[str]
    partition_columns: Sequence[str] = ()
    multi_line: bool = False

    @property
    def source_path(self) -> str:
        """Where the extract lies in a data root: one CSV file, or a folder of them."""
        return f"raw/{self.source_module}/{self.source_file}"


class Registry(dict[str, Dataset]):
    """Datasets by name. Asking for an unknown name lists the available ones."""

    def __missing__(self, name: str) -> Dataset:
        raise KeyError(
            f"Unknown dataset {name!r}; available: {', '.join(sorted(self))}"
        )

    @classmethod
    def from_settings(cls, datasets: Mapping[str, Any]) -> Registry:
        """Validate settings by dataset name, reporting all faults together."""
        faults = [
            f"{name}: {fault}"
            for name in datasets
            for fault in _get_validation_errors(datasets[name])
        ]
        if faults:
            raise ValueError("Invalid dataset registry: " + "; ".join(faults))
        return cls({name: Dataset(**settings) for name, settings in datasets.items()})

    @classmethod
    def from_file(cls, path: str | Path) -> Registry:
        """Load a JSON or YAML file that has the settings under the key ``datasets``."""
        text = Path(path).read_text(encoding="utf-8")
        if Path(path).suffix == ".json":
            document = json.loads(text)
        else:
            import yaml

            document = yaml.safe_load(text)
        match document:
            case {"datasets": dict(datasets)}:
                return cls.from_settings(datasets)
        raise ValueError(f"{path} has no 'datasets' mapping")


def _get_validation_errors(settings: Any) -> list[str]:
    if not isinstance(settings, Mapping):
        return ["settings must be a mapping"]
    known = {field.name: field.default is MISSING for field in fields(Dataset)}
    faults = [
        f"{key} is missing"
        for key, needed in known.items()
        if needed and key not in settings
    ]
    for key, value in settings.items():
        if key not in known:
            faults.append(f"{key} is not a setting")
        elif key == "format" and value != "csv":
            faults.append("format must be csv")
        elif key in _PATH_SETTINGS and not (
            isinstance(value, str) and is_safe_relative_path(value)
        ):
            faults.append(f"{key} must be a relative path without '..'")
        elif key == "bronze_path" and "bronze" not in PurePosixPath(value).parts[:-1]:
            faults.append(
                "bronze_path must lie in a bronze folder, as a load replaces what is there"
            )
        elif key in _COLUMN_SETTINGS and not _is_name_list(value):
            faults.append(f"{key} must be a list of column names")
        elif key == "multi_line" and not isinstance(value, bool):
            faults.append("multi_line must be true or false")
        elif known[key] and not value:
            faults.append(f"{key} must not be empty")
    return faults


def _is_name_list(value: Any) -> bool:
    return isinstance(value, list | tuple) and all(
        isinstance(name, str) for name in value
    )


def _build_extract_settings(
    name: str, keys: list[str], required: list[str]
) -> dict[str, Any]:
    return {
        "source_module": "hosp",
        "source_file": f"{name}.csv.gz",
        "format": "csv",
        "bronze_path": f"bronze/{name}",
        "primary_keys": keys,
        "required_columns": required,
        "multi_line": True,
    }


# The six hospital extracts, each with its declared key and its required columns.
_EXTRACTS = {
    "patients": (["subject_id"], ["subject_id", "gender", "anchor_age", "anchor_year"]),
    "admissions": (
        ["hadm_id"],
        ["subject_id", "hadm_id", "admittime", "dischtime", "admission_type"],
    ),
    "diagnoses_icd": (
        ["subject_id", "hadm_id", "seq_num"],
        ["subject_id", "hadm_id", "icd_code", "icd_version"],
    ),
    "procedures_icd": (
        ["subject_id", "hadm_id", "seq_num"],
        ["subject_id", "hadm_id", "icd_code"],
    ),
    "labevents": (
        ["labevent_id"],
        ["subject_id", "labevent_id", "itemid", "charttime"],
    ),
    "prescriptions": (
        ["subject_id", "hadm_id"],
        ["subject_id", "hadm_id", "starttime", "drug"],
    ),
}
HOSPITAL_REGISTRY = Registry.from_settings(
    {
        name: _build_extract_settings(name, *columns)
        for name, columns in _EXTRACTS.items()
    }
)

"""Stage and publish a Silver table together with its quarantine table."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from wardflow.operators.copies import find_duplicate_keys
from wardflow.silver import diagnoses, labs
from wardflow.silver.admissions import clean_admissions, get_rejected_admissions
from wardflow.silver.patients import clean_patients, get_rejected_patients
from wardflow.silver.prescriptions import (
    clean_prescriptions,
    get_rejected_prescriptions,
)
from wardflow.storage.lake import Lake, Version

# The primary key of each Silver table. Prescriptions have no natural key.
SILVER_KEYS = {
    "patients": ("subject_id",),
    "admissions": ("hadm_id",),
    "diagnoses_icd": diagnoses.KEY,
    "labevents": labs.KEY,
}
_STANDALONE_TRANSFORMS = {
    "patients": (clean_patients, get_rejected_patients),
    "admissions": (clean_admissions, get_rejected_admissions),
    "prescriptions": (
        clean_prescriptions,
        lambda raw, _: get_rejected_prescriptions(raw),
    ),
}
_DUPLICATE_KEY_TRANSFORMS = {
    "diagnoses_icd": (diagnoses.clean_diagnoses, diagnoses.get_rejected_diagnoses),
    "labevents": (labs.clean_labs, labs.get_rejected_labs),
}


class SilverTables[Table](NamedTuple):
    """A dataset's Silver table and its quarantine table of rejected rows."""

    clean: Table
    quarantine: Table


def stage_silver(lake: Lake, dataset: str, raw: DataFrame) -> SilverTables[Version]:
    """Write new versions of ``silver/<dataset>`` and ``quarantine/<dataset>``, keeping any lineage columns.

    The quarantine table is derived from the staged Silver table, so the two account for every raw row
    and deduplication runs only once. The quarantine table is published immediately; Silver is only staged.
    """
    extra_args = (
        [find_duplicate_keys(raw, SILVER_KEYS[dataset])]
        if dataset in _DUPLICATE_KEY_TRANSFORMS
        else []
    )
    clean_fn, reject_fn = (_STANDALONE_TRANSFORMS | _DUPLICATE_KEY_TRANSFORMS)[dataset]
    silver = lake.stage(f"silver/{dataset}", clean_fn(raw, *extra_args))
    quarantine = lake.stage(
        f"quarantine/{dataset}", reject_fn(raw, silver.rows, *extra_args)
    )
    lake.publish(quarantine)
    return SilverTables(silver, quarantine)


def publish_silver(lake: Lake, dataset: str, raw: DataFrame) -> SilverTables[DataFrame]:
    """Replace a dataset's Silver and quarantine tables, and return both."""
    staged = stage_silver(lake, dataset, raw)
    lake.publish(staged.clean)
    return SilverTables(staged.clean.rows, staged.quarantine.rows)

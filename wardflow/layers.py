"""Lazy Silver and Gold views over a directory of raw tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from wardflow.gold.patients import build_patient_360
from wardflow.gold.readmission import build_features, live_discharges
from wardflow.retrieval.documents import build_documents
from wardflow.silver.admissions import clean_admissions
from wardflow.silver.diagnoses import clean_diagnoses
from wardflow.silver.labs import clean_labs
from wardflow.silver.patients import clean_patients
from wardflow.silver.prescriptions import clean_prescriptions
from wardflow.sources.tables import read_table
from wardflow.storage.intermediates import materialize


class Layers:
    """Shared input tables for jobs. They are evaluated lazily, so Spark reads only what a job uses."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def patients(self) -> DataFrame:
        return clean_patients(self.raw("patients"))

    @cached_property
    def admissions(self) -> DataFrame:
        return clean_admissions(self.raw("admissions"))

    @cached_property
    def diagnoses(self) -> DataFrame:
        return clean_diagnoses(self.raw("diagnoses_icd"))

    @cached_property
    def labs(self) -> DataFrame:
        return clean_labs(self.raw("labevents"))

    @cached_property
    def prescriptions(self) -> DataFrame:
        return clean_prescriptions(self.raw("prescriptions"))

    @cached_property
    def discharges(self) -> DataFrame:
        return live_discharges(self.patients, self.admissions)

    @cached_property
    def features(self) -> DataFrame:
        return build_features(self.patients, self.admissions)

    @cached_property
    def stored_features(self) -> DataFrame:
        """Materialized features, for jobs that read them multiple times."""
        return materialize(self.features)

    @cached_property
    def patient_360(self) -> DataFrame:
        return build_patient_360(self.patients, self.admissions)

    @cached_property
    def documents(self) -> DataFrame:
        return build_documents(self.admissions)

    @cached_property
    def stored_documents(self) -> DataFrame:
        """Materialized documents, for jobs that read them multiple times."""
        return materialize(self.documents)

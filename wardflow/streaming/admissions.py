"""Streaming updates to silver admissions and the patient summary from new, late and corrected records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.gold.patients import summarise_stays
from wardflow.operators.joins import lookup_join
from wardflow.operators.ranking import keep_latest
from wardflow.operators.rules import is_true
from wardflow.session import run_concurrently
from wardflow.silver.admissions import (
    VALID_CONDITION,
    VERSION_ORDER,
    rejection_reason,
    parse_admissions,
)
from wardflow.storage.incremental import AppendTable, MergeTable, UpsertTable
from wardflow.storage.intermediates import materialize
from wardflow.storage.lake import Lake
from wardflow.streaming.job import StreamJob


class AdmissionStream(StreamJob):
    """Maintains the latest valid record and version count per admission. Records may arrive out of order."""

    def __init__(self, lake: Lake) -> None:
        super().__init__(lake, "admission_stream")
        self.stays = MergeTable(
            self.progress, "silver/admissions_current", _get_latest_admissions
        )
        self.quarantine = AppendTable(self.progress, "quarantine/admission_stream")

    def write(self, batch: DataFrame) -> None:
        parsed_df = parse_admissions(batch)
        valid_df = parsed_df.filter(VALID_CONDITION).selectExpr(
            "*", "1L AS versions", "ingested_at AS first_ingested_at"
        )
        invalid_df = parsed_df.filter(~is_true(VALID_CONDITION)).select(
            "*", rejection_reason()
        )
        run_concurrently(
            batch.sparkSession,
            lambda: self.stays.write(valid_df),
            lambda: self.quarantine.write(invalid_df),
        )

    def read(self) -> DataFrame:
        return self.stays.read()


class AdmissionSummaryStream(StreamJob):
    """Maintains each patient's admission summary. Records may arrive out of order.

    The job stores the latest record per admission and retracts superseded records from the patient's
    totals. A min or max timestamp cannot be retracted incrementally, so affected summaries are recomputed
    from a second copy of the latest records, keyed by patient.
    """

    def __init__(self, lake: Lake) -> None:
        super().__init__(lake, "admission_summary_stream")
        self.stays = MergeTable(
            self.progress,
            "state/summarised_stays",
            lambda df: keep_latest(df, ["hadm_id"], VERSION_ORDER),
            ["hadm_id"],
        )
        self.stays_by_patient = UpsertTable(
            self.progress, "state/stays_by_patient", ["subject_id", "hadm_id"]
        )
        self.summaries = UpsertTable(
            self.progress, "gold/admission_summary", ["subject_id"]
        )

    def write(self, batch: DataFrame) -> None:
        input_columns = (
            "hadm_id",
            "subject_id",
            "admittime",
            "dischtime",
            "hospital_expire_flag",
        )
        incoming_df = self.stays.write(
            parse_admissions(batch)
            .filter(VALID_CONDITION)
            .select(*input_columns, *VERSION_ORDER)
        )
        if self.stays.is_new:
            self.stays_by_patient.write(incoming_df)
            self.summaries.write(summarise_stays(incoming_df))
            return
        changes = materialize(
            _changes(self.stays.read_matching(incoming_df), incoming_df)
        )
        upserts, retractions = (
            changes.filter(F.col("sign") == sign).drop("sign") for sign in (1, -1)
        )
        run_concurrently(
            batch.sparkSession,
            lambda: self.stays_by_patient.write(
                upserts, deleted=retractions.select("subject_id", "hadm_id")
            ),
            lambda: self._summarise(changes, upserts),
        )

    def _summarise(self, changes: DataFrame, upserts: DataFrame) -> None:
        updated_df = materialize(
            _apply_summary_changes(self.summaries.read_matching(changes), changes)
        )
        stale_keys = updated_df.filter("is_stale").select("subject_id")
        unchanged_df = self.stays_by_patient.read_matching(stale_keys).join(
            upserts, "hadm_id", "left_anti"
        )
        recomputed_df = summarise_stays(
            unchanged_df.unionByName(
                lookup_join(upserts, stale_keys, ["subject_id"], "left_semi")
            )
        )
        self.summaries.write(
            updated_df.filter("NOT is_stale")
            .drop("is_stale")
            .unionByName(recomputed_df),
            deleted=stale_keys,
        )

    def read(self) -> DataFrame:
        return self.summaries.read()


def _changes(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return new or newer incoming records with ``sign`` 1, and the records they supersede with -1."""
    candidates = existing_df.withColumn("sign", F.lit(-1)).unionByName(
        incoming_df.withColumn("sign", F.lit(1))
    )
    latest_sign_expr = f"max_by(sign, struct({', '.join(VERSION_ORDER)})) OVER (PARTITION BY hadm_id) AS winner"
    return candidates.selectExpr("*", latest_sign_expr).filter("winner = 1")


def _apply_summary_changes(summaries: DataFrame, changes: DataFrame) -> DataFrame:
    """Update the affected patients' summaries, setting ``is_stale`` if the min or max timestamp was retracted."""
    deltas = changes.groupBy("subject_id").agg(
        F.expr("sum(sign) AS stays"),
        F.expr("sum(sign * hospital_expire_flag) AS deaths"),
        F.expr("min(admittime) FILTER (WHERE sign = 1) AS first_added"),
        F.expr("max(dischtime) FILTER (WHERE sign = 1) AS last_added"),
        F.expr("min(admittime) FILTER (WHERE sign = -1) AS first_withdrawn"),
        F.expr("max(dischtime) FILTER (WHERE sign = -1) AS last_withdrawn"),
    )
    return deltas.join(summaries, "subject_id", "left").selectExpr(
        "subject_id",
        "coalesce(admission_count, 0) + stays AS admission_count",
        "least(first_admission_at, first_added) AS first_admission_at",
        "greatest(latest_discharge_at, last_added) AS latest_discharge_at",
        "coalesce(in_hospital_death_count, 0) + deaths AS in_hospital_death_count",
        "(first_withdrawn = first_admission_at OR last_withdrawn = latest_discharge_at) IS TRUE AS is_stale",
    )


def _get_latest_admissions(versions: DataFrame) -> DataFrame:
    key_and_agg_columns = ("hadm_id", "versions", "first_ingested_at")
    value_columns_sql = ", ".join(
        name for name in versions.columns if name not in key_and_agg_columns
    )
    merged_df = versions.groupBy("hadm_id").agg(
        F.expr(
            f"max_by(struct({value_columns_sql}), struct({', '.join(VERSION_ORDER)})) AS winner"
        ),
        F.expr("sum(versions) AS versions"),
        F.expr("min(first_ingested_at) AS first_ingested_at"),
    )
    return merged_df.select(*key_and_agg_columns, "winner.*").select(*versions.columns)

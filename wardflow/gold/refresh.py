"""Incrementally refresh the feature table from a new batch, avoiding a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardflow.gold.readmission import build_features
from wardflow.operators.joins import semi_join, versions_of_matching_keys
from wardflow.silver.admissions import clean_admissions
from wardflow.silver.patients import clean_patients
from wardflow.storage.incremental import CommitMarker, UpsertTable
from wardflow.storage.intermediates import materialize
from wardflow.storage.lake import Lake


class FeatureRefresh:
    """Incrementally maintains readmission features from the raw patient and admission histories."""

    def __init__(self, lake: Lake) -> None:
        self.progress = CommitMarker(lake, "feature_refresh")
        self.features = UpsertTable(
            self.progress,
            "gold/readmission_features_current",
            ["subject_id", "hadm_id"],
        )

    def initialise(self, patients: DataFrame, admissions: DataFrame) -> None:
        """Run the initial load of the feature table from the raw rows ingested so far."""
        if self.progress.next_batch:
            raise FileExistsError(
                "The feature table exists already; apply deliveries to it"
            )
        self.features.write(
            build_features(clean_patients(patients), clean_admissions(admissions))
        )
        self.progress.commit()

    def apply(
        self, patients: DataFrame, admissions: DataFrame, is_new: str
    ) -> DataFrame:
        """Merge the raw rows matching the SQL predicate ``is_new`` and return the changed feature rows.

        ``patients`` and ``admissions`` must be the full histories. Features are recomputed only for
        patients who are in the batch or are linked, now or previously, to a stay in the batch.
        """
        affected_stays = semi_join(
            admissions, admissions.filter(is_new).select("hadm_id")
        )
        batch_subjects = patients.filter(is_new).select("subject_id")
        affected_subjects = materialize(
            batch_subjects.union(affected_stays.select("subject_id")).distinct()
        )
        new_features = build_features(
            clean_patients(semi_join(patients, affected_subjects)),
            clean_admissions(
                versions_of_matching_keys(admissions, ["hadm_id"], affected_subjects)
            ),
        )
        old_features = self.features.read_matching(affected_subjects).select(
            *new_features.columns
        )
        changes = materialize(
            old_features.selectExpr("hadm_id", "struct(*) AS old")
            .join(
                new_features.selectExpr("hadm_id", "struct(*) AS new"),
                "hadm_id",
                "full",
            )
            .filter("old IS DISTINCT FROM new")
        )
        self.features.write(
            changes.filter("new IS NOT NULL").select("new.*"),
            deleted=changes.filter("old IS NOT NULL").select(
                "old.subject_id", "hadm_id"
            ),
        )
        self.progress.commit()
        return changes.selectExpr("*", "coalesce(new, old) AS shown").selectExpr(
            "hadm_id",
            "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete'"
            " ELSE 'update' END AS change_type",
            "shown.subject_id",
            "shown.prior_admissions",
            "shown.readmitted_30d",
            "shown.days_to_next_admission",
            "old.readmitted_30d AS previous_label",
        )

"""Point-in-time diagnosis features. Later stays never affect an earlier stay's row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.gold.readmission import STAY_ORDER
from wardflow.operators.joins import lookup_join
from wardflow.operators.ranking import keep_first
from wardflow.operators.sequence import hourly_slices, with_window_measures, running_sum
from wardflow.storage.intermediates import materialize

DIAGNOSIS_TABLE = "gold/diagnosis_features"
_ICD_CODE_KEY = ("icd_version", "icd_code")


def diagnosis_history(
    patients: DataFrame, admissions: DataFrame, diagnoses: DataFrame
) -> DataFrame:
    """Compute diagnosis counts, the primary code and the prior code count for each live discharge.

    Each code first occurs in exactly one of a patient's stays, so the prior code count is a running
    total of new codes, which avoids a self-join on stays.
    """
    stays = materialize(
        admissions.select("subject_id", *STAY_ORDER, "hospital_expire_flag")
    )
    codes = materialize(
        lookup_join(
            diagnoses, stays.drop("hospital_expire_flag"), ["hadm_id", "subject_id"]
        )
        .groupBy("subject_id", *STAY_ORDER, *_ICD_CODE_KEY)
        .agg(F.expr("count(*) AS mentions"), F.expr("min(seq_num) AS seq_num"))
    )
    stay_stats = codes.groupBy("hadm_id").agg(
        F.expr("sum(mentions) AS diagnosis_count"),
        F.expr("count(*) AS distinct_codes"),
        F.expr("min_by(icd_code, seq_num) AS primary_code"),
        F.expr("min_by(icd_version, seq_num) AS primary_version"),
    )
    first_occurrences = keep_first(codes, ["subject_id", *_ICD_CODE_KEY], STAY_ORDER)
    new_code_counts = first_occurrences.groupBy("hadm_id").agg(
        F.expr("count(*) AS new_codes")
    )
    enriched_stays = (
        stays.join(stay_stats, "hadm_id", "left")
        .join(new_code_counts, "hadm_id", "left")
        .fillna(0, ["diagnosis_count", "distinct_codes", "new_codes"])
    )
    history = with_window_measures(
        enriched_stays,
        ["subject_id"],
        STAY_ORDER,
        hourly_slices("admittime"),
        known=running_sum("new_codes"),
    )
    cohort = lookup_join(
        history.filter("hospital_expire_flag = 0"),
        patients.select("subject_id"),
        ["subject_id"],
        "left_semi",
    )
    return cohort.selectExpr(
        *stay_stats.columns, "known - new_codes AS prior_codes", "new_codes"
    )

"""Wide feature table with one row per discharge, for models that need more than admission features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CLINICAL_TABLE = "gold/clinical_features"


def combine_features(
    features: DataFrame,
    diagnoses: DataFrame,
    medications: DataFrame,
    lab_history: DataFrame,
    lab_trends: DataFrame,
) -> DataFrame:
    """Left-join the clinical features onto ``features`` and drop the column that leaks the label.

    Once lab trends are aggregated, every input has at most one row per stay, so the joins have no fan-out or skew.
    """
    lab_totals = lab_trends.groupBy("hadm_id").agg(
        F.expr("count(*) AS lab_tests"),
        F.expr("sum(result_count) AS lab_results"),
        F.expr("sum(abnormal_count) AS abnormal_results"),
    )
    feature_dfs = (
        diagnoses,
        medications.drop("last_order_at"),
        lab_history.select("hadm_id", "labs_30d", "abnormal_30d"),
        lab_totals,
    )
    combined = features.drop("days_to_next_admission")
    for df in feature_dfs:
        combined = combined.join(df, "hadm_id", "left").select(
            *combined.columns, *df.drop("hadm_id").columns
        )
    return combined.fillna(0, lab_totals.columns)

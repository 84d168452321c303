"""Medication features. Only orders started by the discharge cutoff are included."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.operators.joins import lookup_join

MEDICATION_TABLE = "gold/medication_features"


def medication_summary(discharges: DataFrame, prescriptions: DataFrame) -> DataFrame:
    """Compute each discharge's order count, distinct drug count and drugs still active at the cutoff."""
    orders = lookup_join(prescriptions, discharges, ["hadm_id", "subject_id"])
    drug_stats = (
        orders.filter("starttime <= prediction_cutoff")
        .groupBy("hadm_id", "drug")
        .agg(
            F.expr("count(*) AS orders"),
            F.expr(
                "bool_or(stoptime IS NULL OR stoptime > prediction_cutoff) AS running"
            ),
            F.expr("max(starttime) AS last_order_at"),
        )
    )
    stay_stats = drug_stats.groupBy("hadm_id").agg(
        F.expr("sum(orders) AS orders"),
        F.expr("count(*) AS drugs"),
        F.expr("sort_array(collect_list(drug) FILTER (WHERE running)) AS running"),
        F.expr("max(last_order_at) AS last_order_at"),
    )
    return discharges.join(stay_stats, "hadm_id", "left").selectExpr(
        "hadm_id",
        "coalesce(orders, 0) AS order_count",
        "coalesce(drugs, 0) AS distinct_drugs",
        "coalesce(running, array()) AS running_drugs",
        "last_order_at",
    )

"""Laboratory features. Only results available by the discharge cutoff are included."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.times import to_microseconds, shift_timestamp
from wardflow.operators.joins import lookup_join
from wardflow.operators.sequence import (
    hourly_slices,
    with_window_measures,
    running_max,
    running_sum,
)

TREND_TABLE = "gold/lab_features"
HISTORY_TABLE = "gold/lab_history"
LOOKBACK_PERIOD = timedelta(days=30)


def lab_trends(discharges: DataFrame, labs: DataFrame) -> DataFrame:
    """Aggregate results per stay and lab test: counts, first, last, min, max, mean and change per day."""
    stay_labs = lookup_join(
        labs.filter("valuenum IS NOT NULL"), discharges, ["hadm_id", "subject_id"]
    )
    available_labs = stay_labs.filter("known_at <= prediction_cutoff").withColumn(
        "result",
        F.expr("struct(unix_micros(charttime) AS micros, labevent_id, valuenum)"),
    )
    elapsed_days = f"(max(result).micros - min(result).micros) / {to_microseconds(timedelta(days=1))}"
    return available_labs.groupBy("hadm_id", "itemid").agg(
        F.expr("count(*) AS result_count"),
        F.expr("count_if(flag = 'abnormal') AS abnormal_count"),
        F.expr("min(result).valuenum AS first_value"),
        F.expr("max(result).valuenum AS last_value"),
        F.expr("min(valuenum) AS min_value"),
        F.expr("max(valuenum) AS max_value"),
        F.expr("avg(valuenum) AS mean_value"),
        F.expr(
            f"try_divide(max(result).valuenum - min(result).valuenum, {elapsed_days})"
            " AS change_per_day"
        ),
    )


def lab_history(discharges: DataFrame, labs: DataFrame) -> DataFrame:
    """Compute 30-day lab counts and the latest result as of each discharge, including labs outside a stay.

    Joining discharges to results by patient would be many-to-many. Instead, the start and end of
    each lookback window are added as boundary rows to the patient's result timeline, and the counts
    are the differences between the running totals at the two boundaries.
    """
    results = labs.selectExpr(
        "subject_id",
        "known_at AS time",
        "false AS is_reading",
        "labevent_id AS id",
        "if(flag = 'abnormal', 1, 0) AS abnormal",
        "0 AS sign",
    )
    lookback_windows = discharges.select(
        "subject_id",
        "hadm_id",
        "prediction_cutoff",
        shift_timestamp("prediction_cutoff", -LOOKBACK_PERIOD).alias("period_start"),
        F.expr("explode(array(-1, 1)) AS sign"),
    )
    boundaries = lookback_windows.selectExpr(
        "subject_id",
        "if(sign = 1, prediction_cutoff, period_start) AS time",
        "true AS is_reading",
        "hadm_id AS id",
        "0 AS abnormal",
        "sign",
    )
    timeline = with_window_measures(
        results.unionByName(boundaries),
        ["subject_id"],
        ["time", "is_reading", "id"],
        hourly_slices("time", 24),
        only="is_reading",
        results=running_sum("if(is_reading, 0, 1)"),
        abnormal_results=running_sum("abnormal"),
        latest=running_max("if(is_reading, NULL, struct(time, id))"),
    )
    by_discharge = timeline.groupBy(F.col("id").alias("hadm_id"), "subject_id")
    return by_discharge.agg(
        F.expr("sum(sign * results) AS labs_30d"),
        F.expr("sum(sign * abnormal_results) AS abnormal_30d"),
        F.expr("max(latest.time) FILTER (WHERE sign = 1) AS last_known_at"),
        F.expr("max(latest.id) FILTER (WHERE sign = 1) AS last_labevent_id"),
    )

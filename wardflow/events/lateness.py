"""Detect late events that a watermark would drop and route them to a side table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.times import shift_timestamp, utc_hour
from wardflow.operators.joins import lookup_join
from wardflow.operators.sequence import (
    hourly_slices,
    preceding_max,
    with_window_measures,
)
from wardflow.storage.intermediates import materialize
from wardflow.storage.lake import Lake

ARRIVAL_TABLE = "events/arrivals"
ALLOWED_LATENESS = timedelta(hours=1)


def with_lateness(
    events: DataFrame, allowed_lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Add each event's ``arrival_hour``, watermark (``horizon``) and ``seconds_late`` (null if on time).

    The watermark is the maximum event time across all earlier arrival hours, minus ``allowed_lateness``.
    """
    arrivals = events.withColumn("arrival_hour", utc_hour("received_at"))
    hourly_max = arrivals.groupBy("arrival_hour").agg(
        F.expr("max(occurred_at) AS latest")
    )
    running_max = with_window_measures(
        hourly_max,
        [],
        ["arrival_hour"],
        hourly_slices("arrival_hour", 1000),
        seen=preceding_max("latest"),
    )
    watermarks = running_max.select(
        "arrival_hour", shift_timestamp("seen", -allowed_lateness).alias("horizon")
    )
    delay_micros = "unix_micros(horizon) - unix_micros(occurred_at)"
    return lookup_join(arrivals, watermarks, ["arrival_hour"], "left").selectExpr(
        "*",
        f"if(occurred_at < horizon, ({delay_micros}) div 1000000, NULL) AS seconds_late",
    )


def route_by_lateness(
    lake: Lake, events: DataFrame, allowed_lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Overwrite the main table and the late-event side table, and return the late events."""
    arrivals = with_lateness(materialize(events), allowed_lateness)
    is_late = "seconds_late IS NOT NULL"
    return lake.replace_with_side_table(
        ARRIVAL_TABLE, arrivals, "late", is_late
    ).filter(is_late)

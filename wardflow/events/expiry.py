"""Deduplicate deliveries by event id within a time-to-live (TTL).

Whether a delivery is accepted depends on the last accepted one, so each id's deliveries must be
scanned in order. To bound the scan for hot keys, the time after the last accepted delivery is split
into TTL-sized buckets, and only the first few deliveries in each bucket are collected. The scan
stops when it would need a delivery that was not collected, and the next step resumes from there.
Nearly all ids finish in the first step.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.times import to_microseconds
from wardflow.operators.columns import compute_once, union_all
from wardflow.operators.joins import lookup_join
from wardflow.operators.ranking import top_n_per_key
from wardflow.storage.intermediates import materialize

DEDUP_TTL = timedelta(hours=24)
# Caps both the buckets per id and the deliveries per bucket collected in one step.
DELIVERIES_PER_STEP = 200


def deduplicate_with_ttl(
    deliveries: DataFrame,
    prior_state: DataFrame | None = None,
    ttl: timedelta = DEDUP_TTL,
    width: int = DELIVERIES_PER_STEP,
) -> DataFrame:
    """Drop deliveries that arrive less than ``ttl`` after the last accepted one with the same id.

    ``prior_state`` holds the ``event_id`` and ``expires_at`` of events accepted in earlier batches.
    Deliveries without an event id are always kept.
    """
    keyed = deliveries.selectExpr(
        "coalesce(event_id, string(message_id)) AS event_id",
        "unix_micros(received_at) AS time",
        "message_id",
        "struct(*) AS delivery",
    )
    if prior_state is None:
        pending = keyed.selectExpr("*", "bigint(NULL) AS free_at")
    else:
        expiry_times = prior_state.selectExpr(
            "event_id", "unix_micros(expires_at) AS free_at"
        )
        pending = lookup_join(keyed, expiry_times, ["event_id"], "left")
    step_results = []
    while True:
        step_results.append(
            materialize(_run_dedup_step(pending, to_microseconds(ttl), width))
        )
        unfinished_ids = step_results[-1].filter("halted").select("event_id", "free_at")
        if unfinished_ids.isEmpty():
            return union_all(step_results).selectExpr("inline(passed)")
        pending = lookup_join(keyed, materialize(unfinished_ids), ["event_id"])


def _run_dedup_step(pending: DataFrame, ttl_micros: int, width: int) -> DataFrame:
    """Return each id's accepted deliveries, its TTL expiry and whether the scan stopped early."""
    bucket_number = f"(time - free_at) div {ttl_micros} + 1"
    bucketed = pending.filter("free_at IS NULL OR time >= free_at").selectExpr(
        "*",
        f"if({bucket_number} < {width}, free_at + ({bucket_number}) * {ttl_micros}, {2**63 - 1}) AS period_end",
    )
    grouped = (
        top_n_per_key(
            bucketed,
            ["event_id", "period_end"],
            ["time", "message_id"],
            width,
            rank="number",
        )
        .groupBy("event_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(period_end, number, time, delivery))) AS rows"
            )
        )
    )
    next_expiry = f"if(row.time >= walk.free_at, row.time + {ttl_micros}, walk.free_at)"
    scan = F.expr(
        "aggregate(rows,"
        " struct(slice(rows.delivery, 1, 0) AS passed, rows[0].time AS free_at, false AS halted),"
        " (walk, row) -> if(walk.halted, walk, struct("
        " if(row.time >= walk.free_at, array_append(walk.passed, row.delivery), walk.passed)"
        f" AS passed, {next_expiry} AS free_at,"
        f" row.number = {width} AND {next_expiry} < row.period_end AS halted)))"
    )
    return compute_once(grouped, walk=scan).select("event_id", "walk.*")

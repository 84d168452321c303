"""Compare the skew-resistant operators with standard windows, joins and loops."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    collect_by_key,
    get_executed_plan,
    records,
    override_spark_conf,
)
from wardflow.operators import sequence
from wardflow.operators.chains import follow_links
from wardflow.operators.copies import collapse_duplicates, find_duplicate_keys
from wardflow.operators.fingerprint import fingerprint
from wardflow.operators.joins import lookup_join
from wardflow.operators.membership import bloom_might_contain, bloom_semi_join
from wardflow.operators.ranking import keep_latest
from wardflow.operators.rules import failed_rules, first_failed_rule
from wardflow.session import create_literal_df

AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


def make_skewed_df(spark, num_rows=3000):
    """Build a DataFrame in which a third of the rows have key 0 and a sixth have a null key."""
    return spark.range(0, num_rows, 1, 8).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id % 97 + 1 END AS key",
        "nullif(id * 7 % 11, 5) AS time",
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_window_measures_match_native_window_functions(spark, both_plans, keys):
    df = make_skewed_df(spark)
    actual_df = sequence.with_window_measures(
        df,
        keys,
        ["time", "id"],
        "time DIV 3",
        number=sequence.group_row_number(),
        total=sequence.group_total("id"),
        added=sequence.running_sum("id"),
        most=sequence.running_max("if(id % 50 = 0, id, NULL)"),
        earlier=sequence.preceding_max("id"),
        after=sequence.lead_value("id"),
        before=sequence.lag_value("id"),
    )
    partition_clause = "PARTITION BY key" if keys else ""
    window = f"{partition_clause} ORDER BY time, id"
    expected_df = df.selectExpr(
        "*",
        f"row_number() OVER ({window}) AS number",
        f"sum(id) OVER ({partition_clause}) AS total",
        f"sum(id) OVER ({window}) AS added",
        f"max(if(id % 50 = 0, id, NULL)) OVER ({window}) AS most",
        f"max(id) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier",
        f"lead(id) OVER ({window}) AS after",
        f"lag(id) OVER ({window}) AS before",
    )
    assert_same_rows(actual_df, expected_df)


def test_row_numbering_spreads_hot_key_across_partitions(spark, large_plans):
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = sequence.with_window_measures(
            make_skewed_df(spark),
            ["key"],
            ["id"],
            "id DIV 75",
            number=sequence.group_row_number(),
        )
        partition_counts_df = numbered_df.groupBy("key", F.spark_partition_id()).agg(
            F.count("number").alias("rows")
        )
        hot_key_counts = [
            row["rows"] for row in records(partition_counts_df) if row["key"] == 0
        ]
    assert sum(hot_key_counts) == 1000
    assert max(hot_key_counts) < 400


def test_window_measures_are_evaluated_lazily(spark):
    unreadable_df = spark.range(10**15).selectExpr(
        "id", "raise_error('read') IS NULL AS key"
    )
    assert (
        sequence.with_window_measures(
            unreadable_df, ["key"], ["id"], "id DIV 9", n=sequence.group_row_number()
        ).columns[-1]
        == "n"
    )


def join_latest_per_key(df):
    latest_df = keep_latest(df, ["key"], ["id"]).selectExpr("key", "id AS newest")
    return (
        lookup_join(df, latest_df, ["key"], "left")
        .groupBy("key")
        .agg(F.sum("id"), F.max("newest"))
    )


def test_lookup_join_uses_skew_join_for_large_table(spark, large_plans):
    with override_spark_conf(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        joined_df = join_latest_per_key(make_skewed_df(spark, 30_000))
        plan = get_executed_plan(joined_df)
    assert "skew=true" in plan
    assert "Broadcast" not in plan
    assert collect_by_key(joined_df, "key", "max(newest)")[None] is None


def test_lookup_join_uses_skew_join_in_micro_batch(spark, lake, large_plans):
    source_df = lake.write("landed", make_skewed_df(spark, 30_000))
    plans = []
    with override_spark_conf(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        stream_df = spark.readStream.schema(source_df.schema).parquet(
            lake.path("landed")
        )
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, _: plans.append(
                get_executed_plan(join_latest_per_key(batch_df))
            )
        )
        writer.trigger(availableNow=True).start(
            checkpointLocation=lake.path("checkpoint")
        ).awaitTermination()
    assert "skew=true" in plans[0]


def test_bloom_filters_have_no_false_negatives_and_few_false_positives(
    spark, large_plans
):
    df = spark.range(20_000)
    keys_df = spark.range(0, 20_000, 20)
    for filtered_df in (
        df.filter(bloom_might_contain(F.col("id"), keys_df)),
        bloom_semi_join(df, F.col("id"), keys_df),
    ):
        matched_ids = set(collect_by_key(filtered_df, "id"))
        assert matched_ids >= set(range(0, 20_000, 20))
        assert len(matched_ids) < 1000 + 0.03 * 19_000
        assert "SortMergeJoin" not in get_executed_plan(filtered_df)


def test_lookup_join_matches_int_and_bigint_keys(spark, both_plans):
    int_key_df = spark.range(3).selectExpr("int(id) AS id", "id * 10 AS value")
    assert collect_by_key(
        lookup_join(spark.range(5), int_key_df, ["id"]), "id", "value"
    ) == {0: 0, 1: 10, 2: 20}


def test_deduplication_drops_old_versions_before_shuffle(spark):
    assert "row_number(), 1, Partial" in get_executed_plan(
        keep_latest(make_skewed_df(spark), ["key"], ["id"])
    )


@pytest.mark.parametrize("limit", [1, 5, 7, 20])
def test_follow_links_matches_iterative_traversal(spark, limit):
    rng = random.Random(limit)
    successors = {node: rng.choice([None, *range(30)]) for node in range(30)}
    rows = (
        {"node": n, "is_start": n % 2 == 0, "step": n, "next": next_node}
        for n, next_node in successors.items()
    )
    links_df = create_literal_df(
        spark, rows, "node int, is_start boolean, step int, next int"
    )

    def traverse(node):
        path = []
        while node is not None and len(path) < limit:
            path.append(node)
            node = successors[node]
        return path

    assert collect_by_key(follow_links(links_df, limit), "node", "path") == {
        n: traverse(n) for n in range(0, 30, 2)
    }


def test_collapse_duplicates_requires_nulls_in_same_columns(spark):
    values = [
        (1, "x", None),
        (1, "x", None),
        (2, "x", None),
        (2, None, "x"),
        (3, "", None),
        (3, None, None),
    ]
    df = create_literal_df(
        spark,
        (dict(zip("kab", row, strict=True)) for row in values),
        "k int, a string, b string",
    )
    assert records(collapse_duplicates(df, find_duplicate_keys(df, ["k"]))) == [
        {"k": 1, "a": "x", "b": None, "copies": 2}
    ]


def test_rule_fails_when_condition_is_null(spark):
    rules = {"small": "x < 5", "even": F.col("x") % 2 == 0}
    df = create_literal_df(spark, ({"x": x} for x in (2, 7, None)), "x int")
    results_df = df.select("x", F.struct(failed_rules(rules), first_failed_rule(rules)))
    assert dict(results_df.collect()) == {
        2: ([], None),
        **dict.fromkeys([7, None], (["even", "small"], "small")),
    }


def test_fingerprint_depends_only_on_content(spark):
    def compute_digest(values, num_partitions=1):
        df = create_literal_df(
            spark, ({"n": n, "text": text} for n, text in values), "n int, text string"
        )
        return fingerprint(df.repartition(num_partitions)).first().fingerprint

    base = [(1, "a"), (2, None)]
    variants = [
        [],
        base * 2,
        base * 3,
        [(2, "a"), (1, None)],
        [(1, "a"), (2, "")],
        [(1, "A"), (2, None)],
    ]
    digests = [compute_digest(values) for values in (base, *variants)]
    assert compute_digest(base[::-1], num_partitions=3) == digests[0]
    assert len(set(digests)) == len(digests)
    assert {len(digest) for digest in digests} == {64}

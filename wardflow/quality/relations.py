"""Join cardinality and referential integrity checks. Rows are aggregated by key before joining."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.operators.columns import union_all
from wardflow.operators.joins import lookup_join
from wardflow.operators.rules import first_failed_rule
from wardflow.quality.keys import log_results, build_rule_results
from wardflow.session import create_literal_df
from wardflow.storage.lake import Lake

REFERENTIAL_CHECKS_TABLE = "audit/referential_checks"
_REFERENTIAL_RULES = {
    "null_subject": "subject_id IS NOT NULL",
    "unknown_patient": "is_patient",
    "no_stay": "hadm_id IS NOT NULL",
    "unknown_stay": "owner IS NOT NULL",
    "wrong_patient": "owner = subject_id",
}


def find_duplicate_parent_keys(
    relation: str,
    child_df: DataFrame,
    parent_df: DataFrame,
    join_key: str,
    strict: bool = False,
) -> DataFrame:
    """Return the keys that violate a many-to-one relationship and the number of extra rows a join would produce.

    In strict mode, raise ``ValueError`` if any such key exists.
    """

    def count_by_key(df: DataFrame, count_column: str) -> DataFrame:
        keys = df.selectExpr(f"{join_key} AS key_value").dropna()
        return keys.groupBy("key_value").agg(F.expr(f"count(*) AS {count_column}"))

    duplicate_keys = count_by_key(parent_df, "parent_rows").filter("parent_rows > 1")
    if strict and not duplicate_keys.isEmpty():
        raise ValueError(
            f"{relation} is not many-to-one: {join_key} is repeated in the parent table"
        )
    joined_df = duplicate_keys.join(
        count_by_key(child_df, "child_rows"), "key_value", "left"
    ).fillna(0)
    return joined_df.select(
        F.lit(relation).alias("relation"),
        "key_value",
        "parent_rows",
        "child_rows",
        F.expr("child_rows * (parent_rows - 1) AS surplus_rows"),
    )


def classify_references(
    child_tables: Mapping[str, DataFrame], patients: DataFrame, admissions: DataFrame
) -> DataFrame:
    """For each child table, count the rows that match a Silver admission and the unmatched rows by reason."""
    foreign_keys = union_all(
        df.select(F.lit(name).alias("dataset"), "subject_id", "hadm_id")
        for name, df in child_tables.items()
    )
    key_counts = foreign_keys.groupBy(*foreign_keys.columns).agg(
        F.expr("count(*) AS records")
    )
    patient_keys = patients.selectExpr("subject_id", "true AS is_patient")
    admission_keys = admissions.selectExpr("hadm_id", "subject_id AS owner")
    key_counts = lookup_join(
        lookup_join(key_counts, patient_keys, ["subject_id"], "left"),
        admission_keys,
        ["hadm_id"],
        "left",
    )
    classified_df = key_counts.select(
        "dataset",
        "records",
        F.coalesce(first_failed_rule(_REFERENTIAL_RULES), F.lit("linked")).alias(
            "link"
        ),
    )
    # Add a zero-count row per table so that empty tables still appear in the report.
    placeholders = create_literal_df(
        patients.sparkSession,
        ({"dataset": name, "records": 0} for name in child_tables),
        "dataset string, records bigint, link string",
    )
    return (
        classified_df.unionByName(placeholders)
        .groupBy("dataset")
        .agg(
            F.expr("sum(records) AS records_checked"),
            *(
                F.expr(f"sum(if(link = '{name}', records, 0)) AS {name}")
                for name in (*_REFERENTIAL_RULES, "linked")
            ),
        )
    )


def check_referential_integrity(
    lake: Lake,
    child_tables: Mapping[str, DataFrame],
    patients: DataFrame,
    admissions: DataFrame,
    run_id: str,
) -> DataFrame:
    """Save and return the referential integrity counts, and append them to the data-quality log."""
    reference_counts = lake.replace(
        REFERENTIAL_CHECKS_TABLE,
        classify_references(child_tables, patients, admissions),
    )
    log_results(lake, _build_referential_rule_results(reference_counts, run_id), run_id)
    return reference_counts


def _build_referential_rule_results(
    reference_counts: DataFrame, run_id: str
) -> DataFrame:
    """Convert the counts to warning-level rule results. A null ``hadm_id`` is normal and not a violation."""
    rule_counts = reference_counts.selectExpr(
        "'bronze' AS layer",
        "dataset",
        "records_checked",
        "stack(3, 'KNOWN_PATIENT(subject_id)', null_subject + unknown_patient,"
        " 'KNOWN_STAY(hadm_id)', unknown_stay,"
        " 'OWN_STAY(subject_id,hadm_id)', wrong_patient) AS (rule, records_failed)",
    )
    return build_rule_results(rule_counts, "WARNING", run_id)

"""Tests for dataset splits, model training, model selection and scoring."""

from __future__ import annotations

import json
import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark import cloudpickle
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tests.exact_model import ReferenceModel, average_precision, best_threshold
from tests.rows import make_scoring_request
from tests.support import collect_by_key, records, run_sql, table
from wardflow.definitions import expand_sql, sql_definition
from wardflow.gold.readmission import FEATURE_TABLE
from wardflow.layers import Layers
from wardflow.model import queries
from wardflow.model.custom import score_with_saved_model
from wardflow.model.preprocessing import MODEL_FEATURES, Preprocessing, count_patterns
from wardflow.model.requests import RequestAudit, validate_requests
from wardflow.model.scoring import (
    process_scoring_requests,
    risk_score_table,
    score_discharges,
)
from wardflow.model.splits import (
    split_at_random,
    split_by_time,
    summarise_splits,
    with_split,
)
from wardflow.model.store import load_model
from wardflow.model.training import C_VALUES, train_model, train_with_temporal_split
from wardflow.quality.gate import publish_table
from wardflow.storage.audit import MODEL_RUNS, read_records, read_runs
from wardflow.storage.lake import Lake
from wardflow.streaming.queries import prediction_request_stream


@pytest.fixture(scope="module")
def cohort(small_dir):
    cohort_sql = "-- uses: temporal_split\nFROM readmission_features JOIN temporal_split USING (subject_id)\n"
    return run_sql(small_dir, expand_sql(cohort_sql)).to_pandas()


@pytest.fixture(scope="module")
def exact(cohort):
    return ReferenceModel(cohort[cohort["split"] == "train"], 1.0)


@pytest.fixture(scope="module")
def trained(spark, small_dir):
    lake = Lake.scratch(spark)
    publish_table(lake, FEATURE_TABLE, Layers(spark, small_dir).features, "hadm_id")
    return lake, train_model(lake)


def get_labels_and_scores(model: ReferenceModel, cohort, split: str):
    split_pdf = cohort[cohort["split"] == split]
    return split_pdf["readmitted_30d"].to_numpy(), model.predict(split_pdf)


def test_random_splits_have_exact_sizes_and_depend_only_on_seed(spark, both_plans):
    features_df = spark.range(480).selectExpr(
        "id % 240 AS subject_id", "int(id < 30) AS readmitted_30d"
    )
    assignment = collect_by_key(split_at_random(features_df), "subject_id", "split")
    sizes = Counter(
        (subject_id < 30, split) for subject_id, split in assignment.items()
    )
    assert [sizes[True, name] for name in ("train", "validation", "test")] == [22, 4, 4]
    assert [sizes[False, name] for name in ("train", "validation", "test")] == [
        146,
        32,
        32,
    ]
    assert (
        collect_by_key(
            split_at_random(features_df.repartition(3)), "subject_id", "split"
        )
        == assignment
    )
    assert (
        collect_by_key(split_at_random(features_df, seed=1), "subject_id", "split")
        != assignment
    )


def test_split_summary_detects_patient_overlap_and_empty_splits(spark):
    features_df = spark.range(3).selectExpr(
        "id div 2 AS subject_id", "int(id > 0) AS readmitted_30d"
    )
    assignment_df = spark.sql(
        "VALUES (0, 'train'), (1, 'train'), (1, 'test') AS given (subject_id, split)"
    )
    assert sorted(summarise_splits(features_df, assignment_df).collect()) == [
        ("test", 1, 1, 1, 1, 1, False),
        ("train", 2, 2, 1, 3, 2, True),
        ("validation", 0, 0, 0, 0, 0, False),
    ]


def test_stored_split_covers_cohort(spark, small_dir, cohort):
    patients_by_split = (
        queries.patient_split(spark, small_dir).toPandas().groupby("split")
    )
    summary_pdf = (
        queries.split_summary(spark, small_dir)
        .toPandas()
        .set_index("split")
        .sort_index()
    )
    assert summary_pdf["patients"].sum() == cohort["subject_id"].nunique()
    assert summary_pdf["positives"].sum() == cohort["readmitted_30d"].sum()
    assert list(summary_pdf["row_count"]) == list(patients_by_split["admissions"].sum())
    assert list(summary_pdf["positive_patients"]) == list(
        patients_by_split["patient_label"].sum()
    )


def test_preprocessing_fits_on_train_split_and_ignores_unseen_categories(spark):
    requests = [
        make_scoring_request(1, age_at_admission=1.0, gender="M", insurance=None),
        make_scoring_request(2, age_at_admission=2.0, gender="", insurance=None),
        make_scoring_request(3, age_at_admission=3.0, gender=None, insurance=None),
        make_scoring_request(
            4, age_at_admission=10.0, gender='it\'s \\ "odd"', insurance=None
        ),
        make_scoring_request(5, age_at_admission=None, gender="X", admission_type=None),
    ]
    cohort_df = table(spark, "scoring_requests", requests).selectExpr(
        "*", "if(request_id < 5, 'train', 'test') AS split", "0 AS readmitted_30d"
    )
    preprocessing = Preprocessing.learn(count_patterns(cohort_df))
    age, length_of_stay, _, gender, _, insurance = preprocessing.constants.values()
    assert (age.median, age.mean, age.scale, length_of_stay.scale) == pytest.approx(
        (2.5, 4, math.sqrt(12.5), 1)
    )
    assert (gender.null_values, gender.fill_text, gender.categories) == (
        1,
        "",
        ["", "M", 'it\'s \\ "odd"'],
    )
    assert (insurance.fill_text, insurance.categories) == (None, [])
    transformed = collect_by_key(preprocessing.apply(cohort_df), "request_id")
    assert transformed[4]["indicators"][0] == 'gender=it\'s \\ "odd"'
    assert transformed[5]["indicators"] == ["admission_type=EMERGENCY WARD"]
    assert transformed[5]["age_scaled"] == pytest.approx(-1.5 / math.sqrt(12.5))


def test_long_category_name_preserves_all_indicators_and_coefficients(
    spark, lake, tiny_dir
):
    long_category = F.expr("if(hadm_id % 5 = 0, repeat('x', 60000), insurance)")
    features_df = Layers(spark, tiny_dir).stored_features.withColumn(
        "insurance", long_category
    )
    train_with_temporal_split(lake, features_df)
    model = load_model(lake)
    scored_pdf = model.score(
        with_split(features_df, split_by_time(features_df))
    ).toPandas()
    reference_model = ReferenceModel(scored_pdf[scored_pdf["split"] == "train"], 1.0)
    assert (
        {"intercept", *model.coefficients}
        == set(reference_model.inputs)
        > {"insurance=" + "x" * 60_000}
    )
    assert scored_pdf["risk_probability"].to_numpy() == pytest.approx(
        reference_model.predict(scored_pdf), abs=1e-3
    )


def test_preprocessing_handles_high_cardinality_categories(spark):
    constant_exprs = (
        *(f"1 AS {name}" for name in MODEL_FEATURES[:3]),
        *(f"'x' AS {name}" for name in MODEL_FEATURES[3:5]),
    )
    features_df = spark.range(100_001).selectExpr(
        *constant_exprs, "string(id) AS insurance"
    )
    train_df = features_df.selectExpr("*", "'train' AS split", "0 AS readmitted_30d")
    assert len(Preprocessing.learn(count_patterns(train_df)).indicators) == 100_003


def test_backtest_matches_reference_model_trained_on_prior_years(
    spark, small_dir, cohort
):
    cutoff_dates = cohort["prediction_cutoff"].dt.tz_localize(None).dt.floor("D")
    report = collect_by_key(queries.readmission_backtest(spark, small_dir), "test_year")
    assert set(report) == set(cutoff_dates.dt.year)
    for year, row in report.items():
        train_pdf = cohort[
            cutoff_dates <= pd.Timestamp(year, 1, 1) - pd.Timedelta(days=31)
        ]
        test_pdf = cohort[
            (cutoff_dates.dt.year == year)
            & ~cohort["subject_id"].isin(train_pdf["subject_id"])
        ]
        labels = test_pdf["readmitted_30d"].to_numpy()
        metrics = [None] * 4
        if len(train_pdf) and len(test_pdf):
            scores = ReferenceModel(train_pdf, 1.0).predict(test_pdf)
            pairwise_diffs = scores[labels == 1][:, None] - scores[labels == 0]
            aucs = (
                (
                    average_precision(labels, scores),
                    np.mean(np.sign(pairwise_diffs) + 1) / 2,
                )
                if pairwise_diffs.size
                else (0, None)
            )
            metrics = [scores.mean(), np.mean((scores - labels) ** 2), *aucs]
        fold_summary = [
            year,
            len(train_pdf),
            train_pdf["readmitted_30d"].sum(),
            len(test_pdf),
            labels.sum(),
        ]
        assert list(row.values()) == pytest.approx([*fold_summary, *metrics], abs=2e-3)


def test_approx_quantiles_are_within_rank_tolerance(spark, small_dir, cohort):
    estimates = records(queries.approx_feature_quantiles(spark, small_dir))
    assert len(estimates) == 30
    for row in estimates:
        values = cohort.loc[
            cohort["readmitted_30d"] == row["readmitted_30d"], row["feature"]
        ]
        assert row["row_count"] == len(values)
        assert (values <= row["estimate"]).sum() >= (
            row["percent"] / 100 - 0.001
        ) * len(values) - 1
        assert (values < row["estimate"]).sum() <= (row["percent"] / 100 + 0.001) * len(
            values
        ) + 1


def test_logistic_fit_converges_to_reference_optimum(spark, small_dir, exact):
    terms = collect_by_key(queries.logistic_fit(spark, small_dir), "term")
    assert {name: row["train_rows"] for name, row in terms.items()} == (
        exact.inputs != 0
    ).sum().to_dict()
    coefficients = np.array([terms[name]["coefficient"] for name in exact.inputs])
    assert exact.objective(coefficients) == pytest.approx(
        exact.objective(exact.coefficients), rel=1e-7
    )


def test_candidates_are_evaluated_on_validation_split(
    spark, small_dir, cohort, large_plans
):
    candidates = records(queries.model_selection(spark, small_dir))
    assert [(row["candidate"], row["c_value"]) for row in candidates] == [
        (1, 0.1),
        (2, 1.0),
        (3, 10.0),
    ]
    for row in candidates:
        model = ReferenceModel(cohort[cohort["split"] == "train"], row["c_value"])
        labels, scores = get_labels_and_scores(model, cohort, "validation")
        assert (row["validation_rows"], row["validation_positives"]) == (
            len(labels),
            labels.sum(),
        )
        assert row["validation_pr_auc"] == pytest.approx(
            average_precision(labels, scores), abs=1e-3
        )
        assert row["threshold"] == best_threshold(labels, scores)
    best = max(candidates, key=lambda row: row["validation_pr_auc"])
    assert [row for row in candidates if row["selected"]] == [best]


def test_training_persists_selected_model_and_test_metrics(trained):
    lake, run = trained
    scored_pdf = run.model.score(run.cohort).toPandas()
    models = [
        ReferenceModel(scored_pdf[scored_pdf["split"] == "train"], c_value)
        for c_value in C_VALUES
    ]
    best = max(
        models,
        key=lambda model: average_precision(
            *get_labels_and_scores(model, scored_pdf, "validation")
        ),
    )
    assert (run.model.c_value, run.model.threshold) == (
        best.c_value,
        best_threshold(*get_labels_and_scores(best, scored_pdf, "validation")),
    )
    assert scored_pdf["risk_probability"].to_numpy() == pytest.approx(
        best.predict(scored_pdf), abs=1e-3
    )

    labels, scores = get_labels_and_scores(best, scored_pdf, "test")
    metrics = run.report["test_metrics"]
    assert metrics["pr_auc"] == pytest.approx(
        average_precision(labels, scores), abs=1e-3
    )
    assert metrics["true_positives"] == labels[scores >= run.model.threshold].sum()
    assert metrics["roc_auc"] > 0.55
    assert run.report["splits"]["test"]["rows"] == len(labels)
    assert scored_pdf.groupby("subject_id")["split"].nunique().max() == 1
    assert load_model(lake) == run.model
    assert set(collect_by_key(read_records(lake, MODEL_RUNS), "external_id")) == {
        run.model.run_id
    }
    assert not any("days_to_next" in term for term in run.model.coefficients)


def test_training_is_reproducible(spark, small_dir, trained):
    first_report = trained[1].report
    (second_report,) = records(queries.model_training_report(spark, small_dir))
    assert second_report["run_id"] != first_report["run_id"]
    assert second_report["data_fingerprint"] == first_report["data_fingerprint"]
    assert second_report["test_rows"] == first_report["splits"]["test"]["rows"]
    assert {
        name: second_report[name] for name in first_report["test_metrics"]
    } == pytest.approx(first_report["test_metrics"])


def test_training_handles_patient_key_skew(spark, skewed_dir):
    scores_pdf = queries.train_readmission_model(spark, skewed_dir).toPandas()
    joined_pdf = (
        run_sql(skewed_dir, sql_definition("readmission_features"))
        .to_pandas()
        .merge(scores_pdf)
    )
    model = ReferenceModel(
        joined_pdf[joined_pdf["split"] == "train"], joined_pdf["selected_c"][0]
    )
    assert len(joined_pdf) == len(scores_pdf)
    assert joined_pdf["risk_probability"].to_numpy() == pytest.approx(
        model.predict(joined_pdf), abs=1e-3
    )


def test_training_rejects_single_class_cohort(spark, lake, tiny_dir):
    features_df = Layers(spark, tiny_dir).features.withColumn(
        "readmitted_30d", F.lit(0)
    )
    publish_table(lake, FEATURE_TABLE, features_df, "hadm_id")
    with pytest.raises(ValueError, match="both outcome classes"):
        train_model(lake)
    assert read_runs(lake).first().status == "FAILED"
    with pytest.raises(FileNotFoundError, match="metadata.json"):
        load_model(lake)


def test_request_scores_match_reference_model(spark, small_dir, exact, cohort):
    valid_requests_sql = "-- uses: scoring_request_check\nFROM scoring_requests NATURAL JOIN scoring_request_check WHERE valid\n"
    requests_pdf = (
        run_sql(small_dir, expand_sql(valid_requests_sql))
        .to_pandas()
        .sort_values("request_id")
    )
    scores_pdf = (
        queries.score_requests(spark, small_dir).toPandas().sort_values("request_id")
    )
    assert list(scores_pdf["request_id"]) == list(requests_pdf["request_id"])
    assert scores_pdf["risk_probability"].to_numpy() == pytest.approx(
        exact.predict(requests_pdf), abs=2e-3
    )
    assert set(scores_pdf["threshold"]) == {
        best_threshold(*get_labels_and_scores(exact, cohort, "validation"))
    }
    assert (
        (scores_pdf["risk_level"] == "high")
        == (scores_pdf["risk_probability"] >= scores_pdf["threshold"])
    ).all()


def test_streaming_request_scores_match_reference_model(spark, small_dir, exact):
    events_pdf = run_sql(small_dir, sql_definition("event_consumer_stream")).to_pandas()
    requests_pdf = events_pdf[events_pdf["event_type"] == "prediction.requested"][
        ["message_id", "payload"]
    ]
    results_pdf = prediction_request_stream(spark, small_dir).toPandas()
    assert sorted(results_pdf["message_id"]) == sorted(requests_pdf["message_id"])
    scored_pdf = results_pdf[results_pdf["scored"]].merge(requests_pdf)
    features_pdf = scored_pdf.assign(
        **{
            name: [json.loads(payload)[name] for payload in scored_pdf["payload"]]
            for name in MODEL_FEATURES
        }
    )
    assert len(scored_pdf) > 0.8 * len(results_pdf)
    assert scored_pdf["risk_probability"].to_numpy() == pytest.approx(
        exact.predict(features_pdf), abs=2e-3
    )


def test_explanation_contributions_sum_to_log_odds(spark, small_dir, exact, cohort):
    scores = collect_by_key(queries.score_cohort(spark, small_dir), "encounter_id")
    assert len(scores) == len(cohort)
    for hadm_id, probability in zip(
        cohort["hadm_id"], exact.predict(cohort), strict=True
    ):
        contributions = json.loads(scores[hadm_id]["explanation"])
        assert list(contributions) == ["intercept", *MODEL_FEATURES]
        assert scores[hadm_id]["risk_probability"] == pytest.approx(
            1 / (1 + math.exp(-sum(contributions.values())))
        )
        assert scores[hadm_id]["risk_probability"] == pytest.approx(
            probability, abs=2e-3
        )


def test_scoring_is_idempotent_and_quarantines_invalid_requests(spark, trained):
    lake, _ = trained
    features_df = lake.read(FEATURE_TABLE)
    score_discharges(lake, features_df)
    score_discharges(lake, features_df)
    assert risk_score_table(lake).read().count() == features_df.count()
    requests_df = table(
        spark,
        "scoring_requests",
        [make_scoring_request(1), make_scoring_request(2, gender="")],
    )
    assert set(
        collect_by_key(process_scoring_requests(lake, requests_df), "request_id")
    ) == {1}
    assert collect_by_key(
        lake.read("quarantine/scoring_requests"), "request_id", "reasons"
    ) == {2: ["gender"]}


def test_request_validation_reports_all_invalid_fields(spark):
    requests = [
        make_scoring_request(
            1,
            age_at_admission=120.0,
            length_of_stay_days=0.5,
            gender="🙂" * 20,
            insurance=" ",
        ),
        make_scoring_request(
            2, age_at_admission=math.nan, prior_admissions=1.5, insurance=None
        ),
        make_scoring_request(3, length_of_stay_days=math.inf, admission_type="x" * 101),
    ]
    assert collect_by_key(
        validate_requests(table(spark, "scoring_requests", requests)),
        "request_id",
        "reasons",
    ) == {
        1: [],
        2: ["age_at_admission", "insurance", "prior_admissions"],
        3: ["admission_type", "length_of_stay_days"],
    }


def test_audit_log_is_append_only_and_deduplicated(spark, lake):
    first_batch = [
        make_scoring_request(1),
        make_scoring_request(2, external_id=""),
        make_scoring_request(3, external_id="call-1"),
    ]
    second_batch = [
        make_scoring_request(4, external_id="call-1"),
        make_scoring_request(5, external_id="CALL-1"),
    ]
    for batch in (first_batch, second_batch, first_batch):
        RequestAudit(lake).append(table(spark, "scoring_requests", batch))
    assert collect_by_key(
        RequestAudit(lake).log.read(), "external_id", "request_id"
    ) == {"call-1": 1, "CALL-1": 5}
    assert set(collect_by_key(RequestAudit(lake).set_aside.read(), "request_id")) == {2}


def test_custom_pickled_model_receives_only_model_features(spark, lake):
    class AgeOnlyModel:
        def predict_proba(self, features_pdf):
            if tuple(features_pdf.columns) != MODEL_FEATURES:
                raise KeyError(features_pdf.columns)
            return [
                (1 - age / 100, age / 100) for age in features_pdf["age_at_admission"]
            ]

    def score_ages(*ages):
        requests = (
            make_scoring_request(i, age_at_admission=age) for i, age in enumerate(ages)
        )
        scores_df = score_with_saved_model(
            table(spark, "scoring_requests", requests), lake.path("model.pkl")
        )
        return sorted(scores_df.select("risk_probability", "risk_level").collect())

    with pytest.raises(FileNotFoundError):
        score_ages(20.0)
    lake.files.write_bytes(lake.path("model.pkl"), cloudpickle.dumps(AgeOnlyModel()))
    assert score_ages(20.0, 50.0, -1.0) == [(0.2, "lower"), (0.5, "high")]
    with pytest.raises(Exception, match="not a probability"):
        score_ages(110.0)


def test_scores_requests_with_custom_mllib_model(spark, lake):
    requests_df = table(
        spark,
        "scoring_requests",
        (make_scoring_request(i, age_at_admission=20.0 * i) for i in range(4)),
    )
    stages = [
        VectorAssembler(inputCols=["age_at_admission"], outputCol="features"),
        LogisticRegression(maxIter=3),
    ]
    Pipeline(stages=stages).fit(
        requests_df.selectExpr("*", "request_id div 2 AS label")
    ).save(lake.path("model"))
    risk_levels = collect_by_key(
        score_with_saved_model(requests_df, lake.path("model")),
        "request_id",
        "risk_level",
    )
    assert risk_levels == {0: "lower", 1: "lower", 2: "high", 3: "high"}

"""Tests for the additive model on synthetic data and the quality classifier on held-out documents."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_by_key
from wardflow.llm.additive_model import BoostingParams, fit_additive_model
from wardflow.llm.quality import fit_quality_model, keep_good_documents, quality_score
from wardflow.llm.queries import quality_scores
from wardflow.llm.store import load_quality_model, save_quality_model
from wardflow.llm.tables import read_corpus_table
from wardflow.llm.text_signals import SIGNALS, text_signals
from wardflow.session import create_literal_df


def make_labels_df(spark, pairs):
    return create_literal_df(
        spark,
        ({"doc_id": doc_id, "quality": label} for doc_id, label in pairs),
        "doc_id long, quality int",
    )


def generate_quality_samples(seed, count):
    """Generate texts with clean prose at odd indices and synthetic junk at even indices."""
    rng = random.Random(seed)
    texts = [generate_prose(rng, rng.randint(20, 200)) for _ in range(count)]
    return [
        text if i % 2 else text.replace(" ", rng.choice(["$$$ ", " | ", "!! "]))
        for i, text in enumerate(texts)
    ]


def test_learns_interaction_only_with_pairwise_term():
    features = np.random.default_rng(0).uniform(-1, 1, (4000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)

    def fit_and_evaluate(num_pairs):
        model = fit_additive_model(
            features[:3000], labels[:3000], BoostingParams(pairs=num_pairs)
        )
        return model, np.mean(
            (model.probabilities(features[3000:]) > 0.5) == labels[3000:]
        )

    (_, baseline_accuracy), (model, accuracy) = fit_and_evaluate(0), fit_and_evaluate(1)
    assert list(model.tables) == [(0,), (1,), (2,), (3,), (1, 3)]
    assert baseline_accuracy < 0.6 and accuracy > 0.95


def test_probabilities_fit_nonlinear_effect():
    rng = np.random.default_rng(1)
    features = np.column_stack([rng.uniform(-3, 3, 20_000), np.ones(20_000)])
    true_probs = 1 / (1 + np.exp(-2 * np.cos(features[:, 0])))
    model = fit_additive_model(features, (rng.random(20_000) < true_probs).astype(int))
    assert np.abs(model.probabilities(features) - true_probs).mean() < 0.025


def test_signals_are_finite_and_independent_of_batching():
    texts = [
        "Go go go 42!\n\nGo go go 42!",
        "42! x",
        *(text or "" for text in EDGE_CASE_TEXTS),
    ]
    batch_signals = text_signals(pa.array(texts))
    assert np.isfinite(batch_signals).all()
    assert (
        batch_signals == np.vstack([text_signals(pa.array([text])) for text in texts])
    ).all()
    signals_by_name = dict(zip(SIGNALS, batch_signals[0], strict=True))
    expected = {
        "capital_share": 1 / 6,
        "echo_share": 0.25,
        "repeated_word_share": 5 / 8,
        "repeated_line_share": 0.5,
    }
    assert {name: signals_by_name[name] for name in expected} == pytest.approx(expected)


def test_ignores_invalid_labels_and_scores_full_text(spark):
    train_df = with_conflicting_columns(
        documents(spark, generate_quality_samples(1, 120))
    )
    pairs = [(i, i % 2) for i in range(120)] * 2 + [
        (None, 1),
        (1, None),
        (3, 7),
        (999, 0),
    ]
    model = fit_quality_model(
        train_df.union(train_df), with_conflicting_columns(make_labels_df(spark, pairs))
    )
    assert model.examples == 120

    unseen_texts = generate_quality_samples(2, 20)
    docs = with_conflicting_columns(
        documents(spark, [*unseen_texts, unseen_texts[1] + "junk$$$ " * 100_000])
    )
    assert_same_rows(keep_good_documents(docs, model), docs.filter("doc_id % 2 = 1"))
    scores = collect_by_key(
        documents(spark, EDGE_CASE_TEXTS).withColumn("p", quality_score("text", model)),
        "doc_id",
        "p",
    )
    assert scores[0] == scores[1]
    assert all(0 <= score <= 1 for score in scores.values())


def test_model_respects_max_examples_and_is_stable_across_repartition_and_reload(
    spark, lake
):
    docs = documents(spark, generate_quality_samples(3, 300))
    labels = make_labels_df(spark, ((i, i % 2) for i in range(300)))
    model, repartitioned_model = (
        fit_quality_model(df, labels, max_examples=30)
        for df in (docs, docs.repartition(3))
    )
    assert model.examples == 30
    save_quality_model(lake, repartitioned_model)
    signals = text_signals(pa.array(generate_quality_samples(4, 50)))
    assert list(load_quality_model(lake).probabilities(signals)) == list(
        model.probabilities(signals)
    )


def test_model_without_training_data_gives_neutral_score_and_rejects_nothing(spark):
    model = fit_quality_model(documents(spark, []), make_labels_df(spark, []))
    docs = documents(spark, ["any"])
    assert docs.select(quality_score("text", model)).first()[0] == 0.5
    assert keep_good_documents(docs, model).count() == 1
    assert documents(spark, []).select(quality_score("text", model)).collect() == []


def test_classifies_held_out_documents_of_both_classes(spark, small_dir):
    scored_df = quality_scores(spark, small_dir).join(
        read_corpus_table(spark, small_dir, "labels"), "doc_id"
    )
    acceptance_rates = dict(
        scored_df.filter("held_out")
        .groupBy("quality")
        .agg(F.avg("predicted"))
        .collect()
    )
    assert acceptance_rates[0] < 0.15 and acceptance_rates[1] > 0.97

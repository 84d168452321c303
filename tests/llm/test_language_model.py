"""Tests for the recurrent network against reference formulas, and for corpus scores against unigram counts."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_by_key, records
from wardflow.llm.language_model import Training, score_documents, train_language_model
from wardflow.llm.queries import language_model_scores
from wardflow.llm.recurrent import END, Architecture, Network, Trainer
from wardflow.llm.store import load_language_model, save_language_model
from wardflow.llm.words import sizes_to_bounds

TINY_ARCHITECTURE = Architecture(hidden=3, classes=2, width=4)
CYCLE = "one two three four five six seven".split()


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def reference_log_likelihood(network, symbols):
    def log_softmax(logits, index):
        return logits[index] - np.log(np.exp(logits).sum())

    state = np.zeros(TINY_ARCHITECTURE.hidden)
    total = 0.0
    for previous, symbol in zip([END, *symbols], symbols, strict=False):
        input_proj = network.inputs[:, previous]
        hidden_proj = state @ network.recurrent
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        features, (class_idx, member_idx) = np.append(state, 1), divmod(
            symbol, TINY_ARCHITECTURE.width
        )
        total += log_softmax(network.to_class @ features, class_idx)
        total += log_softmax(network.to_member[class_idx] @ features, member_idx)
    return total


@pytest.fixture(scope="module")
def network():
    return Network(
        TINY_ARCHITECTURE,
        np.random.default_rng(0).normal(size=Network(TINY_ARCHITECTURE).weights.shape),
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(9)
    cyclic_texts = [" ".join(CYCLE * rng.randint(1, 40)) for _ in range(150)]
    return [
        *cyclic_texts,
        *(generate_prose(rng, 60) for _ in range(50)),
        *EDGE_CASE_TEXTS,
    ]


@pytest.fixture(scope="module")
def model(spark, corpus):
    config = Training(Architecture(hidden=8, classes=6, width=6), listed_words=40)
    return train_language_model(
        with_conflicting_columns(documents(spark, corpus).repartition(2)), config
    )


def test_hidden_state_resets_only_at_document_boundaries(network):
    rng = np.random.default_rng(1)
    docs = [
        [*rng.integers(1, TINY_ARCHITECTURE.symbols, length), END]
        for length in (3, 0, 9000, 40, 40, 1)
    ]
    actual = network.log_likelihoods(
        np.concatenate(docs), sizes_to_bounds([len(doc) for doc in docs])
    )
    assert actual == pytest.approx(
        [reference_log_likelihood(network, doc) for doc in docs]
    )


def test_backpropagation_matches_finite_differences(network):
    batch = [[[3, 7, END], [5, 5, 1, END]], [[2, 6, 4, 1, 7, 2, END]]]
    targets = np.array([np.concatenate(docs) for docs in batch]).T

    def loss(delta):
        perturbed = Network(TINY_ARCHITECTURE, network.weights + delta)
        return (
            -sum(
                reference_log_likelihood(perturbed, doc)
                for docs in batch
                for doc in docs
            )
            / targets.size
        )

    grad, _ = network.gradient(
        np.zeros((2, TINY_ARCHITECTURE.hidden)), np.roll(targets, 1, axis=0), targets
    )
    assert grad == pytest.approx(
        [(loss(step) - loss(-step)) / 2e-6 for step in 1e-6 * np.eye(len(grad))],
        abs=1e-7,
    )


def test_training_learns_long_range_dependencies():
    first_symbols = np.random.default_rng(2).integers(1, 3, 3000)
    docs = np.column_stack(
        [first_symbols, np.full((3000, 4), 3), first_symbols + 3, np.full(3000, END)]
    )
    architecture = Architecture(hidden=8, classes=2, width=3)
    trainer = Trainer(
        Network.from_frequencies(architecture, np.bincount(docs.ravel())), 0.03
    )
    trainer.learn(docs.ravel(), window=16, updates=400)
    valid_doc = [1, 3, 3, 3, 3, 4, END]
    invalid_doc = [2, 3, 3, 3, 3, 4, END]
    scores = trainer.network.log_likelihoods(
        np.array(valid_doc + invalid_doc), sizes_to_bounds([7, 7])
    )
    assert scores[0] > math.log(0.3) and scores[1] < math.log(0.02)


def test_counts_are_exact_for_frequent_rare_and_unseen_words(spark, corpus, model):
    counts = Counter(token for text in corpus for token in tokens(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    texts = [*corpus[140:], "never seen ONE É", "never seen ONE É", "one " * 20_000]
    docs = with_conflicting_columns(documents(spark, texts, [None] * len(texts)))
    rows = records(score_documents(docs, model, ["text", "score", "row_id"]))
    assert len(rows) == len(texts)
    for row in rows:
        token_counts = [counts[token] for token in tokens(row["text"])]
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row["train_tokens"] == counts.total()
        assert row["base_score"] == pytest.approx(
            sum(math.log10((count + 0.5) / total) for count in token_counts)
        )
        assert -math.inf < row["score"] < 0


def test_word_order_affects_model_score_but_not_unigram_baseline(spark, model):
    scored = collect_by_key(
        score_documents(
            documents(spark, [" ".join(CYCLE), " ".join(CYCLE[::-1])]), model
        ),
        "doc_id",
    )
    assert scored[0]["base_score"] == pytest.approx(scored[1]["base_score"])
    assert scored[0]["score"] > scored[0]["base_score"] + 3 > scored[1]["score"] + 6


def test_save_and_load_preserves_scores(spark, lake, corpus, model):
    save_language_model(lake, model)
    docs = documents(spark, corpus[140:160])
    assert_same_rows(
        score_documents(docs, load_language_model(lake)), score_documents(docs, model)
    )


def test_word_probabilities_sum_to_at_most_one_per_symbol(model):
    lexicon = model.lexicon.value
    word_counts = model.counts.filter("word != ''").toArrow()
    symbols = lexicon.read(word_counts["word"].combine_chunks()).symbols[::2]
    conditional_probs = (word_counts["count"].to_numpy() + 0.5) / lexicon.symbol_mass[
        symbols
    ]
    assert 0.99 < np.bincount(symbols, conditional_probs).max() <= 1


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark):
    empty_model = train_language_model(documents(spark, []))
    (row,) = records(score_documents(documents(spark, ["a b"]), empty_model))
    assert (
        row["n_tokens"],
        row["n_known"],
        row["train_tokens"],
        row["base_score"],
    ) == (3, 0, 0, pytest.approx(0))
    assert -math.inf < row["score"] < 0
    assert score_documents(documents(spark, []), empty_model).isEmpty()


def test_model_beats_unigram_baseline_on_held_out_documents(spark, small_dir):
    held_out_df = language_model_scores(spark, small_dir).filter("held_out")
    assert (
        held_out_df.agg(F.expr("sum(score - base_score) / sum(n_tokens)")).first()[0]
        > 0.2
    )

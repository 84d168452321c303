"""Tests for rank-order language profiles against a reference implementation and held-out documents."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import documents, generate_prose, with_conflicting_columns
from tests.support import assert_same_rows, collect_by_key, records
from wardflow.llm import language_id
from wardflow.llm.language_id import (
    fit_language_profiles,
    identify_languages,
    keep_identified,
)
from wardflow.llm.queries import document_languages
from wardflow.llm.store import load_language_profiles, save_language_profiles
from wardflow.llm.tables import read_corpus_table
from wardflow.session import create_literal_df

SYLLABLES = {
    "aa": "ka lo mi nu pe ra",
    "bb": "sch ü ter ung ka ei",
    "cc": "да не то ри ж",
}
PROFILE_SIZE = 300


def make_labelled_df(spark, pairs):
    return create_literal_df(
        spark,
        ({"lang": lang, "text": text} for lang, text in pairs),
        "lang string, text string",
    )


def top_ngrams(texts, limit):
    normalized = [
        " " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " " for text in texts
    ]
    counts = Counter(
        text[i : i + n]
        for text in normalized
        for n in (1, 2, 3, 4)
        for i in range(len(text) - n + 1)
    )
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:limit]


@pytest.fixture(scope="module")
def examples():
    rng = random.Random(7)
    return {
        lang: [generate_prose(rng, 40, syllables) for _ in range(20)]
        for lang, syllables in SYLLABLES.items()
    }


@pytest.fixture(scope="module")
def profiles(spark, examples):
    pairs = [(lang, text) for lang, texts in examples.items() for text in texts]
    invalid_pairs = [(None, "zzz qqq"), ("aa", None), ("dd", "12 + 3")]
    return fit_language_profiles(
        with_conflicting_columns(make_labelled_df(spark, pairs + invalid_pairs)),
        PROFILE_SIZE,
    )


def test_scores_match_reference_out_of_place_distance(spark, examples, profiles):
    rng = random.Random(8)
    texts = [
        generate_prose(rng, count, syllables)
        for syllables in SYLLABLES.values()
        for count in (1, 200)
    ]
    ranks_by_lang = {
        lang: {ngram: i for i, ngram in enumerate(top_ngrams(samples, PROFILE_SIZE))}
        for lang, samples in examples.items()
    }
    for row in records(
        identify_languages(documents(spark, texts), profiles, text_grams=100)
    ):
        ngrams = top_ngrams([row["text"]], 100)
        distances = {
            lang: sum(
                abs(ranks[ngram] - i) if ngram in ranks else PROFILE_SIZE
                for i, ngram in enumerate(ngrams)
            )
            for lang, ranks in ranks_by_lang.items()
        }
        assert (
            row["lang_pred"]
            == min(distances, key=distances.get)
            == list(SYLLABLES)[row["doc_id"] // 2]
        )
        assert row["score"] == pytest.approx(
            1 - min(distances.values()) / (len(ngrams) * PROFILE_SIZE)
        )


def test_handles_edge_cases_and_classifies_on_full_text(spark, examples, profiles):
    mixed_text = examples["aa"][0] * 300 + examples["cc"][0] * 3000
    texts = [
        None,
        "",
        "12 ½ ?! 🙂 \u0301",
        "日本語のテキスト𠀀",
        mixed_text,
        mixed_text,
    ]
    docs = with_conflicting_columns(documents(spark, texts, [0, 1, 2, 3, None, None]))
    rows = records(identify_languages(docs, profiles))
    assert [(row["lang_pred"], row["score"]) for row in rows[:3]] == [("und", 0)] * 3
    assert rows[3]["lang_pred"] in SYLLABLES and rows[3]["score"] < 0.1
    assert [row["lang_pred"] for row in rows[4:]] == ["cc", "cc"]
    assert_same_rows(keep_identified(docs, profiles), docs.filter("doc_id IS NULL"))


def test_counts_ngrams_across_chunk_boundaries(examples, monkeypatch):
    units = language_id.letter_units(examples["bb"][0])
    expected = list(map(list, language_id.count_grams(units)))
    monkeypatch.setattr(language_id, "_COUNTED_AT_ONCE", 7)
    assert list(map(list, language_id.count_grams(units))) == expected


def test_save_and_load_preserves_predictions(spark, lake, examples, profiles):
    save_language_profiles(lake, profiles)
    docs = documents(spark, [texts[0] for texts in examples.values()])
    assert_same_rows(
        identify_languages(docs, load_language_profiles(lake)),
        identify_languages(docs, profiles),
    )


def test_breaks_language_ties_alphabetically(spark):
    tied_profiles = fit_language_profiles(
        make_labelled_df(spark, [("y", "same"), ("x", "same")])
    )
    prediction = identify_languages(documents(spark, ["same"]), tied_profiles).first()
    assert (prediction.lang_pred, prediction.score, prediction.margin) == ("x", 1, 0)


def test_empty_profiles_predict_undetermined_and_keep_texts_with_letters(
    spark, profiles
):
    empty_profiles = fit_language_profiles(make_labelled_df(spark, []))
    docs = documents(spark, ["word", "42", None])
    assert set(
        collect_by_key(
            identify_languages(docs, empty_profiles), "doc_id", "lang_pred"
        ).values()
    ) == {"und"}
    assert set(collect_by_key(keep_identified(docs, empty_profiles), "doc_id")) == {0}
    assert identify_languages(documents(spark, []), profiles).collect() == []


def test_accuracy_on_held_out_documents(spark, small_dir):
    joined_df = document_languages(spark, small_dir).join(
        read_corpus_table(spark, small_dir, "documents"), "doc_id"
    )
    count, accuracy = (
        joined_df.filter("held_out")
        .agg(F.count("*"), F.expr("avg(int(lang = lang_pred))"))
        .first()
    )
    assert 150 < count < 250
    assert accuracy > 0.98

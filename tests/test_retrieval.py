"""Tests for search (compared with brute force), persisted indexes, encoders and question answering."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.rows import make_admission
from tests.support import (
    assert_same_rows,
    collect_by_key,
    get_executed_plan,
    records,
    run_sql,
    table,
    measure_task_io,
)
from wardflow.definitions import sql_definition
from wardflow.plans.answering import answer_questions
from wardflow.plans.queries import assistant_answers, semantic_index_job
from wardflow.retrieval import kernel, queries, terms
from wardflow.retrieval.cells import IVFIndex
from wardflow.retrieval.dense import DenseIndex, index_precomputed_vectors
from wardflow.retrieval.documents import build_documents
from wardflow.retrieval.encoders import DEFAULT_ENCODER, HashingEncoder, get_encoder
from wardflow.retrieval.evaluation import QUERY_PREFIX
from wardflow.retrieval.lexical import LexicalIndex
from wardflow.retrieval.nearest import search_all, search_by_patient
from wardflow.retrieval.questions import QUARANTINE_TABLE, validate_requests
from wardflow.retrieval.semantic import SemanticIndex
from wardflow.session import create_literal_df
from wardflow.silver.admissions import clean_admissions


def documents(spark, admissions):
    return build_documents(clean_admissions(table(spark, "admissions", admissions)))


def make_search_requests_df(spark, *requests):
    return table(
        spark,
        "search_requests",
        ({"request_id": i, **row} for i, row in enumerate(requests)),
    )


def l2_normalize(matrix):
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


@pytest.mark.parametrize("sparse", [False, True])
def test_top_k_with_tiling_and_pruning_matches_brute_force_including_ties(
    monkeypatch, sparse
):
    for name, size in {
        "TILE_QUESTIONS": 4,
        "TILE_DOCUMENTS": 7,
        "TILE_TERMS": 2,
    }.items():
        monkeypatch.setattr(kernel, name, size)
    rng = np.random.default_rng(0)
    query_matrix, document_matrix = (
        l2_normalize(rng.integers(-1, 2, (num_rows, 5))) for num_rows in (10, 300)
    )
    ids = rng.permutation(300)
    limits = rng.integers(1, 30, 10)

    def to_vectors(matrix):
        sparse_vectors = [
            [{"term": f"t{i}", "weight": 3 * x} for i, x in enumerate(row) if x]
            for row in matrix
        ]
        return sparse_vectors if sparse else matrix.tolist()

    questions = pa.table(
        {
            "id": range(10),
            "wanted": limits,
            "shards": [[0]] * 10,
            "vector": to_vectors(query_matrix),
        }
    )
    corpus = pa.table(
        {
            "shard": ids % 2,
            "hadm_id": ids,
            "subject_id": ids,
            "vector": to_vectors(document_matrix),
        }
    )
    hits = pa.Table.from_batches(
        kernel.find_top_k_matches(questions, corpus.to_batches(50))
    ).to_pandas()
    for question_id, scores in enumerate(query_matrix @ document_matrix.T):
        ranked_ids = [
            hadm_id
            for _, hadm_id in sorted(zip(-scores.round(9), ids, strict=True))
            if hadm_id % 2 == 0
        ]
        assert (
            list(hits.loc[hits["id"] == question_id, "hadm_id"])
            == ranked_ids[: limits[question_id]]
        )


def test_common_terms_are_weighted_without_shuffle_or_retokenization(spark, tiny_dir):
    plan = get_executed_plan(
        LexicalIndex.build(queries.admission_documents(spark, tiny_dir)).vectors
    )
    assert "hashpartitioning" not in plan
    assert "regexp_extract_all" not in plan


def test_patient_filter_is_applied_after_overfetch_unless_search_is_scoped(
    spark, lake, both_plans
):
    admissions = [make_admission(i, 1, i, race="common") for i in range(10)] + [
        make_admission(10, 2, 10)
    ]
    index = LexicalIndex.store(lake, documents(spark, admissions))
    patient_request = {"query_text": "common", "subject_id": 2}
    requests_df = make_search_requests_df(
        spark,
        patient_request | {"result_limit": 1},
        patient_request | {"result_limit": 2},
    )
    questions_df = index.encode(validate_requests(requests_df))
    assert search_all(questions_df, index.vectors).select(
        "request_id", "hadm_id", "score"
    ).collect() == [(1, 10, 0.0)]
    assert collect_by_key(
        search_by_patient(questions_df, index.vectors), "request_id", "hadm_id"
    ) == {0: 10, 1: 10}


def test_answers_cite_full_documents_or_are_marked_ungrounded(spark, lake):
    long_location = " ".join(f"w{n}" for n in range(3000)) + " zebra" * 400
    LexicalIndex.store(
        lake,
        documents(
            spark,
            [
                make_admission(1, 1, 1),
                make_admission(2, 2, 2, admission_location=long_location),
            ],
        ),
    )
    requests_df = make_search_requests_df(
        spark, {"query_text": "ZEBRA!"}, {"query_text": "unheard"}, {"query_text": "  "}
    )
    answers = collect_by_key(
        answer_questions(lake, LexicalIndex.load(lake), requests_df), "request_id"
    )
    assert long_location in answers[0]["answer"]
    assert [(c["hadm_id"], c["source"]) for c in answers[0]["citations"]] == [
        (2, "silver.admissions")
    ]
    assert (answers[1]["grounded"], answers[1]["citations"], answers[1]["query"]) == (
        False,
        [],
        None,
    )
    assert set(answers) == {0, 1}
    assert set(collect_by_key(lake.read(QUARANTINE_TABLE), "request_id")) == {2}


def test_search_shuffle_does_not_scale_with_corpus_size(spark, tmp_path, both_plans):
    vector_expr = "array(cos(id), sin(id)) AS vector"
    null_subject_expr = "bigint(NULL) AS subject_id"
    questions_df = spark.range(30).selectExpr(
        "id AS request_id", "5 AS effective_limit", null_subject_expr, vector_expr
    )

    def measure_shuffle(corpus_size):
        vectors_df = spark.range(0, corpus_size, 1, 2).selectExpr(
            "id AS hadm_id", "id AS subject_id", vector_expr
        )
        return measure_task_io(
            spark, tmp_path, lambda: search_all(questions_df, vectors_df).collect()
        )["shuffled"]

    assert 0 < measure_shuffle(100_000) < 1.5 * measure_shuffle(1000)


def test_dense_index_quarantines_excluded_rows_and_is_preserved_on_empty_rebuild(
    spark, lake
):
    embeddings = [(1, [3.0, 4.0]), (1, [0.0, 0.0]), (2, [1.0]), (9, [1.0, 0.0])]
    rows = (
        {"vector_id": i, "hadm_id": hadm_id, "embedding": vector}
        for i, (hadm_id, vector) in enumerate(embeddings)
    )
    vectors_df = table(spark, "admission_vectors", rows)
    index_precomputed_vectors(
        lake,
        documents(spark, [make_admission(1, 1, 1), make_admission(2, 1, 2)]),
        vectors_df,
        dimensions=2,
    )
    assert set(
        collect_by_key(lake.read("quarantine/admission_vectors"), "vector_id")
    ) == {1, 2}
    assert set(
        collect_by_key(lake.read("quarantine/documents_without_vector"), "hadm_id")
    ) == {2}
    with pytest.raises(ValueError, match="no documents"):
        index_precomputed_vectors(lake, documents(spark, []), vectors_df, dimensions=2)
    assert collect_by_key(DenseIndex.load(lake).vectors, "hadm_id", "vector") == {
        1: [0.6, 0.8]
    }


def test_batch_without_query_vectors_returns_no_hits(spark, lake, both_plans):
    vectors_df = table(
        spark,
        "admission_vectors",
        [{"vector_id": 1, "hadm_id": 1, "embedding": [1.0, 0.0]}],
    )
    index = DenseIndex.build(
        documents(spark, [make_admission(1, 1, 1)]), vectors_df, dimensions=2
    ).save(lake)
    questions_df = index.encode(
        validate_requests(make_search_requests_df(spark, {"query_text": "no vector"}))
    )
    ivf_index = IVFIndex.build(lake, index.vectors)
    assert search_all(questions_df, index.vectors).isEmpty()
    assert ivf_index.search(questions_df, 10).isEmpty()
    with pytest.raises(ValueError, match="1 to 20"):
        ivf_index.search(questions_df, 21)


def test_lexical_index_rejects_empty_corpus(spark, lake):
    with pytest.raises(ValueError, match="no documents"):
        LexicalIndex.store(lake, documents(spark, []))


@pytest.mark.parametrize(
    ("folder", "plans"), [("small_dir", None), ("skewed_dir", "large_plans")]
)
def test_approximate_search_recall_is_at_least_90_percent(
    spark, request, folder, plans
):
    data_dir = request.getfixturevalue(folder)
    if plans:
        request.getfixturevalue(plans)
    exact_ranks = run_sql(data_dir, sql_definition("dense_ranks")).to_pandas()
    cutoff_scores = exact_ranks[exact_ranks["place"] == 10].set_index("request_id")[
        "score"
    ]
    hits = (
        queries.approx_dense_search(spark, data_dir)
        .toPandas()
        .merge(exact_ranks, on=["request_id", "hadm_id"])
    )
    assert Counter(hits["request_id"]) == dict.fromkeys(cutoff_scores.index, 10)
    assert hits["score_x"].to_numpy() == pytest.approx(hits["score_y"].to_numpy())
    assert list(hits.groupby("request_id")["place"].rank()) == list(hits["hit_rank"])
    assert (
        hits["score_x"] >= hits["request_id"].map(cutoff_scores) - 1e-6
    ).mean() >= 0.9


def test_ivf_index_needs_few_probes_for_clustered_vectors_and_is_deterministic(
    spark, lake
):
    rng = np.random.default_rng(1)
    points = l2_normalize(
        np.repeat(rng.normal(size=(40, 16)), 100, axis=0)
        + 0.1 * rng.normal(size=(4000, 16))
    )
    rows = (
        {"hadm_id": i, "subject_id": i, "vector": point}
        for i, point in enumerate(points)
    )
    vectors_df = create_literal_df(
        spark, rows, "hadm_id bigint, subject_id bigint, vector array<double>"
    )
    questions_df = vectors_df.where("hadm_id % 100 = 0").selectExpr(
        "hadm_id AS request_id", "vector"
    )
    original_index = IVFIndex.build(lake, vectors_df)
    assert original_index.probes <= len(original_index.centroids) / 8
    IVFIndex.build(lake, vectors_df.repartition(3))
    assert_same_rows(
        IVFIndex.load(lake).search(questions_df, 10),
        original_index.search(questions_df, 10),
    )
    request_filter = "request_id = 700"
    assert_same_rows(
        original_index.search(questions_df.where(request_filter), 10),
        original_index.search(questions_df, 10).where(request_filter),
    )


@pytest.mark.parametrize("size", [1, 4, 25])
def test_small_ivf_index_returns_all_documents_up_to_limit(spark, lake, size):
    vectors_df = spark.range(size).selectExpr(
        "id AS hadm_id", "id AS subject_id", "array(cos(id), sin(id)) AS vector"
    )
    questions_df = spark.range(1).selectExpr(
        "id AS request_id", "array(1D, 0D) AS vector"
    )
    assert IVFIndex.build(lake, vectors_df).search(questions_df, 10).count() == min(
        size, 10
    )


def test_semantic_search_matches_brute_force(spark, tiny_dir):
    embedded_docs = queries.embed_documents(spark, tiny_dir).toPandas()
    matrix = np.stack(embedded_docs["embedding"])
    assert len(embedded_docs) == len(
        run_sql(tiny_dir, sql_definition("admission_documents"))
    )
    assert np.linalg.norm(matrix, axis=1) == pytest.approx(1, abs=1e-6)
    requests = run_sql(
        tiny_dir, "FROM search_requests WHERE subject_id IS NULL"
    ).to_pandas()
    hits = (
        queries.semantic_search(spark, tiny_dir)
        .toPandas()
        .merge(requests, on="request_id")
    )
    encode = get_encoder(embedded_docs["encoder"][0]).load()
    assert hits["request_id"].nunique() > 50
    for _, request_hits in hits.sort_values("hit_rank").groupby("request_id"):
        scores = (
            matrix @ l2_normalize(encode(pa.array(request_hits["query_text"][:1])))[0]
        )
        assert list(request_hits["score"]) == pytest.approx(
            sorted(scores, reverse=True)[: len(request_hits)], abs=1e-6
        )


def test_semantic_index_evaluation_matches_brute_force(spark, tiny_dir):
    corpus = (
        run_sql(tiny_dir, sql_definition("admission_documents"))
        .sort_by("hadm_id")
        .to_pandas()
    )
    admission_types = corpus["admission_type"].dropna().unique()
    encode = get_encoder(DEFAULT_ENCODER).load()
    scores = (
        l2_normalize(encode(pa.array(QUERY_PREFIX + admission_types)))
        @ l2_normalize(encode(pa.array(corpus["text"]))).T
    )
    retrieved_types = corpus["admission_type"].to_numpy()[
        np.argsort(-scores.round(6), kind="stable")[:, :5]
    ]
    report = semantic_index_job(spark, tiny_dir).first()
    assert (report.documents, report.dimensions, report.queries) == (
        len(corpus),
        256,
        len(admission_types),
    )
    assert report.precision_at_5 == pytest.approx(
        (retrieved_types == admission_types[:, None]).mean()
    )


def test_custom_encoder_is_used_for_documents_and_questions(spark, lake):
    class ExclamationEncoder:
        name = "exclaims"

        def load(self):
            return lambda texts: [
                [3 * ("!" in text), "!" not in text] for text in texts.to_pylist()
            ]

    SemanticIndex.store(
        lake,
        documents(spark, [make_admission(1, 1, 1), make_admission(2, 1, 2, race="!")]),
        ExclamationEncoder(),
    )
    index = SemanticIndex.load(lake, ExclamationEncoder())
    hits_df = search_all(
        index.encode(
            validate_requests(make_search_requests_df(spark, {"query_text": "?!"}))
        ),
        index.vectors,
    )
    assert collect_by_key(hits_df, "hadm_id", "score") == {2: 1.0, 1: 0.0}
    with pytest.raises(ValueError, match="built with exclaims"):
        SemanticIndex.load(lake, HashingEncoder(2))


def test_assistant_answers_include_patient_context_and_audit_trail(spark, tiny_dir):
    answers_df = assistant_answers(spark, tiny_dir)
    evidence_df = answers_df.selectExpr(
        "request_id",
        "subject_id",
        "patient.admission_count",
        "citations.hadm_id AS cited",
    )
    assert_same_rows(
        evidence_df, run_sql(tiny_dir, sql_definition("assistant_evidence"))
    )
    rows = records(answers_df)
    assert {
        (row["subject_id"] is None, len(row["tools_executed"])) for row in rows
    } == {(True, 1), (False, 2)}
    assert len({row["audit_id"] for row in rows}) == len(rows)

"""Validate queries that cannot be expressed in SQL against brute-force references and error bounds."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from factward.models.vocabularies import load_vocabulary
from factward.queries import (
    answering,
    evaluation,
    forecasting,
    reports,
    retrieval,
    search,
    training,
)
from factward.queries.facts import WITH_FACTS
from factward.queries.inputs import WITH_CURATED
from tests.support import (
    create_duckdb_connection,
    to_sorted_rows,
    compute_reference_embedding,
)


def sql(folder, statement):
    with create_duckdb_connection(folder) as conn:
        return conn.sql(statement).fetchall()


def records(df):
    return df.toArrow().to_pylist()


def read_valid_vectors(folder, table):
    rows = pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    rows = [
        {**row, "embedding": np.array(row["embedding"] or [], float)} for row in rows
    ]
    return [
        row
        for row in rows
        if len(row["embedding"]) == 64 and np.isfinite(row["embedding"]).all()
    ]


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def check_hits_and_compute_recall(
    folder, hits, queries, query_id_col, neighbour_id_col
):
    """Validate each query's hits and return recall@3 against an exact nearest-neighbour search."""
    vectors_by_kb = {
        kb: (
            np.array([row["vector_id"] for row in rows]),
            np.stack([row["embedding"] for row in rows]),
        )
        for (kb,), rows in group_rows(
            read_valid_vectors(folder, "fact_vectors"), "kb"
        ).items()
    }
    hits_by_query = group_rows(hits, query_id_col)
    in_top_k = []
    for query in queries:
        ids, vectors = vectors_by_kb.get(query["kb"], (np.empty(0), np.empty((0, 64))))
        non_self_mask = ids != query.get("vector_id")
        ids = ids[non_self_mask]
        distances = np.square(vectors - query["embedding"]).sum(axis=1)[non_self_mask]
        actual = sorted(
            hits_by_query.pop((query[query_id_col],), []),
            key=lambda h: (h["dist2"], h[neighbour_id_col]),
        )
        assert [hit["rank"] for hit in actual] == [1, 2, 3][: len(ids)]
        assert len({hit[neighbour_id_col] for hit in actual}) == len(actual)
        for hit in actual:
            (true_distance,) = distances[ids == hit[neighbour_id_col]]
            assert (hit["kb"], hit["dist2"]) == (
                query["kb"],
                pytest.approx(true_distance),
            )
            in_top_k.append((distances < true_distance).sum() < 3)
    assert not hits_by_query
    return np.mean(in_top_k) if in_top_k else 1.0


def test_distinct_patients_are_estimated_within_five_percent(spark, folder):
    exact_counts = sql(
        folder,
        f"""{WITH_CURATED}
        SELECT hospital_branch, period, count(*), count(DISTINCT patient_id)
        FROM (SELECT *, unnest([strftime(appointment_date, '%Y-%m'), 'all']) AS period FROM curated_appointments)
        JOIN curated_doctors USING (doctor_id) WHERE appointment_date IS NOT NULL GROUP BY ALL""",
    )
    actual = {
        row[:2]: row[2:]
        for row in to_sorted_rows(reports.approx_patients_by_branch(spark, folder))
    }
    assert actual == {
        row[:2]: (row[2], pytest.approx(row[3], rel=0.05, abs=2))
        for row in exact_counts
    }


def test_cost_quantiles_are_within_rank_tolerance(spark, folder):
    statement = "SELECT treatment_type, list(cost ORDER BY cost) FROM curated_treatments WHERE isfinite(cost)"
    costs = dict(sql(folder, f"{WITH_CURATED} {statement} GROUP BY ALL"))
    actual = records(reports.approx_cost_quantiles(spark, folder))
    assert {row["treatment_type"]: row["n_costs"] for row in actual} == {
        key: len(vals) for key, vals in costs.items()
    }
    for row in actual:
        for percentile in (50, 90, 99):
            low, high = (
                (percentile + tolerance) / 100 * row["n_costs"]
                for tolerance in (-0.5, 0.5)
            )
            assert (
                row[f"p{percentile}"]
                in costs[row["treatment_type"]][
                    max(math.floor(low) - 1, 0) : math.ceil(high)
                ]
            )


def test_cluster_index_converges_with_about_sqrt_n_cells(spark, folder):
    assignments = {
        row["vector_id"]: row for row in records(search.cluster_index(spark, folder))
    }
    vectors = read_valid_vectors(folder, "fact_vectors")
    assert {key: row["kb"] for key, row in assignments.items()} == {
        row["vector_id"]: row["kb"] for row in vectors
    }
    n_in_nearest_cell = 0
    for rows in group_rows(vectors, "kb").values():
        matrix = np.stack([row["embedding"] for row in rows])
        _, cells = np.unique(
            [assignments[row["vector_id"]]["cell"] for row in rows], return_inverse=True
        )
        n_distinct = len(np.unique(matrix, axis=0))
        assert len(np.unique(np.column_stack([cells, matrix]), axis=0)) == n_distinct
        assert n_distinct**0.5 / 4 <= cells.max() + 1 <= n_distinct**0.5 * 4
        centroids = [
            matrix[cells == cell].mean(axis=0) for cell in range(cells.max() + 1)
        ]
        distances = np.stack(
            [np.square(matrix - centroid).sum(axis=1) for centroid in centroids], axis=1
        )
        assigned_distances = distances[np.arange(len(rows)), cells]
        assert [
            assignments[row["vector_id"]]["dist2"] for row in rows
        ] == pytest.approx(assigned_distances, abs=1e-9)
        n_in_nearest_cell += (assigned_distances <= distances.min(axis=1)).sum()
    assert n_in_nearest_cell >= 0.9 * len(vectors)


def test_clustered_search_finds_nearly_all_true_neighbours(spark, folder):
    hits = records(search.clustered_knn_join(spark, folder))
    queries = read_valid_vectors(folder, "query_vectors")
    assert (
        check_hits_and_compute_recall(folder, hits, queries, "query_id", "vector_id")
        >= 0.95
    )


def test_similar_facts_are_nearly_all_true_neighbours(spark, folder):
    hits = records(search.similar_facts(spark, folder))
    queries = read_valid_vectors(folder, "fact_vectors")
    assert (
        check_hits_and_compute_recall(
            folder, hits, queries, "vector_id", "neighbour_id"
        )
        >= 0.95
    )


def test_default_probe_count_meets_recall_target_on_larger_knowledge_bases(
    spark, sample
):
    test_clustered_search_finds_nearly_all_true_neighbours(spark, sample)
    test_similar_facts_are_nearly_all_true_neighbours(spark, sample)


def test_recall_and_scanned_fraction_increase_monotonically_to_one(spark, folder):
    n_probes, n_queries, recall, scanned = zip(
        *to_sorted_rows(search.clustered_search_recall(spark, folder))
    )
    kbs = {row["kb"] for row in read_valid_vectors(folder, "fact_vectors")}
    n_answerable = sum(
        row["kb"] in kbs for row in read_valid_vectors(folder, "query_vectors")
    )
    assert (n_probes, n_queries) == ((1, 2, 4, 8, 16), (n_answerable,) * 5)
    for fractions in (recall, scanned):
        assert list(fractions) == sorted(fractions)
        assert fractions[0] >= 0 and fractions[-1] == (1 if n_answerable else 0)


@cache
def facts_of(folder, kb):
    facts = sql(
        folder,
        f"{WITH_FACTS} SELECT fact_id, fact FROM facts WHERE kb = '{kb}' ORDER BY ALL",
    )
    return facts, np.array(
        [compute_reference_embedding(fact) for _, fact in facts]
    ).reshape(-1, 384)


@cache
def nearest_fact(folder, kb, question):
    """Return the minimum squared distance and the first fact at that distance, or None if the KB is empty."""
    (facts, vectors), query_vector = facts_of(folder, kb), compute_reference_embedding(
        question
    )
    distances = (
        np.vecdot(vectors, vectors)
        - 2 * (vectors @ query_vector)
        + query_vector @ query_vector
    )
    return (
        (distances.min(), facts[np.argmax(distances <= distances.min() + 1e-6)][1])
        if facts
        else None
    )


def test_routed_search_returns_a_nearest_fact_for_each_routed_question(spark, folder):
    hits = {
        row["id"]: row for row in records(retrieval.approx_routed_search(spark, folder))
    }
    for question_id, question, kb in sql(folder, retrieval.ROUTE_BY_KEYWORDS_SQL):
        if nearest := kb and nearest_fact(folder, kb, question):
            hit = hits.pop(question_id)
            distance = np.square(
                compute_reference_embedding(question)
                - compute_reference_embedding(hit["fact"])
            ).sum()
            assert (hit["kb"], hit["dist2"]) == (kb, pytest.approx(distance, abs=1e-6))
            assert distance <= nearest[0] + 2e-6
    assert not hits


def test_answers_match_route_domain_flag_and_nearest_fact(spark, folder):
    answers = records(answering.answer_questions(spark, folder))
    routes = sql(folder, retrieval.ROUTE_BY_KEYWORDS_SQL)
    assert sorted((row["id"], row["question"], row["kb"]) for row in answers) == sorted(
        routes
    )
    for row in answers:
        question = row["question"]
        if question is None:
            assert list(row.values())[1:] == [None] * 6
            continue
        assert row["is_domain"] == (row["p_domain"] > 0.5)
        context, prompt = None, f"{question}\n"
        if row["is_domain"]:
            nearest = row["kb"] and nearest_fact(folder, row["kb"], question)
            context = nearest[1] if nearest else "I don't know :(."
            prompt = f"\nContext:\n{context}\nQuestion: {question}\n\n"
        assert (row["context"], row["prompt"]) == (context, prompt)


def test_generated_answers_concatenate_prompt_and_completion(spark, folder):
    expected = []
    for question_id, question in sql(
        folder, "SELECT id, question || chr(10) FROM questions ORDER BY id"
    ):
        completion = question and " ".join(
            f"The records say nothing about: {question}".split()[:128]
        )
        expected.append(
            (question_id, question, completion, question and question + completion)
        )
    assert to_sorted_rows(answering.generate_text(spark, folder)) == expected


def test_classifier_meets_baseline_log_loss_and_scores_identical_embeddings_equally(
    spark, folder
):
    examples = {
        example_id: (text, label)
        for example_id, text, label in sql(folder, answering.LABELLED_UNION_SQL)
    }
    predictions = records(answering.train_domain_classifier(spark, folder))
    assert sorted(row["example_id"] for row in predictions) == sorted(examples)
    score_by_embedding = {}
    loss = 0.0
    baseline_loss = 0.0
    positive_rate = sum(label for _, label in examples.values()) / max(len(examples), 1)
    for row in predictions:
        (text, label), p = examples[row["example_id"]], row["p_domain"]
        assert 0 <= p <= 1 and (row["label"], row["is_domain"]) == (label, p > 0.5)
        assert (
            score_by_embedding.setdefault(
                compute_reference_embedding(text).tobytes(), p
            )
            == p
        )
        loss -= math.log(p if label else 1 - p)
        baseline_loss -= math.log(positive_rate if label else 1 - positive_rate)
    assert loss <= baseline_loss


def test_threshold_sweep_counts_every_labelled_question(spark, folder):
    ((n, n_domain),) = sql(
        folder,
        """SELECT count(*), count(*) FILTER (label = 'domain')
        FROM (SELECT lower(trim(domain_label, ' ')) AS label FROM eval_questions WHERE question IS NOT NULL)
        WHERE label IN ('domain', 'non-domain')""",
    )
    sweep = sorted(
        records(evaluation.domain_threshold_sweep(spark, folder)),
        key=lambda row: -row["threshold_pct"],
    )
    assert [row["threshold_pct"] for row in sweep] == list(range(90, 0, -10))
    for row in sweep:
        assert (row["n"], row["tp"] + row["fn"], row["fp"] + row["tn"]) == (
            n,
            n_domain,
            n - n_domain,
        )
    for metric in ("tp", "fp"):
        assert [row[metric] for row in sweep] == sorted(row[metric] for row in sweep)


def test_predictions_cover_every_patient_and_depend_only_on_features(spark, folder):
    subquery = f"({forecasting.PATIENT_MONTH_FEATURES_SQL})"
    expected = sql(
        folder,
        f"SELECT * EXCLUDE (month, next_month_visits) FROM {subquery} WHERE month = '2025-12-01'",
    )
    predictions = to_sorted_rows(forecasting.predict_next_month(spark, folder))
    score_by_features = {}
    assert [row[:5] for row in predictions] == sorted(expected)
    assert all(
        0 <= row[5] == score_by_features.setdefault(row[1:5], row[5]) <= 1
        for row in predictions
    )


def test_backtest_reports_actual_visits(spark, folder):
    subquery = f"({forecasting.PATIENT_MONTH_FEATURES_SQL}) WHERE month = '2025-11-01'"
    expected = sql(
        folder, f"SELECT patient_id, visits_3m, next_month_visits > 0 FROM {subquery}"
    )
    backtest_df = forecasting.backtest_next_month(spark, folder)
    assert to_sorted_rows(backtest_df, "patient_id", "visits_3m", "visited") == sorted(
        expected
    )


@cache
def pieces():
    return SentencePieceProcessor(model_proto=load_vocabulary().model)


def token_ids(text):
    ids = [1]
    while special_token := re.search("<unk>|<s>|</s>", text):
        ids += [
            *pieces().encode(text[: special_token.start()]),
            ["<unk>", "<s>", "</s>"].index(special_token[0]),
        ]
        text = text[special_token.end() :]
    return ids + pieces().encode(text)


def test_questions_are_tokenised_without_truncation(spark, folder):
    expected = [
        (
            (question_id, None, None)
            if text is None
            else (question_id, token_ids(text), len(token_ids(text)))
        )
        for question_id, text in sql(
            folder, "SELECT id, question FROM questions ORDER BY id"
        )
    ]
    assert to_sorted_rows(training.tokenize_text(spark, folder)) == expected


def test_documents_are_truncated_or_padded_to_512_tokens(spark, folder):
    actual = {
        row.pop("doc_id"): list(row.values())
        for row in records(training.pad_and_label(spark, folder))
    }
    for doc_id, text in sql(folder, "SELECT doc_id, text FROM documents"):
        ids = token_ids(text or "")
        padded = (ids + [2] * 512)[:512]
        mask = ([1] * len(ids) + [0] * 512)[:512]
        assert actual.pop(doc_id) == (
            [None] * 4 if text is None else [padded, mask, padded, len(ids) > 512]
        )
    assert not actual


def test_training_set_has_one_example_per_complete_case(spark, folder):
    texts = sorted(row[-1] for row in sql(folder, training.FORMAT_INSTRUCTIONS_SQL))
    ids_by_text = {text: token_ids(text)[:512] for text in set(texts)}
    actual = sorted(
        tuple(row.values())
        for row in records(training.build_training_set(spark, folder))
    )
    assert actual == [
        (text, len(ids_by_text[text]), ids_by_text[text]) for text in texts
    ]

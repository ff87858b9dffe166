"""The questions and facts in these tests are synthetic."""

from __future__ import annotations

import sys
from types import SimpleNamespace
from unittest.mock import Mock

import numpy as np
import pytest

from factward.models.encoders import HashingEncoder
from factward.models.generators import NeuralGenerator, QuotingGenerator, SamplingConfig
from factward.models.logistic import LogisticModel
from factward.operators import metrics
from factward.operators.answering import (
    NO_CONTEXT,
    Assistant,
    assemble_context,
    generate_text,
)
from factward.operators.domain import (
    DomainClassifier,
    fit_domain_classifier,
    score_domain,
)
from factward.operators.routing import route_by_keywords
from factward.operators.search import exact
from tests.stand_ins import EchoGenerator
from tests.support import frame, to_sorted_rows, compute_reference_embedding


def test_routing_uses_first_matching_rule(spark):
    routes = {
        "Patient bill for the DOCTOR": "doctors",
        "cost of a visit": "appointments",
        "one billion": "billing",
        "impatient": "patients",
        "years  experience": None,
        "": None,
        None: None,
    }
    questions_df = frame(spark, "question string", [(question,) for question in routes])
    assert dict(to_sorted_rows(route_by_keywords(questions_df))) == routes
    assert (
        dict(
            to_sorted_rows(
                route_by_keywords(questions_df, rules={"sums": ["Billion"], "none": []})
            )
        )["one billion"]
        == "sums"
    )


def test_keywords_route_to_knowledge_bases_in_priority_order(spark):
    keywords = [
        *[
            ("doctor", "doctors"),
            ("specialization", "doctors"),
            ("years experience", "doctors"),
        ],
        *[
            ("appointment", "appointments"),
            ("visit", "appointments"),
            ("schedule", "appointments"),
        ],
        *[
            ("treatment", "treatments"),
            ("cost", "treatments"),
            ("description", "treatments"),
        ],
        *[
            ("bill", "billing"),
            ("payment", "billing"),
            ("amount", "billing"),
            ("patient", "patients"),
        ],
    ]
    routes = {
        " ".join(word for word, _ in reversed(keywords[i:])): kb
        for i, (_, kb) in enumerate(keywords)
    }
    routes |= dict(keywords) | {word[:-1]: None for word, _ in keywords}
    assert (
        dict(
            to_sorted_rows(
                route_by_keywords(frame(spark, "question string", list(zip(routes))))
            )
        )
        == routes
    )


def test_classifier_matches_maximum_likelihood_fit_including_duplicates(spark):
    counts = {
        "a": (9, 1),
        "b": (2, 5),
        "c d": (4, 4),
        "a e": (1, 3),
        "f": (6, 2),
        "b g": (1, 7),
    }
    rows = [
        (text, label)
        for text, (n_pos, n_neg) in counts.items()
        for label in [1.0] * n_pos + [0.0] * n_neg
    ]
    examples_df = frame(spark, "text string, label double", rows)
    classifier = fit_domain_classifier(examples_df, HashingEncoder(3))

    features = np.array(
        [[*compute_reference_embedding(text, 3), 1] for text, _ in rows]
    )
    labels = np.array([label for _, label in rows])
    weights = np.zeros(4)
    for _ in range(25):
        p = 1 / (1 + np.exp(-features @ weights))
        weights += (
            np.linalg.pinv(features.T * (p * (1 - p)) @ features)
            @ features.T
            @ (labels - p)
        )
    scores = dict(
        to_sorted_rows(
            score_domain(examples_df, classifier, "text"), "text", "p_domain"
        )
    )
    assert [scores[text] for text, _ in rows] == pytest.approx(p, abs=1e-3)


@pytest.mark.parametrize("label", [0.0, 1.0])
def test_single_class_classifier_can_be_saved_and_loaded(spark, tmp_path, label):
    examples_df = frame(spark, "text string, label double", [("a", label), ("", label)])
    path = str(tmp_path / "model.json")
    fit_domain_classifier(examples_df).save(spark, path)
    assert (
        to_sorted_rows(
            score_domain(examples_df, DomainClassifier.load(spark, path), "text"),
            "p_domain",
        )
        == [(label,)] * 2
    )
    with pytest.raises(ValueError, match="encoder"):
        DomainClassifier.load(spark, path, HashingEncoder(8))


def test_domain_threshold_is_exclusive(spark):
    neutral_classifier = DomainClassifier(LogisticModel([0.0] * 384, 0.0))
    questions_df = frame(spark, "question string", [("?",), (None,)])
    assert to_sorted_rows(score_domain(questions_df, neutral_classifier)) == [
        (None, None, None),
        ("?", 0.5, False),
    ]
    assert to_sorted_rows(
        score_domain(questions_df, neutral_classifier, threshold=0.49)
    )[1] == ("?", 0.5, True)


def test_context_lists_facts_by_rank(spark):
    hits_df = frame(
        spark, "id long, rank int, fact string", [(0, 3, "a"), (0, 1, "b"), (0, 2, "b")]
    )
    assert to_sorted_rows(assemble_context(spark.range(2), hits_df)) == [
        (0, 3, "b\nb\na"),
        (1, 0, NO_CONTEXT),
    ]


def test_prompt_format_depends_on_question_type(spark):
    facts_df = frame(
        spark,
        "kb string, fact_id string, fact string",
        [("billing", key, f"bill b{key}") for key in "12"],
    )
    keyword_classifier = DomainClassifier(
        LogisticModel(compute_reference_embedding("please") * 10, -1.0)
    )
    questions = [
        "bill B2 please",
        "doctor please",
        "please {context}",
        "a billion",
        None,
        "bill B2 please",
    ]
    questions_df = frame(spark, "id int, question string", list(enumerate(questions)))
    answers_df = Assistant(facts_df, keyword_classifier, QuotingGenerator()).answer(
        questions_df
    )
    assert [
        row[1:]
        for row in to_sorted_rows(answers_df, "id", "kb", "prompt", "completion")
    ] == [
        ("billing", "\nContext:\nbill b2\nQuestion: bill B2 please\n\n", "bill b2"),
        (
            "doctors",
            f"\nContext:\n{NO_CONTEXT}\nQuestion: doctor please\n\n",
            NO_CONTEXT,
        ),
        (
            None,
            f"\nContext:\n{NO_CONTEXT}\nQuestion: please {{context}}\n\n",
            NO_CONTEXT,
        ),
        ("billing", "a billion\n", "The records say nothing about: a billion"),
        (None, None, None),
        ("billing", "\nContext:\nbill b2\nQuestion: bill B2 please\n\n", "bill b2"),
    ]


def test_generator_receives_sampling_config_and_length_sorted_batches(spark):
    prompts_df = frame(
        spark, "prompt string", [("ccc",), ("a",), (None,), ("bb",)]
    ).coalesce(1)
    assert to_sorted_rows(
        generate_text(prompts_df, EchoGenerator(), batch_size=2), "answer"
    ) == [
        (None,),
        ("a[1 of 2: 128 0.4 0.9]",),
        ("bb[2 of 2: 128 0.4 0.9]",),
        ("ccc[3 of 1: 128 0.4 0.9]",),
    ]


def test_neural_generator_loads_adapter_and_forwards_sampling_config(monkeypatch):
    mock_pipeline = Mock(return_value=[[{"generated_text": "reply"}]])
    monkeypatch.setitem(
        sys.modules,
        "transformers",
        SimpleNamespace(pipeline=Mock(return_value=mock_pipeline)),
    )
    assert NeuralGenerator("made-up", "tuned").generate(
        ["prompt"], SamplingConfig()
    ) == ["reply"]
    mock_pipeline.model.load_adapter.assert_called_once_with("tuned")
    assert vars(SamplingConfig()).items() <= mock_pipeline.call_args.kwargs.items()


def test_classification_metrics_are_zero_when_denominator_is_zero(spark):
    rows = [
        *[("x", 1, 1)] * 3,
        ("x", 0, 1),
        *[("x", 1, 0)] * 2,
        *[("x", 0, 0)] * 4,
        ("x", None, 1),
        ("y", 0, 0),
    ]
    predictions_df = frame(spark, "part string, label int, guess int", rows)
    assert to_sorted_rows(
        metrics.classification_metrics(predictions_df, "label", "guess", by=["part"])
    ) == [
        ("x", 10, 3, 1, 2, 4, 0.75, 0.6, 6 / 9, 0.7),
        ("y", 1, 0, 0, 0, 1, 0.0, 0.0, 0.0, 1.0),
    ]


def test_sweep_counts_probabilities_strictly_above_each_threshold(spark):
    scored_df = frame(
        spark, "label boolean, p double", [(True, 0.3), (True, 0.71), (False, 0.7)]
    )
    sweep_df = metrics.threshold_sweep(scored_df, "label", "p", [10, 30, 70])
    assert to_sorted_rows(sweep_df, "threshold_pct", "tp", "fp") == [
        (10, 2, 1),
        (30, 1, 1),
        (70, 1, 0),
    ]


def test_retrieval_metrics_deduplicate_hits_and_score_zero_without_hits(spark):
    hits = [(1, "k", "x", 1), (1, "k", "a", 2), (1, "k", "a", 3), (3, "k", "a", 1)]
    hits = frame(spark, "id int, kb string, fact_id string, rank int", hits)
    relevant_df = frame(
        spark,
        "id int, kb string, fact_id string",
        [(1, "k", "a"), (1, "k", "b"), (2, "k", "a")],
    )
    assert to_sorted_rows(metrics.retrieval_metrics(hits, relevant_df, [1, 3])) == [
        (1, 2, 0.0, 0.0, 0.0, 0.0),
        (3, 2, 0.5, 1 / 6, 0.25, 0.25),
    ]


def test_question_variants_are_deduplicated_before_search(spark, monkeypatch):
    variants = ["Which doctor?", "which doctor", " WHICH DOCTOR!"]
    facts_df = frame(
        spark,
        "kb string, fact_id string, fact string",
        [("doctors", "1", "ek"), ("doctors", "2", "doctor")],
    )
    query_counts, scan = [], exact._scan
    monkeypatch.setattr(
        exact,
        "_scan",
        lambda queries, *args: query_counts.append(len(queries))
        or scan(queries, *args),
    )
    assistant = Assistant(
        facts_df,
        DomainClassifier(LogisticModel(compute_reference_embedding("doctor"), 0.0)),
    )
    answers_df = assistant.answer(
        frame(spark, "id int, question string", list(enumerate(variants)))
    )
    prompts = [f"\nContext:\ndoctor\nQuestion: {variant}\n\n" for variant in variants]
    assert to_sorted_rows(answers_df, "id", "prompt") == list(
        enumerate(prompts)
    ) and query_counts == [1]

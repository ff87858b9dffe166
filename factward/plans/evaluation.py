"""Evaluate a saved assistant against manually labelled questions."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame

from factward.operators.answering import Assistant
from factward.operators.cases import Tables
from factward.operators.domain import score_domain, with_manual_label
from factward.operators.metrics import classification_metrics, retrieval_metrics
from factward.operators.relevance import (
    audit_labels,
    relevance_labels,
    routing_confusion,
)
from factward.operators.search.routed import routed_knn_join
from factward.sources.parquet import write_parquet
from factward.workspace import scratch_scope


def evaluate_assistant(
    questions: DataFrame,
    assistant: Assistant,
    curated: Tables,
    as_of: date,
    path: str,
    prefixes: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Write the ``labels``, ``classification``, ``routing`` and ``retrieval`` metrics under ``path`` and return them.

    ``questions`` must have ``id, question, domain_label, expected_fact``. Retrieval is evaluated at every cutoff
    up to the assistant's ``k``, and "next appointment" means after ``as_of``. Labels use the KIND:SUBJECT format
    unless ``prefixes`` is given; the ``labels`` table counts matched, unmatched and unparseable labels.
    """
    classifier = assistant.classifier
    scored = score_domain(
        with_manual_label(questions), classifier, threshold=assistant.threshold
    )
    with scratch_scope(questions.sparkSession):
        hits = routed_knn_join(
            questions, assistant.facts, assistant.k, classifier.encoder, assistant.rules
        )
        ground_truth = relevance_labels(questions, curated, as_of, prefixes)
        metrics = {
            "labels": audit_labels(questions, curated, as_of, prefixes)
            .groupBy("status")
            .count(),
            "classification": classification_metrics(scored, "label", "is_domain"),
            "routing": routing_confusion(questions, assistant.rules, prefixes),
            "retrieval": retrieval_metrics(
                hits, ground_truth, range(1, assistant.k + 1)
            ),
        }
        return {
            name: write_parquet(df, f"{path}/{name}") for name, df in metrics.items()
        }

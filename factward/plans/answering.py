"""Train the domain classifier and load an assistant from saved artifacts."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from factward.hospital import ROUTING_RULES
from factward.models.encoders import DEFAULT_ENCODER, Encoder
from factward.operators.answering import Assistant
from factward.operators.domain import (
    DomainClassifier,
    fit_domain_classifier,
    labelled_examples,
)
from factward.operators.routing import Rules
from factward.plans.layout import OutputLayout
from factward.sources.knowledge_store import KnowledgeStore


def train_domain_classifier(
    examples: DataFrame, out: str, encoder: Encoder = DEFAULT_ENCODER
) -> DomainClassifier:
    """Fit a classifier on examples with ``text`` and ``category``, save it in ``out`` and return it reloaded."""
    spark = examples.sparkSession
    path = OutputLayout(out).classifier
    fit_domain_classifier(labelled_examples(examples), encoder).save(spark, path)
    return DomainClassifier.load(spark, path, encoder)


def load_assistant(
    spark: SparkSession,
    out: str,
    encoder: Encoder = DEFAULT_ENCODER,
    rules: Rules = ROUTING_RULES,
    **options: Any,
) -> Assistant:
    """Load an assistant from ``out``, using the saved classifier and the knowledge bases referenced by ``rules``.

    ``options`` sets additional :class:`Assistant` fields, such as the generator.
    """
    layout = OutputLayout(out)
    facts = (
        KnowledgeStore.open(spark, layout.knowledge)
        .require_encoder(encoder.name)
        .read(rules)
    )
    return Assistant(
        facts,
        DomainClassifier.load(spark, layout.classifier, encoder),
        rules=rules,
        **options,
    )

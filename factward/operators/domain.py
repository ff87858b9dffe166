"""Classification of questions as hospital-related ("domain") or general."""

from __future__ import annotations

import logging
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from factward.functions.text import normalized
from factward.models.encoders import DEFAULT_ENCODER, Encoder
from factward.models.logistic import (
    MAX_ITERATIONS,
    ML_VECTOR_SCHEMA,
    LogisticModel,
    fit_logistic,
    to_ml_vectors,
)
from factward.operators.embedding import embed_text, with_column_from_vectors
from factward.sources.filesystem import Location

log = logging.getLogger(__name__)

THRESHOLD = 0.5


@dataclass(frozen=True)
class DomainClassifier:
    """A logistic regression model and the encoder that produced its training embeddings."""

    model: LogisticModel
    encoder: Encoder = DEFAULT_ENCODER

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier as a single JSON file, overwriting any existing file."""
        Location(spark, path).write_json(
            {"encoder": self.encoder.name, **vars(self.model)}
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, encoder: Encoder = DEFAULT_ENCODER
    ) -> DomainClassifier:
        model_data = Location(spark, path).read_json()
        if model_data["encoder"] != encoder.name:
            raise ValueError(
                f"{path} was fitted on the encoder {model_data['encoder']}, not on {encoder.name}"
            )
        return cls(
            LogisticModel(model_data["weights"], model_data["intercept"]), encoder
        )


def union_with_labels(positives: DataFrame, negatives: DataFrame) -> DataFrame:
    """Union positive (``label`` 1.0) and negative (``label`` 0.0) examples, keeping duplicates."""
    return positives.withColumn("label", lit(1.0)).unionByName(
        negatives.withColumn("label", lit(0.0))
    )


def labelled_examples(examples: DataFrame) -> DataFrame:
    """Select and label the examples with non-null ``text`` and a ``category`` of domain or general."""
    valid_df = examples.dropna(subset="text")
    return union_with_labels(
        valid_df.filter("category = 'domain'"), valid_df.filter("category = 'general'")
    )


def with_manual_label(questions: DataFrame, output_column: str = "label") -> DataFrame:
    """Parse ``domain_label`` into a boolean column: true for domain, false for non-domain, otherwise null."""
    label = normalized("domain_label")
    return questions.withColumn(
        output_column, when(label == "domain", True).when(label == "non-domain", False)
    )


def fit_domain_classifier(
    labelled_df: DataFrame,
    encoder: Encoder = DEFAULT_ENCODER,
    max_iterations: int = MAX_ITERATIONS,
    reg_param: float = 0.0,
) -> DomainClassifier:
    """Fit on ``text`` and ``label``. Duplicate examples are encoded once and weighted by their count."""
    weighted_df = (
        labelled_df.dropna(subset=["text", "label"])
        .groupBy("text", "label")
        .agg(count("*").alias("weight"))
    )
    embedded_df = embed_text(weighted_df, "text", encoder, packed=True)
    examples = with_column_from_vectors(
        embedded_df, "features", ML_VECTOR_SCHEMA, encoder.dims, to_ml_vectors
    )
    model = fit_logistic(examples, max_iterations, reg_param)
    if model is None:
        log.warning(
            "there are no labelled examples, so every question will get the probability 0.5"
        )
        model = LogisticModel([0.0] * encoder.dims, 0.0)
    return DomainClassifier(model, encoder)


def score_vectors(
    df: DataFrame, model: LogisticModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Score ``embedding`` to add ``p_domain`` and ``is_domain`` (``p_domain > threshold``). Nulls propagate."""
    dims = len(model.weights)
    scored_df = with_column_from_vectors(
        df,
        "p_domain",
        "double",
        dims,
        lambda matrix: pa.array(model.probabilities(matrix)),
    )
    return scored_df.withColumn("is_domain", col("p_domain") > threshold)


def score_domain(
    df: DataFrame,
    classifier: DomainClassifier,
    text_column: str = "question",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Embed ``text_column`` and apply :func:`score_vectors`. Both steps share one Python call, with no shuffle."""
    embedded_df = embed_text(df, text_column, classifier.encoder, packed=True)
    return score_vectors(embedded_df, classifier.model, threshold).drop("embedding")

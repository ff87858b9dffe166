"""Queries for domain classification, prompt building and end-to-end question answering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from factward.models.generators import Generator, QuotingGenerator
from factward.operators import answering, domain
from factward.operators.answering import Assistant
from factward.operators.metrics import classification_metrics
from factward.plans import answering as jobs
from factward.plans.knowledge import store_knowledge
from factward.plans.layout import OutputLayout
from factward.queries.inputs import read_all_curated, read_raw, read_raw_repartitioned
from factward.session import run_concurrently
from factward.workspace import scratch_path


def train_and_reload_classifier(
    spark: SparkSession, folder: str
) -> domain.DomainClassifier:
    """Train the classifier on the folder's examples, then save and reload it."""
    return jobs.train_domain_classifier(
        read_raw(spark, folder, "domain_examples"), scratch_path(spark, "classifier")
    )


def build_assistant(
    spark: SparkSession, folder: str, generator: Generator | None = None
) -> Assistant:
    """Build and save the knowledge bases and classifier for the folder, then load an assistant from them."""
    out = scratch_path(spark, "assistant")
    run_concurrently(
        spark,
        lambda: store_knowledge(
            read_all_curated(spark, folder), OutputLayout(out).knowledge
        ),
        lambda: jobs.train_domain_classifier(
            read_raw(spark, folder, "domain_examples"), out
        ),
    )
    return jobs.load_assistant(spark, out, generator=generator)


def labelled_union(spark: SparkSession, folder: str) -> DataFrame:
    """Combine the domain and general examples into one labelled training set."""
    return domain.labelled_examples(read_raw(spark, folder, "domain_examples")).drop(
        "category"
    )


LABELLED_UNION_SQL = """
SELECT example_id, text, CAST(category = 'domain' AS DOUBLE) AS label
FROM domain_examples WHERE text IS NOT NULL AND category IN ('domain', 'general')"""


def train_domain_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save the classifier, then return the reloaded model's prediction for each training example."""
    scored = domain.score_domain(
        labelled_union(spark, folder),
        train_and_reload_classifier(spark, folder),
        "text",
    )
    return scored.drop("text")


def fit_domain_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the classifier and return its metrics on the training set."""
    examples = labelled_union(spark, folder)
    scored = domain.score_domain(
        examples, domain.fit_domain_classifier(examples), "text"
    )
    return classification_metrics(scored, "label", "is_domain")


def score_domain(
    spark: SparkSession, folder: str, threshold: float = domain.THRESHOLD
) -> DataFrame:
    """Return each logged question's probability of being about the hospital, and whether it exceeds the threshold."""
    scored = domain.score_domain(
        read_raw(spark, folder, "questions"),
        train_and_reload_classifier(spark, folder),
        threshold=threshold,
    )
    return scored.select("id", "p_domain", "is_domain")


def answer_questions(
    spark: SparkSession, folder: str, generator: Generator | None = None
) -> DataFrame:
    """Return each logged question's route, domain prediction, context and prompt, plus an answer given a generator."""
    questions = read_raw(spark, folder, "questions").select("id", "question")
    return build_assistant(spark, folder, generator).answer(questions)


def generate_text(
    spark: SparkSession, folder: str, generator: Generator | None = None
) -> DataFrame:
    """Generate a response to each logged question without retrieved context."""
    questions = read_raw_repartitioned(spark, folder, "questions").withColumns(
        {"is_domain": lit(False), "context": lit("")}
    )
    prompts = answering.build_prompts(questions).select("id", "prompt")
    return answering.generate_text(prompts, generator or QuotingGenerator())

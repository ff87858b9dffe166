"""Prompt construction and answer generation."""

from __future__ import annotations

from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    concat,
    count,
    sort_array,
    struct,
    when,
)

from factward.functions.text import fill_template
from factward.hospital import ROUTING_RULES
from factward.models.arrays import map_distinct_texts, slices
from factward.models.generators import DEFAULT_SAMPLING, Generator, SamplingConfig
from factward.operators.domain import THRESHOLD, DomainClassifier, score_vectors
from factward.operators.embedding import embed_text
from factward.operators.joins import skew_safe_join
from factward.operators.routing import Rules, route_by_keywords
from factward.operators.search.exact import DEFAULT_LIMITS, SearchLimits
from factward.operators.search.routed import TEXT_KEY, nearest_facts, with_text_key
from factward.workspace import materialize, ship_package

# Prompt templates, and the fallback context for domain questions with no facts to search.
DOMAIN_PROMPT = "\nContext:\n{context}\nQuestion: {question}\n\n"
GENERAL_PROMPT = "{question}\n"
NO_CONTEXT = "I don't know :(."


def assemble_context(
    questions: DataFrame, hits: DataFrame, on: str = "id", fallback: str = NO_CONTEXT
) -> DataFrame:
    """Add ``n_facts`` and ``context``: each question's top-k hits in rank order, one per line, or ``fallback``."""
    ranked_facts = sort_array(collect_list(struct("rank", "fact")))["fact"]
    contexts = hits.groupBy(on).agg(
        count("*").cast("int").alias("n_facts"),
        array_join(ranked_facts, "\n").alias("context"),
    )
    return skew_safe_join(questions, contexts, on, "left").fillna(
        {"n_facts": 0, "context": fallback}
    )


def build_prompts(df: DataFrame) -> DataFrame:
    """Add ``prompt`` from ``question``, including ``context`` if ``is_domain``. Null questions get a null prompt."""
    prompt = when(col("is_domain"), fill_template(DOMAIN_PROMPT)).otherwise(
        fill_template(GENERAL_PROMPT)
    )
    return df.withColumn("prompt", prompt)


def generate_text(
    df: DataFrame,
    generator: Generator,
    sampling: SamplingConfig = DEFAULT_SAMPLING,
    batch_size: int = 16,
) -> DataFrame:
    """Add the generated ``completion`` and ``answer`` (prompt plus completion). Both are null if ``prompt`` is null.

    Each task batches prompts of similar length to minimize padding.
    """
    ship_package(df.sparkSession)

    def generate_completions(prompts: list[str]) -> pa.Array:
        sorted_prompts = sorted(prompts, key=len)
        completions = {}
        for batch in slices(len(prompts), batch_size):
            completions.update(
                zip(
                    sorted_prompts[batch],
                    generator.generate(sorted_prompts[batch], sampling),
                    strict=True,
                )
            )
        return pa.array([completions[prompt] for prompt in prompts], pa.string())

    @arrow_udf("string")
    def complete(prompts: pa.Array) -> pa.Array:
        return map_distinct_texts(prompts, generate_completions)

    # Sampling is nondeterministic, so the optimizer must not evaluate the UDF more than once.
    completions_df = df.withColumn(
        "completion", complete.asNondeterministic()("prompt")
    )
    return completions_df.withColumn("answer", concat("prompt", "completion"))


@dataclass(frozen=True)
class Assistant:
    """Question-answering pipeline that combines facts, a domain classifier and an optional generator."""

    facts: DataFrame
    classifier: DomainClassifier
    generator: Generator | None = None
    sampling: SamplingConfig = DEFAULT_SAMPLING
    k: int = 1
    threshold: float = THRESHOLD
    rules: Rules = field(default_factory=ROUTING_RULES.copy)
    limits: SearchLimits = DEFAULT_LIMITS

    def answer(self, questions: DataFrame) -> DataFrame:
        """Add ``kb, p_domain, is_domain, context, prompt``, and ``completion, answer`` if there is a generator.

        Each distinct question is processed once. Its embedding is used for both classification and retrieval,
        and general questions skip retrieval.
        """
        return with_answers(questions, self.answer_wordings(questions))

    def answer_wordings(self, questions: DataFrame) -> DataFrame:
        """Return the columns that :meth:`answer` adds, with one row per distinct question, keyed by ``TEXT_KEY``."""
        encoder = self.classifier.encoder
        routed_df = route_by_keywords(
            questions.select("question").dropna().distinct(), rules=self.rules
        )
        embedded_df = embed_text(
            with_text_key(routed_df), "question", encoder, packed=True
        )
        scored_df = materialize(
            score_vectors(embedded_df, self.classifier.model, self.threshold),
            "wordings",
        )

        hits = nearest_facts(
            scored_df.filter("is_domain"), self.facts, encoder, self.k, self.limits
        )
        context_df = assemble_context(scored_df.drop("embedding"), hits, TEXT_KEY).drop(
            "n_facts"
        )
        answers = build_prompts(
            context_df.withColumn("context", when(col("is_domain"), col("context")))
        )
        if self.generator:
            # Prompts are small but expensive to process, so Spark's size-based partitioning would use too few tasks.
            repartitioned_df = answers.repartition(
                questions.sparkSession.sparkContext.defaultParallelism
            )
            answers = generate_text(repartitioned_df, self.generator, self.sampling)
        return answers.drop("question")


def with_answers(questions: DataFrame, answers: DataFrame) -> DataFrame:
    """Left join questions to the output of :meth:`Assistant.answer_wordings` on the text key."""
    return skew_safe_join(with_text_key(questions), answers, TEXT_KEY, "left").drop(
        TEXT_KEY
    )

"""Queries for question routing and fact retrieval."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factward.hospital import ROUTING_RULES
from factward.operators import answering, routing
from factward.operators.domain import with_manual_label
from factward.operators.facts import all_facts
from factward.operators.search import routed
from factward.queries.facts import WITH_FACTS
from factward.queries.inputs import read_all_curated, read_all_standardized, read_raw
from factward.queries.knowledge import components_sql


def route_sql(text_column: str) -> str:
    patterns = {kb: "|".join(keywords) for kb, keywords in ROUTING_RULES.items()}
    when_clauses = [
        f"WHEN regexp_matches(lower({text_column}), '{pattern}') THEN '{kb}'"
        for kb, pattern in patterns.items()
    ]
    return f"CASE {' '.join(when_clauses)} END"


# Adds the CTEs `routed` (evaluation questions with their kb) and `hits` (the three nearest facts per question).
WITH_HITS = f"""{WITH_FACTS},
routed AS (SELECT *, {route_sql("question")} AS kb FROM eval_questions),
asked AS ({components_sql("routed", "question")}),
known AS ({components_sql("facts", "fact")}),
products AS (
    SELECT asked.text AS question, known.text AS fact, sum(asked.component * known.component) AS product
    FROM (SELECT DISTINCT kb, question AS text FROM routed) JOIN asked USING (text)
    JOIN (SELECT DISTINCT kb, known.* FROM facts JOIN known ON text = fact) AS known USING (kb, slot)
    GROUP BY ALL
),
distances AS (
    SELECT id, kb, fact_id, fact,
           CAST(question IN (SELECT text FROM asked) AS INTEGER) + CAST(fact IN (SELECT text FROM known) AS INTEGER)
               - 2 * coalesce(product, 0) AS dist2
    FROM routed JOIN facts USING (kb) LEFT JOIN products USING (question, fact)
),
hits AS (
    SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY round(dist2, 9), fact_id, fact) AS INTEGER) AS rank,
           kb, fact_id, fact, dist2
    FROM distances QUALIFY rank <= 3
)"""


def route_by_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Route each logged question to a knowledge base by keyword matching."""
    return routing.route_by_keywords(
        read_raw(spark, folder, "questions").select("id", "question")
    )


ROUTE_BY_KEYWORDS_SQL = (
    f"SELECT id, question, {route_sql('question')} AS kb FROM questions"
)


def routed_knn_join(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Retrieve the ``k`` nearest facts for each evaluation question from the knowledge base it is routed to."""
    questions = read_raw(spark, folder, "eval_questions").select("id", "question")
    hits = routed.routed_knn_join(
        questions, all_facts(read_all_curated(spark, folder)), k
    )
    return hits.select("id", "rank", "kb", "fact_id", "fact", "dist2")


ROUTED_KNN_JOIN_SQL = f"{WITH_HITS} SELECT * FROM hits"


def approx_routed_search(spark: SparkSession, folder: str) -> DataFrame:
    """Retrieve the nearest fact for each routed question in the full log.

    The speedup comes from searching each distinct question text once, not from approximation: feature-hashed vectors
    cluster too poorly for an index to prune many candidates. Duplicate facts cannot change the nearest match, so the
    records are not deduplicated.
    """
    questions = read_raw(spark, folder, "questions").select("id", "question")
    hits = routed.routed_knn_join(
        questions, all_facts(read_all_standardized(spark, folder))
    )
    return hits.select("id", "kb", "fact_id", "fact", "dist2")


def assemble_context(spark: SparkSession, folder: str) -> DataFrame:
    """Build each evaluation question's context from its three nearest facts, or the fallback text if it has none."""
    questions = routing.route_by_keywords(
        read_raw(spark, folder, "eval_questions")
    ).select("id", "kb")
    return answering.assemble_context(questions, routed_knn_join(spark, folder))


ASSEMBLE_CONTEXT_SQL = f"""{WITH_HITS}
SELECT id, routed.kb, CAST(count(fact) AS INTEGER) AS n_facts,
       coalesce(string_agg(fact, chr(10) ORDER BY rank), 'I don''t know :(.') AS context
FROM routed LEFT JOIN hits USING (id) GROUP BY ALL"""


def build_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """Build a prompt for each evaluation question, including the nearest fact for questions labelled as domain."""
    questions = with_manual_label(
        read_raw(spark, folder, "eval_questions"), "is_domain"
    ).fillna(False, ["is_domain"])
    hits = routed.routed_knn_join(
        questions.filter("is_domain"), all_facts(read_all_curated(spark, folder))
    )
    return answering.build_prompts(answering.assemble_context(questions, hits)).select(
        "id", "is_domain", "prompt"
    )


BUILD_PROMPTS_SQL = rf"""{WITH_HITS}
SELECT id, coalesce(lower(trim(domain_label, ' ')) = 'domain', false) AS is_domain,
       CASE WHEN is_domain
            THEN e'\nContext:\n' || coalesce(fact, 'I don''t know :(.') || e'\nQuestion: ' || question || e'\n\n'
            ELSE question || e'\n' END AS prompt
FROM routed LEFT JOIN (SELECT id, fact FROM hits WHERE rank = 1) USING (id)"""

"""Queries for sentence embeddings and knowledge base storage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from factward.hospital import APPOINTMENTS, DOCTORS, SCHEMAS
from factward.operators import embedding
from factward.operators.cleaning import curate
from factward.operators.deliveries import parse_lines, valid_rows
from factward.plans import knowledge
from factward.plans.curation import write_curated
from factward.plans.deliveries import curated_changes
from factward.queries.deliveries import WITH_LINES, WITH_MERGED_APPOINTMENTS
from factward.queries.facts import WITH_FACTS, facts_sql
from factward.queries.inputs import (
    read_all_curated,
    cleaned_columns_sql,
    curated,
    read_raw,
)
from factward.sources.knowledge_store import KnowledgeStore
from factward.workspace import scratch_path


def components_sql(relation: str, text_column: str) -> str:
    """Build a SELECT of ``text, slot, component`` for the non-zero components of each text's feature-hashed vector."""
    return f"""
SELECT text, slot, total / sqrt(sum(total * total) OVER (PARTITION BY text)) AS component
FROM (
    SELECT text, code % 384 AS slot, sum(CASE WHEN code < 2147483648 THEN 1 ELSE -1 END) AS total
    FROM (
        SELECT text, CAST('0x' || md5(unnest(regexp_extract_all(lower(text), '[a-z0-9]+')))[:8] AS BIGINT) AS code
        FROM (SELECT DISTINCT {text_column} AS text FROM {relation})
    )
    GROUP BY ALL HAVING total != 0
)"""


# Final CTE and SELECT for a statement that defines a `facts` relation.
# If a vector has no positive component, `peak` is the index of its first zero.
_FACT_VECTOR_STATS_SQL = f"""
outlines AS (
    SELECT text, count(*) AS nonzero,
           CASE WHEN max(component) > 0 THEN first(slot ORDER BY component DESC, slot) END AS peak, list(slot) AS slots
    FROM ({components_sql("facts", "fact")}) GROUP BY text
)
SELECT facts.*, CAST(coalesce(nonzero, 0) AS INTEGER) AS nonzero,
       CAST(coalesce(peak, list_filter(range(384), lambda slot: slot NOT IN slots)[1], 0) AS INTEGER) AS peak
FROM facts LEFT JOIN outlines ON text = fact"""


def embed_text(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the sentence embedding of each question."""
    return embedding.embed_text(
        read_raw(spark, folder, "questions"), "question"
    ).select("id", "embedding")


EMBED_TEXT_SQL = f"""
WITH sparse AS (
    SELECT text, map(list(slot), list(component)) AS components
    FROM ({components_sql("questions", "question")}) GROUP BY text
)
SELECT id, CASE WHEN question IS NOT NULL
                THEN list_transform(range(384), lambda slot: CAST(coalesce(components[slot], 0) AS FLOAT))
           END AS embedding
FROM questions LEFT JOIN sparse ON text = question"""


def build_knowledge_base(spark: SparkSession, folder: str) -> DataFrame:
    """Write the curated tables, build the five knowledge bases from them and summarize their vectors."""
    output_path = scratch_path(spark, "knowledge")
    write_curated(spark, read_all_curated(spark, folder), output_path)
    return embedding.summarize_vectors(
        knowledge.build_knowledge_base(spark, output_path).read()
    )


BUILD_KNOWLEDGE_BASE_SQL = f"{WITH_FACTS}, {_FACT_VECTOR_STATS_SQL}"


def read_kb(
    spark: SparkSession,
    folder: str,
    names: Sequence[str] | None = ("doctors", "billing"),
) -> DataFrame:
    """Write the precomputed vectors as named knowledge bases and read back only the requested ones."""
    store = KnowledgeStore.write(
        read_raw(spark, folder, "fact_vectors"), scratch_path(spark, "vectors")
    )
    return store.read(names).select(*SCHEMAS["fact_vectors"].names)


READ_KB_SQL = "SELECT * FROM fact_vectors WHERE kb IN ('doctors', 'billing')"


def write_kb(spark: SparkSession, folder: str) -> DataFrame:
    """Write the precomputed vectors as named knowledge bases and read all of them back."""
    return read_kb(spark, folder, names=None)


WRITE_KB_SQL = "SELECT * FROM fact_vectors"


def rebuild_one_kb(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize a store of doctors and patients after rebuilding only the doctors with incoming records added."""
    tables = {name: curated(spark, folder, name) for name in ("doctors", "patients")}
    store = knowledge.store_knowledge(tables, scratch_path(spark, "knowledge"))
    incoming_doctors = valid_rows(
        parse_lines(read_raw(spark, folder, "export_lines"), DOCTORS), DOCTORS
    )
    all_doctors = curate(
        read_raw(spark, folder, "doctors").unionByName(incoming_doctors), DOCTORS
    )
    knowledge.rebuild_knowledge_base(store, all_doctors, DOCTORS)
    return embedding.summarize_vectors(store.read())


REBUILD_ONE_KB_SQL = f"""{WITH_LINES},
grown AS (
    SELECT DISTINCT {cleaned_columns_sql(DOCTORS)}
    FROM (SELECT * FROM doctors UNION ALL BY NAME SELECT * FROM parsed_doctors WHERE problem IS NULL)
),
facts AS ({facts_sql("doctors", "grown")} UNION ALL {facts_sql("patients")}), {_FACT_VECTOR_STATS_SQL}"""


def refresh_knowledge_base(spark: SparkSession, folder: str) -> DataFrame:
    """Build the appointments knowledge base, merge incremental changes into it and summarize its vectors."""
    appointments = curated(spark, folder, "appointments")
    store = knowledge.store_knowledge(
        {"appointments": appointments}, scratch_path(spark, "knowledge")
    )
    changes = curated_changes(
        parse_lines(read_raw(spark, folder, "export_lines"), APPOINTMENTS), APPOINTMENTS
    )
    knowledge.refresh_knowledge_base(store, changes, APPOINTMENTS)
    return embedding.summarize_vectors(store.read())


REFRESH_KNOWLEDGE_BASE_SQL = f"""{WITH_MERGED_APPOINTMENTS},
facts AS ({facts_sql("appointments", "merged_appointments")}), {_FACT_VECTOR_STATS_SQL}"""

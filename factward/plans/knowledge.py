"""Build and incrementally refresh the knowledge bases."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from factward.hospital import RECORD_TABLES, RecordTable
from factward.models.encoders import DEFAULT_ENCODER, Encoder
from factward.operators.cases import Tables
from factward.operators.embedding import embed_text
from factward.operators.facts import record_facts_with_lineage
from factward.operators.frames import union_by_name
from factward.operators.joins import semi_join, anti_join
from factward.plans.curation import read_curated
from factward.plans.layout import OutputLayout
from factward.sources.knowledge_store import KnowledgeStore
from factward.sources.revisions import MAX_REVISIONS
from factward.workspace import materialize, scratch_scope

log = logging.getLogger(__name__)


def encode_facts(curated: DataFrame, table: RecordTable, encoder: Encoder) -> DataFrame:
    """Convert a table's records to knowledge base rows: facts with lineage and embeddings."""
    return embed_text(
        record_facts_with_lineage(curated, table), "fact", encoder, packed=True
    )


def store_knowledge(
    curated: Tables,
    path: str,
    encoder: Encoder = DEFAULT_ENCODER,
    tables: Mapping[str, RecordTable] = RECORD_TABLES,
) -> KnowledgeStore:
    """Overwrite the store with one knowledge base per table. Requires no shuffle."""
    facts_by_table = {
        name: encode_facts(df, tables[name], encoder) for name, df in curated.items()
    }
    return KnowledgeStore.write_facts(
        next(iter(curated.values())).sparkSession, facts_by_table, path, encoder.name
    )


def build_knowledge_base(
    spark: SparkSession, out: str, encoder: Encoder = DEFAULT_ENCODER
) -> KnowledgeStore:
    """Build the knowledge bases at ``out/kb`` from the curated tables in ``out``, and log their row counts."""
    curated = read_curated(spark, out)
    # Each record produces one fact, so count the input records during the write.
    observations = {name: Observation() for name in curated}
    observed_tables = {
        name: df.observe(observations[name], count("*").alias("n"))
        for name, df in curated.items()
    }
    store = store_knowledge(observed_tables, OutputLayout(out).knowledge, encoder)
    for name, observation in observations.items():
        log.info("knowledge base %s holds %d facts", name, observation.get["n"])
    return store


def rebuild_knowledge_base(
    store: KnowledgeStore,
    curated: DataFrame,
    table: RecordTable,
    encoder: Encoder = DEFAULT_ENCODER,
) -> None:
    """Overwrite one table's knowledge base without affecting the others. A failed job leaves it unchanged."""
    store.require_encoder(encoder.name).table(table.name).overwrite(
        encode_facts(curated, table, encoder)
    )


def refresh_knowledge_base(
    store: KnowledgeStore,
    changes: DataFrame,
    table: RecordTable,
    encoder: Encoder = DEFAULT_ENCODER,
) -> None:
    """Upsert the facts for changed records. ``changes`` must have one curated row per id.

    Stored embeddings are reused when the id and fact text are unchanged, so only new text is encoded. The refresh
    is atomic and safe to rerun after an interruption. Changes tagged with their delivery, such as those from
    ``curated_changes``, cannot overwrite a later delivery.
    """
    kb_table = store.require_encoder(encoder.name).table(table.name)
    join_keys = ["record_id", "fact"]
    with scratch_scope(store.spark):
        facts = materialize(
            record_facts_with_lineage(changes, table).drop("kb"), "facts"
        )
        existing = semi_join(
            kb_table.read().select(*join_keys, "embedding"), facts, join_keys
        )
        unchanged = materialize(existing.dropDuplicates(join_keys), "unchanged")
        new_facts = embed_text(
            anti_join(facts, unchanged, join_keys), "fact", encoder, packed=True
        )
        kb_table.upsert(union_by_name([facts.join(unchanged, join_keys), new_facts]))
    kb_table.compact(above=MAX_REVISIONS)

"""Streaming jobs that incrementally update tables, knowledge bases and summaries from incoming records."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, struct, to_json, unhex
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from factward.hospital import (
    BILLING,
    DELIVERY_FIELDS,
    DELIVERY_ORDER,
    LONG,
    MONEY,
    TEXT,
    RecordTable,
    schema_of,
)
from factward.models.encoders import DEFAULT_ENCODER, Encoder
from factward.operators.cases import (
    BILL_JOIN_KEYS,
    Tables,
    billable_treatments,
    billed_cases,
    doctor_totals,
)
from factward.operators.cleaning import standardize
from factward.operators.deliveries import latest_changes, parse_lines, rejected_lines
from factward.operators.joins import semi_join, filter_by_key_ranges
from factward.plans.knowledge import encode_facts
from factward.sources.knowledge_store import KnowledgeStore
from factward.sources.parquet import write_parquet
from factward.sources.revisions import VersionedTable
from factward.streaming.runner import Schedule, idempotent_batch_writer
from factward.workspace import materialize


def deduplicate_stream(raw_df: DataFrame, table: RecordTable) -> DataFrame:
    """Standardize and deduplicate a stream, emitting only the first occurrence of each row.

    The state holds a 32-byte digest per row, regardless of row size. Unlike batch deduplication, streaming
    deduplication shuffles every duplicate of a row to one task, so each task drops local duplicates first.
    """

    def drop_local_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(
                    batch["_digest"].dictionary_encode().indices, return_index=True
                )[1]
            )

    df = standardize(raw_df, table)
    # Adding zero normalizes -0.0 to 0.0. They compare equal but would serialize, and so hash, differently.
    df = df.withColumns(
        {name: col(name) + 0.0 for name, dtype in df.dtypes if dtype == "double"}
    )
    df = df.withColumn("_digest", unhex(sha2(to_json(struct("*")), 256)))
    return (
        df.mapInArrow(drop_local_duplicates, df.schema)
        .dropDuplicates(["_digest"])
        .drop("_digest")
    )


def start_curation(
    raw_df: DataFrame, table: RecordTable, path: str, schedule: Schedule
) -> StreamingQuery:
    """Append raw rows to the curated Parquet table at ``path``, dropping duplicates however late they arrive."""
    writer = (
        deduplicate_stream(raw_df, table)
        .writeStream.format("parquet")
        .option("path", path)
    )
    return schedule.start(raw_df.sparkSession, writer)


def latest_state_table(
    spark: SparkSession, path: str, table: RecordTable
) -> VersionedTable:
    """Return the table of the latest record per id, with delivery metadata identifying its source line."""
    schema = StructType([*table.schema, *DELIVERY_FIELDS])
    return VersionedTable(
        spark, path, schema, key=[table.id_column], sequence=DELIVERY_ORDER
    )


def start_ingest(
    lines: DataFrame,
    table: RecordTable,
    path: str,
    quarantine_path: str,
    schedule: Schedule,
) -> StreamingQuery:
    """Upsert one table's valid CSV lines into :func:`latest_state_table` and quarantine malformed lines.

    The target resolves key conflicts by delivery order, so a batch needs no streaming state or target lookup.
    """
    target = latest_state_table(lines.sparkSession, path, table)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        parsed_df = parse_lines(batch_df, table)
        write_parquet(rejected_lines(parsed_df), f"{quarantine_path}/batch={label}")
        target.upsert(latest_changes(parsed_df, table), label)

    return schedule.start(
        lines.sparkSession,
        lines.writeStream.foreachBatch(
            idempotent_batch_writer(target, write_batch, schedule)
        ),
    )


def start_knowledge_feed(
    raw_df: DataFrame,
    table: RecordTable,
    store_path: str,
    schedule: Schedule,
    encoder: Encoder = DEFAULT_ENCODER,
) -> StreamingQuery:
    """Append a fact and its embedding to the table's knowledge base for each distinct row in the stream.

    Rows are not deduplicated against an earlier batch build, so pass only rows that arrived after that build.
    """
    spark = raw_df.sparkSession
    target = KnowledgeStore.open_or_create(spark, store_path, encoder.name).table(
        table.name
    )
    facts = encode_facts(deduplicate_stream(raw_df, table), table, encoder)
    return schedule.start(
        spark,
        facts.writeStream.foreachBatch(
            idempotent_batch_writer(target, target.append, schedule)
        ),
    )


def doctor_summary_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of case count and average cost per doctor, with running totals for incremental updates."""
    schema = schema_of(
        doctor_id=TEXT, n_cases=LONG, avg_cost=MONEY, total_cost=MONEY, n_costs=LONG
    )
    return VersionedTable(spark, path, schema, key=["doctor_id"])


def materialize_billable(curated: Tables) -> DataFrame:
    """Materialize ``billable_treatments`` sorted by ``treatment_id`` to enable data skipping for each batch of bills."""
    partitioned_df = billable_treatments(curated).repartitionByRange("treatment_id")
    return materialize(partitioned_df.sortWithinPartitions("treatment_id"), "billable")


def start_doctor_summary(
    bills: DataFrame, billable_df: DataFrame, path: str, schedule: Schedule
) -> StreamingQuery:
    """Incrementally update :func:`doctor_summary_table` from raw bills, upserting only the affected doctors.

    ``billable_df`` is the result of :func:`materialize_billable`, so the other four tables are joined once rather
    than per batch. New bills are joined to it in a batch join, where Spark can adapt to data size and key skew.
    """
    target = doctor_summary_table(bills.sparkSession, path)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        new_bills = materialize(batch_df, "bills")
        cases = materialize(
            billed_cases(
                filter_by_key_ranges(billable_df, new_bills, "treatment_id"), new_bills
            ),
            "cases",
        )
        previous_totals = semi_join(target.read(), cases, "doctor_id")
        target.upsert(doctor_totals(cases, previous_totals), label)

    writer = deduplicate_stream(bills, BILLING).select(BILL_JOIN_KEYS).writeStream
    return schedule.start(
        bills.sparkSession,
        writer.foreachBatch(idempotent_batch_writer(target, write_batch, schedule)),
    )

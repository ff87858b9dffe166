"""Test each stream with incremental input, including an empty file, a restart after each file and a replayed batch."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest

from factward.hospital import APPOINTMENTS, SCHEMAS, TREATMENTS
from factward.models.logistic import LogisticModel
from factward.operators.answering import Assistant
from factward.operators.cases import case_table, doctor_totals
from factward.operators.domain import DomainClassifier
from factward.operators.routing import daily_route_counts
from factward.plans.knowledge import store_knowledge
from factward.queries.inputs import read_all_curated, curated, read_raw
from factward.session import session_settings
from factward.sources.knowledge_store import KnowledgeStore
from factward.streaming import questions, records
from factward.streaming.runner import STATE_SETTINGS, Schedule, read_file_stream
from tests.support import assert_same_rows, compute_reference_embedding


@pytest.fixture
def deliver(spark, awkward, tmp_path):
    def run(table_name, start_query):
        table = pq.read_table(f"{awkward}/{table_name}.parquet")
        input_dir = tmp_path / "inbox"
        midpoint = table.num_rows // 2

        def process_available_files(checkpoint):
            stream_df = read_file_stream(
                spark, str(input_dir), SCHEMAS[table_name], files_per_batch=1
            )
            schedule = Schedule(
                str(tmp_path / checkpoint), state_partitions=2, max_revisions=2
            )
            start_query(stream_df, schedule).awaitTermination()

        input_dir.mkdir()
        pq.write_table(table[:0], input_dir / "empty.parquet")
        process_available_files("first")
        pq.write_table(table[midpoint:], input_dir / "later rows.parquet")
        process_available_files("first")
        # Copy the checkpoint without its last commit to simulate a crash just after the sink write.
        shutil.copytree(
            tmp_path / "first",
            tmp_path / "crashed",
            ignore=lambda folder, _: (
                ["1", ".1.crc"] if folder.endswith("commits") else []
            ),
        )
        pq.write_table(table[:midpoint], input_dir / "ancient.parquet")
        os.utime(input_dir / "ancient.parquet", (1e9, 1e9))
        process_available_files("crashed")
        process_available_files("crashed")

    return run


def test_streaming_curated_table_matches_batch(spark, awkward, deliver, tmp_path):
    path = str(tmp_path / "table")
    deliver(
        "appointments",
        lambda df, schedule: records.start_curation(df, APPOINTMENTS, path, schedule),
    )
    assert_same_rows(spark.read.parquet(path), curated(spark, awkward, "appointments"))
    assert [spark.conf.get(key, None) for key in STATE_SETTINGS] == [None] * len(
        STATE_SETTINGS
    )


def test_streaming_knowledge_base_matches_batch(spark, awkward, deliver, tmp_path):
    path = str(tmp_path / "streamed")
    deliver(
        "treatments",
        lambda df, schedule: records.start_knowledge_feed(
            df, TREATMENTS, path, schedule
        ),
    )
    batch_store = store_knowledge(
        {"treatments": curated(spark, awkward, "treatments")}, str(tmp_path / "built")
    )
    assert_same_rows(KnowledgeStore.open(spark, path).read(), batch_store.read())
    assert (
        len(KnowledgeStore.open(spark, path).table("treatments").live_revisions()) <= 2
    )


def test_streaming_doctor_summary_matches_batch(spark, awkward, deliver, tmp_path):
    path = str(tmp_path / "summary")
    tables = read_all_curated(spark, awkward)
    billable = records.materialize_billable(tables)
    deliver(
        "billing",
        lambda df, schedule: records.start_doctor_summary(df, billable, path, schedule),
    )
    assert_same_rows(
        records.doctor_summary_table(spark, path).read(),
        doctor_totals(case_table(tables)),
    )


def test_streaming_route_counts_match_batch(spark, awkward, deliver, tmp_path):
    path = str(tmp_path / "counts")
    deliver(
        "questions",
        lambda df, schedule: questions.start_route_counts(df, path, schedule),
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "UTC"}):
        expected = daily_route_counts(read_raw(spark, awkward, "questions")).toArrow()
    counts_table = questions.route_counts_table(spark, path)
    assert_same_rows(counts_table.read(), expected)
    assert len(counts_table.live_revisions()) == 1


def test_streaming_answers_match_batch(spark, awkward, deliver, tmp_path):
    facts_df = store_knowledge(
        read_all_curated(spark, awkward), str(tmp_path / "kb")
    ).read()
    assistant = Assistant(
        facts_df,
        DomainClassifier(LogisticModel(-compute_reference_embedding("hello"), 0.5)),
    )
    path = f"{tmp_path}/out"
    deliver(
        "questions",
        lambda df, schedule: questions.start_answering(df, assistant, path, schedule),
    )
    assert_same_rows(
        questions.read_answers(spark, path),
        assistant.answer(read_raw(spark, awkward, "questions")),
    )

from __future__ import annotations

import logging

import pytest

from factward.hospital import APPOINTMENTS, DOCTORS
from factward.operators.search.routed import routed_knn_join
from factward.plans.knowledge import (
    build_knowledge_base,
    rebuild_knowledge_base,
    refresh_knowledge_base,
    store_knowledge,
)
from tests.stand_ins import FlakyEncoder, RequiredWordEncoder
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    get_final_plan,
    frame,
    to_sorted_rows,
)


@pytest.fixture
def visits(spark):
    def make_appointments(*rows):
        records = [
            {"appointment_id": appointment_id, "reason_for_visit": reason}
            for appointment_id, reason in rows
        ]
        return frame(spark, APPOINTMENTS.schema, records)

    return make_appointments


@pytest.fixture
def tables(spark, visits):
    return {
        "appointments": visits(
            ("a1", "cough"),
            ("a1", "cold"),
            ("a2", "rash"),
            ("a3", "cut"),
            (None, "cut"),
        ),
        "doctors": frame(spark, DOCTORS.curated_schema, [{"doctor_id": "d1"}]),
    }


def test_rebuild_does_not_modify_other_knowledge_bases(tables, visits, tmp_path):
    store = store_knowledge(tables, str(tmp_path))
    doctors_mtimes = get_file_mtimes(tmp_path / "kb=doctors")
    for rows in ([("a9", "new")], [("a9", "new")], []):
        rebuild_knowledge_base(store, visits(*rows), APPOINTMENTS)
        assert to_sorted_rows(store.read(), "fact_id") == [
            *[row[:1] for row in rows],
            ("d1",),
        ]
    assert get_file_mtimes(tmp_path / "kb=doctors") == doctors_mtimes != {}


def test_failed_rebuild_preserves_existing_facts(tables, visits, tmp_path):
    store = store_knowledge(tables, str(tmp_path))
    original_rows = to_sorted_rows(store.read())
    with pytest.raises(Exception, match="should not have seen"):
        rebuild_knowledge_base(
            store,
            visits(("a9", "new")),
            APPOINTMENTS,
            RequiredWordEncoder(word="nothing"),
        )
    assert to_sorted_rows(store.read()) == original_rows


def test_read_after_refresh_and_compaction_has_no_shuffle(tables, visits, tmp_path):
    store = store_knowledge(tables, str(tmp_path))
    refresh_knowledge_base(store, visits(("a1", "fresh")), APPOINTMENTS)
    refreshed_rows = to_sorted_rows(store.read())
    store.table("appointments").compact()
    assert to_sorted_rows(
        store.read()
    ) == refreshed_rows and "Exchange" not in get_final_plan(store.read())


def test_refresh_encodes_only_new_facts_and_recovers_from_failure(
    tables, visits, tmp_path
):
    store = store_knowledge(tables, f"{tmp_path}/refreshed")
    original_rows = to_sorted_rows(store.read())
    changes = [("a1", "fresh cough"), ("a2", "rash"), ("", "fresh cut")]
    with pytest.raises(Exception, match="should not have seen"):
        refresh_knowledge_base(
            store, visits(*changes), APPOINTMENTS, RequiredWordEncoder(word="nothing")
        )
    assert to_sorted_rows(store.read()) == original_rows

    merged_df = visits(*changes, ("a3", "cut"), (None, "cut"))
    rebuilt_store = store_knowledge(
        {**tables, "appointments": merged_df}, f"{tmp_path}/new"
    )
    for word in ("fresh", "nothing"):
        refresh_knowledge_base(
            store, visits(*changes), APPOINTMENTS, RequiredWordEncoder(word=word)
        )
        assert_same_rows(store.read(), rebuilt_store.read())


def test_task_retries_do_not_change_stored_facts_or_search_results(
    spark, tables, tmp_path
):
    baseline_df = store_knowledge(tables, f"{tmp_path}/steady").read()
    retried_df = store_knowledge(tables, f"{tmp_path}/shaken", FlakyEncoder()).read()
    assert_same_rows(retried_df, baseline_df)
    questions_df = frame(
        spark, "question string", [("visit for a rash",), ("doctor d1",)]
    )
    hits_df = routed_knn_join(
        questions_df, retried_df.drop("embedding"), 2, FlakyEncoder()
    )
    assert_same_rows(hits_df, routed_knn_join(questions_df, baseline_df, 2))

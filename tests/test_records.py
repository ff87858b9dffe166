"""Test cases, reports, quality checks and lookups against hand-computed results on a small synthetic dataset."""

from __future__ import annotations

from datetime import date

import pytest

from factward.hospital import RECORD_TABLES
from factward.operators import cases, lookups, quality, reports
from factward.operators.ranking import with_rank
from tests.support import frame, to_sorted_rows

JANUARY = date(2024, 1, 10)
NEXT_JANUARY = date(2025, 1, 10)
HOSPITAL_TABLES = {
    "patients": (
        "patient_id patient_first_name patient_last_name gender",
        [
            ("p1", "ann", "lee", "f"),
            ("p1", "ann", "lee", None),
            ("p2", "ann", "lee", "f"),
            ("p3", "bo", "ek", "m"),
        ],
    ),
    "doctors": ("doctor_id doctor_last_name", [("d1", "moss")]),
    "appointments": (
        "appointment_id patient_id doctor_id appointment_date appointment_time",
        [
            ("a1", "p1", "d1", JANUARY, "10:00:00"),
            ("a2", "p1", "gone", JANUARY, "9:00:00"),
            ("a0", "p1", "d1", JANUARY, "tbc"),
            ("a3", "p2", "d1", NEXT_JANUARY, "25:00:00"),
            ("a4", "gone", "d1", None, None),
        ],
    ),
    "treatments": (
        "treatment_id appointment_id cost",
        [
            ("t1", "a1", 10.0),
            ("t1", "a2", 1.0),
            ("t2", "a2", 1.0),
            ("t3", "a3", 60.0),
            ("t4", "a4", 1.0),
            ("t5", None, 1.0),
        ],
    ),
    "billing": (
        "bill_id patient_id treatment_id",
        [
            *[("b1", "p1", "t1"), ("b2", "p1", "t1"), ("b3", "p2", "t3")],
            *[
                ("x1", "p1", None),
                ("x2", "p1", "t5"),
                ("x3", "p2", "t1"),
                ("x4", "gone", "t4"),
                ("x5", "p1", "t2"),
            ],
        ],
    ),
}


@pytest.fixture(scope="module")
def tables(spark):
    return {
        name: frame(
            spark,
            RECORD_TABLES[name].curated_schema,
            [dict(zip(columns.split(), row)) for row in rows],
        )
        for name, (columns, rows) in HOSPITAL_TABLES.items()
    }


@pytest.fixture(scope="module")
def names(spark):
    requests = [
        (1, " ANN", "Lee ", date(2024, 1, 9)),
        (2, "ann", "lee", JANUARY),
        (3, "bo", "ek", None),
        (4, None, "ek", None),
    ]
    return frame(
        spark,
        "request_id int, first_name string, last_name string, as_of date",
        requests,
    )


def test_case_join_fans_out_on_record_versions_and_multiple_bills(tables):
    cases_df = cases.case_table(tables)
    assert len(cases_df.columns) == 34
    assert to_sorted_rows(cases_df, "bill_id", "gender") == [
        ("b1", None),
        ("b1", "f"),
        ("b2", None),
        ("b2", "f"),
        ("b3", "f"),
    ]


def test_case_join_requires_both_foreign_keys_but_allows_null_bill_id(spark, tables):
    rows = [
        ("b1", None, "t3"),
        ("b2", "p2", None),
        (None, None, None),
        (None, "p2", "t3"),
        *[("b3", "p2", "t3")] * 2,
    ]
    bills_df = frame(
        spark, "bill_id string, patient_id string, treatment_id string", rows
    )
    assert to_sorted_rows(
        cases.case_table({**tables, "billing": bills_df}), "bill_id"
    ) == [(None,), ("b3",), ("b3",)]
    assert cases.case_table({**tables, "billing": bills_df.limit(0)}).isEmpty()


@pytest.mark.parametrize("build", [cases.case_table, cases.counted_cases])
def test_summaries_count_every_case(tables, build):
    assert to_sorted_rows(cases.summary_by_doctor(build(tables))) == [("d1", 5, 20.0)]
    assert to_sorted_rows(cases.cases_by_month(build(tables))) == [(1, 5)]


def test_invalid_date_yields_null_month(spark):
    dates_df = frame(spark, "day string", [("2025-02-30",), ("2025-02-03",)])
    assert to_sorted_rows(cases.cases_by_month(dates_df, "day")) == [(None, 1), (2, 1)]


def test_dropped_bill_reason_is_furthest_join_step_reached(tables):
    dropped_bills = to_sorted_rows(
        quality.find_dropped_bills(tables), "bill_id", "reason"
    )
    assert dropped_bills == list(
        zip(["x1", "x2", "x3", "x4", "x5"], quality.DROP_REASONS)
    )


def test_key_conflicts_treat_null_as_distinct_value(tables):
    assert to_sorted_rows(quality.find_key_conflicts(tables)) == [
        ("patients", "p1", 2, "gender"),
        ("treatments", "t1", 2, "appointment_id,cost"),
    ]


def test_treatment_linked_to_two_appointments_is_counted_once(tables):
    counts_df = reports.treatments_per_patient(
        tables["patients"], tables["appointments"], tables["treatments"]
    )
    assert to_sorted_rows(counts_df) == [("p1", 2), ("p2", 1), ("p3", 0)]


@pytest.mark.parametrize(
    "dense, places", [(False, [1, 1, 3, 4, 4]), (True, [1, 1, 2, 3, 3])]
)
def test_ties_share_rank_and_nulls_rank_last(spark, dense, places):
    scores_df = frame(
        spark, "item int, score double", list(enumerate([5.0, 5.0, -1.0, None, None]))
    )
    assert to_sorted_rows(
        with_rank(scores_df, "score", dense=dense), "item", "rank"
    ) == list(enumerate(places))


def test_top_k_includes_ties(spark):
    visits_df = frame(
        spark, "reason_for_visit string", [(reason,) for reason in "aaabbccd"]
    )
    assert to_sorted_rows(reports.top_visit_reasons(visits_df, k=2)) == [
        ("a", 3, 1),
        ("b", 2, 2),
        ("c", 2, 2),
    ]


def test_key_lookup_distinguishes_missing_record_from_unmatched_foreign_key(
    spark, tables
):
    requests_df = frame(
        spark,
        "request_id int, record_id string",
        [(1, " A1 "), (2, "a2"), (3, "a9"), (4, None)],
    )
    result_df = lookups.lookup_by_key(
        requests_df,
        tables["appointments"],
        "appointment_id",
        ["doctor_last_name"],
        via=[(tables["doctors"], "doctor_id")],
    )
    assert to_sorted_rows(result_df.drop("record_id")) == [
        (1, True, "moss"),
        (2, True, None),
        (3, False, None),
        (4, False, None),
    ]


def test_name_lookup_returns_each_matching_patient_once(tables, names):
    result_df = lookups.patient_ids_by_name(
        names.filter("request_id != 2"), tables["patients"]
    )
    expected = [(1, "p1", 2), (1, "p2", 2), (3, "p3", 1), (4, None, 0)]
    assert (
        to_sorted_rows(result_df, "request_id", "patient_id", "n_matches") == expected
    )


def test_name_lookup_distinguishes_patient_without_records_from_unknown_name(
    tables, names
):
    result_df = lookups.records_by_name(
        names.filter("request_id > 2"), tables["patients"], tables["billing"]
    )
    assert to_sorted_rows(result_df, "request_id", "patient_id", "bill_id") == [
        (3, "p3", None),
        (4, None, None),
    ]


def test_next_appointment_is_strictly_after_as_of_and_ordered_by_parsed_time(
    tables, names
):
    result_df = lookups.next_appointment(
        names, tables["patients"], tables["appointments"]
    )
    assert to_sorted_rows(
        result_df, "request_id", "patient_id", "appointment_id", "appointment_time"
    ) == [
        *[(1, "p1", "a2", "09:00:00"), (1, "p2", "a3", None)],
        *[(2, "p1", None, None), (2, "p2", "a3", None)],
        *[(3, "p3", None, None), (4, None, None, None)],
    ]

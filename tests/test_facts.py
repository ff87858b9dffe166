from __future__ import annotations

import math
from datetime import date

import pytest

from factward.hospital import APPOINTMENTS, BILLING
from factward.operators.facts import record_facts, render_facts
from tests.support import frame, to_sorted_rows


def render_fact_values(spark, data_type, style, values):
    df = frame(spark, f"id int, value {data_type}", list(enumerate(values)))
    facts_by_id = dict(
        to_sorted_rows(render_facts(df, "kb", f"{{value:{style}}}"), "fact_id", "fact")
    )
    return [facts_by_id[str(row_id)] for row_id in range(len(values))]


def test_money_format_rounds_to_cents_without_scientific_notation(spark):
    expected = {
        **{
            1381.0: "1381.0",
            771.2: "771.2",
            12345678.9: "12345678.9",
            -0.07: "-0.07",
            19.999: "20.0",
            -0.001: "0.0",
        },
        **{1e40: f"1{'0' * 40}.0", math.inf: "None", math.nan: "None", None: "None"},
    }
    assert render_fact_values(spark, "double", "money", list(expected)) == list(
        expected.values()
    )


def test_clock_format_renders_only_valid_times(spark):
    times = [
        "0:00:00",
        "9:10:00",
        "23:59:59",
        "24:00:00",
        "9:10",
        "9:10:60",
        "9:10:00\n",
        None,
    ]
    assert render_fact_values(spark, "string", "clock", times) == [
        "00:00:00",
        "09:10:00",
        "23:59:59",
        *["None"] * 5,
    ]


def test_template_values_are_inserted_verbatim(spark):
    df = frame(
        spark,
        "note string, day date, key int",
        [("{day} %s $1 \\", date(2025, 1, 2), 7), (None, None, None)],
    )
    assert to_sorted_rows(
        render_facts(df, "notes", "{{{note}}} 100% on {day}", "key", null_text="?")
    ) == [
        ("notes", None, "{?} 100% on ?"),
        ("notes", "7", "{{day} %s $1 \\} 100% on 2025-01-02"),
    ]


def test_unknown_format_style_raises(spark):
    with pytest.raises(ValueError, match="roman"):
        render_facts(spark.range(1), "kb", "{id:roman}")


def test_billing_record_renders_as_sentence(spark):
    billing_df = frame(
        spark,
        BILLING.schema,
        [("b7", "p1", "t1", date(2025, 3, 4), 250.0, "cash", "paid")],
    )
    expected_fact = "Billing record b7 with the patient id p1 dated 2025-03-04 amount 250.0 paid via cash (status paid)."
    assert to_sorted_rows(record_facts(billing_df, BILLING)) == [
        ("billing", "b7", expected_fact)
    ]


def test_null_strings_render_as_empty_and_other_nulls_as_none(spark):
    expected_fact = (
        "Appointment  on None at None for reason  with doctor  and patient ."
    )
    all_null_df = frame(spark, APPOINTMENTS.schema, [{}])
    assert to_sorted_rows(record_facts(all_null_df, APPOINTMENTS)) == [
        ("appointments", "", expected_fact)
    ]

from __future__ import annotations

import math

import pytest

from factward.hospital import DOCTORS
from factward.operators import cleaning
from factward.operators.scaling import replicate
from tests.support import frame, to_sorted_rows


def test_normalization_trims_only_leading_and_trailing_ascii_spaces(spark):
    cases = {
        "  Ab  C ": "ab  c",
        "\tX ": "\tx",
        "\xa0Y": "\xa0y",
        "   ": "",
        None: None,
    }
    df = frame(spark, "value string, expected string", list(cases.items()))
    assert all(
        value == expected
        for value, expected in to_sorted_rows(
            cleaning.normalize_strings(df, ["expected"])
        )
    )


@pytest.fixture(params=["en", "tr"])
def locale(spark, request):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class(request.param))
    yield
    locale_class.setDefault(original_locale)


def test_lowercasing_is_unicode_aware_and_idempotent(spark, locale):
    texts = ["ÉLISE", "İSTANBUL", "ΟΔΟΣ", "STRAẞE", "ОСМОТР"]
    normalized_df = cleaning.normalize_strings(
        frame(spark, "value string", [(text,) for text in texts])
    )
    assert (
        to_sorted_rows(normalized_df)
        == to_sorted_rows(cleaning.normalize_strings(normalized_df))
        == sorted((text.lower(),) for text in texts)
    )


def test_normalization_preserves_column_names_order_and_types(spark):
    df = frame(spark, "`a.b` string, n int, `odd `` name` string", [(" A", 1, "B ")])
    normalized_df = cleaning.normalize_strings(df)
    assert (normalized_df.dtypes, to_sorted_rows(normalized_df)) == (
        df.dtypes,
        [("a", 1, "b")],
    )


def test_excluding_unknown_column_raises(spark):
    with pytest.raises(ValueError, match="nmae"):
        cleaning.normalize_strings(frame(spark, "name string", []), exclude=["nmae"])


def test_curate_deduplicates_normalized_rows_and_preserves_versions(spark):
    rows = [
        ("D1", "Ann"),
        (" d1 ", "ANN"),
        ("D1", "Anne"),
        ("D1", None),
        ("d1", None),
        ("D1", " "),
    ]
    raw_df = frame(
        spark,
        DOCTORS.schema,
        [{"doctor_id": key, "first_name": name} for key, name in rows],
    )
    curated_df = cleaning.curate(raw_df, DOCTORS)
    assert curated_df.schema == DOCTORS.curated_schema
    assert to_sorted_rows(curated_df, "doctor_first_name") == [
        (None,),
        ("",),
        ("ann",),
        ("anne",),
    ]


def test_fill_null_strings_only_affects_string_columns(spark):
    assert to_sorted_rows(
        cleaning.fill_null_strings(frame(spark, "a string, b int", [(None, None)]))
    ) == [("", None)]


def test_drop_incomplete_drops_null_and_nan_but_keeps_empty_strings(spark):
    df = frame(
        spark,
        "a string, b double",
        [("", 1.0), (None, 1.0), ("x", math.nan), ("x", None)],
    )
    assert to_sorted_rows(cleaning.drop_incomplete(df)) == [("", 1.0)]
    assert cleaning.drop_incomplete(df, ["a"]).count() == 3


@pytest.mark.parametrize("factor", [1, 64, 65, 130])
def test_replicate_suffixes_keys_with_replica_index(spark, factor):
    replicated_df = replicate(
        frame(spark, "key string, note string", [("k", "n"), (None, "m")]),
        {"key"},
        factor,
        tasks=3,
    )
    expected = [(f"k-{n}", "n", n) for n in range(factor)] + [
        (None, "m", n) for n in range(factor)
    ]
    assert sorted(to_sorted_rows(replicated_df), key=str) == sorted(expected, key=str)

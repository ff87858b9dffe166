from __future__ import annotations

import duckdb
import pyarrow.parquet as pq
import pytest

from factward.llm import queries
from factward.llm.quality_rules import (
    COUNT_COLUMNS,
    QualityRule,
    assess_quality,
    filter_by_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    records,
    with_extra_columns,
)
from tests.support import (
    assert_same_rows,
    create_duckdb_connection,
    get_final_plan,
    to_sorted_rows,
)

WORDS = generate_prose(1, 120)
LINES = [" ".join(WORDS[start : start + 12]) for start in range(0, 120, 12)]


def test_edge_case_counts_match_reference_sql(spark):
    repetitive_texts = [
        " ".join(generate_prose(seed, 60, vocabulary=4)).replace("of ", "of\n")
        for seed in range(20)
    ]
    docs_df = documents(
        spark,
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *repetitive_texts,
                "a\n \n \na \na\n#*$%&|<>!",
                "a b c A b c",
            ]
        ),
    )
    with duckdb.connect() as connection:
        connection.register("documents", docs_df.toArrow())
        expected = (
            connection.sql(queries.QUALITY_COUNTS_SQL)
            .to_arrow_table()
            .drop_columns("base_failed")
        )
    assert_same_rows(assess_quality(docs_df).select("doc_id", *COUNT_COLUMNS), expected)


def test_low_quality_texts_fail_expected_rules(spark):
    expected = {
        " ".join(WORDS[:50]): [],
        " ".join(WORDS[:49]): ["too_short"],
        None: ["too_short"],
        " ".join(WORDS[:75] + WORDS[:25]): [],
        " ".join(WORDS[:75] + WORDS[:26]): ["repeated_phrases"],
        " ".join(word if word == "the" else word * 5 for word in WORDS): [
            "odd_word_length"
        ],
        " | ".join(WORDS): ["symbols"],
        " ".join(f"{word} {n}000" for n, word in enumerate(WORDS)): ["few_letters"],
        " ".join(WORDS).upper(): ["shouting"],
        " ".join(f"x{word}" for word in WORDS): ["few_stop_words"],
        f"\n{'advertisement' * 4}\n".join(LINES): ["repeated_lines"],
        "\n".join(f"- {line}" for line in LINES): ["bullet_list"],
        "...\n".join(LINES): ["teasers"],
    }
    actual = to_sorted_rows(
        assess_quality(documents(spark, enumerate(expected))),
        "text",
        "broken_rules",
        "kept",
    )
    assert {text: (violations, kept) for text, violations, kept in actual} == {
        t: (v, not v) for t, v in expected.items()
    }


def test_corpus_verdicts_match_reference_sql_and_labels(spark, sample):
    verdicts = queries.quality_verdicts(spark, sample).toArrow()
    with create_duckdb_connection(sample) as connection:
        expected = connection.sql(queries.QUALITY_COUNTS_SQL).to_arrow_table()
    assert_same_rows(verdicts.select(expected.column_names), expected)
    labels = dict(
        to_sorted_rows(pq.read_table(f"{sample}/labels.parquet"), "doc_id", "quality")
    )
    rows = to_sorted_rows(verdicts, "doc_id", "base_failed", "kept")
    assert not any(base_failed and kept for _, base_failed, kept in rows)
    label_matches = [
        kept == labels[doc_id]
        for doc_id, base_failed, kept in rows
        if doc_id in labels and not base_failed
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)


def test_handles_custom_rules_duplicate_rows_and_column_collisions(spark):
    docs_df = with_extra_columns(
        documents(spark, [(1, "Og så"), (1, "Og så"), (None, "the end")]),
        "KEPT",
        "_fields",
    )
    filter_args = [QualityRule("danish", "stop_word_share", least=0.5)], ["og"]
    assert (
        to_sorted_rows(filter_by_quality(docs_df, *filter_args))
        == [(1, "Og så", "KEPT", "_fields")] * 2
    )
    assert {
        (row["kept"], row["_fields"]) for row in records(assess_quality(docs_df, []))
    } == {(True, "_fields")}
    assert assess_quality(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="unknown signal"):
        QualityRule("typo", "wordz")


def test_quality_plan_has_no_shuffle_explode_or_python_udf(spark, small):
    plan = get_final_plan(
        assess_quality(spark.read.parquet(f"{small}/documents.parquet")).select(
            "kept", "n_words"
        )
    )
    assert not any(node in plan for node in ("Exchange", "Generate", "Python"))

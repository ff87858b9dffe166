"""All addresses, numbers and names in these tests are synthetic."""

from __future__ import annotations

import hashlib
import math
import random
import re

import pytest

from factward.llm import queries
from factward.llm.personal_data import SanitizationPolicy, revealing_terms, sanitize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    records,
    read_documents,
    with_extra_columns,
)
from tests.support import get_final_plan, to_sorted_rows


def digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda v: all(int(octet) <= 255 for octet in v.split(".")),
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda v: 14 <= len(digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15),
}


def reference_entity_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def span_tuples(row):
    return [tuple(span.values()) for span in row["spans"]]


def test_entity_spans_match_reference_patterns(spark):
    rng = random.Random(1)
    fragments = [
        "a@b.c",
        "x_y",
        "@",
        ".",
        " ",
        "-",
        "+",
        "🙂",
        "\n",
        "1",
        "007",
        "256",
        "1.2.3.4",
    ]
    fragments += [
        "(555)",
        "+1 202 555 0143",
        "4111111111111111",
        "4111-1111-1111-1111",
        "0000000000001.2.3.255",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(1500)]
    for row in records(
        sanitize(
            documents(spark, enumerate(texts)), SanitizationPolicy(max_disclosure=1.0)
        )
    ):
        assert span_tuples(row) == reference_entity_spans(row["text"]), row["text"]


def test_sanitize_handles_edge_cases_long_texts_and_column_collisions(spark):
    expected = {
        text: text
        for text in [
            *EDGE_CASE_TEXTS,
            "7" * 200_000,
            "1 " * 100_000,
            "a" * 200_000 + "@",
        ]
    }
    expected |= {
        "a@b" + ".c" * 100_000: "<email>",
        "é a@b.c " * 20_000: "é <email> " * 20_000,
    }
    expected |= {"🙂 x@1.2.3.4.org, +1 202.555.01.43!": "🙂 <email>, <phone>!"}
    rows = [*enumerate(expected), (None, "a@b.c"), (None, "a@b.c")]
    docs_df = with_extra_columns(
        documents(spark, rows), "spans", "key", "term", "_found"
    )
    sanitized_df = sanitize(docs_df)
    actual = records(sanitized_df)
    assert len(actual) == len(rows) and {
        row["key"] + row["_found"] for row in actual
    } == {"key_found"}
    assert {row["text"]: row["sanitized"] for row in actual} == expected | {
        "a@b.c": "<email>"
    }
    assert "Python" not in get_final_plan(
        sanitized_df.select("spans").filter("doc_id = 1")
    )
    assert sanitize(documents(spark, [])).count() == 0


PII_TEXTS = [
    "Write to Zyxel Miller at zm@example.org about the garden",
    "Miller, also called zyxel, reads ZM@example.org in the garden",
    "Mail for Miller goes to zm@example.org",
    "Yesterday MILLER left.",
    *["Quentin has q@example.net"] * 2,
    *[f"The mill and the garden, for example: org chart {n}" for n in range(94)],
]


def test_disclosure_is_pmi_normalized_by_entity_self_information(spark):
    terms_df = revealing_terms(
        documents(spark, enumerate(PII_TEXTS)), SanitizationPolicy(max_disclosure=0.9)
    )
    miller_score = math.log((3 / 4) / (3 / 100)) / -math.log(3 / 100)
    assert to_sorted_rows(terms_df) == [
        ("miller", pytest.approx(miller_score), "mi*"),
        ("zy*", 1.0, ""),
        ("zyxel", 1.0, ""),
    ]


def test_revealing_terms_are_generalized_or_redacted_in_all_documents(spark):
    sanitized_df = sanitize(
        documents(spark, enumerate(PII_TEXTS)), SanitizationPolicy(max_disclosure=0.9)
    )
    rows = sorted(records(sanitized_df), key=lambda row: row["doc_id"])
    assert [row["sanitized"] for row in rows] == [
        "Write to  mi* at <email> about the garden",
        "mi*, also called , reads <email> in the garden",
        "Mail for mi* goes to <email>",
        "Yesterday mi* left.",
        *["Quentin has <email>"] * 2,
        *PII_TEXTS[6:],
    ]
    assert span_tuples(rows[0]) == [
        ("term", 9, 14),
        ("term", 15, 21),
        ("email", 25, 39),
    ]


def test_term_entity_cooccurrence_spans_whole_document(spark):
    body = "the garden is green " * 50
    texts = [f"Dear Miller, {body}{n} zm@example.org" for n in range(2)]
    texts += [f"Dear mill, {body}{n} example org" for n in range(8)]
    actual = to_sorted_rows(
        sanitize(documents(spark, enumerate(texts))), "doc_id", "sanitized"
    )
    assert actual == list(
        enumerate([f"Dear mi*, {body}{n} <email>" for n in range(2)] + texts[2:])
    )


@pytest.mark.parametrize("share", [0.4, 0.95])
def test_disclosure_scores_match_brute_force_reference(spark, share):
    rng, texts = random.Random(3), []
    for _ in range(150):
        person_ids = rng.sample(range(40), rng.randint(0, 2))
        words = [f"name{n}" for n in person_ids if rng.random() < 0.8] + [
            f"word{rng.randrange(60)}"
        ]
        emails = [
            f"{prefix}{n}@x.y"
            for n in person_ids
            for prefix in "ab"
            if prefix == "a" or rng.random() < 0.8
        ]
        texts.append(" ".join([*words, "and " * rng.choice([1, 40]), *emails]))
    texts += texts[:20]

    def build_inverted_index(pattern):
        matches = [set(re.findall(pattern, text)) for text in texts]
        return {
            value: {i for i, values in enumerate(matches) if value in values}
            for value in set().union(*matches)
        }

    expected = {}
    entity_postings = build_inverted_index(r"\S+@\S+").values()
    for term, term_doc_ids in build_inverted_index(r"\w{3,}").items():
        for entity_doc_ids in entity_postings:
            if len({texts[i] for i in term_doc_ids & entity_doc_ids}) > 1:
                p_entity_given_term = len(term_doc_ids & entity_doc_ids) / len(
                    term_doc_ids
                )
                disclosure = 1 + math.log(p_entity_given_term) / math.log(
                    len(texts) / len(entity_doc_ids)
                )
                expected[term] = max(disclosure, expected.get(term, disclosure))
    policy = SanitizationPolicy(max_disclosure=share, generalize=lambda term: term)
    actual = dict(
        to_sorted_rows(
            revealing_terms(documents(spark, enumerate(texts)), policy),
            "term",
            "disclosure",
        )
    )
    assert actual and actual == pytest.approx(
        {term: score for term, score in expected.items() if score > share}
    )


def test_corpus_report_entity_counts_and_hashes_match_reference(spark, sample):
    reports = {
        row["doc_id"]: row for row in records(queries.personal_data(spark, sample))
    }
    for row in read_documents(sample):
        report, spans = reports.pop(row["doc_id"]), reference_entity_spans(row["text"])
        span_strings = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            report["base_sha256"]
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert set(span_strings) <= set(report["spans"].split(",")) and bool(
            span_strings
        ) == bool(report["spans"])
        assert all(
            report[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_PATTERNS
        )
    assert not reports

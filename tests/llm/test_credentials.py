"""Tests for credential detection and redaction. All keys, passwords and hosts are fake."""

from __future__ import annotations

import hashlib
import random
import re

from factward.llm import queries
from factward.llm.credentials import find_credentials
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    records,
    read_documents,
    with_extra_columns,
)
from tests.support import to_sorted_rows

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
RANDOM_SECRET = "q7Rz2LmX9vKp4TnB8wYc3HdF"
REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def reference_secret_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_strong_matches_agree_with_reference_patterns(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "toKen",
        "=",
        ": ",
        " ",
        '"',
        "🙂",
        "\n",
        "abc",
        "0a1b2c3d4e5f",
        "AKIA",
    ]
    texts = [
        "".join(
            rng.choices([*fragments, FAKE_ACCESS_KEY, "secret="], k=rng.randint(1, 14))
        )
        for _ in range(1500)
    ]
    for row in records(find_credentials(documents(spark, enumerate(texts)))):
        actual = [
            tuple(span.values())
            for span in row["spans"]
            if span["kind"] in REFERENCE_PATTERNS
        ]
        assert actual == reference_secret_spans(row["text"]), row["text"]


def test_weak_matches_require_nearby_complementary_match(spark):
    unchanged_texts = [
        f"the build id is {RANDOM_SECRET}",
        "user=ann host=db.example.org https://example.org/docs",
        f"pwd=abc {RANDOM_SECRET}",
        "user=ann\n \npwd=abc",
        "[one]\nuser=ann\n[two]\npwd=abc",
        f"user=ann{' ' * 201}pwd=abc",
        "user=ann wrote AbstractSingletonProxyFactoryBean2",
    ]
    expected = {text: text for text in unchanged_texts} | {
        f"user=ann{' ' * 200}pwd=abc": f"<login>{' ' * 200}<passphrase>",
        f"🙂 {FAKE_ACCESS_KEY}\n{RANDOM_SECRET}\n\n{RANDOM_SECRET}": f"🙂 <access>\n<random>\n\n{RANDOM_SECRET}",
        "HOST: db.example.org\nDB_USER=ann\npassword=hunter22": "<host>\nDB_<login>\n<assign>",
        "see postgres://ann:abc@db.example.org/shop now": "see <url> now",
        "pin=1234 at 192.0.2.7:5432": "<passphrase> at <address>",
    }
    assert (
        dict(
            to_sorted_rows(
                find_credentials(documents(spark, enumerate(expected))),
                "text",
                "redacted",
            )
        )
        == expected
    )


def test_matches_in_same_config_section_are_linked_at_any_distance(spark):
    gap = "retries 3\n" * 100
    unchanged_texts = [
        f"[db]\nuser=ann\n{gap}host=h",
        f"[db]\npin=1234\n{gap}pwd=abc",
        f"[one]\nuser=ann\n{gap}[two]\npwd=abc",
        f"[1] is a footnote on user=ann\n{gap}pwd=abc",
    ]
    expected = {text: text for text in unchanged_texts} | {
        f"[db]\nuser=ann\n{gap}pwd=abc": f"[db]\n<login>\n{gap}<passphrase>",
        f"uid=7\n [db] # main\r\npwd=abc\n{gap}host=h": f"uid=7\n [db] # main\r\n<passphrase>\n{gap}<host>",
        f"[db]\r\nuser=ann\n{gap}password=hunter22": f"[db]\r\n<login>\n{gap}<assign>",
    }
    actual = records(find_credentials(documents(spark, enumerate(expected))))
    assert {row["text"]: row["redacted"] for row in actual} == expected
    assert {len(row["spans"]) for row in actual} == {0, 2}


def test_linking_agrees_with_brute_force_pairwise_comparison(spark):
    rng, max_distance = random.Random(2), 15
    fragments = ["user=u ", "pwd=p ", "host=h ", "and ", "some more words ", "\n\n"]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(200)]
    for row in records(
        find_credentials(documents(spark, enumerate(texts)), reach=max_distance)
    ):
        matches = list(re.finditer(r"(user|pwd|host)=\w", row["text"]))

        def are_linked(left, right):
            gap = left.string[
                min(left.end(), right.end()) : max(left.start(), right.start())
            ]
            return (
                (left[1] == "pwd") != (right[1] == "pwd")
                and len(gap) <= max_distance
                and "\n\n" not in gap
            )

        expected = [
            match.start()
            for match in matches
            if any(are_linked(match, other) for other in matches)
        ]
        assert [span["start"] for span in row["spans"]] == expected


def test_handles_edge_case_rows_large_credential_files_and_column_name_collisions(
    spark,
):
    expected = {text: text for text in EDGE_CASE_TEXTS} | {
        "user=u pwd=p\n" * 10_000: "<login> <passphrase>\n" * 10_000
    }
    rows = [
        *enumerate(expected),
        (None, FAKE_ACCESS_KEY),
        (None, FAKE_ACCESS_KEY),
        (1, FAKE_ACCESS_KEY),
    ]
    actual = records(
        find_credentials(
            with_extra_columns(documents(spark, rows), "spans", "key", "start", "scope")
        )
    )
    assert len(actual) == len(rows) and {row["start"] for row in actual} == {"start"}
    assert {row["text"]: row["redacted"] for row in actual} == expected | {
        FAKE_ACCESS_KEY: "<access>"
    }
    assert {len(row["spans"]) for row in actual} == {0, 1, 20_000}
    assert find_credentials(documents(spark, [])).count() == 0


def test_leaked_credentials_query_reports_counts_and_digest_of_strong_matches(
    spark, sample
):
    reports = {
        row["doc_id"]: row for row in records(queries.leaked_credentials(spark, sample))
    }
    for row in read_documents(sample):
        report, spans = reports.pop(row["doc_id"]), reference_secret_spans(row["text"])
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            report["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(report["spans"].split(",")) and bool(
            serialized_spans
        ) == bool(report["spans"])
        assert all(
            report[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_PATTERNS
        )
    assert not reports

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import pairwise, product

import pytest
import xxhash
from pyspark.sql.functions import size

from factward.llm import queries
from factward.llm.line_chunks import (
    ChunkingConfig,
    remove_repeated_chunks,
    without_repeated_chunks,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_documents,
    with_extra_columns,
    split_words,
)
from tests.support import to_sorted_rows

SPARK_HASH_SEED = 42


def local_minima(lines, window, radius):
    hashes = [xxhash.xxh64_intdigest(line.encode(), SPARK_HASH_SEED) for line in lines]
    rolling_hashes = []
    state = 0
    for i, line_hash in enumerate(hashes):
        state = (
            state << 1
            ^ line_hash
            ^ (hashes[i - window] << window if i >= window else 0)
        ) % 2**64
        rolling_hashes.append(state - 2**64 * (state >= 2**63))
    neighbors = [
        rolling_hashes[max(0, i - radius) : i] + rolling_hashes[i + 1 : i + 1 + radius]
        for i in range(len(lines))
    ]
    return [
        i for i in range(2, len(lines) - 1) if rolling_hashes[i] < min(neighbors[i])
    ]


def widest(chunk):
    return chunk[0], -chunk[1]


def reference_chunks(lines, line_pair_counts, chunking):
    repeated_pairs = {
        i for i, pair in enumerate(pairwise(lines), 1) if line_pair_counts[pair] > 1
    }
    boundaries = {0, len(lines)} | {
        i
        for i in range(len(lines))
        if i not in repeated_pairs and {i - 1, i + 1} & repeated_pairs
    }
    cut_points = {
        a + i
        for a, b in pairwise(sorted(boundaries))
        for i in local_minima(lines[a:b], chunking.window, chunking.radius)
    }
    long_lines = [
        (i, i + 1)
        for i, line in enumerate(lines)
        if len(split_words(line)) > (chunking.long_line or math.inf)
    ]
    singleton_pairs = {
        max(a, 1)
        for a, b in pairwise(sorted(boundaries))
        if b - a == 1 and len(lines) > 1
    }
    pair_chunks = [(i - 1, i + 1) for i in repeated_pairs | singleton_pairs]
    return sorted(
        [(a, b) for a, b in pairwise(sorted(boundaries | cut_points)) if b - a > 1]
        + pair_chunks
        + long_lines,
        key=widest,
    )


def reference_rows(texts, chunking=ChunkingConfig()):
    def get_non_blank_lines(text):
        return [line for line in (text or "").split("\n") if split_words(line)]

    line_pair_counts = Counter(
        pair
        for text in set(texts.values())
        for pair in pairwise(get_non_blank_lines(text))
    )
    first_occurrences, rows = {}, []
    for doc_id, text in sorted(texts.items()):
        lines, non_blank_lines, removed, n_chunks = (
            (text or "").split("\n"),
            tuple(get_non_blank_lines(text)),
            set(),
            0,
        )
        line_numbers = [i for i, line in enumerate(lines) if split_words(line)] + [
            len(lines)
        ]
        for start, end in reference_chunks(non_blank_lines, line_pair_counts, chunking):
            if first_occurrences.setdefault(
                non_blank_lines[start:end], (doc_id, end)
            ) <= (doc_id, start):
                n_chunks += line_numbers[start] not in removed
                removed.update(range(line_numbers[start], line_numbers[end]))
        cleaned_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        rows.append((doc_id, n_chunks, len(removed), cleaned_text))
    return rows


@pytest.mark.parametrize(
    "chunking",
    [ChunkingConfig(2, 1, long_line=1), ChunkingConfig(3, 2, long_line=None)],
)
def test_deduplication_matches_sequential_reference(spark, chunking):
    rng = random.Random(1)
    lines = ["a", "A", "a ", "b 🙂", "c\r", "", " ", None]
    sampled_docs = [
        rng.choices(lines, k=length) for length in [*range(1, 30)] * 5 + [20_000]
    ]
    texts = [
        "\n".join(str(rng.random()) if line is None else line for line in doc_lines)
        for doc_lines in sampled_docs
    ]
    texts = dict(enumerate([*EDGE_CASE_TEXTS, *texts, *EDGE_CASE_TEXTS, *texts[:30]]))
    cleaned_df = remove_repeated_chunks(documents(spark, texts.items()), chunking)
    actual = to_sorted_rows(
        cleaned_df, "doc_id", "n_removed_chunks", "n_removed_lines", "text"
    )
    assert actual == reference_rows(texts, chunking)


def test_deduplicated_lines_query_matches_sequential_reference(spark, sample):
    texts = {row["doc_id"]: row["text"] for row in read_documents(sample)}
    assert to_sorted_rows(queries.deduplicated_lines(spark, sample)) == reference_rows(
        texts
    )


def test_removes_duplicate_passages_at_any_length_and_offset_and_keeps_unique_lines(
    spark,
):
    passages = [
        [f"line {n} of passage {length}" for n in range(length)]
        for length in (2, 3, 4, 7, 100)
    ]
    passages += [
        [" ".join(generate_prose(1, 51))],
        ["one paragraph", "", "and another", ""],
    ]
    texts, expected = [], []
    for passage, offset in product(passages, range(6)):
        unique_lines = [f"line {n} of text {len(texts)}" for n in range(5)]
        texts.append("\n".join(unique_lines[:offset] + passage + unique_lines[offset:]))
        expected.append("\n".join(unique_lines) if offset else texts[-1])
    with_duplicates = texts + texts[::3]
    assert to_sorted_rows(
        without_repeated_chunks(documents(spark, enumerate(with_duplicates)))
    ) == list(enumerate(expected))


def test_removes_excerpt_of_earlier_passage(spark):
    passage = [f"shared line {n}" for n in range(100)]
    texts = [["one", *passage], ["two", *passage], ["three", *passage[17:80], "end"]]
    cleaned_rows = to_sorted_rows(
        without_repeated_chunks(documents(spark, enumerate(map("\n".join, texts))))
    )
    first, second, excerpt = (text.split("\n") for _, text in cleaned_rows)
    assert (first, second, excerpt[0], excerpt[-1]) == (
        texts[0],
        ["two"],
        "three",
        "end",
    )
    assert not set(passage) & set(excerpt)


def test_removes_passage_when_first_occurrence_overlaps_other_duplicates(spark):
    texts = [
        "head\na\nb\nfoot",
        "head\na\nedited",
        "other\nb\nfoot",
        "before\na\nb\nafter",
    ]
    expected = [texts[0], "edited", "other", "before\nafter"]
    assert to_sorted_rows(
        without_repeated_chunks(documents(spark, enumerate(texts)))
    ) == list(enumerate(expected))


def test_fully_removes_exact_duplicates_containing_shared_passages(spark):
    texts = ["a\nb", "c\nd", "title\na\nb", "a\nb\nlicence", "a\nb\nbetween\nc\nd"]
    expected = [*texts[:2], "title", "licence", "between"]
    assert to_sorted_rows(
        without_repeated_chunks(documents(spark, enumerate(texts * 2)))
    ) == list(enumerate(expected))


def test_keeps_first_pair_of_consecutive_identical_lines(spark):
    rows = [(1, "a\na\na"), (2, "b\nb\nb\nb\nb")]
    assert to_sorted_rows(without_repeated_chunks(documents(spark, rows))) == [
        rows[0],
        (2, "b\nb"),
    ]


def test_keeps_isolated_short_duplicate_lines(spark):
    rows = [
        (n, f"before {n}\n\n{' '.join(generate_prose(1, 50))}\n\nafter {n}")
        for n in range(3)
    ]
    assert to_sorted_rows(without_repeated_chunks(documents(spark, rows))) == rows


def test_keeps_distinct_chunks_on_hash_collision(spark, monkeypatch):
    monkeypatch.setattr("factward.llm.line_chunks._chunk_hash", size)
    rows = [(1, "a\nb"), (2, "c\nd"), (3, "c\nd")]
    assert to_sorted_rows(without_repeated_chunks(documents(spark, rows))) == rows[:2]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark):
    rows = [(None, "a\nb"), (5, "a\nb"), (5, "a\nb"), (6, "a\nb"), (7, None), (8, "")]
    docs = with_extra_columns(
        documents(spark, rows), "key", "ranges", "_changed", "_found"
    )
    assert to_sorted_rows(without_repeated_chunks(docs)) == [
        (*rows[i], *docs.columns[2:]) for i in (1, 2, 4, 5)
    ]
    assert remove_repeated_chunks(documents(spark, [])).count() == 0

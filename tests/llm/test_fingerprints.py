from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from factward.llm.fingerprints import MinHash, add_fingerprints
from factward.llm.words import TokenizedTexts, text_slices
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    shingles_of,
    with_extra_columns,
)
from tests.support import frame, to_sorted_rows


def test_distinct_hash_counts_match_distinct_shingle_counts():
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            " ".join(generate_prose(seed, seed % 12, vocabulary=2))
            for seed in range(300)
        ],
    ]
    text_indices, hashes = TokenizedTexts.of(pa.array(texts)).shingles(5)
    assert [len(set(hashes[text_indices == i])) for i in range(len(texts))] == [
        len(shingles_of(text)) for text in texts
    ]
    assert len(set(hashes)) == len(set().union(*map(shingles_of, texts)))


def test_slices_cover_each_text_exactly_once_without_splitting():
    texts = pa.array(EDGE_CASE_TEXTS * 3)
    batches = [
        texts[text_slice].to_pylist() for text_slice in text_slices(texts, size=300)
    ]
    assert len(batches) > 6 and sum(batches, []) == EDGE_CASE_TEXTS * 3
    assert list(text_slices(texts[:0])) == []


@pytest.mark.parametrize(
    "scheme", [MinHash(), MinHash(bins=1024, bits=1)], ids=["4 bits", "1 bit"]
)
@pytest.mark.parametrize("length", [24, 2000], ids=["mostly empty bins", "full bins"])
def test_jaccard_estimates_are_unbiased_with_low_variance(spark, scheme, length):
    pairs = []
    for seed in range(200):
        prefix_length = length * (seed % 8 + 3) // 10
        words = generate_prose(seed, length)
        pairs.append(
            (
                " ".join(words),
                " ".join(
                    words[:prefix_length]
                    + generate_prose(1000 + seed, length - prefix_length)
                ),
            )
        )
    pairs_df = frame(spark, "a string, b string", pairs)
    fingerprinted_df = add_fingerprints(
        add_fingerprints(pairs_df, scheme, "a", "of_a"), scheme, "b", "of_b"
    )
    estimates = to_sorted_rows(
        fingerprinted_df.select("a", "b", scheme.similarity(col("of_a"), col("of_b")))
    )
    shingled_pairs = [
        (shingles_of(a), shingles_of(b), estimate) for a, b, estimate in estimates
    ]
    errors = np.array(
        [estimate - len(a & b) / len(a | b) for a, b, estimate in shingled_pairs]
    )
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.05


def test_unrelated_short_texts_have_low_similarity():
    nibbles = (
        MinHash().sketch(pa.array([f"word{n}" for n in range(200)])).view(np.uint8) & 15
    )
    match_rates = (nibbles[:, None] == nibbles).mean(axis=2) - np.eye(200)
    assert match_rates.max() < 0.25


def test_fingerprint_depends_only_on_document_words(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, text) for text in EDGE_CASE_TEXTS]]
    actual = to_sorted_rows(
        add_fingerprints(with_extra_columns(documents(spark, rows), "fingerprint")),
        "text",
        "fingerprint",
    )
    assert len(actual) == len(rows)
    assert all(
        fingerprint == MinHash().sketch(pa.array([text], pa.string()))[0].tolist()
        for text, fingerprint in actual
    )
    by_text = dict(actual)
    assert (
        by_text[None] == by_text[""] == by_text["\n\n\n"] != by_text["one"]
        and by_text["a b c d e"] == by_text["A B C D E"] != by_text["a b c d"]
    )
    assert len(by_text["one"]) * 8 == 128
    assert add_fingerprints(documents(spark, [])).collect() == []


def test_rejects_fingerprint_size_not_multiple_of_64_bits():
    with pytest.raises(ValueError, match="whole longs"):
        MinHash(bins=10)

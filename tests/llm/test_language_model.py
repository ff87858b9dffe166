from __future__ import annotations

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from factward.llm import corpus_counts, queries
from factward.llm.language_model import score_documents
from factward.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower_words,
    generate_prose,
    records,
    read_documents,
    with_extra_columns,
)

START, END = " start", " end"


class ReferenceModel:
    """Interpolated n-gram model computed directly from its formula, without an automaton."""

    def __init__(self, texts, order=3, smoothing=50.0):
        self.order = order
        self.smoothing = smoothing
        self.counts = Counter()
        self.followed = Counter()
        for ngram in (ngram for text in texts for ngram in self.grams(text)):
            self.counts.update(ngram[i:] for i in range(len(ngram)))
            self.followed.update(ngram[i:-1] for i in range(len(ngram)))
        self.tokens, self.distinct = self.followed[()], sum(
            len(ngram) == 1 for ngram in self.counts
        )

    def grams(self, text):
        tokens = (START, *lower_words(text), END)
        return [
            tokens[max(0, end - self.order) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (self.tokens + self.distinct + 1)
        context_count = self.followed[ngram[:-1]]
        backoff_prob = self.probability(ngram[1:])
        pseudocount = self.smoothing * math.sqrt(context_count)
        return (
            (self.counts[ngram] + pseudocount * backoff_prob)
            / (context_count + pseudocount)
            if context_count
            else backoff_prob
        )

    def expected(self, text):
        ngrams = self.grams(text)
        n_known = sum(self.counts[ngram[-1:]] > 0 for ngram in ngrams)
        scores = [
            sum(math.log10(self.probability(ngram[-n:])) for ngram in ngrams)
            for n in (1, self.order)
        ]
        return pytest.approx(
            (len(ngrams), n_known, self.tokens, *scores), rel=1e-9, abs=1e-9
        )


def score_fields(row, unigram_column="unigram_score"):
    return (
        row["n_tokens"],
        row["n_known"],
        row["train_tokens"],
        row[unigram_column],
        row["score"],
    )


@pytest.mark.parametrize("order", [1, 2, 4])
def test_automaton_scores_match_reference_across_blocks(spark, order):
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            " ".join(generate_prose(seed, seed * 17, vocabulary=12))
            for seed in range(40)
        ],
    ]
    rows = [*enumerate(texts), (20, texts[20]), (None, "a b c")]
    model = ReferenceModel(
        [text for doc_id, text in rows if doc_id is None or doc_id % 3], order, 2.0
    )
    docs = with_extra_columns(documents(spark, rows), "labels", "block", "score")
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 5}):
        scored = records(score_documents(docs, col("doc_id") % 3 == 0, order, 2.0))
    assert Counter(row["doc_id"] for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored:
        assert score_fields(row) == model.expected(dict(rows)[row["doc_id"]])


def test_scores_match_reference_with_multi_stage_count_fan_out(spark, monkeypatch):
    texts = [" ".join(generate_prose(seed, 50, vocabulary=30)) for seed in range(40)]
    monkeypatch.setattr(corpus_counts, "WORDS_PER_SHARD", 50)
    monkeypatch.setattr(corpus_counts, "FAN_OUT", 4)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        scored = records(
            score_documents(
                documents(spark, enumerate(texts)), col("doc_id") >= 30, order=2
            )
        )
    model = ReferenceModel(texts[:30], order=2)
    assert {row["doc_id"]: score_fields(row) for row in scored} == dict(
        enumerate(map(model.expected, texts))
    )


def test_reference_probabilities_sum_to_one():
    model = ReferenceModel(["a b a c", "b a", "", "c c c"], smoothing=0.7)
    for context in [(START,), (START, "b"), ("b", "a"), ("c", "unknown")]:
        assert sum(
            model.probability((*context, word))
            for word in ("a", "b", "c", END, "unknown")
        ) == pytest.approx(1)


def test_handles_empty_training_set_and_empty_input(spark):
    (row,) = records(
        score_documents(documents(spark, [(1, "a b")]), lit(True), order=2)
    )
    assert score_fields(row) == (3, 0, 0, 0.0, 0.0)
    assert score_documents(documents(spark, []), order=2).count() == 0


def test_corpus_scores_match_reference_and_beat_unigram_baseline_on_held_out_docs(
    spark, small
):
    texts = {row["doc_id"]: row["text"] for row in read_documents(small)}
    held_out_ids = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    model = ReferenceModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids]
    )
    scored = {
        row["doc_id"]: row
        for row in records(queries.language_model_scores(spark, small))
    }
    assert {doc_id for doc_id in texts if scored[doc_id]["held_out"]} == held_out_ids
    for doc_id, text in texts.items():
        assert score_fields(scored[doc_id], "base_score") == model.expected(text)
    assert (
        sum(
            scored[doc_id]["score"] - scored[doc_id]["base_score"]
            for doc_id in held_out_ids
        )
        > 0
    )

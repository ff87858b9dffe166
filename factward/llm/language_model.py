"""Document scoring with an n-gram language model of the corpus, represented as a weighted backoff automaton.

Each history is a state, each n-gram seen in training is an arc, and each state has a failure arc to its history without
the oldest word (Allauzen, Mohri and Roark, 2003). Nothing is pruned, so the automaton grows with the corpus and is
never built in full: each block of documents builds only the part that it can reach, using corpus-wide counts.

Smoothing interpolates between n-gram orders, giving a history h more weight the more frequent it is:

    P(w | h) = (c(h w) + m * P(w | h without its oldest word)) / (c(h) + m),   where m = smoothing * sqrt(c(h))
    P(w)     = (c(w) + 1) / (tokens + distinct tokens + 1)
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from xxhash import xxh3_64_intdigest

from factward.llm.corpus_counts import (
    DocumentBlock,
    aggregate_counts,
    map_blocks,
    store_blocks,
)
from factward.llm.expressions import record
from factward.llm.frames import materialize_result
from factward.llm.words import TokenizedTexts, extend_hash

_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "unigram_score double, score double, perplexity double"
)
# End-of-text token, also the history of the next text's first word. Safe because words never contain a newline.
_BOUNDARY_HASH = np.uint64(xxh3_64_intdigest(b"\n"))
_ROOT_STATE = 0
_LANE_TOKENS = 256


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    order: int = 3,
    smoothing: float = 50.0,
) -> DataFrame:
    """Train a model on the rows where ``held_out`` is not true, and score all rows with it.

    Each text is tokenized into words, with ASCII letters lowercased, plus one end token. Returns per row ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, the log10 probabilities
    ``unigram_score`` and ``score``, and ``perplexity``. Other input columns are ignored.

    A null text has only the end token. IDs may be null, and duplicate rows are each counted and scored. With no
    training data, every token is out of vocabulary and has probability 1. Empty input gives empty output.
    """
    if order < 1 or smoothing <= 0:
        raise ValueError("order must be at least 1, and smoothing positive")
    is_held_out = lit(False) if held_out is None else held_out.eqNullSafe(True)

    def compute_scores() -> DataFrame:
        blocks = store_blocks(
            docs, record(doc_id=col("doc_id").cast("long"), held_out=is_held_out)
        )
        ngram_counts = [
            aggregate_counts(blocks, partial(_count_training_ngrams, n))
            for n in range(1, order + 1)
        ]
        n_tokens, vocab_size = (
            ngram_counts[0].agg(F.sum("mass"), F.sum("distinct")).first()
        )
        return map_blocks(
            blocks,
            ngram_counts,
            partial(_score_block, Smoothing(n_tokens or 0, vocab_size or 0, smoothing)),
            _SCORES_SCHEMA,
        )

    return materialize_result(docs.sparkSession, "scores", compute_scores)


@dataclass(frozen=True)
class Smoothing:
    tokens: int
    distinct: int
    strength: float

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 1) / (self.tokens + self.distinct + 1)

    def backoff(self, history_counts: np.ndarray) -> np.ndarray:
        """Return each history's backoff weight: the probability mass assigned to the next lower order."""
        return self.strength / (np.sqrt(history_counts) + self.strength)

    def interpolate(
        self,
        counts: np.ndarray,
        history_counts: np.ndarray,
        lower_order_probs: np.ndarray,
    ) -> np.ndarray:
        backoff_weights = self.backoff(history_counts)
        return (1 - backoff_weights) * counts / np.maximum(
            history_counts, 1
        ) + backoff_weights * lower_order_probs


class TokenStream:
    """The concatenated texts of a block, with a boundary token at the start and after each text."""

    def __init__(self, words: TokenizedTexts):
        self.boundary = len(words.vocabulary)
        self.vocabulary = np.append(words.vocabulary, _BOUNDARY_HASH)
        self.tokens = np.insert(
            words.codes, np.append(0, words.lengths.cumsum()), self.boundary
        )
        self.lengths = words.lengths + 1
        self.starts = self.lengths.cumsum() - self.lengths + 1

    def per_token(self, text_values: np.ndarray) -> np.ndarray:
        return np.append(0, np.repeat(text_values, self.lengths))

    def per_text(self, token_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(token_values, self.starts)

    def ngrams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end positions and hashes of the n-grams within each text, for n = 1, 2, ..."""
        hashes = token_hashes = self.vocabulary[self.tokens]
        yield np.arange(len(token_hashes)), hashes
        max_orders = np.arange(len(token_hashes)) - self.per_token(self.starts - 2)
        for n in count(2):
            hashes = extend_hash(np.roll(hashes, 1), token_hashes)
            ends = np.flatnonzero(max_orders >= n)
            yield ends, hashes[ends]

    def distinct(self, n: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted unique n-gram ``hashes`` and the inverse indices that map each input hash to them."""
        if n > 1:
            return np.unique(hashes, return_inverse=True)
        unique_hashes, inverse = np.unique(self.vocabulary, return_inverse=True)
        return unique_hashes, inverse[self.tokens]


class BackoffAutomaton:
    """The states and arcs reachable by a stream, built from the corpus-wide ``counts`` of its n-grams of each order."""

    def __init__(
        self, stream: TokenStream, counts: Sequence[np.ndarray], smoothing: Smoothing
    ):
        self.order = len(counts)
        self.alphabet = len(stream.vocabulary)
        # The root is the empty n-gram. The others are numbered by order, then by hash.
        ngram_counts = np.concatenate([[smoothing.tokens], *counts])
        history, suffix, last_token = (
            np.zeros(len(ngram_counts), np.int32) for _ in range(3)
        )
        probs = np.ones(len(ngram_counts))
        ngram_ending_at = np.full(len(stream.tokens), _ROOT_STATE, np.int32)
        offset = 1
        for n, order_counts, (ends, hashes) in zip(count(1), counts, stream.ngrams()):
            ngram_ids = offset + stream.distinct(n, hashes)[1]
            order_slice = slice(offset, offset + len(order_counts))
            history[ngram_ids], suffix[ngram_ids], last_token[ngram_ids] = (
                ngram_ending_at[ends - 1],
                ngram_ending_at[ends],
                stream.tokens[ends],
            )
            if n == 1:
                start_id, probs[order_slice] = ngram_ids[0], smoothing.unigram(
                    order_counts
                )
            else:
                probs[order_slice] = smoothing.interpolate(
                    order_counts,
                    ngram_counts[history[order_slice]],
                    probs[suffix[order_slice]],
                )
            ngram_ending_at[ends], offset = ngram_ids, order_slice.stop

        # A highest-order n-gram is never a history, so its arc leads to the state of its suffix.
        n_states = len(ngram_counts) - len(counts[-1])
        target = np.append(np.arange(n_states, dtype=np.int32), suffix[n_states:])
        target[last_token == stream.boundary] = target[start_id]
        arcs = np.flatnonzero((ngram_counts > 0) | (history == _ROOT_STATE))[1:]
        keys = history[arcs].astype(np.int64) * self.alphabet + last_token[arcs]
        sort_indices = keys.argsort()
        self.arc_keys = keys[sort_indices]
        arcs = arcs[sort_indices]
        self.arc_targets = target[arcs]
        self.arc_weights = np.log10(probs[arcs])
        self.failure_targets = suffix[:n_states]
        self.failure_weights = np.log10(smoothing.backoff(ngram_counts[:n_states]))

    def step(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance ``states`` in place by one token, following failure arcs until an arc matches; return the weights."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            keys = states[pending] * self.alphabet + tokens[pending]
            arcs = np.minimum(self.arc_keys.searchsorted(keys), len(self.arc_keys) - 1)
            found = self.arc_keys[arcs] == keys
            weights[pending] += np.where(
                found, self.arc_weights[arcs], self.failure_weights[states[pending]]
            )
            states[pending] = np.where(
                found, self.arc_targets[arcs], self.failure_targets[states[pending]]
            )
            pending = pending[~found]
        return weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token given the preceding tokens.

        A state depends only on the last ``order - 1`` tokens, so the stream is split into lanes for vectorized
        processing. Each lane starts that many tokens early to initialize its state.
        """
        lane_starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(lane_starts), _ROOT_STATE)
        weights = np.empty((len(lane_starts), _LANE_TOKENS))
        for offset in range(1 - self.order, _LANE_TOKENS):
            weights[:, max(offset, 0)] = self.step(
                states, tokens.take(lane_starts + offset, mode="clip")
            )
        return weights.ravel()[: len(tokens)]


def _count_training_ngrams(
    n: int, block: DocumentBlock
) -> tuple[np.ndarray, np.ndarray]:
    """Return all distinct n-gram hashes in a block and their counts in its training texts."""
    stream = TokenStream(block.words)
    ends, hashes = next(islice(stream.ngrams(), n - 1, None))
    unique_hashes, inverse = stream.distinct(n, hashes)
    train_mask = stream.per_token(
        ~block.labels.field("held_out").to_numpy(zero_copy_only=False)
    )[ends]
    return unique_hashes, np.bincount(
        inverse[train_mask > 0], minlength=len(unique_hashes)
    )


def _score_block(
    smoothing: Smoothing, block: DocumentBlock, counts: list[np.ndarray]
) -> pa.Table:
    stream = TokenStream(block.words)
    scores = stream.per_text(
        BackoffAutomaton(stream, counts, smoothing).traverse(stream.tokens)
    )
    unigram_counts = counts[0][np.unique(stream.vocabulary, return_inverse=True)[1]]
    return pa.table(
        {
            "doc_id": block.labels.field("doc_id"),
            "held_out": block.labels.field("held_out"),
            "n_tokens": stream.lengths,
            "n_known": stream.per_text(np.sign(unigram_counts)[stream.tokens]),
            "train_tokens": np.full(len(scores), smoothing.tokens),
            "unigram_score": stream.per_text(
                np.log10(smoothing.unigram(unigram_counts))[stream.tokens]
            ),
            "score": scores,
            "perplexity": 10 ** (-scores / stream.lengths),
        }
    )

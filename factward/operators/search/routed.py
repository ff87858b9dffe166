"""Keyword-routed retrieval: each question searches the single knowledge base that its keywords select.

Duplicate questions are common, so each distinct text is encoded once, each distinct vector is searched once and the
hits are joined back. ``facts`` has ``kb, fact_id, fact``, plus ``embedding`` if vectors are precomputed; otherwise
the search encodes each fact once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, sha2, unhex

from factward.hospital import ROUTING_RULES
from factward.models.arrays import to_texts
from factward.models.encoders import (
    DEFAULT_ENCODER,
    Encoder,
    HashingEncoder,
    encode_in_batches,
)
from factward.operators.embedding import embed_text
from factward.operators.joins import skew_safe_join
from factward.operators.routing import Rules, route_by_keywords
from factward.operators.search.exact import DEFAULT_LIMITS, SearchLimits, knn_join
from factward.operators.search.kernel import SearchSpec
from factward.workspace import materialize

TEXT_KEY = "_wording"
_VECTOR_KEY = "_vector"

# Vectors are float32, so mathematically equal distances can differ around the seventh decimal place.
TIE_TOLERANCE = 1e-6


def with_text_key(questions: DataFrame) -> DataFrame:
    """Add a hash of the question text as a compact join key, since the text can be very long."""
    return questions.withColumn(TEXT_KEY, unhex(sha2("question", 256)))


def build_fact_search(facts: DataFrame, encoder: Encoder, k: int) -> SearchSpec:
    """Build the search spec for a vector's ``k`` nearest facts. Ties are broken by ascending fact id, then fact."""

    def encode_facts(block: pa.Table) -> np.ndarray:
        texts = to_texts(block["fact"])
        # Batching bounds a model's memory usage. The hashing encoder is faster on the whole block at once.
        return (
            encoder.encode(texts)
            if type(encoder) is HashingEncoder
            else encode_in_batches(encoder, texts)
        )

    encode_fn = None if "embedding" in facts.columns else encode_facts
    return SearchSpec(
        k,
        encoder.dims,
        ["fact_id", "fact"],
        _VECTOR_KEY,
        ["kb"],
        TIE_TOLERANCE,
        encode_fn,
    )


def nearest_facts(
    queries: DataFrame, facts: DataFrame, encoder: Encoder, k: int, limits: SearchLimits
) -> DataFrame:
    """Return the ``k`` nearest facts for each distinct question text.

    ``queries`` must have ``kb`` and a packed ``embedding``, and is read twice. Texts with the same vector, such as
    those that differ only in case or punctuation, are deduplicated before the search.
    """
    keyed = queries.withColumn(
        _VECTOR_KEY, concat(unhex(sha2("embedding", 256)), col("kb").cast("binary"))
    )
    hits = knn_join(
        keyed.select(_VECTOR_KEY, "kb", "embedding").distinct(),
        facts,
        build_fact_search(facts, encoder, k),
        limits,
    )
    return skew_safe_join(keyed.select(TEXT_KEY, _VECTOR_KEY), hits, _VECTOR_KEY).drop(
        _VECTOR_KEY
    )


def routed_knn_join(
    questions: DataFrame,
    facts: DataFrame,
    k: int = 1,
    encoder: Encoder = DEFAULT_ENCODER,
    rules: Rules = ROUTING_RULES,
    limits: SearchLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Join each routed question to its exact ``k`` nearest facts, adding ``kb, rank, fact_id, fact, dist2``."""
    routed = with_text_key(
        route_by_keywords(questions, rules=rules).dropna(subset="kb")
    )
    queries = embed_text(
        routed.select(TEXT_KEY, "kb", "question").distinct(),
        "question",
        encoder,
        packed=True,
    )
    hits = nearest_facts(
        materialize(queries.drop("question"), "wordings"), facts, encoder, k, limits
    )
    return skew_safe_join(routed, hits.drop("kb"), TEXT_KEY).drop(TEXT_KEY)

"""Queries that run each operator with its standard settings on a folder's full ``documents`` table."""

from __future__ import annotations

import os
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col, crc32, lit, sha2, size

from factward.llm.bpe import BytePairCodec
from factward.llm.credentials import STRONG_PARTS, find_credentials
from factward.llm.jaccard_join import near_duplicate_components
from factward.llm.language_id import identify_languages, train_language_classifier
from factward.llm.language_model import score_documents
from factward.llm.line_chunks import remove_repeated_chunks
from factward.llm.mixing import plan_mix, round_robin_weights
from factward.llm.personal_data import PII_DETECTORS, sanitize
from factward.llm.quality_rules import BASE_RULES, COUNT_COLUMNS, assess_quality
from factward.llm.spans import format_spans
from factward.sources.parquet import read_parquet, read_parquet_repartitioned

SOURCE_WEIGHTS = round_robin_weights(5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus, repartitioning it if it is small and has fewer files than there are cores."""
    path = f"{folder}/documents.parquet"
    docs = read_parquet(spark, path)
    has_enough_files = len(docs.inputFiles()) >= spark.sparkContext.defaultParallelism
    return (
        docs
        if has_enough_files
        else read_parquet_repartitioned(spark, path, docs.schema)
    )


def default_codec(
    spark: SparkSession, tokenizer_folder: str | None = None
) -> BytePairCodec:
    return BytePairCodec(
        spark, Path(tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def _is_held_out(n_buckets: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_buckets).eqNullSafe(2)


def _span_report_columns(kinds: Sequence[str]) -> list[Column]:
    """Build report columns: a count for each of ``kinds``, a digest of those spans, and the list of all spans."""
    spans = col("spans")

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter(spans, lambda span: span.kind.isin(*selected_kinds))

    counts = [
        size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds
    ]
    return [
        *counts,
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a trigram model trained on 6/7 of the corpus, and with a unigram baseline."""
    return score_documents(
        read_documents(spark, folder), _is_held_out(7)
    ).withColumnRenamed("unigram_score", "base_score")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return the spans of PII and revealing terms in each document, along with the sanitized text."""
    report_columns = _span_report_columns([detector.kind for detector in PII_DETECTORS])
    return sanitize(read_documents(spark, folder)).select(
        "doc_id", *report_columns, "sanitized"
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, whether it fails a base length or repetition rule, and whether all rules pass."""
    base_failed = arrays_overlap(
        "broken_rules", lit([rule.name for rule in BASE_RULES])
    ).alias("base_failed")
    return assess_quality(read_documents(spark, folder)).select(
        "doc_id", *COUNT_COLUMNS, base_failed, "kept", "broken_rules"
    )


QUALITY_COUNTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the corpus from classifier training."""
    docs = read_documents(spark, folder).select(
        "doc_id", "text", "lang", _is_held_out(4).alias("held_out")
    )
    classifier = train_language_classifier(docs.filter("NOT held_out"))
    return identify_languages(docs, classifier).select(
        "doc_id", "held_out", "lang_pred", "score", "family"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count sampled from each document for a corpus-sized mix with source weights 5, 2, 1, ..."""
    plan = plan_mix(read_documents(spark, folder), SOURCE_WEIGHTS)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def leaked_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Return the spans of secrets and related credential parts in each document, along with the redacted text."""
    report_columns = _span_report_columns([part.detector.kind for part in STRONG_PARTS])
    return find_credentials(read_documents(spark, folder)).select(
        "doc_id", *report_columns, "redacted"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate component, identified by its minimum document ID."""
    return near_duplicate_components(read_documents(spark, folder)).select(
        "doc_id", "n_shingles", "component_id"
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded text."""
    codec = default_codec(spark)
    return codec.round_trip(read_documents(spark, folder)).select(
        "doc_id",
        codec.count(col("ids")).alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove line chunks that appear earlier in the corpus, and return the cleaned text with removal counts."""
    cleaned = remove_repeated_chunks(read_documents(spark, folder))
    return cleaned.select("doc_id", "n_removed_chunks", "n_removed_lines", "text")

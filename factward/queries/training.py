"""Training text and token ids for fine-tuning a language model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_remove, array_size

from factward.models.vocabularies import Vocabulary, load_vocabulary
from factward.operators import instructions, tokens
from factward.operators.cases import case_table
from factward.plans import training
from factward.plans.layout import OutputLayout
from factward.queries.inputs import (
    WITH_CASES,
    read_all_curated,
    read_raw,
    read_raw_repartitioned,
)
from factward.sources.parquet import write_parquet
from factward.workspace import scratch_path

_WITH_PAIRS = f"""{WITH_CASES},
pairs AS (SELECT bill_id, reason_for_visit AS instruction, description AS response FROM cases),
complete_pairs AS (SELECT * FROM pairs WHERE instruction IS NOT NULL AND response IS NOT NULL)"""


def select_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Select each case's visit reason and treatment description as an instruction-response pair."""
    return instructions.select_pairs(
        case_table(read_all_curated(spark, folder)), keep=["bill_id"]
    )


SELECT_PAIRS_SQL = f"{_WITH_PAIRS} SELECT * FROM pairs"


def _complete_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return instructions.instruction_pairs(
        case_table(read_all_curated(spark, folder)), keep=["bill_id"]
    )


def format_instructions(spark: SparkSession, folder: str) -> DataFrame:
    """Format the training text for every case that has both an instruction and a response."""
    return instructions.format_instructions(_complete_pairs(spark, folder))


FORMAT_INSTRUCTIONS_SQL = f"""{_WITH_PAIRS}
SELECT *, '<s>[INSTRUCTION] ' || instruction || chr(10) || '[RESPONSE] ' || response || '</s>' AS text
FROM complete_pairs"""


def cap_rows(
    spark: SparkSession, folder: str, max_rows: int = instructions.MAX_ROWS
) -> DataFrame:
    """Deterministically select at most ``max_rows`` instruction pairs, for a trainer with limited capacity."""
    pairs = _complete_pairs(spark, folder)
    return instructions.limit_rows(pairs, pairs.columns, max_rows)


CAP_ROWS_SQL = f"""{_WITH_PAIRS}
SELECT * FROM complete_pairs ORDER BY bill_id NULLS LAST, instruction, response LIMIT 20000"""


def tokenize_text(
    spark: SparkSession, folder: str, vocabulary: Vocabulary | None = None
) -> DataFrame:
    """Return the token ids and token count for each question."""
    tokenized = tokens.tokenize_text(
        read_raw(spark, folder, "questions"),
        "question",
        vocabulary or load_vocabulary(),
    )
    return tokenized.select(
        "id", "input_ids", array_size("input_ids").alias("n_tokens")
    )


def pad_and_label(
    spark: SparkSession, folder: str, vocabulary: Vocabulary | None = None
) -> DataFrame:
    """Tokenize each full document, pad or truncate it to 512 ids, and add an attention mask and labels."""
    vocabulary = vocabulary or load_vocabulary()
    tokenized = tokens.tokenize_text(
        read_raw_repartitioned(spark, folder, "documents"), "text", vocabulary
    )
    return tokens.pad_and_label(tokenized, vocabulary.end_id).drop("text")


def build_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cases, build the training set from them, and return the examples with padding removed."""
    layout = OutputLayout(scratch_path(spark, "training"))
    write_parquet(
        case_table(read_all_curated(spark, folder)).select(training.CASE_COLUMNS),
        layout.cases,
    )
    examples = training.build_training_set(spark, layout.cases, layout.training_set)
    with_token_counts = examples.withColumn(
        "n_tokens", array_size(array_remove("attention_mask", 0))
    )
    return with_token_counts.selectExpr(
        "text", "n_tokens", "slice(input_ids, 1, n_tokens) AS token_ids"
    )


def render_chat(spark: SparkSession, folder: str) -> DataFrame:
    """Render each conversation using the model's chat template, with and without the generation prompt."""
    return instructions.render_chat(read_raw(spark, folder, "conversations"))


RENDER_CHAT_SQL = """
WITH turns AS (
    SELECT *, CASE WHEN role IN ('user', 'system', 'assistant')
                   THEN concat('<|', role, '|>', chr(10), text, '</s>', chr(10)) END AS piece
    FROM conversations
)
SELECT *, chat || '<|assistant|>' || chr(10) AS chat_prompt
FROM (
    SELECT conv_id, count(piece) AS n_turns,
           coalesce(string_agg(piece, '' ORDER BY turn NULLS LAST, role, coalesce(text, '')), '') AS chat
    FROM turns GROUP BY conv_id
)"""

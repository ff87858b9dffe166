"""Build the tokenised training set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factward.models.vocabularies import Vocabulary, load_vocabulary
from factward.operators.instructions import (
    limit_rows,
    format_instructions,
    instruction_pairs,
)
from factward.operators.tokens import SEQUENCE_LENGTH, pad_and_label, tokenize_text
from factward.session import clone_session
from factward.sources.parquet import (
    read_parquet,
    read_parquet_repartitioned,
    write_parquet,
)

# The only case table columns this job reads.
CASE_COLUMNS = ["bill_id", "reason_for_visit", "description"]


def build_training_set(
    spark: SparkSession,
    cases_path: str,
    out_path: str,
    vocabulary: Vocabulary | None = None,
    length: int = SEQUENCE_LENGTH,
    max_examples: int | None = None,
) -> DataFrame:
    """Write one example (``text, input_ids, attention_mask, labels``) per case and read the result back.

    Sequences are padded with the end token. ``max_examples`` keeps only the first examples by bill id, for trainers
    that cannot handle the full dataset.
    """
    vocabulary = vocabulary or load_vocabulary()
    # Parquet's legacy two-level list layout is twice as fast to write, and the output is almost entirely lists.
    session = clone_session(spark, {"spark.sql.parquet.writeLegacyFormat": "true"})
    pairs = instruction_pairs(
        read_parquet_repartitioned(session, cases_path).select(CASE_COLUMNS),
        keep=["bill_id"],
    )
    if max_examples is not None:
        pairs = limit_rows(pairs, pairs.columns, max_examples).repartition(
            spark.sparkContext.defaultParallelism
        )
    tokenized = tokenize_text(
        format_instructions(pairs).select("text"), "text", vocabulary
    )
    examples = pad_and_label(tokenized, vocabulary.end_id, length).drop("truncated")
    return read_parquet(spark, out_path, write_parquet(examples, out_path).schema)

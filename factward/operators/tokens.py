"""Tokenisation, detokenisation and padding to fixed-length training sequences."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, array_size, arrow_udf, col
from pyspark.sql.types import ArrayType, IntegerType

from factward.models.arrays import map_distinct_texts
from factward.models.vocabularies import Vocabulary
from factward.workspace import ship_package

SEQUENCE_LENGTH = 512

# Trainers exclude this label from the loss.
IGNORED_LABEL = -100

# Token ids use ten times more memory in a Python list than in Arrow, so limit how much text is encoded at once.
_BYTES_PER_BATCH = 1 << 20


def _iter_text_batches(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield batches of about :data:`_BYTES_PER_BATCH` bytes, preserving order and never splitting a text."""
    batch_ids = (
        pc.binary_length(texts).fill_null(0).to_numpy().cumsum() // _BYTES_PER_BATCH
    )
    boundaries = [0, *np.flatnonzero(np.diff(batch_ids)) + 1, len(texts)]
    return (texts[start:end] for start, end in pairwise(boundaries))


def tokenize_text(
    df: DataFrame, text_col: str, vocabulary: Vocabulary, add_start: bool = True
) -> DataFrame:
    """Add ``input_ids``: an optional start id and the full text's token ids, with no end id. Nulls stay null."""
    ship_package(df.sparkSession)
    prefix_ids = [vocabulary.start_id] if add_start else []

    def encode_batch(texts: list[str]) -> pa.Array:
        return pa.array(
            [prefix_ids + ids for ids in vocabulary.encode(texts)], pa.list_(pa.int32())
        )

    @arrow_udf(ArrayType(IntegerType(), containsNull=False))
    def tokenize(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                map_distinct_texts(batch, encode_batch)
                for batch in _iter_text_batches(texts)
            ]
        )

    return df.withColumn("input_ids", tokenize(text_col))


def detokenize(df: DataFrame, ids_col: str, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_special``, the special token count, and ``text``, decoded from the other tokens. Nulls stay null."""
    ship_package(df.sparkSession)

    @arrow_udf("string")
    def decode(sequences: pa.Array) -> pa.Array:
        texts = iter(vocabulary.decode(sequences.drop_null().to_pylist()))
        return pa.array(
            [
                next(texts) if valid else None
                for valid in sequences.is_valid().to_pylist()
            ],
            pa.string(),
        )

    content_ids = col(ids_col)
    for special_id in vocabulary.special_ids:
        content_ids = array_remove(content_ids, special_id)
    return df.withColumns(
        {
            "n_special": array_size(ids_col) - array_size(content_ids),
            "text": decode(content_ids),
        }
    )


def pad_and_label(
    df: DataFrame,
    pad_id: int,
    length: int = SEQUENCE_LENGTH,
    mask_pad_labels: bool = False,
) -> DataFrame:
    """Truncate or right-pad ``input_ids`` to ``length``, and add ``attention_mask``, ``labels`` and ``truncated``.

    The mask is based on position, since the padding id is usually the end id and may also be a real token. Labels
    equal the input ids; with ``mask_pad_labels``, padding positions are set to :data:`IGNORED_LABEL`.
    """
    truncated_ids = f"slice(input_ids, 1, {length:d})"
    n_tokens = f"array_size({truncated_ids})"

    def right_pad(values: str, pad_value: int) -> str:
        return f"concat({values}, array_repeat({pad_value:d}, {length} - {n_tokens}))"

    columns = {
        "input_ids": right_pad(truncated_ids, pad_id),
        "attention_mask": right_pad(f"array_repeat(1, {n_tokens})", 0),
        "labels": right_pad(
            truncated_ids, IGNORED_LABEL if mask_pad_labels else pad_id
        ),
        "truncated": f"array_size(input_ids) > {length}",
    }
    return df.withColumns({name: F.expr(expr) for name, expr in columns.items()})

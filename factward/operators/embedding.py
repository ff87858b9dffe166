"""Sentence embeddings for text columns, and conversions between ``embedding`` formats."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType, StructField, StructType

from factward.functions.vectors import has_dims
from factward.hospital import PACKED_VECTOR, VECTOR
from factward.models.arrays import (
    map_distinct_texts,
    map_vectors,
    to_matrix,
    to_packed,
    to_vectors,
)
from factward.models.encoders import (
    BATCH_SIZE,
    DEFAULT_ENCODER,
    DIMS,
    Encoder,
    encode_in_batches,
    encode_packed,
)
from factward.workspace import ship_package


def embed_text(
    df: DataFrame,
    text_column: str,
    encoder: Encoder = DEFAULT_ENCODER,
    batch_size: int = BATCH_SIZE,
    packed: bool = False,
) -> DataFrame:
    """Add an ``embedding`` of the full text, or null if the text is null. Supports streaming DataFrames.

    Requires no shuffle. Duplicate texts within an Arrow batch are encoded once. The embedding is an
    ``array<float>`` or, if ``packed`` is set, a binary value that is cheaper to store and search.
    """
    ship_package(df.sparkSession)

    def encode_texts(texts: list[str]) -> pa.Array:
        if packed:
            return encode_packed(encoder, texts, batch_size)
        return to_vectors(encode_in_batches(encoder, texts, batch_size))

    @arrow_udf(PACKED_VECTOR if packed else VECTOR)
    def embed(texts: pa.Array) -> pa.Array:
        return map_distinct_texts(texts, encode_texts)

    return df.withColumn("embedding", embed(text_column))


def with_column_from_vectors(
    df: DataFrame,
    output_column: str,
    return_type: DataType | str,
    dims: int,
    func: Callable[[np.ndarray], pa.Array],
) -> DataFrame:
    """Add a column by applying ``func`` to each batch's ``embedding`` matrix. Nulls propagate."""
    ship_package(df.sparkSession)

    @arrow_udf(return_type)
    def derive(vectors: pa.Array) -> pa.Array:
        return map_vectors(vectors, dims, func)

    return df.withColumn(output_column, derive("embedding"))


def unpack_vectors(df: DataFrame, dims: int = DIMS) -> DataFrame:
    """Convert a packed ``embedding`` to an ``array<float>``."""
    return with_column_from_vectors(df, "embedding", VECTOR, dims, to_vectors)


def pack_valid_vectors(df: DataFrame, dims: int) -> DataFrame:
    """Pack ``embedding``, keeping only rows with exactly ``dims`` finite values. Equal vectors get identical bytes."""
    ship_package(df.sparkSession)
    index = df.columns.index("embedding")
    fields = [
        *df.schema.fields[:index],
        StructField("embedding", PACKED_VECTOR),
        *df.schema.fields[index + 1 :],
    ]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Adding zero normalizes -0.0 to 0.0.
            matrix = to_matrix(batch["embedding"], dims) + 0.0
            yield batch.set_column(index, "embedding", to_packed(matrix)).filter(
                np.isfinite(matrix).all(axis=1)
            )

    return df.filter(has_dims(df.schema["embedding"], dims)).mapInArrow(
        pack, StructType(fields)
    )


def summarize_vectors(df: DataFrame, dims: int = DIMS) -> DataFrame:
    """Replace ``embedding`` with two human-readable summary statistics.

    ``nonzero`` is the number of non-zero components, and ``peak`` is the argmax (the first index on ties).
    """

    def compute_stats(matrix: np.ndarray) -> pa.Array:
        return to_vectors(
            np.stack(
                [np.count_nonzero(matrix, axis=1), matrix.argmax(axis=1)], axis=1
            ).astype(np.int32)
        )

    stats_df = with_column_from_vectors(
        df, "_outline", "array<int>", dims, compute_stats
    )
    return stats_df.selectExpr(
        "* EXCEPT (embedding, _outline)",
        "_outline[0] AS nonzero",
        "_outline[1] AS peak",
    )

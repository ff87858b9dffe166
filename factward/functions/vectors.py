"""Vector column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, length, lit, shiftrightunsigned, xxhash64
from pyspark.sql.types import BinaryType, StructField

from factward.functions.text import quoted
from factward.models.arrays import sparse_header

_BYTES_PER_COMPONENT = 4


def is_packed(field: StructField) -> bool:
    return field.dataType == BinaryType()


def has_dims(field: StructField, dims: int) -> Column:
    """Check whether each vector in a packed binary or array column has exactly ``dims`` dimensions."""
    if is_packed(field):
        packed = col(quoted(field.name))
        header = sparse_header(dims)
        return (length(packed) == dims * _BYTES_PER_COMPONENT) | (
            packed.substr(1, len(header)) == lit(header)
        )
    return expr(f"array_size({quoted(field.name)}) = {dims}")


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1). The result is deterministic, so task retries reproduce it."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)

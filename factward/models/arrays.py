"""Conversions between the Arrow batches that tasks receive and model inputs and outputs.

A vector column is either ``array<float>`` or *packed*: a binary value holding the same numbers as little-endian
float32. Spark processes arrays element by element but copies a packed vector in one operation, which makes writes,
reads and shuffles several times cheaper. Stored and intermediate vectors are therefore packed.

A mostly zero packed vector may be *sparse*: a header followed by the value and position of each non-zero component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

COMPONENT_DTYPE = np.dtype("<f4")
_SPARSE_ENTRY_DTYPE = np.dtype([("value", COMPONENT_DTYPE), ("position", "<u4")])


def sparse_header(dims: int) -> bytes:
    """Build the sparse vector header: a sentinel NaN that arithmetic does not produce, followed by ``dims``."""
    return b"\xff" * COMPONENT_DTYPE.itemsize + dims.to_bytes(4, "little")


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dims: int) -> np.ndarray:
    """Convert non-null array or packed vectors to a matrix with ``dims`` columns. Null components become NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = (
            vectors.chunk(0) if vectors.num_chunks == 1 else vectors.combine_chunks()
        )
    if not len(vectors):
        return np.empty((0, dims), COMPONENT_DTYPE)
    if pa.types.is_list(vectors.type):
        return (
            vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), dims)
        )
    is_sparse = pc.binary_length(vectors).to_numpy() != dims * COMPONENT_DTYPE.itemsize
    if is_sparse.any():
        return _unpack_to_dense(vectors, is_sparse, dims)
    fixed_size = vectors.cast(pa.binary(dims * COMPONENT_DTYPE.itemsize))
    return np.ndarray(
        (len(fixed_size), dims),
        COMPONENT_DTYPE,
        fixed_size.buffers()[1],
        fixed_size.offset * fixed_size.type.byte_width,
    )


def _unpack_to_dense(vectors: pa.Array, is_sparse: np.ndarray, dims: int) -> np.ndarray:
    sparse_vectors = vectors.filter(is_sparse).cast(pa.binary())
    offsets = np.frombuffer(
        sparse_vectors.buffers()[1],
        np.int32,
        len(sparse_vectors) + 1,
        4 * sparse_vectors.offset,
    )
    if not pc.all(pc.starts_with(sparse_vectors, sparse_header(dims))).as_py():
        raise ValueError(f"a packed vector does not have {dims} components")
    counts = np.diff(offsets) // _SPARSE_ENTRY_DTYPE.itemsize
    entries = np.frombuffer(
        sparse_vectors.buffers()[2], _SPARSE_ENTRY_DTYPE, counts.sum(), offsets[0]
    )
    is_data = entries["position"] < dims
    matrix = np.zeros((len(vectors), dims), COMPONENT_DTYPE)
    matrix[
        np.flatnonzero(is_sparse).repeat(counts)[is_data], entries["position"][is_data]
    ] = entries["value"][is_data]
    matrix[~is_sparse] = to_matrix(vectors.filter(~is_sparse), dims)
    return matrix


def to_vectors(matrix: np.ndarray) -> pa.Array:
    n_rows, dims = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * dims, matrix.ravel()
    )


def to_packed(matrix: np.ndarray) -> pa.Array:
    n_rows, dims = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * (dims * COMPONENT_DTYPE.itemsize)
    values = np.ascontiguousarray(matrix, COMPONENT_DTYPE).ravel()
    return pa.Array.from_buffers(
        pa.binary(), n_rows, [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def pack_matrix(matrix: np.ndarray) -> pa.Array:
    """Pack a matrix losslessly, using the sparse format for rows that are more than 75% zeros."""
    matrix = np.ascontiguousarray(matrix, COMPONENT_DTYPE)
    is_nonzero = matrix.view(np.uint32) != 0
    if is_nonzero.all():
        return to_packed(matrix)
    flat_indices = np.flatnonzero(is_nonzero)
    return pack_sparse_entries(
        flat_indices, matrix.ravel()[flat_indices], *matrix.shape
    )


def pack_sparse_entries(
    flat_indices: np.ndarray, values: np.ndarray, n_rows: int, dims: int
) -> pa.Array:
    """Pack a matrix like :func:`pack_matrix`, given its non-zero ``values`` and their ascending ``flat_indices``."""
    row_indices = flat_indices // dims
    col_indices = flat_indices - row_indices * dims
    counts = np.bincount(row_indices, minlength=n_rows) + 1
    entries = np.frombuffer(
        bytearray(sparse_header(dims)) * counts.sum().item(), _SPARSE_ENTRY_DTYPE
    )
    entry_indices = np.arange(len(flat_indices)) + row_indices + 1
    entries["value"][entry_indices], entries["position"][entry_indices] = (
        values,
        col_indices,
    )
    offsets = np.concatenate(
        [[0], counts.cumsum() * _SPARSE_ENTRY_DTYPE.itemsize]
    ).astype(np.int32)
    sparse_vectors = pa.Array.from_buffers(
        pa.binary(),
        n_rows,
        [None, pa.py_buffer(offsets), pa.py_buffer(entries.view("u1"))],
    )
    is_dense = 4 * counts > dims
    if not is_dense.any():
        return sparse_vectors
    matrix = np.zeros((is_dense.sum(), dims), COMPONENT_DTYPE)
    in_dense_row = is_dense[row_indices]
    matrix[
        is_dense.cumsum()[row_indices[in_dense_row]] - 1, col_indices[in_dense_row]
    ] = values[in_dense_row]
    return pc.replace_with_mask(sparse_vectors, is_dense, to_packed(matrix))


def to_texts(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    return texts.to_numpy(zero_copy_only=False).tolist()


def map_distinct_texts(
    texts: pa.Array, func: Callable[[list[str]], pa.Array]
) -> pa.Array:
    """Apply ``func`` to a batch's distinct texts and map the results back to its rows, preserving nulls."""
    encoded = texts.dictionary_encode()
    results = func(to_texts(encoded.dictionary))
    return results if len(results) == len(texts) else results.take(encoded.indices)


def map_vectors(
    vectors: pa.Array, dims: int, func: Callable[[np.ndarray], pa.Array]
) -> pa.Array:
    """Apply ``func`` to a batch's vectors as a matrix, preserving nulls."""
    if not vectors.null_count:
        return func(to_matrix(vectors, dims))
    is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
    return func(to_matrix(vectors.drop_null(), dims)).take(
        pa.array(is_valid.cumsum() - 1, mask=~is_valid)
    )


def slices(length: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, length, size))

from __future__ import annotations

import math
import sys
import tracemalloc
from types import SimpleNamespace
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from factward.models import encoders
from factward.models.arrays import to_matrix, to_packed, pack_matrix, to_vectors
from factward.models.encoders import HashingEncoder, NeuralEncoder, encode_in_batches
from factward.operators.embedding import (
    embed_text,
    summarize_vectors,
    pack_valid_vectors,
    unpack_vectors,
)
from tests.stand_ins import LengthEncoder, RequiredWordEncoder
from tests.support import (
    assert_same_rows,
    frame,
    to_sorted_rows,
    compute_reference_embedding,
)


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab9 -\n\x00Éİ\u212a再") | st.text(), max_size=6),
    st.sampled_from([2, 384]),
)
def test_hashing_encoder_matches_reference_implementation(texts, dims):
    expected = np.array(
        [compute_reference_embedding(text, dims) for text in texts], np.float32
    ).reshape(-1, dims)
    np.testing.assert_allclose(
        encode_in_batches(HashingEncoder(dims), texts, batch_size=4),
        expected,
        atol=1e-7,
    )


@pytest.mark.parametrize("to_column", [to_vectors, to_packed])
def test_to_matrix_handles_sliced_and_chunked_arrays(to_column):
    matrix = np.arange(12, dtype=np.float32).reshape(4, 3)
    column = to_column(matrix)
    np.testing.assert_array_equal(to_matrix(column[1:3], 3), matrix[1:3])
    np.testing.assert_array_equal(
        to_matrix(pa.chunked_array([column[:1], column[1:]]), 3), matrix
    )


def test_custom_encoder_receives_deduplicated_texts_in_batches_of_given_size(spark):
    texts_df = frame(
        spark, "text string", [("a",), ("bb",), ("a",), (None,), ("ccc",)]
    ).coalesce(1)
    assert to_sorted_rows(
        embed_text(texts_df, "text", LengthEncoder(), batch_size=2)
    ) == [
        *[(None, None), ("a", [1, 2]), ("a", [1, 2])],
        *[("bb", [2, 2]), ("ccc", [3, 1])],
    ]


def test_encoder_dimension_mismatch_raises():
    with pytest.raises(ValueError, match="shape"):
        encode_in_batches(LengthEncoder(dims=3), ["a"])


def test_pack_unpack_round_trip_preserves_vectors(spark):
    texts_df = frame(spark, "text string", [("Some words",), ("",), (None,)])
    assert_same_rows(
        unpack_vectors(embed_text(texts_df, "text", packed=True)),
        embed_text(texts_df, "text"),
    )


def test_packing_drops_invalid_vectors_and_normalizes_negative_zero(spark):
    vectors = [
        [0.0, 1.0],
        [-0.0, 1.0],
        None,
        [],
        [1.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    packed_rows = to_sorted_rows(
        pack_valid_vectors(
            frame(spark, "id int, embedding array<float>", list(enumerate(vectors))), 2
        )
    )
    assert packed_rows == [
        (row_id, np.array([0, 1], "<f4").tobytes()) for row_id in (0, 1)
    ]


def test_vector_summary_reports_first_argmax_of_signed_components(spark):
    vectors_df = frame(
        spark,
        "id int, embedding array<float>",
        list(enumerate([[-9, 1, 1], [-1, 0, 0], [0, 0, 0], None])),
    )
    assert to_sorted_rows(summarize_vectors(vectors_df, 3)) == [
        (0, 3, 1),
        (1, 1, 1),
        (2, 0, 0),
        (3, None, None),
    ]


def test_neural_encoder_loads_model_once(monkeypatch):
    model_cls = Mock(
        return_value=SimpleNamespace(
            encode=lambda texts, batch_size: np.ones((len(texts), 4))
        )
    )
    monkeypatch.setitem(
        sys.modules,
        "sentence_transformers",
        SimpleNamespace(SentenceTransformer=model_cls),
    )
    assert encode_in_batches(
        NeuralEncoder("made-up", 4), list("abc"), batch_size=2
    ).shape == (3, 4)
    model_cls.assert_called_once_with("made-up")


def test_mixed_sparse_and_dense_vectors_round_trip_losslessly():
    matrix = np.zeros((5, 32), np.float32)
    matrix[0, 31], matrix[2], matrix[3, :3], matrix[4, :8] = (
        2,
        1,
        [-0.0, np.nan, np.inf],
        3,
    )
    packed = pack_matrix(matrix)
    assert [len(vector) for vector in packed.to_pylist()] == [16, 8, 128, 32, 128]
    for row_slice in (slice(0, 5), slice(1, 2), slice(2, 3), slice(3, 5)):
        assert to_matrix(packed[row_slice], 32).tobytes() == matrix[row_slice].tobytes()
    with pytest.raises(ValueError, match="does not have 16 components"):
        to_matrix(packed, 16)


def test_short_text_embedding_is_packed_in_sparse_format(spark):
    packed_df = embed_text(
        frame(spark, "text string", [("three short words",)]), "text", packed=True
    )
    assert len(packed_df.first().embedding) == 32
    assert [pack_valid_vectors(packed_df, dims).count() for dims in (384, 64)] == [1, 0]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab9 -\n\x00Éİ\u212a再") | st.text(), max_size=6),
    st.sampled_from([2, 12, 384]),
)
def test_encode_packed_matches_packing_dense_matrix(texts, dims):
    encoder = HashingEncoder(dims)
    assert encoders.encode_packed(encoder, texts).equals(
        pack_matrix(encode_in_batches(encoder, texts))
    )


def test_encode_packed_avoids_allocating_dense_matrix(monkeypatch):
    monkeypatch.setattr(encoders, "_CHARACTERS_PER_PORTION", 2000)
    encoder = HashingEncoder(4096)
    texts = [f"visit number {n}" for n in range(1000)]
    texts[500] = " ".join(map(str, range(2000)))
    matrix = encode_in_batches(encoder, texts)
    tracemalloc.start()
    packed = encoders.encode_packed(encoder, texts)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        to_matrix(packed, encoder.dims).tobytes() == matrix.tobytes()
        and peak_bytes < matrix.nbytes // 10
    )


def test_encode_packed_uses_subclass_override():
    with pytest.raises(RuntimeError, match="should not have seen"):
        encoders.encode_packed(RequiredWordEncoder(word="visit"), ["bill"])

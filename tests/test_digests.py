from __future__ import annotations

import hashlib
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from factward.models.digests import md5_prefixes
from factward.models.encoders import HashingEncoder
from tests.support import compute_reference_embedding


@pytest.mark.parametrize("count", [0, 3, 3000])
def test_md5_prefixes_match_hashlib_for_varying_word_lengths(count):
    rng = np.random.default_rng(5)
    words = [rng.bytes(n % 70) + b"\0" * (n % 3) for n in range(count)]
    expected = [int(hashlib.md5(word).hexdigest()[:8], 16) for word in words]
    assert md5_prefixes(pa.array(words, pa.large_binary())).tolist() == expected


def test_hashing_is_vectorized_for_many_distinct_ids(monkeypatch):
    # The facts are synthetic.
    texts = [f"Visit A{n} of patient P{n}." for n in range(1000)]
    expected = np.array(
        [compute_reference_embedding(text) for text in texts], np.float32
    )
    monkeypatch.setattr(hashlib, "md5", Mock(wraps=hashlib.md5))
    np.testing.assert_array_equal(HashingEncoder().encode(texts), expected)
    assert hashlib.md5.call_count == 0

"""Compute 32-bit MD5 prefixes for batches of words.

Every record contains unique IDs, and calling ``hashlib`` once per ID dominates the encoding cost.
Short words are therefore hashed with a vectorized NumPy implementation of RFC 1321.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SHORT_BYTES = 16
_MIN_VECTORIZED_WORDS = 1000

_INITIAL_STATE = (0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476)
_SINES = (np.abs(np.sin(np.arange(1, 65))) * 2**32).astype(np.uint32)
_SHIFTS = ((7, 12, 17, 22), (5, 9, 14, 20), (4, 11, 16, 23), (6, 10, 15, 21))
_ROUND_FUNCTIONS = (
    lambda b, c, d: d ^ (b & (c ^ d)),
    lambda b, c, d: c ^ (d & (b ^ c)),
    lambda b, c, d: b ^ c ^ d,
    lambda b, c, d: c ^ (b | ~d),
)


def md5_prefixes(words: pa.Array) -> np.ndarray:
    """Return the first four bytes of each binary value's MD5 digest as a big-endian integer."""
    use_vectorized = (pc.binary_length(words).to_numpy() < _SHORT_BYTES) & (
        len(words) >= _MIN_VECTORIZED_WORDS
    )
    digests = [
        hashlib.md5(word).digest()
        for word in words.filter(~use_vectorized).to_numpy(zero_copy_only=False)
    ]
    prefixes = np.empty(len(words), np.int64)
    prefixes[~use_vectorized] = np.frombuffer(b"".join(digests), ">u4")[::4]
    if use_vectorized.any():
        prefixes[use_vectorized] = _short_prefixes(words.filter(use_vectorized))
    return prefixes


def _short_prefixes(words: pa.Array) -> np.ndarray:
    lengths = pc.binary_length(words).to_numpy()
    padded = (
        words.to_numpy(zero_copy_only=False)
        .astype(f"S{_SHORT_BYTES}")
        .view(np.uint8)
        .reshape(len(words), -1)
    )
    padded[np.arange(len(words)), lengths] = 0x80
    message = {
        **dict(enumerate(padded.view("<u4").T.copy())),
        14: (8 * lengths).astype(np.uint32),
    }
    a, b, c, d = (
        np.full(len(words), initial_value, np.uint32)
        for initial_value in _INITIAL_STATE
    )
    # Skip the last three of the 64 steps, which do not affect the digest's first four bytes.
    for step in range(61):
        round_index = step // 16
        message_index = (step, 5 * step + 1, 3 * step + 5, 7 * step)[round_index] % 16
        mixed = (
            _ROUND_FUNCTIONS[round_index](b, c, d)
            + a
            + (_SINES[step] + message.get(message_index, 0))
        )
        shift = _SHIFTS[round_index][step % 4]
        a, b, c, d = d, b + (mixed << shift | mixed >> 32 - shift), b, c
    return (b + _INITIAL_STATE[0]).byteswap()

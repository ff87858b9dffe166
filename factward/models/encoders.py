"""Sentence encoders: small picklable objects that tasks use to turn texts into vectors."""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from typing import Any, Protocol

import numpy as np
import pyarrow as pa

from factward.models.arrays import slices, pack_sparse_entries, pack_matrix
from factward.models.digests import md5_prefixes

BATCH_SIZE = 256
DIMS = 384

# Without a matrix, it is the length of the texts and not their number that takes memory.
_CHARACTERS_PER_PORTION = 1 << 19

_WORD_BYTES = (string.ascii_lowercase + string.digits).encode()
_BLANK_ALL_BUT_WORDS = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
)


class Encoder(Protocol):
    """``name`` is stored with vectors and classifiers, so that those of different encoders are never mixed."""

    name: str
    dims: int

    def encode(self, texts: list[str]) -> np.ndarray:
        """A matrix with a row of ``dims`` numbers for each text."""


def encode_in_batches(
    encoder: Encoder, texts: list[str], batch_size: int = BATCH_SIZE
) -> np.ndarray:
    """The float32 vectors of any number of texts, handing the encoder at most ``batch_size`` at a time."""
    vectors = np.empty((len(texts), encoder.dims), np.float32)
    for batch in slices(len(texts), batch_size):
        encoded = np.asarray(encoder.encode(texts[batch]))
        if encoded.shape != vectors[batch].shape:
            raise ValueError(
                f"{encoder.name} returned shape {encoded.shape}, not {vectors[batch].shape}"
            )
        vectors[batch] = encoded
    return vectors


def _split_words(texts: list[str]) -> tuple[np.ndarray, pa.Array]:
    """The row and the bytes of each word, found in one pass over all the texts."""
    lowered = [text.lower().encode() for text in texts]
    spaced = np.frombuffer(
        b" ".join([b"", *lowered, b""]).translate(_BLANK_ALL_BUT_WORDS), np.uint8
    )
    in_word = spaced != ord(" ")
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    offsets = np.concatenate([[0], (ends - starts).cumsum()])
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(spaced.compress(in_word))]
    counts = np.diff(
        starts.searchsorted(np.cumsum([0, *(len(text) + 1 for text in lowered)]))
    )
    return np.arange(len(texts)).repeat(counts), pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    )


@dataclass(frozen=True)
class HashingEncoder:
    """Signed feature hashing of words (Weinberger et al., 2009), scaled to unit length.

    It needs no model files, and measures shared words rather than meaning. A word is a run of ASCII letters
    and digits in the lower-cased text. The first 32 bits of its MD5 choose a component and, by their top bit,
    whether 1 is added or subtracted there.
    """

    dims: int = DIMS

    @property
    def name(self) -> str:
        return f"word-hashing-{self.dims}"

    def encode(self, texts: list[str]) -> np.ndarray:
        rows, places, signs = self._hashed(texts)
        vectors = np.zeros(len(texts) * self.dims, np.float32)
        np.add.at(vectors, places, signs)
        # A component's words have signs that sum to it, so this adds up the squares of the touched ones only.
        sums = vectors[places].astype(np.float64)
        squared_lengths = np.bincount(rows, sums * signs)
        vectors[places] = sums / np.sqrt(np.maximum(squared_lengths, 1))[rows]
        return vectors.reshape(len(texts), self.dims)

    def encode_sparse(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The non-zero values of :meth:`encode`, after their ascending places in the flattened matrix."""
        _, places, signs = self._hashed(texts)
        signed = np.sort(2 * places + (signs < 0))
        last = np.flatnonzero(np.diff(signed >> 1, append=-1) != 0)
        sums = np.diff((1 - 2 * (signed & 1)).cumsum()[last], prepend=0)
        places = signed[last[sums != 0]] >> 1
        sums = sums[sums != 0].astype(np.float64)
        rows = places // self.dims
        return places, (sums / np.sqrt(np.bincount(rows, sums * sums))[rows]).astype(
            np.float32
        )

    def _hashed(self, texts: list[str]) -> tuple[np.ndarray, ...]:
        """Each word's row, its place in the flattened matrix and its sign."""
        rows, words = _split_words(texts)
        coded = words.dictionary_encode()
        hashes = md5_prefixes(coded.dictionary)
        word = coded.indices.to_numpy().astype(np.int64)
        places = rows * self.dims + (hashes % self.dims).take(word)
        return (
            rows,
            places,
            np.where(hashes < 2**31, np.float32(1), np.float32(-1)).take(word),
        )


def encode_packed(
    encoder: Encoder, texts: list[str], batch_size: int = BATCH_SIZE
) -> pa.Array:
    """The vectors of :func:`encode_in_batches`, packed and thin where they can be. Hashed words need no matrix."""
    # A subclass may encode in a way of its own.
    if type(encoder) is not HashingEncoder or not texts:
        return pack_matrix(encode_in_batches(encoder, texts, batch_size))
    _, cuts = np.unique(
        np.cumsum(list(map(len, texts))) // _CHARACTERS_PER_PORTION, return_index=True
    )
    portions = (texts[start:end] for start, end in pairwise([*cuts, len(texts)]))
    return pa.concat_arrays(
        [
            pack_sparse_entries(*encoder.encode_sparse(few), len(few), encoder.dims)
            for few in portions
        ]
    )


@dataclass(frozen=True)
class NeuralEncoder:
    """A model of the ``sentence-transformers`` package, which must be installed on the executors.

    ``name`` is its name or folder. Each Python worker loads it once and keeps it for later tasks.
    """

    name: str = "sentence-transformers/all-MiniLM-L6-v2"
    dims: int = DIMS

    def encode(self, texts: list[str]) -> np.ndarray:
        return _load_sentence_model(self.name).encode(texts, batch_size=len(texts))


@cache
def _load_sentence_model(name: str) -> Any:
    from sentence_transformers import SentenceTransformer

    return SentenceTransformer(name)


DEFAULT_ENCODER = HashingEncoder()

"""The words and shingles of a batch of texts, as arrays of numbers inside a task."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# About a million words. Working on this much text at a time bounds a Python worker's memory.
SLICE_BYTES = 6 << 20


def text_slices(
    texts: pa.Array, size: int = SLICE_BYTES, row_bytes: int = 64
) -> Iterator[slice]:
    """Consecutive slices of about ``size`` bytes, counting ``row_bytes`` extra per row. No text is ever cut."""
    weights = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + row_bytes
    )
    starts = run_starts((weights.cumsum() - weights) // size).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values begins."""
    return np.flatnonzero(
        np.concatenate([np.ones(min(len(values), 1), bool), values[1:] != values[:-1]])
    )


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers over all their bits, one to one. The constants are those of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def extend_hash(sequences: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The hash of each sequence with one more word at its end."""
    return mix_hash(sequences) + words


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts split at ASCII white space, with A to Z in lower case.

    ``lengths`` has the number of words of each text, ``codes`` all the words in order as indices into
    ``vocabulary``, and ``vocabulary`` the 64-bit hash of each different word.
    """

    lengths: np.ndarray
    codes: np.ndarray
    vocabulary: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        pieces = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
        is_word = pc.not_equal(pieces.flatten(), "")
        coded = pieces.flatten().filter(is_word).dictionary_encode()
        spellings = coded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return cls(
            np.bincount(
                pc.list_parent_indices(pieces).filter(is_word).to_numpy(),
                minlength=len(texts),
            ),
            coded.indices.to_numpy(),
            np.fromiter(map(xxh3_64_intdigest, spellings), np.uint64, len(spellings)),
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The text number and hash of every run of ``width`` words. A shorter text with words is one shingle."""
        words = self.vocabulary[self.codes]
        ends = self.lengths.cumsum()
        remaining = np.repeat(ends, self.lengths) - np.arange(len(words))
        hashes = words.copy()
        for step in range(1, width):
            np.copyto(
                hashes[:-step],
                extend_hash(hashes[:-step], words[step:]),
                where=remaining[:-step] > step,
            )
        begins = remaining >= width
        begins[(ends - self.lengths)[self.lengths > 0]] = True
        return np.repeat(np.arange(len(ends)), self.lengths)[begins], mix_hash(
            hashes[begins]
        )

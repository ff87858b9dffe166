"""Compact MinHash fingerprints for estimating the Jaccard similarity of two documents' shingle sets.

Uses one permutation hashing (Li, Owen and Zhang, 2012): each shingle is hashed once, the hash selects a bin, and
each bin keeps its minimum hash. Optimal densification (Shrivastava, 2017) fills each empty bin from the first
non-empty bin in its own random probe sequence. Only the low bits of each value are stored, as in b-bit minwise
hashing (Li and König, 2010).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_count,
    col,
    lit,
    shiftrightunsigned,
    when,
    zip_with,
)

from factward.llm.expressions import let
from factward.llm.words import TokenizedTexts, mix_hash, text_slices
from factward.workspace import ship_package

_EMPTY_BIN = np.iinfo(np.uint64).max
_MAX_BINS = 2048


@dataclass(frozen=True)
class MinHash:
    """A MinHash scheme with ``bins`` values of ``bits`` bits each, over shingles of ``width`` words.

    With the defaults, a fingerprint takes 128 bytes.
    """

    bins: int = 256
    bits: int = 4
    width: int = 5

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16, 32)
            or self.bins * self.bits % 64
            or not 0 < self.bins <= _MAX_BINS
        ):
            raise ValueError(
                f"bits must be a power of two up to 32, and up to {_MAX_BINS} bins must fill whole longs"
            )
        if self.width < 1:
            raise ValueError("width must be at least 1")

    def similarity(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity (0 to 1) from two fingerprints. Returns null if either is null.

        The stored bits of unrelated values collide with probability 2^-bits; the estimate corrects for this bias.
        """
        low_bit_mask = sum(1 << offset for offset in range(0, 64, self.bits))

        def count_differing_bins(xor_bits: Column) -> Column:
            folded = xor_bits
            for shift in range(1, self.bits):
                folded = folded.bitwiseOR(shiftrightunsigned(xor_bits, shift))
            return bit_count(
                folded if self.bits == 1 else folded.bitwiseAND(low_bit_mask)
            )

        mismatch_counts = zip_with(
            left, right, lambda a, b: let(a.bitwiseXOR(b), count_differing_bins)
        )
        match_rate = (
            1 - aggregate(mismatch_counts, lit(0), lambda acc, x: acc + x) / self.bins
        )
        collision_prob = 2.0**-self.bits
        return let(
            (match_rate - collision_prob) / (1 - collision_prob),
            lambda estimate: when(estimate < 0, 0.0).otherwise(estimate),
        )

    def sketch(self, texts: pa.Array) -> np.ndarray:
        """Return the bit-packed fingerprint of each text as a row of longs."""
        text_indices, hashes = TokenizedTexts.of(texts).shingles(self.width)
        min_hashes = np.full(len(texts) * self.bins, _EMPTY_BIN, np.uint64)
        np.minimum.at(
            min_hashes,
            text_indices * self.bins
            + ((hashes >> 32) * self.bins >> 32).astype(np.int64),
            hashes,
        )
        low_bits = _densify(min_hashes.reshape(-1, self.bins)) & ((1 << self.bits) - 1)
        shifted = low_bits.reshape(len(texts), -1, 64 // self.bits) << np.arange(
            0, 64, self.bits, dtype=np.uint64
        )
        return np.bitwise_or.reduce(shifted, axis=2).view(np.int64)


def add_fingerprints(
    docs: DataFrame,
    scheme: MinHash = MinHash(),
    text_col: str = "text",
    output_col: str = "fingerprint",
) -> DataFrame:
    """Add the fingerprint of ``text_col`` to ``docs`` as ``output_col``, an ``array<long>``. Requires no shuffle.

    ASCII letters are lowercased, and a text shorter than the shingle width is treated as one shingle. Identical texts,
    including duplicate rows, get identical fingerprints; null texts and texts with no words all share one. Empty input
    produces empty output, and an existing ``output_col`` column is replaced.
    """

    @arrow_udf("array<long>")
    def fingerprint(texts: pa.Array) -> pa.Array:
        row_slices = text_slices(texts, row_bytes=8 * scheme.bins)
        packed = np.concatenate(
            [
                np.empty(0, np.int64),
                *(scheme.sketch(texts[row_slice]).ravel() for row_slice in row_slices),
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * (scheme.bins * scheme.bits // 64), packed
        )

    ship_package(docs.sparkSession)
    return docs.withColumn(output_col, fingerprint(col(text_col).cast("string")))


@cache
def _probe_order(bins: int) -> np.ndarray:
    """Return a matrix whose row i is bin i's probe sequence over all bins. It is the same for every document."""
    return (
        mix_hash(np.arange(1, bins * bins + 1, dtype=np.uint64))
        .reshape(bins, bins)
        .argsort(axis=1)
    )


def _densify(min_hashes: np.ndarray) -> np.ndarray:
    bins = min_hashes.shape[1]
    is_filled = min_hashes != _EMPTY_BIN
    values = min_hashes.copy()
    text_indices, empty_bins = np.nonzero(
        ~is_filled & is_filled.any(axis=1, keepdims=True)
    )
    for probes in _probe_order(bins).T:
        probed_bins = probes[empty_bins]
        is_hit = is_filled[text_indices, probed_bins]
        values[text_indices[is_hit], empty_bins[is_hit]] = min_hashes[
            text_indices[is_hit], probed_bins[is_hit]
        ]
        text_indices = text_indices[~is_hit]
        empty_bins = empty_bins[~is_hit]
    # Rehash each copied value with its new bin index. Otherwise two short texts whose low bits collide by chance
    # would match in every bin filled from those values.
    return np.where(
        is_filled, values, mix_hash(values + np.arange(bins, dtype=np.uint64))
    )

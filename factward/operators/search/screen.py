"""Candidate prefiltering for nearest-neighbour search with sparse queries, such as feature-hashed text vectors."""

from __future__ import annotations

import numpy as np

from factward.models.arrays import slices

_QUERIES_PER_TILE = 24
_VALUES_PER_STEP = 1 << 17

# Squared norms outside this range overflow or underflow in float32.
_LARGEST_NORM, _SMALLEST_NORM = 1e30, 1e-30


def is_sparse(vectors: np.ndarray) -> bool:
    return 4 * np.count_nonzero(vectors) < vectors.size


def _sparse_product(matrix: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum ``abs(value) * weights[2 * dim + (value < 0)]`` over the non-zero dimensions of each row."""
    flat_indices = np.flatnonzero(matrix != 0)
    values, (row, dim) = matrix.ravel()[flat_indices], np.divmod(
        flat_indices, matrix.shape[1]
    )
    magnitudes = np.abs(values)
    weight_indices = 2 * dim + (values < 0)
    counts = np.bincount(row, minlength=len(matrix))
    offsets = counts.cumsum() - counts
    sums = np.zeros((len(matrix), weights.shape[1]), np.float32)
    for count in np.unique(counts[counts > 0]):
        bucket = np.flatnonzero(counts == count)
        for batch in slices(
            len(bucket), max(1, _VALUES_PER_STEP // (count * weights.shape[1]))
        ):
            entries = offsets[bucket[batch], None] + np.arange(count)
            sums[bucket[batch]] = (
                magnitudes[entries][:, None]
                @ weights.take(weight_indices[entries], axis=0)
            )[:, 0]
    return sums


class CandidateFilter:
    """Prune query-corpus pairs, one tile of similar queries at a time.

    Each tile stores an upper bound on how much each dimension can contribute to a match for any of its queries.
    A single product with these bounds prunes most corpus rows for the whole tile. The remaining rows are compared
    with the tile's queries in float32, using only the queries' non-zero dimensions. The thresholds allow for
    rounding error, so there are no false negatives.
    """

    @np.errstate(over="ignore")
    def __init__(self, queries: np.ndarray):
        self._norms = np.square(queries, dtype=np.float64).sum(axis=1)
        self._error = 2 * (queries.shape[1] + 8) * np.finfo(np.float32).eps
        weights = (2 * queries).astype(np.float32)
        is_nonzero = weights != 0
        dims_by_frequency = np.argsort(is_nonzero.sum(axis=0))
        self._order = np.lexsort(
            np.packbits(is_nonzero[:, dims_by_frequency], axis=1, bitorder="little").T
        )
        self._tiles = []
        for tile in slices(len(queries), _QUERIES_PER_TILE):
            query_indices = self._order[tile]
            dims = np.flatnonzero(is_nonzero[query_indices].any(axis=0))
            self._tiles.append(
                (query_indices, dims, weights[np.ix_(query_indices, dims)])
            )
        # The extra dimension is for a corpus row's norm gap: how far its squared norm is below the largest query's.
        self._ceilings = np.zeros(
            (2 * queries.shape[1] + 1, len(self._tiles)), np.float32
        )
        self._needs = np.full(len(queries), np.inf)

    @np.errstate(over="ignore", invalid="ignore", divide="ignore")
    def within(
        self, corpus: np.ndarray, max_sq_distances: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the queries and corpus rows that may form a pair within the query's distance limit."""
        sq_norms = np.vecdot(corpus, corpus)
        scale = self._norms + sq_norms.max()
        if not (scale.max() < _LARGEST_NORM and np.isfinite(max_sq_distances).any()):
            return np.ones(len(max_sq_distances), bool), np.ones(len(corpus), bool)
        limits = max_sq_distances - self._norms + self._error * scale + _SMALLEST_NORM
        candidate_mask = self._hopeful(corpus, sq_norms, limits)

        query_mask = np.zeros(len(max_sq_distances), bool)
        row_mask = np.zeros(len(corpus), bool)
        for tile in np.flatnonzero(candidate_mask.any(axis=1)):
            query_indices, dims, weights = self._tiles[tile]
            (row_indices,) = candidate_mask[tile].nonzero()
            products = (
                corpus.take(row_indices[:, None] * corpus.shape[1] + dims) @ weights.T
            )
            if (
                in_range := sq_norms[row_indices, None] - products
                <= limits[query_indices]
            ).any():
                query_mask[query_indices[in_range.any(axis=0)]] = row_mask[
                    row_indices[in_range.any(axis=1)]
                ] = True
        return query_mask, row_mask

    def _hopeful(
        self, corpus: np.ndarray, sq_norms: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return a mask per tile of the corpus rows that pass its upper-bound check."""
        # A pair is in range if twice its dot product, plus the row's norm gap, reaches the query's minimum score.
        max_sq_norm = self._norms.max()
        self._fit_ceilings(np.maximum(max_sq_norm - limits, 0))
        norm_gaps = np.maximum(max_sq_norm - sq_norms, 0).astype(np.float32)
        score_bounds = (
            _sparse_product(corpus, self._ceilings)
            + norm_gaps[:, None] * self._ceilings[-1]
        )
        # A query with a minimum score of zero makes its tile's bounds infinite or NaN, so every row passes.
        return np.ascontiguousarray(~(score_bounds < 1 - self._error).T)

    def _fit_ceilings(self, min_scores: np.ndarray) -> None:
        """Recompute the upper bounds of tiles where a minimum score has changed by more than rounding error."""
        changed = (min_scores < self._needs) | (
            min_scores * (1 - 2 * self._error) > self._needs
        )
        for tile in np.unique(
            np.flatnonzero(changed[self._order]) // _QUERIES_PER_TILE
        ):
            query_indices, dims, weights = self._tiles[tile]
            self._needs[query_indices] = min_scores[query_indices] * (1 - self._error)
            scaled_weights = weights / self._needs[query_indices, None]
            self._ceilings[2 * dims, tile] = scaled_weights.max(axis=0, initial=0)
            self._ceilings[2 * dims + 1, tile] = -scaled_weights.min(axis=0, initial=0)
            self._ceilings[-1, tile] = 1 / self._needs[query_indices].min()

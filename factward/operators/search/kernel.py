"""Per-task search kernel: compare a bounded set of queries with blocks of vectors and keep the top k.

A matrix product prefilters the pairs, and distances are computed directly for the few that remain. A pair's
distance is therefore independent of its block, and results do not depend on how the data is partitioned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from factward.models.arrays import slices, to_matrix
from factward.operators.search.screen import CandidateFilter, is_sparse

# Work is split into chunks that fit in the CPU cache.
_ROWS_PER_PIECE = 2048
_VALUES_PER_TILE = 1 << 17
_FEWEST_QUERIES_PER_TILE = 32

# A conservative bound on the relative error of a float64 matrix product.
_PRODUCT_ERROR = 1e-11

# With a tolerance, distances are quantized to a thousandth of it. This bounds how many distinct values can tie.
_STEPS_PER_TOLERANCE = 1000


@dataclass(frozen=True)
class SearchSpec:
    """Parameters for finding the ``k`` corpus rows nearest to each query by squared Euclidean distance.

    Both sides store their vectors in ``embedding``, packed or unpacked, unless ``corpus_vectors`` computes the
    corpus vectors inside the task. Only vectors of exactly ``dims`` finite values are searched. A query is compared
    only with rows that match it on the ``within`` columns and, if ``by_cell`` is set, whose ``cell`` is in its
    ``cells``. Distances at most ``tolerance`` apart are ties, which are broken by the corpus columns ``tie_order``.
    """

    k: int
    dims: int
    tie_order: Sequence[str] = ("vector_id",)
    query_id: str = "query_id"
    within: Sequence[str] = ()
    tolerance: float = 0.0
    corpus_vectors: Callable[[pa.Table], np.ndarray] | None = None
    by_cell: bool = False

    def __post_init__(self) -> None:
        if self.k < 1:
            raise ValueError("k must be at least 1")

    @property
    def query_columns(self) -> list[str]:
        return [
            self.query_id,
            *self.within,
            "embedding",
            *(["cells"] if self.by_cell else []),
        ]

    @property
    def corpus_groups(self) -> list[str]:
        return [*self.within, *(["cell"] if self.by_cell else [])]

    def vectors_of(self, corpus: pa.Table) -> np.ndarray:
        return (
            self.corpus_vectors(corpus)
            if self.corpus_vectors
            else to_matrix(corpus["embedding"], self.dims)
        )


def _run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each entry's run of equal keys. The keys must be sorted."""
    starts = np.arange(len(keys[0]))
    starts[1:][np.logical_and.reduce([key[1:] == key[:-1] for key in keys])] = 0
    return np.maximum.accumulate(starts)


def _top_k_candidate_mask(
    query_idx: np.ndarray, dist2: np.ndarray, k: int, tolerance: float
) -> np.ndarray:
    """Return a mask of pairs that may be in a query's top ``k``. Input is sorted by query, distance and tie order."""
    position = np.arange(len(query_idx))
    run_start = _run_starts(query_idx)
    if not tolerance:
        return position - run_start < k
    kth_dist2 = dist2[np.minimum(run_start + k - 1, position)]
    return (position - _run_starts(query_idx, dist2) < k) & (
        dist2 <= kth_dist2 + tolerance
    )


def _first_k_duplicates_mask(vectors: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the first ``k`` occurrences of each vector. Later duplicates always lose the tie-break."""
    row_bytes = np.ascontiguousarray(vectors).view(f"V{vectors[0].nbytes}").ravel()
    order = np.argsort(row_bytes, kind="stable")
    mask = np.empty(len(order), bool)
    mask[order] = np.arange(len(order)) - _run_starts(row_bytes[order]) < k
    return mask


def close_pairs(
    queries: np.ndarray,
    corpus: np.ndarray,
    k: int,
    tolerance: float = 0.0,
    reach: np.ndarray | None = None,
) -> tuple[np.ndarray, ...]:
    """Return query indices, corpus indices and squared distances of top-k candidates, sorted by query and distance.

    Ties are broken by corpus row order. ``reach`` is each query's ``k``-th distance among previously seen rows.
    """
    queries = np.asarray(queries, np.float64)
    corpus = np.asarray(corpus, np.float64)
    query_norms = np.vecdot(queries, queries)
    corpus_norms = np.vecdot(corpus, corpus)
    kth = min(k, len(corpus)) - 1
    results = []
    for tile in slices(
        len(queries), max(_FEWEST_QUERIES_PER_TILE, _VALUES_PER_TILE // len(corpus))
    ):
        # Scores are squared distances minus the query's squared norm, which does not affect the ranking.
        scores = (-2 * queries[tile]) @ corpus.T
        scores += corpus_norms
        norms = query_norms[tile]
        limits = np.full(len(norms), np.inf) if reach is None else reach[tile] - norms
        active = np.flatnonzero(
            scores.min(axis=1) <= _add_error_margin(limits, norms, tolerance)
        )
        scores = scores[active]
        limits = np.minimum(limits[active], np.partition(scores, kth, axis=1)[:, kth])
        candidates = np.flatnonzero(
            scores <= _add_error_margin(limits, norms[active], tolerance)[:, None]
        )
        query_idx = tile.start + active[candidates // len(corpus)]
        corpus_idx = candidates % len(corpus)
        dist2 = _squared_distances(queries, corpus, query_idx, corpus_idx, tolerance)
        order = np.lexsort((dist2, query_idx))
        order = order[
            _top_k_candidate_mask(query_idx[order], dist2[order], k, tolerance)
        ]
        results.append((query_idx[order], corpus_idx[order], dist2[order]))
    return tuple(map(np.concatenate, zip(*results)))


def _add_error_margin(
    limits: np.ndarray, norms: np.ndarray, tolerance: float
) -> np.ndarray:
    return limits + 2 * tolerance + _PRODUCT_ERROR * (norms + np.abs(limits))


def _squared_distances(
    queries: np.ndarray,
    corpus: np.ndarray,
    query_idx: np.ndarray,
    row: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    dist2 = np.empty(len(query_idx))
    for chunk in slices(len(query_idx), max(1, _VALUES_PER_TILE // corpus.shape[1])):
        diffs = queries[query_idx[chunk]] - corpus[row[chunk]]
        dist2[chunk] = np.square(diffs, out=diffs).sum(axis=1)
    step = tolerance / _STEPS_PER_TOLERANCE
    return np.rint(dist2 / step) * step if tolerance else dist2


def _sort_indices(table: pa.Table, columns: Sequence[str]) -> np.ndarray:
    keys = [(name, "ascending") for name in columns]
    return pc.sort_indices(table, sort_keys=keys, null_placement="at_start").to_numpy()


def row_indices_by_group(
    table: pa.Table, within: Sequence[str], order: Sequence[str] = ()
) -> dict[tuple, np.ndarray]:
    """Group row indices by the ``within`` columns, sorting each group by the ``order`` columns."""
    if not table.num_rows:
        return {}
    rows = _sort_indices(table, [*within, *order])
    keys = [table[name].take(rows) for name in within]
    is_group_start = np.zeros(len(rows), bool)
    is_group_start[0] = True
    for key in keys:
        is_group_start[1:] |= pc.not_equal(key[1:], key[:-1]).to_numpy()
    starts = np.flatnonzero(is_group_start)
    group_keys = zip(*[key.take(starts).to_pylist() for key in keys]) if keys else [()]
    return dict(zip(group_keys, np.split(rows, starts[1:])))


def _query_indices_by_group(
    queries: pa.Table, search: SearchSpec
) -> dict[tuple, np.ndarray]:
    """Map each corpus group to the row indices of the queries that search it."""
    if not search.by_cell:
        return row_indices_by_group(queries, search.within, [search.query_id])
    cells = queries["cells"].combine_chunks()
    query_rows = cells.value_parent_indices().to_numpy()
    probes = pa.table(
        {
            **{name: queries[name].take(query_rows) for name in search.within},
            "cell": cells.flatten(),
        }
    )
    return {
        group: query_rows[rows]
        for group, rows in row_indices_by_group(probes, search.corpus_groups).items()
    }


class TopKCandidates:
    """Maintains each query's running top-k candidates as corpus blocks are added."""

    def __init__(self, queries: pa.Table, search: SearchSpec):
        self._search = search
        queries = queries.filter(
            np.isfinite(to_matrix(queries["embedding"], search.dims)).all(axis=1)
        )
        ids = queries[search.query_id].combine_chunks().dictionary_encode()
        self._ids = ids.dictionary
        self._query_of_row = ids.indices.to_numpy()
        self._vectors = to_matrix(queries["embedding"], search.dims)
        self._groups = _query_indices_by_group(queries, search)
        prefilter_groups = (
            self._groups if is_sparse(self._vectors) and not search.by_cell else {}
        )
        self._screens = {
            group: CandidateFilter(self._vectors[rows])
            for group, rows in prefilter_groups.items()
        }
        self._reach = np.full(len(self._ids), np.inf)
        self._kept: list[pa.Table] = []

    def add(self, block: pa.Table) -> None:
        search, block = self._search, block.combine_chunks()
        pairs = list(self._pairs(block))
        if not pairs:
            return
        query_idx, corpus_idx, dist2 = map(np.concatenate, zip(*pairs))
        payload = block.select(
            [name for name in block.column_names if name != "embedding"]
        )
        new_candidates = (
            payload.take(corpus_idx)
            .append_column("dist2", [dist2])
            .append_column("_query", [query_idx])
        )
        merged = pa.concat_tables([*self._kept, new_candidates])
        order = _sort_indices(merged, ["_query", "dist2", *search.tie_order])
        query_idx = merged["_query"].to_numpy()[order]
        dist2 = merged["dist2"].to_numpy()[order]
        self._kept = [
            merged.take(
                order[
                    _top_k_candidate_mask(query_idx, dist2, search.k, search.tolerance)
                ]
            )
        ]
        is_kth = np.arange(len(query_idx)) - _run_starts(query_idx) == search.k - 1
        self._reach[query_idx[is_kth]] = dist2[is_kth]

    def _pairs(self, block: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
        search = self._search
        for group, rows in row_indices_by_group(
            block, search.corpus_groups, search.tie_order
        ).items():
            if (query_rows := self._groups.get(group)) is None:
                continue
            for chunk in slices(len(rows), _ROWS_PER_PIECE):
                vectors = search.vectors_of(block.take(rows[chunk]))
                yield from self._piece_pairs(
                    query_rows, rows[chunk], vectors, self._screens.get(group)
                )

    def _piece_pairs(
        self,
        query_rows: np.ndarray,
        rows: np.ndarray,
        vectors: np.ndarray,
        prefilter: CandidateFilter | None,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        k = self._search.k
        tolerance = self._search.tolerance
        if prefilter:
            query_mask, corpus_matches = prefilter.within(
                vectors, self._reach[self._query_of_row[query_rows]] + 2 * tolerance
            )
            if not query_mask.any():
                return
            query_rows = query_rows[query_mask]
            rows = rows[corpus_matches]
            vectors = vectors[corpus_matches]
        keep_mask = np.isfinite(vectors).all(axis=1) & _first_k_duplicates_mask(
            vectors, k
        )
        if not keep_mask.all():
            rows = rows[keep_mask]
            vectors = vectors[keep_mask]
        if len(rows):
            id_codes = self._query_of_row[query_rows]
            query_idx, corpus_idx, dist2 = close_pairs(
                self._vectors[query_rows], vectors, k, tolerance, self._reach[id_codes]
            )
            is_kth = np.arange(len(query_idx)) - _run_starts(query_idx) == k - 1
            np.minimum.at(self._reach, id_codes[query_idx[is_kth]], dist2[is_kth])
            yield id_codes[query_idx], rows[corpus_idx], dist2

    def batches(self) -> Iterator[pa.RecordBatch]:
        """Yield the candidate corpus rows without their vectors, each with ``dist2`` and its query id."""
        for candidates in self._kept:
            with_ids = candidates.append_column(
                self._search.query_id, self._ids.take(candidates["_query"])
            )
            yield from with_ids.drop_columns("_query").to_batches()

"""Group neighbouring cells into regions searched by one task, so that a vector is shuffled once per region."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from factward.models.arrays import to_matrix, to_vectors
from factward.operators.search.cells import Centroids

# Ensures some parallelism even for a small knowledge base.
_MIN_REGIONS = 4

# Region sizes are uneven. Leave 20% headroom so that few of them exceed the size limit.
_FILL_FACTOR = 0.8


def assign_cell_regions(centroids: Centroids, max_vectors: int) -> DataFrame:
    """Return one row per ``kb`` with ``region_of``, an array of region ids indexed by cell id."""
    dims = centroids.dims

    def partition_cells(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by("cell")
        cell_ids = cells["cell"].to_numpy()
        sizes = cells["n_vectors"].to_numpy()
        n_regions = max(
            _MIN_REGIONS, math.ceil(sizes.sum() / (_FILL_FACTOR * max_vectors))
        )
        region_of = np.zeros((1, cell_ids[-1] + 1), np.int32)
        for region, members in enumerate(
            _bisect_cells(cell_ids, to_matrix(cells["centre"], dims), sizes, n_regions)
        ):
            region_of[0, members] = region
        return pa.table({"kb": cells["kb"][:1], "region_of": to_vectors(region_of)})

    return centroids.frame.groupBy("kb").applyInArrow(
        partition_cells, "kb string, region_of array<int>"
    )


def _bisect_cells(
    cell_ids: np.ndarray, points: np.ndarray, sizes: np.ndarray, n_parts: int
) -> Iterator[np.ndarray]:
    """Split cells into parts of roughly equal size by recursive bisection along the first principal component."""
    if n_parts == 1 or len(cell_ids) == 1:
        yield cell_ids
        return
    centred = points - points.mean(axis=0)
    order = np.argsort(centred @ np.linalg.svd(centred, full_matrices=False).Vh[0])
    n_left = n_parts // 2
    split_idx = np.searchsorted(
        sizes[order].cumsum(), sizes.sum() * n_left / n_parts
    ).clip(1, len(cell_ids) - 1)
    for indices, n_subparts in (
        (order[:split_idx], n_left),
        (order[split_idx:], n_parts - n_left),
    ):
        yield from _bisect_cells(
            cell_ids[indices], points[indices], sizes[indices], n_subparts
        )

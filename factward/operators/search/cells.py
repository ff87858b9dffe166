"""Inverted file (IVF) index: each knowledge base's vectors are clustered into k-means cells (Jégou et al., 2011).

All knowledge bases are clustered together, with one Spark job per iteration regardless of how many there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    ceil,
    col,
    collect_list,
    concat_ws,
    expr,
    get,
    lit,
    row_number,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from factward.functions.vectors import deterministic_uniform
from factward.models.arrays import to_matrix, to_vectors
from factward.operators.embedding import pack_valid_vectors
from factward.operators.joins import skew_safe_join
from factward.operators.search.exact import (
    DEFAULT_LIMITS,
    SearchLimits,
    blocked_knn_join,
    collect_if_small,
)
from factward.operators.search.kernel import (
    SearchSpec,
    close_pairs,
    row_indices_by_group,
)
from factward.workspace import broadcast, materialize, ship_package

# By default a search probes this many cells plus the square root of the cell count: all 12 of 12, 18 of 100, 108 of
# 10,000. The constant compensates for small knowledge bases, whose cells are poor predictors of where neighbours are.
BASE_PROBES = 8


def vector_hash() -> Column:
    """Return a 128-bit hash of ``kb`` and ``embedding``, used as a join key in place of the full vector."""
    return concat_ws(
        ":", *[F.hex(xxhash64(lit(salt), "kb", "embedding")) for salt in (0, 1)]
    )


class Centroids:
    """Cell centroids (``kb, cell, centre, n_vectors``) with nearest-centroid lookup.

    Centroids are broadcast if they fit the broadcast limit. Otherwise they stay in a DataFrame and are joined, so
    ``centroids`` should be materialized unless it is known to be small.
    """

    def __init__(
        self, centroids: DataFrame, dims: int, limits: SearchLimits = DEFAULT_LIMITS
    ):
        spark = centroids.sparkSession
        self.dims, self.limits = dims, limits
        self._few = collect_if_small(centroids, limits.broadcast_rows(dims))
        if self._few is None:
            self._stored = centroids
        else:
            self._spark = spark
            self._schema = centroids.schema
            self._shared = broadcast(spark, self._few)
        ship_package(spark)

    def moved_to(self, centroids: DataFrame) -> Centroids:
        """Return updated centroids for the same cells, or a subset of them. ``centroids`` is evaluated once."""
        return Centroids(
            materialize(centroids, "centres") if self._few is None else centroids,
            self.dims,
            self.limits,
        )

    @property
    def frame(self) -> DataFrame:
        return (
            self._stored
            if self._few is None
            else self._spark.createDataFrame(self._few, self._schema)
        )

    def total(self, column: str) -> int:
        if self._few is None:
            return self._stored.select(F.sum(column)).first()[0]
        return pc.sum(self._few[column], min_count=0).as_py()

    def assign(self, vectors: DataFrame, output_col: str = "cell") -> DataFrame:
        """Assign each vector to the cell with the nearest centroid. Identical vectors get the same cell."""
        return (
            self.nearest(vectors, 1)
            .withColumn(output_col, get("cells", 0))
            .drop("cells")
        )

    def nearest(
        self, vectors: DataFrame, n_probe: int | None, min_vectors: int = 1
    ) -> DataFrame:
        """Add ``cells``: the ``n_probe`` nearest cells in the row's kb, ordered by distance.

        More cells are added until they contain at least ``min_vectors`` vectors in total.
        If ``n_probe`` is None, each kb uses :func:`default_probes`.
        """
        if self._few is None:
            return self._nearest_by_join(vectors, n_probe, min_vectors)
        centroids_bc, dims = self._shared, self.dims

        @arrow_udf("array<int>")
        def nearest_cells(kbs: pa.Array, embeddings: pa.Array) -> pa.Array:
            return _nearest_cells(
                kbs,
                to_matrix(embeddings, dims),
                centroids_bc.value,
                n_probe,
                min_vectors,
            )

        return vectors.withColumn("cells", nearest_cells("kb", "embedding"))

    def _nearest_by_join(
        self, vectors: DataFrame, n_probe: int | None, min_vectors: int
    ) -> DataFrame:
        keyed = vectors.withColumn("_vector", vector_hash())
        distinct = materialize(
            keyed.select("_vector", "kb", "embedding").distinct(), "vectors"
        )
        depth = lit(n_probe) if n_probe else BASE_PROBES + ceil(sqrt("count"))
        depths = self._stored.groupBy("kb").count().select("kb", depth.alias("depth"))
        centroids = skew_safe_join(
            self._stored.selectExpr("kb", "cell", "n_vectors", "centre embedding"),
            depths,
            "kb",
        )
        max_depth = n_probe or depths.agg(F.max("depth")).first()[0]
        search = SearchSpec(
            max(max_depth, min_vectors), self.dims, ["cell"], "_vector", ["kb"]
        )
        hits = blocked_knn_join(distinct, centroids, search, self.limits)
        n_preceding = F.sum("n_vectors").over(
            Window.partitionBy("_vector").orderBy("rank")
        ) - col("n_vectors")
        probes = hits.withColumn(
            "needed", expr("rank <= depth") | (n_preceding < min_vectors)
        ).filter("needed")
        sorted_cells = sort_array(collect_list(struct("rank", "cell")))["cell"].alias(
            "cells"
        )
        return skew_safe_join(
            keyed, probes.groupBy("_vector").agg(sorted_cells), "_vector", "left"
        ).drop("_vector")


def default_probes(n_cells: int) -> int:
    return BASE_PROBES + math.ceil(math.sqrt(n_cells))


def _nearest_cells(
    kbs: pa.Array,
    vectors: np.ndarray,
    centroids: pa.Table,
    n_probe: int | None,
    min_vectors: int,
) -> pa.Array:
    points = to_matrix(centroids["centre"], vectors.shape[1])
    cell_ids = centroids["cell"].to_numpy()
    sizes = centroids["n_vectors"].to_numpy()
    cell_rows_by_kb = row_indices_by_group(centroids, ["kb"], ["cell"])
    max_probes = min(
        max(n_probe or default_probes(centroids.num_rows), min_vectors),
        centroids.num_rows,
    )
    selected = np.full((len(vectors), max_probes), -1, np.int32)
    is_finite = np.isfinite(vectors).all(axis=1)
    for kb, rows in row_indices_by_group(pa.table({"kb": kbs}), ["kb"]).items():
        rows = rows[is_finite[rows]]
        if len(rows) and (cell_rows := cell_rows_by_kb.get(kb)) is not None:
            depth = n_probe or default_probes(len(cell_rows))
            nearest = cell_rows[
                close_pairs(vectors[rows], points[cell_rows], max(depth, min_vectors))[
                    1
                ]
            ].reshape(len(rows), -1)
            n_preceding = sizes[nearest].cumsum(axis=1) - sizes[nearest]
            probe_mask = (np.arange(nearest.shape[1]) < depth) | (
                n_preceding < min_vectors
            )
            selected[rows, : nearest.shape[1]] = np.where(
                probe_mask, cell_ids[nearest], -1
            )
    offsets = np.concatenate([[0], (selected >= 0).sum(axis=1).cumsum()]).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, selected[selected >= 0])


@dataclass(frozen=True)
class CellIndex:
    """An IVF index: vectors with their assigned ``cell``, and the centroid of each cell."""

    vectors: DataFrame
    centres: Centroids

    def with_distances(self) -> DataFrame:
        """Return the vectors with ``dist2``, the squared distance to their cell's centroid."""
        dims = self.centres.dims

        @arrow_udf("double")
        def squared_distance(vectors: pa.Array, centroids: pa.Array) -> pa.Array:
            return pa.array(
                np.square(to_matrix(vectors, dims) - to_matrix(centroids, dims)).sum(
                    axis=1
                )
            )

        joined = skew_safe_join(
            self.vectors,
            self.centres.frame.select("kb", "cell", "centre"),
            ["kb", "cell"],
        )
        return joined.withColumn("dist2", squared_distance("embedding", "centre")).drop(
            "centre"
        )


@dataclass(frozen=True)
class ClusteringConfig:
    """K-means settings for building the index.

    Each knowledge base gets ``n_cells`` cells, by default the square root of its distinct vector count.
    Clustering converges once the fraction of rows closer to another cell's centroid than to their own is at most
    ``max_moved``. Each iteration scans all vectors. Failing to converge within ``max_passes`` raises an error.
    """

    n_cells: int | None = None
    max_moved: float = 0.09
    max_passes: int = 50


def build_index(
    vectors: DataFrame,
    dims: int,
    config: ClusteringConfig | None = None,
    limits: SearchLimits = DEFAULT_LIMITS,
) -> CellIndex:
    """Cluster the valid vectors (``kb``, ``embedding`` and any other columns) of each knowledge base."""
    valid_vectors = materialize(
        pack_valid_vectors(vectors.dropna(subset="kb"), dims), "vectors"
    )
    return index_stored_vectors(valid_vectors, dims, config, limits)


def index_stored_vectors(
    valid_vectors: DataFrame,
    dims: int,
    config: ClusteringConfig | None = None,
    limits: SearchLimits = DEFAULT_LIMITS,
) -> CellIndex:
    """Like :func:`build_index`, for vectors that are already validated and cheap to scan repeatedly."""
    config = config or ClusteringConfig()
    points = valid_vectors.select(
        "kb", "embedding", deterministic_uniform("embedding").alias("ticket")
    )
    n_cells = lit(config.n_cells) if config.n_cells else ceil(sqrt("n_distinct"))
    kb_sizes = points.groupBy("kb").agg(
        approx_count_distinct("ticket").alias("n_distinct")
    )
    with_sizes = skew_safe_join(points, kb_sizes.withColumn("n_cells", n_cells), "kb")
    # Seed with the distinct vectors that have the lowest `ticket`. Prefiltering to a 2x sample keeps the sort small.
    candidates = with_sizes.filter("ticket * n_distinct < 2 * n_cells + 64").distinct()
    ranked = candidates.withColumn(
        "cell", row_number().over(Window.partitionBy("kb").orderBy("ticket")) - 1
    )
    seeds = ranked.filter("cell < n_cells").selectExpr(
        "kb", "cell", "embedding AS centre", "1 AS n_vectors"
    )
    centroids, means = _run_kmeans(
        points, Centroids(materialize(seeds, "seeds"), dims, limits), config
    )
    return CellIndex(centroids.assign(valid_vectors), means)


def _run_kmeans(
    points: DataFrame, centroids: Centroids, config: ClusteringConfig
) -> tuple[Centroids, Centroids]:
    """Run Lloyd's algorithm. Return the centroids that define the converged cells, and the means of those cells.

    Counting reassigned vectors requires assigning each one twice, so convergence is checked every third iteration.
    """

    def run_iteration(current: Centroids) -> Centroids:
        return _compute_centroids(
            current.assign(points).withColumn("before", col("cell")), current
        )

    means = run_iteration(centroids)
    for iteration in range(1, config.max_passes + 1):
        if iteration % 3 and iteration < config.max_passes:
            next_means = run_iteration(means)
        else:
            next_means = _compute_centroids(
                means.assign(centroids.assign(points, "before")), means
            )
            if next_means.total("n_moved") <= config.max_moved * next_means.total(
                "n_vectors"
            ):
                return centroids, means
        centroids, means = means, next_means
    raise RuntimeError(f"the cells have not settled after {config.max_passes} passes")


def _compute_centroids(assignments: DataFrame, previous: Centroids) -> Centroids:
    # Import lazily so that executors do not pay for loading MLlib when they import this module.
    from pyspark.ml.functions import array_to_vector, vector_to_array
    from pyspark.ml.stat import Summarizer

    partial_sums = assignments.select("kb", "cell", "before", "embedding").mapInArrow(
        partial(_partial_cell_sums, dims=previous.dims),
        "kb string, cell int, sums array<double>",
    )
    sums = vector_to_array(Summarizer.sum(array_to_vector(col("sums")))).alias("sums")
    means = (
        partial_sums.groupBy("kb", "cell")
        .agg(sums)
        .selectExpr(
            "kb",
            "cell",
            f"transform(slice(sums, 3, {previous.dims}), total -> total / sums[0]) AS centre",
            "bigint(rint(sums[0])) AS n_vectors",
            "bigint(rint(sums[1])) AS n_moved",
        )
    )
    return previous.moved_to(means)


def _partial_cell_sums(
    batches: Iterator[pa.RecordBatch], dims: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition into one row per cell: vector count, reassigned count and element-wise vector sum."""
    sums: dict[tuple, np.ndarray] = {}
    for batch in batches:
        reassigned = pc.not_equal(batch["cell"], batch["before"]).to_numpy(
            zero_copy_only=False
        )
        values = np.column_stack(
            [np.ones(len(batch)), reassigned, to_matrix(batch["embedding"], dims)]
        )
        for cell_key, rows in row_indices_by_group(
            pa.table(batch), ["kb", "cell"]
        ).items():
            sums[cell_key] = sums.get(cell_key, 0) + values[rows].sum(axis=0)
    if sums:
        kbs, cells = zip(*sums)
        yield pa.record_batch(
            {
                "kb": kbs,
                "cell": pa.array(cells, pa.int32()),
                "sums": to_vectors(np.stack(list(sums.values()))),
            }
        )

"""Clustered index storage: ``vectors`` grouped by knowledge base and cell, centroids in ``centres``, and a manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from factward.operators.search.cells import (
    CellIndex,
    Centroids,
    ClusteringConfig,
    build_index,
)
from factward.operators.search.exact import DEFAULT_LIMITS, SearchLimits
from factward.session import run_concurrently
from factward.sources.filesystem import Location
from factward.sources.parquet import read_parquet, write_parquet
from factward.workspace import scratch_scope

_MANIFEST = "_manifest.json"


def build_and_write_index(
    vectors: DataFrame, dims: int, path: str, config: ClusteringConfig | None = None
) -> CellIndex:
    """Cluster the vectors and write the index to ``path``, then clean up the intermediate data."""
    with scratch_scope(vectors.sparkSession):
        write_index(build_index(vectors, dims, config), path)
    return read_index(vectors.sparkSession, path)


def write_index(index: CellIndex, path: str) -> CellIndex:
    """Overwrite the index at ``path`` and return it, backed by the written vectors.

    Files are sorted by knowledge base and cell, so searches can skip cells using Parquet statistics without
    needing a partition folder per cell. An oversized cell is written by multiple tasks.
    """
    spark = index.vectors.sparkSession
    sorted_vectors = index.vectors.hint("rebalance", "kb", "cell").sortWithinPartitions(
        "kb", "cell"
    )
    centroids = index.centres.frame.select("kb", "cell", "centre", "n_vectors")
    manifest = Location(spark, f"{path}/{_MANIFEST}")
    manifest.write_json({"complete": False})
    vectors, _ = run_concurrently(
        spark,
        lambda: write_parquet(sorted_vectors, f"{path}/vectors"),
        lambda: write_parquet(centroids, f"{path}/centres"),
    )
    manifest.write_json(
        {
            "complete": True,
            "dims": index.centres.dims,
            "columns": vectors.schema.jsonValue(),
        }
    )
    return CellIndex(vectors, index.centres)


def read_index(
    spark: SparkSession, path: str, limits: SearchLimits = DEFAULT_LIMITS
) -> CellIndex:
    manifest = Location(spark, f"{path}/{_MANIFEST}").read_json()
    if not manifest["complete"]:
        raise FileNotFoundError(f"the index at {path} was not written to the end")
    vectors = read_parquet(
        spark, f"{path}/vectors", StructType.fromJson(manifest["columns"])
    )
    return CellIndex(
        vectors,
        Centroids(read_parquet(spark, f"{path}/centres"), manifest["dims"], limits),
    )

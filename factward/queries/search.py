"""Exact and clustered k-NN search over precomputed vectors from an external sentence embedding model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from factward.operators.search import clustered, exact
from factward.operators.search.cells import CellIndex, ClusteringConfig
from factward.operators.search.kernel import SearchSpec
from factward.queries.inputs import read_raw
from factward.sources.cell_store import build_and_write_index
from factward.workspace import scratch_path

DIMS = 64
NEIGHBOURS = 3


def _valid_vectors_sql(table: str) -> str:
    finite_count_expr = (
        "len(list_filter(embedding, lambda component: isfinite(component)))"
    )
    return f"(SELECT * FROM {table} WHERE len(embedding) = {DIMS} AND {finite_count_expr} = {DIMS})"


def _knn_sql(join_condition: str) -> str:
    return f"""
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY dist2, vector_id) AS INTEGER) AS rank,
       vector_id, kb, fact_id, dist2
FROM (
    SELECT query_id, vector_id, fact.kb, fact_id, list_sum(list_transform(
        list_zip(query.embedding, fact.embedding), lambda pair: (CAST(pair[1] AS DOUBLE) - pair[2]) ** 2
    )) AS dist2
    FROM {_valid_vectors_sql("query_vectors")} AS query JOIN {_valid_vectors_sql("fact_vectors")} AS fact ON {join_condition}
)
QUALIFY rank <= {NEIGHBOURS}"""


def knn_join(spark: SparkSession, folder: str) -> DataFrame:
    """Find the three nearest fact vectors for each query vector across all knowledge bases."""
    spec = SearchSpec(NEIGHBOURS, DIMS)
    return exact.knn_join(
        read_raw(spark, folder, "query_vectors"),
        read_raw(spark, folder, "fact_vectors"),
        spec,
    )


KNN_JOIN_SQL = _knn_sql("true")


def knn_join_by_kb(spark: SparkSession, folder: str) -> DataFrame:
    """Find the three nearest fact vectors for each query vector within the query's knowledge base."""
    spec = SearchSpec(NEIGHBOURS, DIMS, within=["kb"])
    return exact.knn_join(
        read_raw(spark, folder, "query_vectors"),
        read_raw(spark, folder, "fact_vectors"),
        spec,
    )


KNN_JOIN_BY_KB_SQL = _knn_sql("query.kb = fact.kb")


def _build_fact_index(
    spark: SparkSession, folder: str, n_cells: int | None = None
) -> CellIndex:
    return build_and_write_index(
        read_raw(spark, folder, "fact_vectors"),
        DIMS,
        scratch_path(spark, "index"),
        ClusteringConfig(n_cells),
    )


def cluster_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write a clustered index and return each vector's cell and squared distance to that cell's centroid."""
    return (
        _build_fact_index(spark, folder)
        .with_distances()
        .select("vector_id", "kb", "cell", "dist2")
    )


def clustered_knn_join(
    spark: SparkSession, folder: str, n_probe: int | None = None
) -> DataFrame:
    """Approximate :func:`knn_join_by_kb` by probing ``n_probe`` cells of a stored index (default 8 + sqrt(n_cells))."""
    queries = read_raw(spark, folder, "query_vectors")
    index = _build_fact_index(spark, folder)
    return clustered.clustered_knn_join(
        queries, index, SearchSpec(NEIGHBOURS, DIMS), n_probe
    )


def clustered_search_recall(
    spark: SparkSession,
    folder: str,
    n_cells: int = 16,
    n_probes: Sequence[int] = (1, 2, 4, 8, 16),
) -> DataFrame:
    """Measure recall and search cost as the number of probed cells increases."""
    index = _build_fact_index(spark, folder, n_cells)
    return clustered.search_recall(
        read_raw(spark, folder, "query_vectors"),
        index,
        SearchSpec(NEIGHBOURS, DIMS),
        n_probes,
    )


def similar_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Find each stored fact's three nearest neighbours in the same knowledge base, excluding itself."""
    return clustered.similar_vectors(
        read_raw(spark, folder, "fact_vectors"), DIMS, NEIGHBOURS
    )

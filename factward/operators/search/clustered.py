"""Approximate nearest-neighbour search that probes only the nearest cells of an IVF index.

Distances are always exact; only neighbours in unprobed cells can be missed. :func:`search_recall`
measures recall for a given number of probes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    least,
    lit,
    posexplode,
    posexplode_outer,
    row_number,
    when,
)

from factward.functions.numbers import safe_divide
from factward.operators.embedding import pack_valid_vectors
from factward.operators.frames import frame_from_values
from factward.operators.joins import skew_safe_join
from factward.operators.search.cells import CellIndex, index_stored_vectors, vector_hash
from factward.operators.search.exact import (
    DEFAULT_LIMITS,
    SearchLimits,
    blocked_knn_join,
    knn_join,
    filter_searchable,
)
from factward.operators.search.kernel import SearchSpec
from factward.operators.search.regions import assign_cell_regions
from factward.sources.parquet import write_parquet
from factward.workspace import materialize, scratch_path, scratch_scope

_CELL_KEY = ["kb", "cell"]
_BLOCKS_PER_REGION = 4


def _with_probe_cells(
    queries: DataFrame, index: CellIndex, search: SearchSpec, n_probe: int | None
) -> DataFrame:
    valid_queries = filter_searchable(queries, replace(search, within=["kb"])).select(
        search.query_id, "kb", "embedding"
    )
    return index.centres.nearest(valid_queries, n_probe, search.k)


def _explode_probe_cells(queries: DataFrame) -> DataFrame:
    return queries.withColumn("cell", explode_outer("cells")).drop("cells")


def clustered_knn_join(
    queries: DataFrame, index: CellIndex, search: SearchSpec, n_probe: int | None = None
) -> DataFrame:
    """Like ``knn_join`` within each query's ``kb``, but probing only its ``n_probe`` nearest cells.

    ``n_probe`` defaults to ``default_probes`` of the kb's cell count. More cells are probed if those contain
    fewer than ``k`` vectors, and probing all cells gives the exact result. Queries within the broadcast limit read
    only the probed cells of a stored index; larger query sets are shuffled by cell, with the same result.
    """
    probes = materialize(
        _explode_probe_cells(_with_probe_cells(queries, index, search, n_probe)),
        "probes",
    )
    limits = index.centres.limits
    join_fn = (
        knn_join
        if probes.count() <= limits.broadcast_rows(search.dims)
        else blocked_knn_join
    )
    return join_fn(
        probes, index.vectors, replace(search, within=_CELL_KEY), limits
    ).drop("cell")


def search_recall(
    queries: DataFrame, index: CellIndex, search: SearchSpec, n_probes: Sequence[int]
) -> DataFrame:
    """Compute recall against exact search and the mean fraction of vectors scanned for each probe count."""
    query_id = search.query_id
    exact_hits = knn_join(
        queries, index.vectors, replace(search, within=["kb"]), index.centres.limits
    )
    hit_counts = exact_hits.groupBy(query_id, *_CELL_KEY).agg(
        count("*").alias("n_hits")
    )
    cells = index.centres.frame.select(*_CELL_KEY, "n_vectors")
    cells = cells.join(
        cells.groupBy("kb").agg(F.sum("n_vectors").alias("kb_size")), "kb"
    )
    probes = _with_probe_cells(queries, index, search, max(n_probes))
    probes = probes.select(
        query_id, "kb", posexplode_outer("cells").alias("depth", "cell")
    )
    probes = skew_safe_join(probes, cells, _CELL_KEY).join(
        hit_counts, [query_id, *_CELL_KEY], "left"
    )
    probe_sweep = probes.withColumn("n_probe", explode(lit(list(n_probes)))).filter(
        "depth < n_probe"
    )
    is_first_probe = col("depth") == 0
    metrics = probe_sweep.groupBy("n_probe").agg(
        count_if(is_first_probe).alias("n_queries"),
        safe_divide(
            F.sum("n_hits"),
            F.sum(when(is_first_probe, least("kb_size", lit(search.k)))),
        ).alias("recall"),
        F.round(
            F.sum(col("n_vectors") / col("kb_size")) / count_if(is_first_probe), 10
        ).alias("scanned_share"),
    )
    return (
        frame_from_values(queries.sparkSession, "n_probe", n_probes)
        .join(metrics, "n_probe", "left")
        .fillna(0)
    )


def _search_by_region(
    queries: DataFrame,
    corpus: DataFrame,
    regions: DataFrame,
    search: SearchSpec,
    limits: SearchLimits,
) -> DataFrame:
    """Find the nearest corpus rows in each query's ``cells``. Regions affect only partitioning, not the result."""
    probed_region = explode(
        expr("array_distinct(transform(cells, number -> region_of[number]))")
    )
    probes = skew_safe_join(queries, regions, "kb").withColumn("region", probed_region)
    probes = probes.withColumn(
        "cells", expr("filter(cells, number -> region_of[number] = region)")
    )
    corpus_by_region = (
        skew_safe_join(corpus, regions, "kb")
        .withColumn("region", expr("region_of[cell]"))
        .drop("region_of")
    )
    return blocked_knn_join(
        probes,
        corpus_by_region,
        replace(search, within=["kb", "region"], by_cell=True),
        limits,
    )


def similar_vectors(
    vectors: DataFrame,
    dims: int,
    k: int = 3,
    n_probe: int | None = None,
    limits: SearchLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Find the approximate ``k`` nearest other rows in the same kb for each row (``vector_id, kb, embedding``).

    Duplicate vectors are queried once, and only the ``k + 1`` duplicates that can appear in a result are
    indexed. A large duplicate group therefore costs one join and no pairwise comparisons within the group.
    ``n_probe`` is as in :func:`clustered_knn_join`. Each vector is shuffled once per probed region, not per cell.
    """
    search = SearchSpec(k + 1, dims, ["neighbour_id"], "_copy_of", ["kb"])
    packed = pack_valid_vectors(
        vectors.select("vector_id", "kb", "embedding").dropna(subset="kb"), dims
    )
    keyed = packed.withColumn("_copy_of", vector_hash())
    # Spark also applies the row_number limit map-side, so a large group is never shuffled in full to one task.
    row_num = row_number().over(Window.partitionBy("_copy_of").orderBy("vector_id"))
    path = scratch_path(vectors.sparkSession, "placed")
    region_limits = replace(
        limits, block_values=_BLOCKS_PER_REGION * limits.block_values
    )
    with scratch_scope(vectors.sparkSession):
        capped = materialize(
            keyed.withColumn("_place", row_num).filter(col("_place") <= search.k),
            "copies",
        )
        index = index_stored_vectors(
            capped.withColumnRenamed("vector_id", "neighbour_id"), dims, limits=limits
        )
        assigned = write_parquet(
            index.centres.nearest(index.vectors, n_probe, search.k), f"{path}/vectors"
        )
        regions = write_parquet(
            assign_cell_regions(index.centres, region_limits.block_rows(dims)),
            f"{path}/regions",
        )
    corpus = assigned.select("neighbour_id", *_CELL_KEY, "embedding")
    # Always probe a vector's own cell: it contains the duplicates but may not have the nearest centroid.
    queries = assigned.filter("_place = 1").withColumn(
        "cells", array_union(array("cell"), "cells")
    )
    hits = _search_by_region(queries, corpus, regions, search, region_limits)

    nearest = hits.groupBy("_copy_of").agg(
        expr("sort_array(collect_list(struct(dist2, neighbour_id))) AS hits")
    )
    top_k = F.slice(
        F.filter("hits", lambda hit: hit["neighbour_id"] != col("vector_id")), 1, k
    )
    pairs = skew_safe_join(keyed.drop("embedding"), nearest, "_copy_of").select(
        "vector_id", "kb", posexplode(top_k)
    )
    return pairs.selectExpr(
        "vector_id", "pos + 1 AS rank", "kb", "col.neighbour_id", "col.dist2"
    )

"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Before each iteration, every task contracts its partition's edges into stars, which eliminates most iterations.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    when,
)

from factward.llm.expressions import record
from factward.operators.joins import skew_safe_join
from factward.workspace import materialize, ship_package


def connected_components(
    input_edges: DataFrame, edges_per_task: int = 1 << 18
) -> DataFrame:
    """Label each ``node`` in the edge list ``(a, b)`` with its ``component``, the smallest reachable node id.

    The smallest node of each component is omitted. The number of iterations is polylogarithmic in the size of the
    largest component. Each iteration is materialized, and neighbours are aggregated with ``min``, never collected.
    """
    oriented_edges = input_edges.select(
        greatest("a", "b").alias("a"), least("a", "b").alias("b")
    )
    edges = materialize(oriented_edges.filter("a != b"), "links")
    ship_package(input_edges.sparkSession)
    while True:
        coalesced = edges.coalesce(edges.count() // edges_per_task + 1)
        edges = materialize(
            coalesced.mapInArrow(
                partial(_contract_edges, edges_per_task), "a long, b long"
            ),
            "links",
        )
        if _is_star_forest(edges):
            return edges.toDF("node", "component")
        edges = materialize(_small_star(_large_star(edges)), "links")


def _contract_edges(
    most: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Contract edges into stars with the same connectivity, buffering about ``most`` edges at a time."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= most:
            yield _build_star_edges(pa.concat_batches(buffer))
            buffer = []
    if buffer:
        yield _build_star_edges(pa.concat_batches(buffer))


def _build_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.stack([edges["a"], edges["b"]]), return_inverse=True
    )
    parent = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    return pa.record_batch({"a": nodes, "b": nodes[parent]}).filter(
        nodes != nodes[parent]
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    a, b = col("a"), col("b")
    return edges.select(inline(array(record(a=a, b=b), record(a=b, b=a))))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("a")
        .agg(count("*").alias("degree"), F.min("b").alias("least"))
    )
    return node_stats.filter("least < a AND degree > 1").count() == 0


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    joined = skew_safe_join(
        edges, _min_neighbours(edges).withColumnRenamed("a", "b"), "b", "left"
    )
    return joined.select("a", coalesce("least", "b").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = skew_safe_join(edges, _min_neighbours(edges), "a")
    larger_node = when(col("b") == col("least"), col("a")).otherwise(col("b"))
    return joined.select(larger_node.alias("a"), col("least").alias("b")).distinct()

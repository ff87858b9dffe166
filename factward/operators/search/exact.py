"""Exact k-nearest-neighbour (kNN) join.

Query-corpus pairs exist only inside each task's matrix product. Each task emits about ``k`` candidates per query,
and a window function selects the global top ``k``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_, or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    nth_value,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from factward.functions.vectors import has_dims
from factward.models.arrays import slices, pack_matrix
from factward.operators.joins import skew_safe_join
from factward.operators.search.kernel import SearchSpec, TopKCandidates
from factward.sources.filesystem import Location
from factward.sources.parquet import read_parquet
from factward.workspace import (
    broadcast,
    materialize,
    scratch_path,
    scratch_scope,
    ship_package,
)

# A longer predicate would slow planning more than it speeds up the scan.
_MOST_FILTER_VALUES = 2000
_MOST_FILTER_BRANCHES = 50

# Candidates are pruned each time this many rows of a block have been processed.
_ROWS_PER_STEP = 16_384


@dataclass(frozen=True)
class SearchLimits:
    """Size limits, in vector components, for a broadcast and for each side of a shuffled block."""

    broadcast_values: int = 4 << 20
    block_values: int = 2 << 20

    def broadcast_rows(self, dims: int) -> int:
        return self.broadcast_values // dims

    def block_rows(self, dims: int) -> int:
        return max(1, self.block_values // dims)


DEFAULT_LIMITS = SearchLimits()


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df``, or return None if it exceeds ``max_rows``. Fetches at most ``max_rows + 1`` rows."""
    collected = df.limit(max_rows + 1).toArrow()
    return collected if collected.num_rows <= max_rows else None


def filter_searchable(df: DataFrame, search: SearchSpec) -> DataFrame:
    """Keep rows with non-null group keys and a vector of the expected dimension. Tasks check that it is finite."""
    return df.filter(has_dims(df.schema["embedding"], search.dims)).dropna(
        subset=list(search.within)
    )


def knn_join(
    queries: DataFrame,
    corpus: DataFrame,
    search: SearchSpec,
    limits: SearchLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return each query's nearest corpus rows: query id, ``rank``, corpus columns except the vector, and ``dist2``.

    Queries are broadcast, so the corpus is never shuffled. It is scanned once per batch of queries that fits
    the broadcast limit, and its vectors are computed at most once. Rows without a valid vector are ignored,
    and a query with fewer than ``k`` candidates returns fewer rows.
    """
    ship_package(corpus.sparkSession)
    valid_queries = filter_searchable(queries, search).select(search.query_columns)
    batch_size = max(1, limits.broadcast_rows(search.dims))
    schema = _candidate_schema(valid_queries, corpus, search)
    if (single_batch := collect_if_small(valid_queries, batch_size)) is not None:
        return _rank_top_k(_scan(single_batch, corpus, search, schema), search)

    spark = corpus.sparkSession
    path = scratch_path(spark, "candidates")
    with scratch_scope(spark):
        if search.corpus_vectors:
            corpus, search = materialize(
                _encode_corpus(corpus, search), "vectors"
            ), replace(search, corpus_vectors=None)
        for batch in _iter_query_batches(
            materialize(valid_queries, "queries"), search, batch_size
        ):
            with scratch_scope(spark):
                _prune_candidates(
                    _scan(batch, corpus, search, schema), search
                ).write.mode("append").parquet(path)
    return _rank_top_k(read_parquet(spark, path, schema), search)


def _iter_query_batches(
    queries: DataFrame, search: SearchSpec, max_rows: int
) -> Iterator[pa.Table]:
    """Yield batches of at most ``max_rows`` queries, range-partitioned by group so each scan can skip other groups."""
    spark = queries.sparkSession
    path = scratch_path(spark, "slices")
    # Range partitions are uneven. Leave 20% headroom so that few of them overflow into a second file.
    partitioned = queries.repartitionByRange(
        queries.count() * 5 // (max_rows * 4) + 1, *search.within, search.query_id
    )
    partitioned.write.option("maxRecordsPerFile", max_rows).parquet(path)
    for name in Location(spark, path).glob("part-*"):
        yield read_parquet(spark, f"{path}/{name}", queries.schema).toArrow()


def _scan(
    queries: pa.Table, corpus: DataFrame, search: SearchSpec, schema: StructType
) -> DataFrame:
    queries_bc = broadcast(corpus.sparkSession, queries)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = TopKCandidates(queries_bc.value, search)
        for batch in batches:
            top_k.add(pa.Table.from_batches([batch]))
        yield from top_k.batches()

    return _in_groups_of(queries, _prepare_corpus(corpus, search), search).mapInArrow(
        scan_partition, schema
    )


def _in_groups_of(
    queries: pa.Table, corpus: DataFrame, search: SearchSpec
) -> DataFrame:
    """Filter the corpus to the groups in a query batch, using predicate pushdown where practical."""
    if not search.within:
        return corpus
    *prefix_cols, last_col = search.within
    groups = queries.group_by(list(search.within)).aggregate([])
    values_by_prefix: dict[tuple, list] = {}
    for group in groups.to_pylist():
        values_by_prefix.setdefault(
            tuple(group[name] for name in prefix_cols), []
        ).append(group[last_col])
    if (
        len(groups) > _MOST_FILTER_VALUES
        or len(values_by_prefix) > _MOST_FILTER_BRANCHES
    ):
        groups_df = F.broadcast(corpus.sparkSession.createDataFrame(groups))
        return corpus.join(groups_df, list(search.within), "left_semi").select(
            corpus.columns
        )
    predicates = [
        reduce(
            and_,
            (col(name) == value for name, value in zip(prefix_cols, prefix)),
            col(last_col).isin(values),
        )
        for prefix, values in values_by_prefix.items()
    ]
    return corpus.filter(reduce(or_, predicates, lit(False)))


def _encode_corpus(corpus: DataFrame, search: SearchSpec) -> DataFrame:
    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "embedding", pack_matrix(search.vectors_of(pa.table(batch)))
            )

    prepared = _prepare_corpus(corpus, search)
    return prepared.mapInArrow(
        encode_partition,
        StructType([*prepared.schema, StructField("embedding", BinaryType())]),
    )


def blocked_knn_join(
    queries: DataFrame,
    corpus: DataFrame,
    search: SearchSpec,
    limits: SearchLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Like :func:`knn_join`, for two large inputs with many small groups, such as cells. Both are read more than once.

    Within a group, both sides are hash-partitioned into blocks of bounded size, and each query block is compared
    with each corpus block. A skewed group is thus spread across many tasks, while a small one is never replicated.
    """
    ship_package(corpus.sparkSession)
    valid_queries = filter_searchable(queries, search).select(search.query_columns)
    corpus = _prepare_corpus(corpus, search)
    schema = _candidate_schema(valid_queries, corpus, search)
    # A hash collision only makes two groups share tasks, because TopKCandidates compares the actual group keys.
    group_hash = xxhash64(*search.within, lit(0)).alias("_group")

    def count_blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(group_hash).agg(
            ceil(count("*") / limits.block_rows(search.dims)).alias(name)
        )

    block_counts = materialize(
        count_blocks(valid_queries, "_query_blocks")
        .unionByName(count_blocks(corpus, "_corpus_blocks"), allowMissingColumns=True)
        .groupBy("_group")
        .agg(*[F.max(name).alias(name) for name in ("_query_blocks", "_corpus_blocks")])
        .dropna(),
        "grid",
    )

    def assign_blocks(
        df: DataFrame, row_hash: Column, block_col: str, other_block_col: str
    ) -> DataFrame:
        keyed = df.select("*", group_hash)
        if search.within:
            keyed = skew_safe_join(keyed, block_counts, "_group")
        else:
            keyed = keyed.withColumns(
                {
                    name: block_counts.select(F.max(name)).scalar()
                    for name in block_counts.columns[1:]
                }
            )
        other_blocks = explode(sequence(lit(0), col(f"{other_block_col}s") - 1)).alias(
            other_block_col
        )
        return keyed.select(
            *df.columns,
            "_group",
            pmod(row_hash, f"{block_col}s").alias(block_col),
            other_blocks,
        )

    tile_keys = ["_group", "_query_block", "_corpus_block"]

    def compare_blocks(query_block: pa.Table, corpus_block: pa.Table) -> pa.Table:
        top_k = TopKCandidates(query_block, search)
        rows = (
            corpus_block.sort_by("cell") if search.by_cell else corpus_block
        ).drop_columns(tile_keys)
        for chunk in slices(rows.num_rows, _ROWS_PER_STEP):
            top_k.add(rows[chunk])
        batches = list(top_k.batches())
        return pa.Table.from_batches(batches) if batches else pa.table({})

    # Re-alias the columns to avoid ambiguous references when both sides come from the same table.
    left = assign_blocks(
        valid_queries.toDF(*valid_queries.columns),
        xxhash64(search.query_id),
        "_query_block",
        "_corpus_block",
    )
    right = assign_blocks(
        corpus, xxhash64(*corpus.columns), "_corpus_block", "_query_block"
    )
    return _rank_top_k(
        left.groupBy(tile_keys)
        .cogroup(right.groupBy(tile_keys))
        .applyInArrow(compare_blocks, schema),
        search,
    )


def _prepare_corpus(corpus: DataFrame, search: SearchSpec) -> DataFrame:
    if search.corpus_vectors:
        return corpus.drop("embedding").dropna(subset=list(search.within))
    return filter_searchable(corpus, search)


def _candidate_schema(
    queries: DataFrame, corpus: DataFrame, search: SearchSpec
) -> StructType:
    payload = [field for field in corpus.schema if field.name != "embedding"]
    return StructType(
        [*payload, StructField("dist2", DoubleType()), queries.schema[search.query_id]]
    ).toNullable()


def _prune_candidates(candidates: DataFrame, search: SearchSpec) -> DataFrame:
    """Keep candidates no farther than their query's ``k``-th distance plus the tolerance."""
    by_distance = Window.partitionBy(search.query_id).orderBy("dist2")
    kth = coalesce(nth_value("dist2", search.k).over(by_distance), col("dist2"))
    return (
        candidates.withColumn("_kth", kth)
        .filter(col("dist2") <= col("_kth") + search.tolerance)
        .drop("_kth")
    )


def _rank_top_k(candidates: DataFrame, search: SearchSpec) -> DataFrame:
    payload_cols = [name for name in candidates.columns if name != search.query_id]
    per_query = Window.partitionBy(search.query_id)
    sort_key = col("dist2")
    if search.tolerance:
        # Each task kept all candidates within the tolerance of the k-th distance. Among those, a new tie group
        # starts wherever the gap to the previous distance exceeds the tolerance.
        by_distance = per_query.orderBy("dist2")
        pruned = _prune_candidates(candidates, search).withColumn(
            "_gap", sort_key - lag("dist2").over(by_distance)
        )
        candidates = pruned.withColumn(
            "_level", count_if(col("_gap") > search.tolerance).over(by_distance)
        )
        sort_key = col("_level")
    ranked = candidates.withColumn(
        "rank", row_number().over(per_query.orderBy(sort_key, *search.tie_order))
    )
    return ranked.filter(col("rank") <= search.k).select(
        search.query_id, "rank", *payload_cols
    )

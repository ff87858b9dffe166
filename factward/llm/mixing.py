"""Source mixing to target weights by systematic sampling, using only built-in Spark functions.

Each document in a source is assigned an interval in the cumulative sum of expected copies. The intervals are shifted
by one random offset, and a document is sampled once for each integer in its interval (Madow, 1949), so its copy count
is its expected count rounded down or up. Documents are ordered by size, which keeps each source's sampled word count
within one document of its target.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from factward.llm.expressions import WORD_PATTERN, record, text_or_empty
from factward.llm.frames import (
    hint_shuffle_hash,
    document_key,
    row_number_by_key,
    unique_column_name,
    materialize_result,
)
from factward.workspace import materialize

# Takes a DataFrame with one row per ``source`` and adds a ``weight`` column.
Weights = Callable[[DataFrame], DataFrame]

# Decimal sums do not depend on summation order, unlike floating-point sums.
_COPIES_TYPE = "decimal(33, 15)"
_OFFSET_STEPS = 10**9


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weights:
    """Assign weights by source name, using ``default_weight`` for each unlisted source."""
    weight = lit(float(default_weight))
    for source, value in weights.items():
        weight = when(col("source").eqNullSafe(source), float(value)).otherwise(weight)
    return lambda sources: sources.withColumn("weight", weight)


def round_robin_weights(*weights: float) -> Weights:
    """Assign ``weights`` round-robin to the sources, sorted in code point order with null last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = _with_prefix_sum(
            sources.withColumn("one", lit(1)), "one", [], [asc_nulls_last("source")]
        )
        weight = get(
            lit([float(value) for value in weights]),
            (col("before") % len(weights)).cast("int"),
        )
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row to sample so that source word counts are proportional to their weights.

    The total target is ``budget`` times the corpus word count. Each source's target is capped at ``max_copies`` times
    its size; the excess is redistributed by weight to any sources still below their cap.

    Returns ``key``, ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target`` and ``copies``; other input
    columns are ignored. Null is treated as a regular source, and a null text has size 0. Duplicate rows each count.
    Ties in size are broken by hash, so that the same rows and ``seed`` give the same plan under any partitioning.
    Empty input gives an empty plan.
    """
    if budget < 0 or max_copies <= 0:
        raise ValueError("budget must not be negative, and max_copies must be positive")

    def build_plan() -> DataFrame:
        word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
        doc_sizes = materialize(
            docs.select(
                document_key().alias("key"), "source", word_count.alias("size")
            ),
            "sizes",
        )
        sources = materialize(
            weights(
                doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            ),
            "sources",
        )
        targets = _with_target_word_counts(
            sources, budget, max_copies
        ).withColumnRenamed("source", "named")
        rate = least(
            coalesce(try_divide("target", "source_size"), lit(0.0)),
            lit(float(max_copies)),
        )
        with_targets = doc_sizes.join(
            targets, col("source").eqNullSafe(col("named"))
        ).drop("named", "weight")
        order_cols = [col("size"), xxhash64(lit(seed), "key"), col("key")]
        intervals = _with_prefix_sum(
            with_targets.withColumn("expected", rate.cast(_COPIES_TYPE)),
            "expected",
            ["source"],
            order_cols,
        )
        offset = (
            pmod(xxhash64(lit(seed), "source"), lit(_OFFSET_STEPS)) / _OFFSET_STEPS
        ).cast(_COPIES_TYPE)
        start = col("before") + offset
        copies = (floor(start + col("expected")) - floor(start)).cast("long")
        return intervals.select(
            "key",
            "key.doc_id",
            "source",
            "size",
            "source_size",
            "target",
            copies.alias("copies"),
        )

    return materialize_result(docs.sparkSession, "mix", build_plan)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` using the copy counts from :func:`plan_mix`, preserving all columns."""
    key_col, allocation_col, row_num_col = (
        unique_column_name(docs, name) for name in ("_key", "_share", "_turn")
    )
    allocations = (
        plan_mix(docs, weights, budget, max_copies, seed)
        .groupBy(record(document=col("key"), source=col("source")).alias(key_col))
        .agg(record(copies=F.sum("copies"), rows=count("*")).alias(allocation_col))
        .filter(col(allocation_col).copies > 0)
    )
    joined = docs.withColumn(
        key_col, record(document=document_key(), source=col("source"))
    ).join(hint_shuffle_hash(allocations), key_col)
    # Distribute copies evenly among rows with the same join key, which the plan cannot distinguish.
    row_copies = floor(
        (col(allocation_col).copies + col(allocation_col).rows - col(row_num_col))
        / col(allocation_col).rows
    ).cast("int")
    numbered = joined.withColumn(row_num_col, row_number_by_key(docs, key_col))
    return numbered.withColumn(
        row_num_col, explode(array_repeat(lit(0), row_copies))
    ).drop(key_col, allocation_col, row_num_col)


def _with_target_word_counts(
    sources: DataFrame, budget: float, max_copies: float
) -> DataFrame:
    """Add a ``target`` word count per source by water-filling, redistributing capped sources' excess by weight."""
    weight = col("weight")
    capacity = col("source_size") * float(max_copies)
    total_words, min_weight = sources.agg(F.sum("source_size"), F.min("weight")).first()
    if min_weight is not None and min_weight < 0:
        raise ValueError("weights must not be negative")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > capacity
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, capacity)), F.sum(when(~is_capped, weight))
        ).first()
        next_words_per_weight = (
            (budget * total_words - (capped_words or 0.0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(weight * words_per_weight, capacity)
            )
        words_per_weight = next_words_per_weight


def _with_prefix_sum(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value_col`` within each group.

    Each group is range-partitioned and summed per partition, so only its partition totals go through a single task.
    Range boundaries are determined by sampling, so the partitioned data is materialized before it is read twice.
    """

    def sum_preceding(col_name: str, window: WindowSpec) -> Column:
        total = F.sum(col_name).over(window.rowsBetween(Window.unboundedPreceding, -1))
        return coalesce(total, lit(0)).cast(_COPIES_TYPE)

    partitioned = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        "range", struct(*group_cols, spark_partition_id().alias("n"))
    )
    partitioned = materialize(partitioned, "ranges")
    partition_totals = partitioned.groupBy("range").agg(F.sum(value_col).alias("total"))
    group_window = Window.partitionBy(
        lit(0), *[col("range")[name] for name in group_cols]
    ).orderBy("range.n")
    partition_offsets = partition_totals.select(
        "range", sum_preceding("total", group_window).alias("range_start")
    )
    local_sum = sum_preceding(
        value_col, Window.partitionBy("range").orderBy(*order_cols)
    )
    return partitioned.join(partition_offsets, "range").select(
        *df.columns, (col("range_start") + local_sum).alias("before")
    )

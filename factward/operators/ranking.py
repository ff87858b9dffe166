"""Ranks and shares of aggregated groups, computed without moving all groups to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, struct

from factward.operators.joins import skew_safe_join


def with_rank(
    df: DataFrame,
    *scores: Column | str,
    name: str = "rank",
    within: Sequence[str] = (),
    dense: bool = False,
) -> DataFrame:
    """Add each group's rank by ``scores``, in descending order with nulls last.

    Ties share a rank and leave gaps (1, 1, 3) unless ``dense`` is set (1, 1, 2). Only distinct scores are
    sorted. For any grouping of N rows, the group counts have at most sqrt(2N) distinct values.

    ``df`` is evaluated twice. Floating-point sums are non-deterministic, so materialize them first.
    """
    scored = df.withColumn("_level", struct(*within, *scores))
    distinct_scores = scored.groupBy(*within, "_level").agg(
        (lit(1) if dense else count("*")).alias("_places")
    )
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy(desc("_level"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = coalesce(F.sum("_places").over(preceding_window), lit(0)) + 1
    ranks = distinct_scores.select("_level", rank.cast("int").alias(name))
    return skew_safe_join(scored, ranks, "_level").drop("_level")


def with_share(df: DataFrame, count_column: str, name: str = "share") -> DataFrame:
    """Add each group's fraction of the ``count_column`` total."""
    return df.withColumn(
        name, col(count_column) / df.select(F.sum(count_column)).scalar()
    )

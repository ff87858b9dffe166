"""Joins that preserve parallelism when join keys are skewed.

No input table is given a broadcast hint. Spark broadcasts a side that is below the broadcast threshold; otherwise
it shuffles and splits skewed partitions across multiple tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
)

from factward.functions.text import quoted
from factward.operators.frames import union_by_name

_ROWS_PER_SHARE = 20_000


def skew_safe_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join that stays eligible for skew optimization by adaptive query execution (AQE).

    Spark skips skew optimization if an adjacent aggregation or join shares the join's partitioning, as with
    ``rows.join(other.groupBy(key).count(), key)``; the hot key then runs in one task. Wrapping the keys in a
    no-op expression before and after the join hides their partitioning from the optimizer, so the join gets
    its own shuffles.

    Inner joins are split on both sides; left, semi and anti joins on the left only. This blocks predicate pushdown
    on the join key, so use a plain join unless a skewed key is also used in an adjacent aggregation.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    wrapped_keys = {key: expr(f"greatest({quoted(key)}, NULL)") for key in join_keys}
    return (
        left.withColumns(wrapped_keys)
        .join(right.withColumns(wrapped_keys), join_keys, how)
        .withColumns(wrapped_keys)
    )


def salted_join(
    rows: DataFrame, other: DataFrame, key: str, salt: Column, like: DataFrame
) -> DataFrame:
    """Inner join, splitting hot keys in ``rows`` into buckets by ``salt`` and replicating their matches to each.

    AQE only splits partitions that are already large; salting keeps them small. ``like`` is a cheaper table with
    roughly the same key distribution as ``rows``. Only keys that need more than one bucket are broadcast.
    """
    bucket_counts = like.groupBy(key).agg(
        ceil(count("*") / _ROWS_PER_SHARE).alias("_shares")
    )
    hot_keys = broadcast(bucket_counts.filter("_shares > 1"))
    n_buckets = coalesce("_shares", lit(1))

    def add_salt(df: DataFrame, bucket: Column) -> DataFrame:
        return (
            df.join(hot_keys, key, "left").withColumn("_share", bucket).drop("_shares")
        )

    salted_df = add_salt(rows, pmod(salt, n_buckets))
    replicated_df = add_salt(other, explode(sequence(lit(0), n_buckets - 1)))
    return salted_df.join(replicated_df, [key, "_share"]).drop("_share")


def find_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return duplicate keys with their ``count``. Only the key column is read and shuffled."""
    return rows.groupBy(quoted(key)).count().filter("count > 1")


def semi_join(rows: DataFrame, other: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows whose join key exists in ``other``."""
    return skew_safe_join(rows, other.select(on).distinct(), on, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows whose join key is null or does not exist in ``other``."""
    return skew_safe_join(rows, other.select(on).distinct(), on, "left_anti")


def skew_safe_left_join(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Left join by unioning an inner and an anti join, since Spark only splits right-side skew in inner joins."""
    return union_by_name([skew_safe_join(rows, other, on), anti_join(rows, other, on)])


def with_match_flag(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's join key exists in ``other``."""
    flagged_keys = other.select(on).distinct().withColumn(flag_column, lit(True))
    return skew_safe_join(rows, flagged_keys, on, "left").fillna(False, [flag_column])


def filter_by_key_ranges(
    rows: DataFrame,
    other: DataFrame,
    key: str,
    most_keys: int = 100_000,
    most_ranges: int = 32,
) -> DataFrame:
    """Pre-filter ``rows`` to a superset of those whose string ``key`` exists in ``other``.

    The filter is a few range predicates, which are pushed down to the scan and skip most of a table sorted by the
    key. No filter is applied if ``other`` has more than ``most_keys`` distinct keys.
    """
    keys = sorted(
        row[key] for row in other.select(key).dropna().distinct().take(most_keys + 1)
    )
    if len(keys) > most_keys:
        return rows
    widest_gaps = sorted(
        range(1, len(keys)), key=lambda i: len(commonprefix(keys[i - 1 : i + 1]))
    )
    split_points = sorted(widest_gaps[: most_ranges - 1])
    ranges = zip([0, *split_points], [*split_points, len(keys)]) if keys else ()
    return rows.filter(
        reduce(
            or_,
            (col(key).between(keys[start], keys[end - 1]) for start, end in ranges),
            lit(False),
        )
    )

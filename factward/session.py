"""Helpers for configuring Spark sessions and running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from factward.sources.filesystem import Location

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_INPUT_BYTES_PER_PARTITION = 128 << 20
_MAX_PARTITIONS = 200_000

# Joins rely on adaptive query execution to split skewed partitions, so the skew thresholds are lowered.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
}


def start_session(input_paths: Iterable[str] = ()) -> SparkSession:
    """Get or create a session and apply any recommended settings that are not already configured.

    If unset, the shuffle partition count is estimated from the total size of ``input_paths``.
    """
    spark = SparkSession.builder.appName("factward").getOrCreate()
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        sources = [Location(spark, path) for path in input_paths]
        input_bytes = sum(source.size() for source in sources if source.exists())
        spark.conf.set(
            SHUFFLE_PARTITIONS,
            estimate_shuffle_partitions(
                input_bytes, spark.sparkContext.defaultParallelism
            ),
        )
    return spark


def estimate_shuffle_partitions(input_bytes: int, cores: int) -> int:
    """Return a partition count that uses all cores and fits each partition in memory. Spark coalesces small ones."""
    return max(
        2 * cores, min(input_bytes // _INPUT_BYTES_PER_PARTITION, _MAX_PARTITIONS)
    )


@contextmanager
def session_settings(
    spark: SparkSession, values: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, previous_value in previous_values.items():
            if previous_value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_value)


def clone_session(spark: SparkSession, values: Mapping[str, str]) -> SparkSession:
    """Clone the session with the given setting overrides, so concurrent jobs are not affected."""
    clone = spark.newSession()
    defaults = clone.conf.getAll
    for key, value in {**spark.conf.getAll, **values}.items():
        if defaults.get(key) != value:
            clone.conf.set(key, value)
    return clone


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so straggler tasks do not leave the cluster idle.

    Results are returned in input order. If an action fails, its exception is raised after the others finish.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(1, len(actions))) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
    return [future.result() for future in futures]

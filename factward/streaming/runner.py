"""Shared streaming utilities: a file source, trigger and checkpoint settings, and an idempotent sink."""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from factward.session import SHUFFLE_PARTITIONS, session_settings
from factward.sources.csv import READ_OPTIONS
from factward.sources.revisions import MAX_REVISIONS, VersionedTable
from factward.workspace import scratch_scope

# These jobs have no watermark, so their state grows without bound. RocksDB keeps it on disk, off the JVM heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_start_lock = threading.Lock()


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream files from ``input_dir`` and its subdirectories. Each file must be complete when it appears."""
    reader = spark.readStream.schema(schema).format(file_format)
    # By default, Spark skips files whose modification time is over a week older than the newest file seen.
    reader = reader.options(recursiveFileLookup=True, maxFileAge="36500d")
    if file_format == "csv":
        reader = reader.options(**READ_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(input_dir)


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger settings for a streaming job.

    ``every`` is a trigger interval such as "30 seconds". If unset, the job processes all available data and stops.
    ``state_partitions`` defaults to the session's shuffle partitions and cannot change after the first run.
    The target table is compacted whenever a read would scan more than ``max_revisions`` revision directories.
    """

    checkpoint: str
    every: str | None = None
    state_partitions: int | None = None
    max_revisions: int = MAX_REVISIONS

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        writer_with_trigger = (
            writer.trigger(processingTime=self.every)
            if self.every
            else writer.trigger(availableNow=True)
        )
        with _start_lock:
            overrides = {
                key: value
                for key, value in STATE_SETTINGS.items()
                if spark.conf.get(key, None) is None
            }
            if self.state_partitions:
                overrides[SHUFFLE_PARTITIONS] = str(self.state_partitions)
            # A query copies the session config on start, so the overrides can be reverted afterwards.
            with session_settings(spark, overrides):
                return writer_with_trigger.option(
                    "checkpointLocation", self.checkpoint
                ).start()


def idempotent_batch_writer(
    table: VersionedTable,
    write_batch: Callable[[DataFrame, str], None],
    schedule: Schedule,
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` callback that calls ``write_batch(batch_df, label)`` unless the label is committed.

    The callback also compacts the table once it exceeds ``schedule.max_revisions`` revisions.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        label = f"{query_id}-{batch_id}"
        if table.has_label(label):
            # A replayed batch must still be evaluated so that upstream stateful operators commit their state.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            with scratch_scope(batch_df.sparkSession):
                write_batch(batch_df, label)
        table.compact(above=schedule.max_revisions)

    return process_batch

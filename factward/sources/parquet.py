"""Read and write Parquet tables as folders or single named files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from factward.functions.text import quoted
from factward.session import clone_session
from factward.sources.filesystem import Location

ROW_GROUP_BYTES = 128 << 20
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Write options for large tables. Zstd compresses ids and short strings much better than Spark's default, Snappy.
COMPRESSION_OPTIONS = {"compression": "zstd"}


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file or folder. An explicit schema skips the inference job and allows reading an empty folder."""
    return (
        spark.read.parquet(path)
        if schema is None
        else spark.read.schema(schema).parquet(path)
    )


def read_parquet_repartitioned(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table for expensive per-row processing, repartitioning it if it has too few row groups to use all cores.

    A table large enough to use every core is not shuffled.
    """
    df = read_parquet(spark, path, schema)
    cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if Location(spark, path).size() < cores * ROW_GROUP_BYTES
        else df
    )


def count_pushdown_session(spark: SparkSession) -> SparkSession:
    """Clone the session with aggregate pushdown enabled, so unfiltered counts are computed from Parquet footers.

    This requires the DataSource V2 Parquet reader, which returns null instead of zero for an empty table.
    """
    settings = {
        "spark.sql.sources.useV1SourceList": "",
        "spark.sql.parquet.aggregatePushdown": "true",
    }
    return clone_session(spark, settings)


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the entire folder with ``df`` and return a DataFrame backed by the written files.

    ``partition_by`` creates one subfolder per value. Rows are rebalanced first, so a small partition gets one
    file instead of one per task, while a skewed partition is still written by many tasks.
    """
    output_df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = output_df.write.mode("overwrite").options(
        **COMPRESSION_OPTIONS, partitionOverwriteMode="static"
    )
    writer.parquet(path, partitionBy=list(partition_by) or None)
    written_df = read_parquet(df.sparkSession, path, df.schema)
    return (
        written_df.selectExpr(*map(quoted, df.columns)) if partition_by else written_df
    )


def write_single_parquet(df: DataFrame, folder: str, name: str) -> str:
    """Export a small table as a single file, ``folder/name.parquet``, and return its path.

    An existing file is replaced only once the new one is complete. Only the write runs in a single task;
    ``df`` itself is computed in parallel. Use :func:`write_parquet` for large tables.
    """
    output_folder = Location(df.sparkSession, folder)
    target = output_folder / f"{name}.parquet"
    with output_folder.temporary_folder("_staging") as staging:
        parts_folder = staging / "parts"
        df.repartition(1).write.option("maxRecordsPerFile", 0).parquet(
            parts_folder.path
        )
        (part_file,) = parts_folder.glob("part-*.parquet")
        (parts_folder / part_file).move_onto(target)
    return target.path

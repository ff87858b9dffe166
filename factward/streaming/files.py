"""Ingest delivered CSV files into the raw lines table that feeds validation, merge and refresh."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    lit,
    nullif,
    regexp_extract,
    replace,
    split,
    timestamp_micros,
    try_url_decode,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from factward.hospital import SCHEMAS
from factward.operators.frames import empty_frame
from factward.sources.filesystem import Location
from factward.sources.parquet import HIVE_DEFAULT_PARTITION, read_parquet, write_parquet
from factward.sources.text_lines import number_lines, with_file_metadata
from factward.streaming.runner import Schedule, read_file_stream
from factward.workspace import scratch_scope

_LINES_SCHEMA = SCHEMAS["export_lines"]


def start_loading(
    spark: SparkSession, input_path: str, output_path: str, interval: str | None = None
) -> StreamingQuery:
    """Stream the lines of new files in ``input_path`` to the table at ``output_path``. Each file is ingested once.

    Files are expected at ``TABLE/FILE``, and the modification time is used as the delivery time. If that time is
    unreliable, the path can instead specify ``table_name=TABLE/delivered_us=MICROSECONDS/file_name=FILE/``.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            write_parquet(
                _with_delivery_metadata(number_lines(batch_df)),
                f"{output_path}/batch={batch_id}",
            )

    lines = with_file_metadata(
        read_file_stream(spark, input_path, "value string", "text")
    )
    return Schedule(f"{output_path}/_progress", interval).start(
        spark, lines.writeStream.foreachBatch(write_batch)
    )


def load_delivered_files(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Ingest the files that have arrived since the last run and return the full lines table."""
    start_loading(spark, input_path, output_path).awaitTermination()
    if not Location(spark, output_path).glob("batch=*"):
        return empty_frame(spark, _LINES_SCHEMA)
    return read_parquet(spark, output_path, _LINES_SCHEMA).select(_LINES_SCHEMA.names)


def _with_delivery_metadata(numbered_lines: DataFrame) -> DataFrame:
    path = _url_decode(col("file"))

    def parse_partition(name: str) -> Column:
        value = nullif(regexp_extract(path, f"/{name}=([^/]+)/", 1), lit(""))
        return when(value == HIVE_DEFAULT_PARTITION, "").otherwise(_url_decode(value))

    folder, file = (element_at(split(path, "/"), position) for position in (-2, -1))
    return numbered_lines.select(
        coalesce(parse_partition("file_name"), file).alias("file_name"),
        "line_no",
        coalesce(parse_partition("table_name"), folder).alias("table_name"),
        coalesce(
            timestamp_micros(parse_partition("delivered_us").cast("long")),
            "modified_at",
        ).alias("delivered_at"),
        "line",
    )


def _url_decode(text: Column) -> Column:
    # Escape plus signs: they are literal in paths, but form decoding would turn them into spaces.
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)

"""Line numbering for text files. Large files are read and numbered in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from factward.workspace import materialize


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return each ``line`` of a text source with its ``file`` path, ``modified_at`` time and ``split`` offset."""
    return text_df.selectExpr(
        "value AS line",
        "_metadata.file_path AS file",
        "_metadata.file_modification_time AS modified_at",
        "_metadata.file_block_start AS split",
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Replace ``split`` with a 1-based ``line_no`` within each file.

    ``lines`` must come directly from :func:`with_file_metadata`, in scan order. Each task reads its split in
    order, so only a running total of the line counts per split is needed.
    """
    lines_with_id = materialize(
        lines.withColumn("place", monotonically_increasing_id()), "lines"
    )
    split_stats = lines_with_id.groupBy("file", "split").agg(
        count("*").alias("n"), F.max("place").alias("last")
    )
    last_line_no = F.sum("n").over(Window.partitionBy("file").orderBy("split"))
    # Materialize the offsets so Spark knows they are small enough to broadcast and avoids shuffling the lines.
    offsets = materialize(
        split_stats.select(
            "file", "split", (last_line_no - col("last")).alias("shift")
        ),
        "splits",
    )
    numbered = lines_with_id.join(offsets, ["file", "split"]).withColumn(
        "line_no", col("place") + col("shift")
    )
    return numbered.drop("split", "place", "shift")

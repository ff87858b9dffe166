"""Scale up related tables for load testing."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, explode, least, lit, sequence

# Maximum number of copies of a row generated as one batch within a task.
COPIES_PER_GROUP = 64


def replicate(
    df: DataFrame, key_columns: Collection[str], factor: int, tasks: int | None = None
) -> DataFrame:
    """Return ``factor`` copies of each row, numbered by ``copy_no``, with ``-copy_no`` appended to the keys.

    Tables replicated with the same key columns join within each copy as the originals did, and never across
    copies. If ``tasks`` is set, rows are spread over that many partitions before most copies are generated, so
    that even a small table can be replicated in parallel across the cluster.
    """
    if factor < 1:
        raise ValueError("factor must be at least 1")
    batches = df.withColumn(
        "_first", explode(sequence(lit(0), lit(factor - 1), lit(COPIES_PER_GROUP)))
    )
    if tasks:
        batches = batches.repartition(tasks)
    last_copy_no = least(col("_first") + COPIES_PER_GROUP, lit(factor)) - 1
    copies = batches.withColumn(
        "copy_no", explode(sequence("_first", last_copy_no))
    ).drop("_first")
    suffix = concat(lit("-"), col("copy_no").cast("string"))
    return copies.withColumns(
        {name: concat(name, suffix) for name in df.columns if name in key_columns}
    )

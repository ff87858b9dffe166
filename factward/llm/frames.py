"""DataFrame helpers for joining results back to a corpus and cleaning up intermediate data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number, struct, xxhash64

from factward.functions.text import quoted
from factward.llm.expressions import record
from factward.session import session_settings
from factward.workspace import scratch_path, scratch_scope

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def document_key() -> Column:
    """Return a non-null join key that is equal for rows with the same id and text, and sorts by id, nulls last."""
    doc_id = col("doc_id").cast("long")
    return record(anonymous=doc_id.isNull(), doc_id=doc_id, text_hash=xxhash64("text"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, fields: Column) -> DataFrame:
    """Expand a struct into top-level columns of ``df``, replacing existing columns with the same names."""
    struct_col = unique_column_name(df, "_fields")
    with_struct = df.withColumn(struct_col, fields)
    return with_struct.withColumns(
        {
            name: col(struct_col)[name]
            for name in with_struct.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Mark the narrow side of a join with document texts as the build side of a shuffle hash join.

    This side grows with the corpus, so it must not be broadcast. The texts are streamed without being sorted.
    """
    return df.hint("shuffle_hash")


def join_document_results(
    docs: DataFrame, results: DataFrame, build_fields: Callable[[Column], Column]
) -> DataFrame:
    """Left join ``results`` to ``docs`` and add the struct fields returned by ``build_fields`` as columns.

    ``build_fields`` receives each document's result row as a struct, or null if there is no match. ``results`` must
    have at most one row per ``key``, which is the :func:`document_key`.
    """
    key_col = unique_column_name(docs, "_key")
    result_col = unique_column_name(docs, "_found")
    packed = results.select(
        col("key").alias(key_col),
        struct(*results.drop("key").columns).alias(result_col),
    )
    joined = docs.withColumn(key_col, document_key()).join(
        hint_shuffle_hash(packed), key_col, "left"
    )
    return with_struct_fields(joined, build_fields(col(result_col))).drop(
        key_col, result_col
    )


def row_number_by_key(docs: DataFrame, key_col: str) -> Column:
    """Return the 1-based row number within each ``key_col`` partition, ordered deterministically by row content."""
    order_cols = [col(quoted(name)) for name in docs.columns if name != "text"]
    return row_number().over(
        Window.partitionBy(key_col).orderBy(struct(*order_cols).cast("string"))
    )


def materialize_result(
    spark: SparkSession, label: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Run a multi-step computation and persist only its result in the shared scratch directory.

    Each step's shuffle files are deleted as soon as its table is written. Intermediate tables are deleted at the end.
    """
    path = scratch_path(spark, label)
    with scratch_scope(spark), session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        result = compute()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)

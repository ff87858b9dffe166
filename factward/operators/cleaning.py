"""Schema-agnostic data cleaning transformations."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, struct, xxhash64

from factward.functions.text import normalized_sql, quoted
from factward.hospital import RecordTable
from factward.operators.key_filters import cannot_match, may_match


def normalize_strings(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Trim and lowercase every string column not listed in ``exclude``."""
    unknown_cols = set(exclude) - set(df.columns)
    if unknown_cols:
        raise ValueError(f"no such columns to exclude: {sorted(unknown_cols)}")
    string_cols = {
        name for name, dtype in df.dtypes if dtype == "string" and name not in exclude
    }
    return df.selectExpr(
        *[
            (
                f"{normalized_sql(name)} AS {quoted(name)}"
                if name in string_cols
                else quoted(name)
            )
            for name in df.columns
        ]
    )


def dedupe_rows(df: DataFrame, count_as: str | None = None) -> DataFrame:
    """Deduplicate rows, treating nulls as equal. Optionally add each row's occurrence count as ``count_as``.

    Map-side aggregation merges duplicates before the shuffle, so heavily duplicated rows do not cause skew.
    """
    # Spark groups by a single struct faster than by many separate columns.
    struct_df = df.select(struct("*").alias("row"))
    if count_as is None:
        return struct_df.distinct().select("row.*")
    return (
        struct_df.groupBy("row")
        .agg(count("*").alias(count_as))
        .select("row.*", quoted(count_as))
    )


def prefix_columns(df: DataFrame, prefix: str, columns: Sequence[str]) -> DataFrame:
    return (
        df.withColumnsRenamed({name: prefix + name for name in columns})
        if columns
        else df
    )


def fill_null_strings(df: DataFrame, value: str = "") -> DataFrame:
    """Replace nulls in string columns with ``value``. Other columns are unchanged."""
    return df.fillna(value)


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (default: all). Empty strings do not count as missing."""
    return df.dropna(subset=[quoted(name) for name in columns or df.columns])


def standardize(raw_df: DataFrame, table: RecordTable) -> DataFrame:
    """Normalize strings and apply the table's column prefix, without deduplicating or shuffling."""
    return prefix_columns(normalize_strings(raw_df), table.prefix, table.prefixed)


def curate(raw_df: DataFrame, table: RecordTable) -> DataFrame:
    """Standardize and deduplicate rows. Distinct rows that share an id are all kept."""
    return dedupe_rows(standardize(raw_df, table))


def curate_for_storage(
    raw_df: DataFrame, table: RecordTable, *, standardized: bool = False
) -> DataFrame:
    """Like :func:`curate`, but optimized for input that is cheap to scan three times and output that will be stored.

    Row hashes are shuffled to find candidate duplicates. Only those rows are shuffled and compared in full.
    Set ``standardized`` if the input is already standardized, to avoid cleaning it again on every scan.
    """
    df = raw_df if standardized else standardize(raw_df, table)
    # Adding zero normalizes -0.0 to 0.0, as deduplication does.
    df = df.withColumns(
        {name: col(quoted(name)) + 0 for name, dtype in df.dtypes if dtype == "double"}
    )
    hashed_df = df.withColumn("_hash", xxhash64("*"))
    duplicate_hashes = hashed_df.groupBy("_hash").count().filter("count > 1")
    unique_df, candidates_df = (
        key_filter(hashed_df, duplicate_hashes, ["_hash"]).drop("_hash")
        for key_filter in (cannot_match, may_match)
    )
    return unique_df.union(dedupe_rows(candidates_df))

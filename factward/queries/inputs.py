"""Readers for the raw, standardized and curated versions of the tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factward.hospital import RECORD_TABLES, SCHEMAS, TEXT, RecordTable
from factward.operators.cleaning import curate, standardize
from factward.sources.parquet import read_parquet, read_parquet_repartitioned


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_parquet(spark, f"{folder}/{name}.parquet", SCHEMAS[name])


def read_raw_repartitioned(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw table, repartitioned for expensive per-row processing."""
    return read_parquet_repartitioned(spark, f"{folder}/{name}.parquet", SCHEMAS[name])


def read_standardized(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read and standardize a table without deduplicating, which avoids a shuffle when duplicates do not matter."""
    return standardize(read_raw(spark, folder, name), RECORD_TABLES[name])


def curated(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return curate(read_raw(spark, folder, name), RECORD_TABLES[name])


def read_all_standardized(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_standardized(spark, folder, name) for name in RECORD_TABLES}


def read_all_curated(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: curated(spark, folder, name) for name in RECORD_TABLES}


def cleaned_columns_sql(table: RecordTable) -> str:
    """Build the SELECT list that converts a table's raw columns to its curated columns."""
    return ", ".join(
        (
            f"lower(trim({field.name}, ' ')) AS {curated_name}"
            if field.dataType == TEXT
            else curated_name
        )
        for field, curated_name in zip(table.schema, table.curated_schema.names)
    )


# WITH clause that defines a `curated_<name>` CTE for each record table.
WITH_CURATED = "WITH " + ",\n".join(
    f"curated_{name} AS (SELECT DISTINCT {cleaned_columns_sql(table)} FROM {name})"
    for name, table in RECORD_TABLES.items()
)

WITH_CASES = f"""{WITH_CURATED},
cases AS (
    SELECT * FROM curated_appointments
    JOIN curated_patients USING (patient_id)
    JOIN curated_doctors USING (doctor_id)
    JOIN curated_treatments USING (appointment_id)
    JOIN curated_billing USING (patient_id, treatment_id)
)"""


def clock_time_sql(column: str) -> str:
    pattern = "([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN CAST(CAST({column} AS TIME) AS TEXT) END"

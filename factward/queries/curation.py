"""Queries for cleaning, writing and scaling up the record tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from factward.functions.times import year_month
from factward.hospital import DOCTORS, PATIENTS, RECORD_TABLES, TEXT
from factward.operators import cleaning
from factward.operators.frames import union_by_name
from factward.plans import curation
from factward.queries.inputs import (
    WITH_CURATED,
    read_all_curated,
    curated,
    read_raw,
    read_standardized,
)
from factward.sources import parquet
from factward.workspace import scratch_path


def normalize_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Trim and lowercase every patient string column except the case-sensitive insurance number."""
    return cleaning.normalize_strings(
        read_raw(spark, folder, "patients"), exclude=["insurance_number"]
    )


NORMALIZE_STRINGS_SQL = "SELECT * REPLACE ({}) FROM patients".format(
    ", ".join(
        f"lower(trim({field.name}, ' ')) AS {field.name}"
        for field in PATIENTS.schema
        if field.dataType == TEXT and field.name != "insurance_number"
    )
)


def dedupe_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate appointments, ignoring case and surrounding spaces, and count the raw rows for each."""
    return cleaning.dedupe_rows(
        read_standardized(spark, folder, "appointments"), count_as="n_copies"
    )


DEDUPE_ROWS_SQL = """
SELECT lower(trim(appointment_id, ' ')) AS appointment_id, lower(trim(patient_id, ' ')) AS patient_id,
       lower(trim(doctor_id, ' ')) AS doctor_id, appointment_date,
       lower(trim(appointment_time, ' ')) AS appointment_time,
       lower(trim(reason_for_visit, ' ')) AS reason_for_visit, lower(trim(status, ' ')) AS status,
       count(*) AS n_copies
FROM appointments GROUP BY ALL"""


def prefix_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Prefix the doctor name and email columns to avoid name collisions when joining with patients."""
    return cleaning.prefix_columns(
        read_raw(spark, folder, "doctors"), DOCTORS.prefix, DOCTORS.prefixed
    )


PREFIX_COLUMNS_SQL = """
SELECT doctor_id, first_name AS doctor_first_name, last_name AS doctor_last_name, specialization, phone_number,
       years_experience, hospital_branch, email AS doctor_email
FROM doctors"""


def fill_null_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Replace null strings in the curated treatments with empty strings, as is done when generating facts."""
    return cleaning.fill_null_strings(curated(spark, folder, "treatments"))


FILL_NULL_STRINGS_SQL = f"""{WITH_CURATED}
SELECT coalesce(treatment_id, '') AS treatment_id, coalesce(appointment_id, '') AS appointment_id,
       coalesce(treatment_type, '') AS treatment_type, coalesce(description, '') AS description,
       cost, treatment_date
FROM curated_treatments"""


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Drop curated bills with a null or NaN in any column."""
    return cleaning.drop_incomplete(curated(spark, folder, "billing"))


DROP_INCOMPLETE_SQL = f"""{WITH_CURATED}
SELECT * FROM curated_billing WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(amount)"""


def read_parquet_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw treatments using the schema stored in the Parquet files."""
    return parquet.read_parquet(spark, f"{folder}/treatments.parquet")


READ_PARQUET_TABLE_SQL = "SELECT * FROM treatments"


def write_single_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Export the curated doctors to a single named Parquet file, and read them back with the file name."""
    doctors = curated(spark, folder, "doctors")
    path = parquet.write_single_parquet(
        doctors, scratch_path(spark, "export"), "doctors"
    )
    return parquet.read_parquet(spark, path, doctors.schema).select(
        "_metadata.file_name", "*"
    )


WRITE_SINGLE_PARQUET_SQL = (
    f"{WITH_CURATED} SELECT 'doctors.parquet' AS file_name, * FROM curated_doctors"
)


def write_parquet_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the curated appointments partitioned by month, and read them back."""
    visits = curated(spark, folder, "appointments").withColumn(
        "visit_month", year_month(col("appointment_date"))
    )
    return parquet.write_parquet(
        visits, scratch_path(spark, "appointments"), partition_by=["visit_month"]
    )


WRITE_PARQUET_TABLE_SQL = f"""{WITH_CURATED}
SELECT *, strftime(appointment_date, '%Y-%m') AS visit_month FROM curated_appointments"""


def scale_tables(spark: SparkSession, folder: str, factor: int = 3) -> DataFrame:
    """Scale the five tables by ``factor``, write them, and return the copy number and ids of every written row."""
    scaled = curation.scale_tables(
        spark, read_all_curated(spark, folder), factor, scratch_path(spark, "grown")
    )
    combined = union_by_name(
        df.withColumn("table_name", lit(name)) for name, df in scaled.items()
    )
    return combined.select(
        "table_name", "copy_no", *[table.id_column for table in RECORD_TABLES.values()]
    )


SCALE_TABLES_SQL = f"""{WITH_CURATED},
ids AS (
    SELECT 'patients' AS table_name, patient_id FROM curated_patients
    UNION ALL BY NAME SELECT 'doctors' AS table_name, doctor_id FROM curated_doctors
    UNION ALL BY NAME SELECT 'appointments' AS table_name, appointment_id, patient_id, doctor_id
        FROM curated_appointments
    UNION ALL BY NAME SELECT 'treatments' AS table_name, treatment_id, appointment_id FROM curated_treatments
    UNION ALL BY NAME SELECT 'billing' AS table_name, bill_id, patient_id, treatment_id FROM curated_billing
)
SELECT table_name, copy_no, patient_id || '-' || copy_no AS patient_id, doctor_id || '-' || copy_no AS doctor_id,
       appointment_id || '-' || copy_no AS appointment_id, treatment_id || '-' || copy_no AS treatment_id,
       bill_id || '-' || copy_no AS bill_id
FROM (SELECT *, unnest([0, 1, 2]) AS copy_no FROM ids)"""

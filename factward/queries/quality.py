"""Data quality checks for the five record tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from factward.hospital import FOREIGN_KEYS, RECORD_TABLES, TEXT, RecordTable
from factward.operators import quality
from factward.queries.inputs import WITH_CURATED, read_all_standardized, read_raw


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each raw column with null and blank counts, plus distinct counts before and after cleaning."""
    return quality.profile_columns(
        {name: read_raw(spark, folder, name) for name in RECORD_TABLES}
    )


def _profile_sql(table: str, field: StructField) -> str:
    cleaned_expr = (
        f"lower(trim({field.name}, ' '))" if field.dataType == TEXT else field.name
    )
    return f"""
SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS n_rows,
       count(*) - count({field.name}) AS n_null, count(*) FILTER (CAST({cleaned_expr} AS TEXT) = '') AS n_blank,
       count(DISTINCT {field.name}) AS n_distinct, count(DISTINCT {cleaned_expr}) AS n_distinct_clean
FROM {table}"""


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    _profile_sql(name, field)
    for name, table in RECORD_TABLES.items()
    for field in table.schema
)


def key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find IDs with multiple distinct rows after curation, which cause join fan-out and multiple facts per ID."""
    tables = read_all_standardized(spark, folder)
    return quality.find_key_conflicts(
        {
            name: df.toDF(*RECORD_TABLES[name].schema.names)
            for name, df in tables.items()
        }
    )


def _conflicts_sql(table: RecordTable) -> str:
    conflict_exprs = ", ".join(
        f"CASE WHEN count(DISTINCT [{curated_name}]) > 1 THEN '{raw_name}' END"
        for raw_name, curated_name in zip(
            table.schema.names, table.curated_schema.names
        )
    )
    return f"""
SELECT '{table.name}' AS table_name, {table.id_column} AS record_id, count(*) AS n_versions,
       concat_ws(',', {conflict_exprs}) AS differing_columns
FROM curated_{table.name} WHERE record_id IS NOT NULL GROUP BY record_id HAVING count(*) > 1"""


KEY_CONFLICTS_SQL = WITH_CURATED + " UNION ALL ".join(
    map(_conflicts_sql, RECORD_TABLES.values())
)


def broken_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign keys that reference missing patients, doctors, appointments or treatments."""
    return quality.find_foreign_key_violations(read_all_standardized(spark, folder))


BROKEN_REFERENCES_SQL = WITH_CURATED + " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS missing_id, count(*) AS n_rows
FROM curated_{table} ANTI JOIN curated_{referenced_table} USING ({column}) GROUP BY {column}"""
    for table, column, referenced_table in FOREIGN_KEYS
)


def dropped_bills(spark: SparkSession, folder: str) -> DataFrame:
    """Find the bills that the case join silently drops, with the reason for each."""
    return quality.find_dropped_bills(read_all_standardized(spark, folder))


DROPPED_BILLS_SQL = f"""{WITH_CURATED}
SELECT bill.*,
       CASE WHEN count(treatment.treatment_id) = 0 THEN 'no_treatment'
            WHEN count(visit.appointment_id) = 0 THEN 'no_appointment'
            WHEN count(*) FILTER (visit.patient_id = bill.patient_id) = 0 THEN 'other_patient'
            WHEN count(patient.patient_id) = 0 THEN 'no_patient'
            ELSE 'no_doctor' END AS reason
FROM curated_billing AS bill
LEFT JOIN curated_treatments AS treatment ON treatment.treatment_id = bill.treatment_id
LEFT JOIN curated_appointments AS visit ON visit.appointment_id = treatment.appointment_id
LEFT JOIN curated_patients AS patient ON patient.patient_id = visit.patient_id AND patient.patient_id = bill.patient_id
LEFT JOIN curated_doctors AS doctor ON doctor.doctor_id = visit.doctor_id
GROUP BY ALL HAVING count(patient.patient_id || doctor.doctor_id) = 0"""

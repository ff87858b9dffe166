"""Exact lookups for structured requests, with one query per request kind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from factward.operators import lookups
from factward.operators.frames import union_by_name
from factward.queries.inputs import (
    WITH_CURATED,
    clock_time_sql,
    read_raw,
    read_standardized,
)

_NAME_COLUMNS = ("first_name", "last_name")

_WITH_REQUESTS = f"""{WITH_CURATED},
by_id AS (SELECT request_id, kind, lower(trim(record_id, ' ')) AS record_id FROM lookup_requests),
by_name AS (
    SELECT DISTINCT request_id, kind, as_of, patient_id
    FROM lookup_requests LEFT JOIN (SELECT * FROM curated_patients WHERE patient_id IS NOT NULL)
        ON patient_first_name = lower(trim(first_name, ' ')) AND patient_last_name = lower(trim(last_name, ' '))
)"""


def _requests(spark: SparkSession, folder: str, kind: str, *columns: str) -> DataFrame:
    return (
        read_raw(spark, folder, "lookup_requests")
        .filter(col("kind") == kind)
        .select("request_id", *columns)
    )


def lookup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the amount of each requested bill and the type of each requested treatment."""
    results = [
        lookups.lookup_by_key(
            _requests(spark, folder, kind, "kind", "record_id"),
            read_standardized(spark, folder, table),
            key,
            [value_column],
        )
        for kind, table, key, value_column in (
            ("bill_amount", "billing", "bill_id", "amount"),
            ("treatment_type", "treatments", "treatment_id", "treatment_type"),
        )
    ]
    return union_by_name(results).drop("record_id")


LOOKUP_BY_KEY_SQL = f"""{_WITH_REQUESTS}
SELECT DISTINCT request_id, kind, bill_id IS NOT NULL AS found, amount, NULL AS treatment_type
FROM by_id LEFT JOIN curated_billing ON bill_id = record_id WHERE kind = 'bill_amount'
UNION ALL
SELECT DISTINCT request_id, kind, treatment_id IS NOT NULL, NULL, treatment_type
FROM by_id LEFT JOIN curated_treatments ON treatment_id = record_id WHERE kind = 'treatment_type'"""


def lookup_appointment_treatments(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the treatments for each requested appointment."""
    requests = _requests(spark, folder, "appointment_treatment", "record_id")
    treatments = read_standardized(spark, folder, "treatments")
    value_columns = ["treatment_id", "treatment_type"]
    return lookups.lookup_by_key(
        requests, treatments, "appointment_id", value_columns
    ).drop("record_id")


LOOKUP_APPOINTMENT_TREATMENTS_SQL = f"""{_WITH_REQUESTS}
SELECT DISTINCT request_id, appointment_id IS NOT NULL AS found, treatment_id, treatment_type
FROM by_id LEFT JOIN curated_treatments ON appointment_id = record_id WHERE kind = 'appointment_treatment'"""


def lookup_appointment_doctor(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the doctor assigned to each requested appointment."""
    return lookups.lookup_by_key(
        _requests(spark, folder, "appointment_doctor", "record_id"),
        read_standardized(spark, folder, "appointments"),
        key="appointment_id",
        answer=["doctor_id", "doctor_first_name", "doctor_last_name"],
        via=[(read_standardized(spark, folder, "doctors"), "doctor_id")],
    ).drop("record_id")


LOOKUP_APPOINTMENT_DOCTOR_SQL = f"""{_WITH_REQUESTS}
SELECT DISTINCT request_id, appointment_id IS NOT NULL AS found, doctor_id, doctor_first_name, doctor_last_name
FROM by_id LEFT JOIN curated_appointments ON appointment_id = record_id LEFT JOIN curated_doctors USING (doctor_id)
WHERE kind = 'appointment_doctor'"""


def patient_ids_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the IDs of all patients matching each requested name."""
    requests = _requests(spark, folder, "patient_id", *_NAME_COLUMNS)
    return lookups.patient_ids_by_name(
        requests, read_standardized(spark, folder, "patients")
    ).drop(*_NAME_COLUMNS)


PATIENT_IDS_BY_NAME_SQL = f"""{_WITH_REQUESTS}
SELECT request_id, patient_id, count(patient_id) OVER (PARTITION BY request_id) AS n_matches
FROM by_name WHERE kind = 'patient_id'"""


def _lookup_records(
    spark: SparkSession, folder: str, kind: str, records: DataFrame
) -> DataFrame:
    requests = _requests(spark, folder, kind, *_NAME_COLUMNS)
    return lookups.records_by_name(
        requests, read_standardized(spark, folder, "patients"), records
    ).drop(*_NAME_COLUMNS)


def appointments_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Look up all appointments for the patients matching each requested name."""
    return _lookup_records(
        spark,
        folder,
        "patient_appointments",
        read_standardized(spark, folder, "appointments"),
    )


APPOINTMENTS_BY_NAME_SQL = f"""{_WITH_REQUESTS}
SELECT * EXCLUDE (kind, as_of) FROM by_name LEFT JOIN curated_appointments USING (patient_id)
WHERE kind = 'patient_appointments'"""


def bills_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Look up all bills for the patients matching each requested name."""
    return _lookup_records(
        spark, folder, "patient_bills", read_standardized(spark, folder, "billing")
    )


BILLS_BY_NAME_SQL = f"""{_WITH_REQUESTS}
SELECT * EXCLUDE (kind, as_of) FROM by_name LEFT JOIN curated_billing USING (patient_id)
WHERE kind = 'patient_bills'"""


def records_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the patient records for each ``patient_id`` request to disambiguate patients with the same name."""
    patient_records = read_standardized(spark, folder, "patients").drop(
        "patient_first_name", "patient_last_name"
    )
    return _lookup_records(spark, folder, "patient_id", patient_records)


RECORDS_BY_NAME_SQL = f"""{_WITH_REQUESTS}
SELECT * EXCLUDE (kind, as_of, patient_first_name, patient_last_name)
FROM by_name LEFT JOIN curated_patients USING (patient_id) WHERE kind = 'patient_id'"""


def treatment_count_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Count the treatments for each patient matching a requested name."""
    requests = _requests(spark, folder, "treatment_count", *_NAME_COLUMNS)
    tables = [
        read_standardized(spark, folder, name)
        for name in ("patients", "appointments", "treatments")
    ]
    return lookups.treatment_count_by_name(requests, *tables).drop(*_NAME_COLUMNS)


TREATMENT_COUNT_BY_NAME_SQL = f"""{_WITH_REQUESTS}
SELECT request_id, patient_id, CASE WHEN patient_id IS NOT NULL THEN count(DISTINCT treatment_id) END AS n_treatments
FROM by_name LEFT JOIN curated_appointments USING (patient_id) LEFT JOIN curated_treatments USING (appointment_id)
WHERE kind = 'treatment_count' GROUP BY request_id, patient_id"""


def next_appointment(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the first appointment after the ``as_of`` date for each patient matching a requested name."""
    requests = _requests(spark, folder, "next_appointment", *_NAME_COLUMNS, "as_of")
    tables = [
        read_standardized(spark, folder, name) for name in ("patients", "appointments")
    ]
    return lookups.next_appointment(requests, *tables).drop(*_NAME_COLUMNS, "as_of")


NEXT_APPOINTMENT_SQL = f"""{_WITH_REQUESTS},
timed AS (SELECT * REPLACE ({clock_time_sql("appointment_time")} AS appointment_time) FROM curated_appointments)
SELECT request_id, by_name.patient_id, appointment_id, appointment_date, appointment_time
FROM by_name LEFT JOIN timed ON timed.patient_id = by_name.patient_id AND appointment_date > as_of
WHERE kind = 'next_appointment'
QUALIFY 1 = row_number() OVER (
    PARTITION BY request_id, by_name.patient_id
    ORDER BY appointment_date, appointment_time NULLS LAST, appointment_id NULLS LAST
)"""

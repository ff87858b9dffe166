"""Queries for each join step that builds the case table, and for the case summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factward.operators import cases
from factward.plans import reporting
from factward.queries.inputs import WITH_CASES, WITH_CURATED, read_all_curated, curated
from factward.workspace import scratch_path


def join_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join appointments with patient details."""
    return cases.join_patients(
        curated(spark, folder, "appointments"), curated(spark, folder, "patients")
    )


JOIN_PATIENTS_SQL = f"{WITH_CURATED} SELECT * FROM curated_appointments JOIN curated_patients USING (patient_id)"


def join_doctors(spark: SparkSession, folder: str) -> DataFrame:
    """Inner join appointments with doctor details."""
    return cases.join_doctors(
        curated(spark, folder, "appointments"), curated(spark, folder, "doctors")
    )


JOIN_DOCTORS_SQL = f"{WITH_CURATED} SELECT * FROM curated_appointments JOIN curated_doctors USING (doctor_id)"


def appointment_details(spark: SparkSession, folder: str) -> DataFrame:
    """Join appointments with patient and doctor details, including appointments with no treatment or bill."""
    return cases.join_doctors(
        join_patients(spark, folder), curated(spark, folder, "doctors")
    )


APPOINTMENT_DETAILS_SQL = f"{JOIN_PATIENTS_SQL} JOIN curated_doctors USING (doctor_id)"


def join_treatments(spark: SparkSession, folder: str) -> DataFrame:
    """Join :func:`appointment_details` with treatments, returning one row per treatment, billed or not."""
    return cases.join_treatments(
        appointment_details(spark, folder), curated(spark, folder, "treatments")
    )


JOIN_TREATMENTS_SQL = (
    f"{APPOINTMENT_DETAILS_SQL} JOIN curated_treatments USING (appointment_id)"
)


def case_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per case, with all 34 appointment, patient, doctor, treatment and bill columns."""
    return cases.case_table(read_all_curated(spark, folder))


def build_case_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write :func:`case_table` for use in summaries and training data, and read it back."""
    return reporting.build_case_table(
        read_all_curated(spark, folder), scratch_path(spark, "cases")
    )


CASE_TABLE_SQL = f"{WITH_CASES} SELECT * FROM cases"


def summary_by_doctor(spark: SparkSession, folder: str) -> DataFrame:
    """Write the case count and mean treatment cost per doctor, and read the result back."""
    cases_df = cases.counted_cases(read_all_curated(spark, folder))
    return reporting.write_doctor_summary(cases_df, scratch_path(spark, "summaries"))


SUMMARY_BY_DOCTOR_SQL = f"""{WITH_CASES}
SELECT doctor_id, count(*) AS n_cases, avg(cost) AS avg_cost FROM cases GROUP BY doctor_id"""


def cases_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Write the case count per calendar month across all years, and read the result back."""
    cases_df = cases.counted_cases(read_all_curated(spark, folder))
    return reporting.write_monthly_cases(cases_df, scratch_path(spark, "summaries"))


CASES_BY_MONTH_SQL = f"""{WITH_CASES}
SELECT CAST(month(appointment_date) AS INTEGER) AS month, count(*) AS count FROM cases GROUP BY ALL"""

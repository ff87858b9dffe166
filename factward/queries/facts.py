"""Queries that render records as searchable fact sentences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factward.hospital import (
    APPOINTMENTS,
    BILLING,
    DOCTORS,
    PATIENTS,
    RECORD_TABLES,
    TREATMENTS,
)
from factward.operators import facts
from factward.operators.cases import case_table
from factward.queries.inputs import (
    WITH_CASES,
    WITH_CURATED,
    read_all_curated,
    clock_time_sql,
    curated,
)

CASE_FACT_TEMPLATE = (
    "Patient {patient_id} saw doctor {doctor_id} ({specialization}, {years_experience} years) "
    "in appointment {appointment_id} on {appointment_date} for {reason_for_visit} and had {treatment_type}; "
    "bill {bill_id} is {payment_status}."
)


def _text_or_none_sql(expression: str) -> str:
    return f"coalesce(CAST({expression} AS TEXT), 'None')"


def _format_money_sql(column: str) -> str:
    return _text_or_none_sql(
        f"regexp_replace(CAST(TRY_CAST(CAST({column} AS TEXT) AS DECIMAL(38, 2)) AS TEXT), '0$', '')"
    )


# DuckDB's concat ignores nulls, so a null string renders as an empty string.
_SENTENCE_SQL = {
    "patients": f"""concat('Patient ', patient_first_name, ' ', patient_last_name, ' with the id ', patient_id,
        ' (', gender, ') born ', {_text_or_none_sql("date_of_birth")}, ' lives at ', address,
        ' with insurance from ', insurance_provider, '.')""",
    "doctors": f"""concat('Doctor ', doctor_first_name, ' ', doctor_last_name, ' with the id ', doctor_id,
        ' specializes in ', specialization, ' with ', {_text_or_none_sql("years_experience")},
        ' years experience at ', hospital_branch, '.')""",
    "appointments": f"""concat('Appointment ', appointment_id, ' on ', {_text_or_none_sql("appointment_date")},
        ' at ', {_text_or_none_sql(clock_time_sql("appointment_time"))}, ' for reason ', reason_for_visit,
        ' with doctor ', doctor_id, ' and patient ', patient_id, '.')""",
    "treatments": f"""concat('Treatment ', treatment_id, ' of type ', treatment_type,
        ' for appointment id ', appointment_id, ' described as ', description,
        ' costing ', {_format_money_sql("cost")}, ' on ', {_text_or_none_sql("treatment_date")}, '.')""",
    "billing": f"""concat('Billing record ', bill_id, ' with the patient id ', patient_id,
        ' dated ', {_text_or_none_sql("bill_date")}, ' amount ', {_format_money_sql("amount")},
        ' paid via ', payment_method, ' (status ', payment_status, ').')""",
}


def facts_sql(table: str, source: str | None = None) -> str:
    """Build the SELECT for a table's facts, reading its curated rows or a ``source`` with the same schema."""
    return f"""
SELECT '{table}' AS kb, coalesce({RECORD_TABLES[table].id_column}, '') AS fact_id, {_SENTENCE_SQL[table]} AS fact
FROM {source or f"curated_{table}"}"""


WITH_FACTS = (
    f"{WITH_CURATED}, facts AS ({' UNION ALL '.join(map(facts_sql, RECORD_TABLES))})"
)


def patient_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Render one sentence per patient with name, ID, gender, birth date, address and insurer."""
    return facts.record_facts(curated(spark, folder, "patients"), PATIENTS)


PATIENT_FACTS_SQL = WITH_CURATED + facts_sql("patients")


def doctor_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Render one sentence per doctor with name, ID, specialization, experience and branch."""
    return facts.record_facts(curated(spark, folder, "doctors"), DOCTORS)


DOCTOR_FACTS_SQL = WITH_CURATED + facts_sql("doctors")


def appointment_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Render one sentence per appointment with date, time, reason, doctor and patient."""
    return facts.record_facts(curated(spark, folder, "appointments"), APPOINTMENTS)


APPOINTMENT_FACTS_SQL = WITH_CURATED + facts_sql("appointments")


def treatment_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Render one sentence per treatment with type, appointment, description, cost and date."""
    return facts.record_facts(curated(spark, folder, "treatments"), TREATMENTS)


TREATMENT_FACTS_SQL = WITH_CURATED + facts_sql("treatments")


def billing_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Render one sentence per bill with patient, date, amount, payment method and status."""
    return facts.record_facts(curated(spark, folder, "billing"), BILLING)


BILLING_FACTS_SQL = WITH_CURATED + facts_sql("billing")


def render_facts(
    spark: SparkSession,
    folder: str,
    template: str = CASE_FACT_TEMPLATE,
    id_column: str = "bill_id",
    null_text: str = "None",
) -> DataFrame:
    """Render one sentence per case from ``template``. The default covers patient, doctor, treatment and bill."""
    return facts.render_facts(
        case_table(read_all_curated(spark, folder)),
        "cases",
        template,
        id_column,
        null_text,
    )


RENDER_FACTS_SQL = f"""{WITH_CASES}
SELECT 'cases' AS kb, fact_id,
       concat('Patient ', patient_id, ' saw doctor ', doctor_id, ' (', specialization, ', ', years_experience,
              ' years) in appointment ', appointment_id, ' on ', appointment_date, ' for ', reason_for_visit,
              ' and had ', treatment_type, '; bill ', bill_id, ' is ', payment_status, '.') AS fact
FROM (SELECT bill_id AS fact_id, {_text_or_none_sql("COLUMNS(*)")} FROM cases)"""


def kb_fact_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the facts and distinct record IDs in each knowledge base."""
    return facts.fact_counts(
        facts.all_facts(read_all_curated(spark, folder)), expected=list(RECORD_TABLES)
    )


KB_FACT_COUNTS_SQL = f"""{WITH_FACTS}
SELECT kb, count(fact) AS n_facts, count(DISTINCT fact_id) AS n_ids
FROM (SELECT unnest({list(RECORD_TABLES)}) AS kb) LEFT JOIN facts USING (kb) GROUP BY kb"""

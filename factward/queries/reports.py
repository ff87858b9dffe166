"""Management reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from factward.operators import reports
from factward.plans.reporting import write_hospital_report
from factward.queries.inputs import WITH_CURATED, curated, read_standardized
from factward.workspace import scratch_path


def visits_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Count booked and attended visits by patient gender."""
    return reports.visits_by_gender(
        curated(spark, folder, "appointments"), curated(spark, folder, "patients")
    )


VISITS_BY_GENDER_SQL = f"""{WITH_CURATED}
SELECT gender, count(*) AS visits, count(*) FILTER (status = 'attended') AS attended_visits,
       count(DISTINCT patient_id) AS n_patients, count(*) / sum(count(*)) OVER () AS share
FROM curated_appointments JOIN curated_patients USING (patient_id) GROUP BY gender"""


def branch_experience(spark: SparkSession, folder: str) -> DataFrame:
    """Rank branches by the number of doctors with at least 20 years of experience."""
    return reports.branch_experience(curated(spark, folder, "doctors"))


BRANCH_EXPERIENCE_SQL = f"""{WITH_CURATED}
SELECT *, CAST(rank() OVER (ORDER BY n_senior DESC, mean_years DESC NULLS LAST) AS INTEGER) AS rank
FROM (
    SELECT hospital_branch, count(*) AS n_doctors, count(*) FILTER (years_experience >= 20) AS n_senior,
           avg(years_experience) AS mean_years
    FROM curated_doctors GROUP BY hospital_branch
)"""


def specialization_share(spark: SparkSession, folder: str) -> DataFrame:
    """Rank specializations by their share of doctors."""
    return reports.specialization_share(curated(spark, folder, "doctors"))


SPECIALIZATION_SHARE_SQL = f"""{WITH_CURATED}
SELECT specialization, count(*) AS n_doctors, count(*) / sum(count(*)) OVER () AS share,
       CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM curated_doctors GROUP BY specialization"""


def top_visit_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all visit reasons by frequency."""
    return reports.top_visit_reasons(curated(spark, folder, "appointments"))


TOP_VISIT_REASONS_SQL = f"""{WITH_CURATED}
SELECT reason_for_visit, count(*) AS visits, CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM curated_appointments GROUP BY reason_for_visit"""


def treatment_cost_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank treatment types by mean cost and by total cost, in descending order."""
    return reports.treatment_cost_rank(curated(spark, folder, "treatments"))


TREATMENT_COST_RANK_SQL = f"""{WITH_CURATED}
SELECT *, CAST(dense_rank() OVER (ORDER BY round(mean_cost, 4) DESC NULLS LAST) AS INTEGER) AS rank_by_mean,
       CAST(dense_rank() OVER (ORDER BY round(total_cost, 4) DESC NULLS LAST) AS INTEGER) AS rank_by_total
FROM (
    SELECT treatment_type, count(*) AS n_treatments, sum(cost) FILTER (isfinite(cost)) AS total_cost,
           avg(cost) FILTER (isfinite(cost)) AS mean_cost
    FROM curated_treatments GROUP BY treatment_type
)"""


def hospital_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a combined report ranking genders, branches, specializations, visit reasons and treatments."""
    tables = {
        name: curated(spark, folder, name)
        for name in ("patients", "doctors", "appointments", "treatments")
    }
    return write_hospital_report(tables, scratch_path(spark, "report"))


HOSPITAL_REPORT_SQL = f"""{WITH_CURATED},
items AS (
    SELECT 'gender' AS scenario, gender AS item, CAST(count(*) AS DOUBLE) AS value
        FROM curated_appointments JOIN curated_patients USING (patient_id) GROUP BY gender
    UNION ALL SELECT 'branch', hospital_branch, count(*) FILTER (years_experience >= 20)
        FROM curated_doctors GROUP BY hospital_branch
    UNION ALL SELECT 'specialization', specialization, count(*) FROM curated_doctors GROUP BY specialization
    UNION ALL SELECT 'reason', reason_for_visit, count(*) FROM curated_appointments GROUP BY reason_for_visit
    UNION ALL SELECT 'treatment', treatment_type, avg(cost) FILTER (isfinite(cost))
        FROM curated_treatments GROUP BY treatment_type
)
SELECT *, CAST(rank() OVER (PARTITION BY scenario ORDER BY round(value, 4) DESC NULLS LAST) AS INTEGER) AS rank
FROM items"""


def treatments_per_patient(spark: SparkSession, folder: str) -> DataFrame:
    """Count treatments per patient, including patients with no treatments."""
    tables = [
        read_standardized(spark, folder, name)
        for name in ("patients", "appointments", "treatments")
    ]
    return reports.treatments_per_patient(*tables)


TREATMENTS_PER_PATIENT_SQL = f"""{WITH_CURATED}
SELECT patient_id, count(DISTINCT treatment_id) AS n_treatments
FROM curated_patients LEFT JOIN curated_appointments USING (patient_id)
LEFT JOIN curated_treatments USING (appointment_id)
WHERE patient_id IS NOT NULL GROUP BY patient_id"""


def approx_patients_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Compute visit counts and approximate distinct patient counts for each branch, per month and overall."""
    return reports.approx_patients_by_branch(
        curated(spark, folder, "appointments"), curated(spark, folder, "doctors")
    )


def approx_cost_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate cost quantiles per treatment type, which are robust to outliers from data entry errors."""
    return reports.approx_cost_quantiles(curated(spark, folder, "treatments"))

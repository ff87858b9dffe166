"""Write the case table, its summaries and the management report. Each job returns the dataset it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame

from factward.operators.cases import (
    Tables,
    case_table,
    cases_by_month,
    summary_by_doctor,
)
from factward.operators.reports import hospital_report
from factward.plans.layout import OutputLayout
from factward.sources.parquet import write_parquet


def build_case_table(curated: Tables, out: str) -> DataFrame:
    return write_parquet(case_table(curated), OutputLayout(out).cases)


def write_doctor_summary(cases: DataFrame, out: str) -> DataFrame:
    return write_parquet(summary_by_doctor(cases), OutputLayout(out).doctor_summary)


def write_monthly_cases(cases: DataFrame, out: str) -> DataFrame:
    return write_parquet(cases_by_month(cases), OutputLayout(out).monthly_cases)


def write_hospital_report(curated: Tables, out: str) -> DataFrame:
    return write_parquet(hospital_report(curated), OutputLayout(out).report)

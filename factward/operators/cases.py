"""Case joins and aggregations. A case is an appointment joined to its patient, its doctor, a treatment and a bill.

All inputs are curated tables. Null join keys never match, and duplicate ids fan out into multiple cases.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, xxhash64

from factward.functions.text import quoted
from factward.operators.joins import salted_join, skew_safe_join

Tables = Mapping[str, DataFrame]

# A bill belongs to a case only if it matches on both patient and treatment.
BILL_JOIN_KEYS = ["patient_id", "treatment_id"]


def _reorder_columns(joined_df: DataFrame, *tables: DataFrame) -> DataFrame:
    return joined_df.selectExpr(
        *dict.fromkeys(quoted(name) for table in tables for name in table.columns)
    )


def join_patients(df: DataFrame, patients: DataFrame) -> DataFrame:
    return _reorder_columns(df.join(patients, "patient_id"), df, patients)


def join_doctors(df: DataFrame, doctors: DataFrame) -> DataFrame:
    return _reorder_columns(df.join(doctors, "doctor_id"), df, doctors)


def join_treatments(df: DataFrame, treatments: DataFrame) -> DataFrame:
    return _reorder_columns(df.join(treatments, "appointment_id"), df, treatments)


def case_table(tables: Tables) -> DataFrame:
    """Return one row per case, with the columns of all five tables.

    The three large tables are joined first to keep patient and doctor columns out of their shuffles.
    Deduplicated inputs produce distinct cases, so no final deduplication is needed.
    Skewed patient ids, such as one shared by all walk-in visitors, are salted to spread their cases across tasks.
    """
    # The join drops null keys anyway. Filtering first lets the key count and the join share one scan and shuffle.
    bills = tables["billing"].filter(
        "patient_id IS NOT NULL AND treatment_id IS NOT NULL"
    )
    cases = tables["appointments"].join(tables["treatments"], "appointment_id")
    cases = cases.join(bills, BILL_JOIN_KEYS).join(tables["doctors"], "doctor_id")
    salt = xxhash64("appointment_id", "treatment_id")
    cases = salted_join(cases, tables["patients"], "patient_id", salt, like=bills)
    table_order = ("appointments", "patients", "doctors", "treatments", "billing")
    return _reorder_columns(cases, *[tables[name] for name in table_order])


def _multiply_by_match_count(
    df: DataFrame, table: DataFrame, key: str | list[str], hot: bool = False
) -> DataFrame:
    """Multiply ``n_cases`` by the number of matches in ``table``, avoiding join fan-out. Unmatched rows are dropped.

    Set ``hot`` if the join key may be skewed.
    """
    match_counts = table.groupBy(key).agg(count("*").alias("_matches"))
    joined_df = (
        skew_safe_join(df, match_counts, key) if hot else df.join(match_counts, key)
    )
    return joined_df.withColumn("n_cases", expr("n_cases * _matches")).drop("_matches")


def billable_treatments(tables: Tables) -> DataFrame:
    """Join treatments to their appointments and add ``n_cases``, the number of cases per matching bill."""
    appointments = tables["appointments"].selectExpr(
        "appointment_id", "patient_id", "doctor_id", "appointment_date", "1L AS n_cases"
    )
    treatments = tables["treatments"].select("appointment_id", "treatment_id", "cost")
    billable_df = appointments.join(treatments, "appointment_id").drop("appointment_id")
    billable_df = _multiply_by_match_count(
        billable_df, tables["doctors"], "doctor_id", hot=True
    )
    return _multiply_by_match_count(
        billable_df, tables["patients"], "patient_id", hot=True
    )


def billed_cases(billable_df: DataFrame, bills: DataFrame) -> DataFrame:
    """Match :func:`billable_treatments` rows to ``bills`` to produce :func:`counted_cases` rows."""
    return _multiply_by_match_count(billable_df, bills, BILL_JOIN_KEYS)


def counted_cases(tables: Tables) -> DataFrame:
    """Return only the case columns needed for summaries, with each row representing ``n_cases`` cases.

    Patients, doctors and bills are pre-aggregated per key, so duplicate ids increase the count without adding rows.
    """
    return billed_cases(billable_treatments(tables), tables["billing"])


def _ensure_case_count(cases: DataFrame) -> DataFrame:
    return cases if "n_cases" in cases.columns else cases.withColumn("n_cases", lit(1))


def doctor_totals(
    cases: DataFrame, previous_totals: DataFrame | None = None
) -> DataFrame:
    """Return :func:`summary_by_doctor` plus the cost sum and count, optionally merged with ``previous_totals``."""
    partial_totals = _ensure_case_count(cases).selectExpr(
        "doctor_id",
        "n_cases",
        "cost * n_cases AS total_cost",
        "if(cost IS NULL, 0, n_cases) AS n_costs",
    )
    if previous_totals is not None:
        partial_totals = partial_totals.unionByName(
            previous_totals.select(partial_totals.columns)
        )
    return partial_totals.groupBy("doctor_id").agg(
        expr("sum(n_cases) AS n_cases"),
        expr("try_divide(sum(total_cost), sum(n_costs)) AS avg_cost"),
        expr("sum(total_cost) AS total_cost"),
        expr("sum(n_costs) AS n_costs"),
    )


def summary_by_doctor(cases: DataFrame) -> DataFrame:
    """Return the case count and mean treatment cost per doctor, from :func:`case_table` or :func:`counted_cases`."""
    return doctor_totals(cases).select("doctor_id", "n_cases", "avg_cost")


def cases_by_month(
    cases: DataFrame, date_column: str = "appointment_date"
) -> DataFrame:
    """Count cases per calendar month across all years. Missing or unparseable dates are grouped under a null month."""
    month = F.month(col(date_column).try_cast("date")).alias("month")
    return _ensure_case_count(cases).groupBy(month).agg(F.sum("n_cases").alias("count"))

"""Standard management reports built from curated tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from factward.functions.numbers import finite_or_null
from factward.functions.times import year_month
from factward.operators.cases import Tables
from factward.operators.cleaning import dedupe_rows
from factward.operators.frames import union_by_name
from factward.operators.joins import find_duplicate_keys, skew_safe_join
from factward.operators.ranking import with_rank, with_share
from factward.workspace import materialize

SENIOR_YEARS = 20
ATTENDED = ("attended",)

# Round costs to four decimals before ranking so that floating-point summation order cannot break ties.
_RANK_DECIMALS = 4


def _visits_per_gender(
    appointments: DataFrame, patients: DataFrame, attended_statuses: Sequence[str]
) -> DataFrame:
    booking_counts = appointments.groupBy("patient_id").agg(
        count("*").alias("booked"),
        count_if(col("status").isin(*attended_statuses)).alias("attended"),
    )
    patient_versions = patients.groupBy("patient_id", "gender").agg(
        count("*").alias("versions")
    )
    # An inner join would push a filter down to the appointments scan, preventing other reports from reusing it.
    by_gender = booking_counts.join(patient_versions, "patient_id", "left").groupBy(
        "gender"
    )
    return by_gender.agg(
        expr("sum(booked * versions) AS visits"),
        expr("sum(attended * versions) AS attended_visits"),
        count("versions").alias("n_patients"),
    ).filter("n_patients > 0")


def _doctors_per_branch(doctors: DataFrame, min_years: int) -> DataFrame:
    return doctors.groupBy("hospital_branch").agg(
        count("*").alias("n_doctors"),
        count_if(col("years_experience") >= min_years).alias("n_senior"),
        avg("years_experience").alias("mean_years"),
    )


def _doctors_per_specialization(doctors: DataFrame) -> DataFrame:
    return doctors.groupBy("specialization").agg(count("*").alias("n_doctors"))


def _visits_per_reason(appointments: DataFrame) -> DataFrame:
    return appointments.groupBy("reason_for_visit").agg(count("*").alias("visits"))


def _costs_per_type(treatments: DataFrame) -> DataFrame:
    cost = finite_or_null(col("cost"))
    return treatments.groupBy("treatment_type").agg(
        count("*").alias("n_treatments"),
        F.sum(cost).alias("total_cost"),
        avg(cost).alias("mean_cost"),
    )


def visits_by_gender(
    appointments: DataFrame,
    patients: DataFrame,
    attended_statuses: Sequence[str] = ATTENDED,
) -> DataFrame:
    """Return booking, attended visit and patient counts per gender, with each gender's share of bookings.

    Both sides are pre-aggregated per patient, so patients with many appointments do not skew the join.
    """
    return with_share(
        _visits_per_gender(appointments, patients, attended_statuses), "visits"
    )


def branch_experience(doctors: DataFrame, min_years: int = SENIOR_YEARS) -> DataFrame:
    """Rank branches by the number of doctors with at least ``min_years`` of experience, then by mean experience."""
    return with_rank(_doctors_per_branch(doctors, min_years), "n_senior", "mean_years")


def specialization_share(doctors: DataFrame) -> DataFrame:
    """Return the doctor count, share of all doctors and rank for each specialization."""
    return with_rank(
        with_share(_doctors_per_specialization(doctors), "n_doctors"), "n_doctors"
    )


def top_visit_reasons(appointments: DataFrame, k: int | None = None) -> DataFrame:
    """Rank visit reasons by frequency. If ``k`` is given, keep ranks up to ``k``, including ties."""
    ranked = with_rank(_visits_per_reason(appointments), "visits")
    return ranked if k is None else ranked.filter(col("rank") <= k)


def treatment_cost_rank(treatments: DataFrame) -> DataFrame:
    """Rank treatment types by mean and by total cost in descending order, ignoring non-finite costs."""
    ranked = materialize(_costs_per_type(treatments), "costs")
    for metric in ("mean", "total"):
        score = F.round(f"{metric}_cost", _RANK_DECIMALS)
        ranked = with_rank(ranked, score, name=f"rank_by_{metric}", dense=True)
    return ranked


def hospital_report(tables: Tables) -> DataFrame:
    """Combine the five standard reports into one table of ``scenario, item, value, rank``."""
    appointments = tables["appointments"]
    doctors = tables["doctors"]
    scenarios = {
        "gender": (
            _visits_per_gender(appointments, tables["patients"], ATTENDED),
            "gender",
            "visits",
        ),
        "branch": (
            _doctors_per_branch(doctors, SENIOR_YEARS),
            "hospital_branch",
            "n_senior",
        ),
        "specialization": (
            _doctors_per_specialization(doctors),
            "specialization",
            "n_doctors",
        ),
        "reason": (_visits_per_reason(appointments), "reason_for_visit", "visits"),
        "treatment": (
            _costs_per_type(tables["treatments"]),
            "treatment_type",
            "mean_cost",
        ),
    }
    items = union_by_name(
        df.selectExpr(
            f"'{scenario}' AS scenario",
            f"{item_column} AS item",
            f"double({value_column}) AS value",
        )
        for scenario, (df, item_column, value_column) in scenarios.items()
    )
    return with_rank(
        materialize(items, "items"),
        F.round("value", _RANK_DECIMALS),
        within=["scenario"],
    )


def treatment_counts(appointments: DataFrame, treatments: DataFrame) -> DataFrame:
    """Count distinct treatment ids as ``n_treatments`` for each patient with treatments, ignoring duplicate rows.

    A treatment id that appears in only one row cannot be double-counted, so those ids are pre-aggregated to a
    count per appointment. Only the few duplicated ids are carried through the join.
    """
    treatment_keys = treatments.select("treatment_id", "appointment_id").dropna()
    flagged = skew_safe_join(
        treatment_keys,
        find_duplicate_keys(treatment_keys, "treatment_id"),
        "treatment_id",
        "left",
    )
    duplicate_id = expr("if(count > 1, treatment_id, NULL) AS shared_id")
    per_visit = flagged.groupBy("appointment_id", duplicate_id).agg(
        count("*").alias("n")
    )
    visits = dedupe_rows(appointments.select("patient_id", "appointment_id"))
    grouped = skew_safe_join(visits, per_visit, "appointment_id").groupBy(
        "patient_id", "shared_id"
    )
    partial_counts = grouped.agg(expr("if(shared_id IS NULL, sum(n), 1)").alias("n"))
    return partial_counts.groupBy("patient_id").agg(F.sum("n").alias("n_treatments"))


def treatments_per_patient(
    patients: DataFrame, appointments: DataFrame, treatments: DataFrame
) -> DataFrame:
    """Count distinct treatments for every registered patient, returning 0 for patients with none."""
    patient_ids = patients.select("patient_id").dropna().distinct()
    return patient_ids.join(
        treatment_counts(appointments, treatments), "patient_id", "left"
    ).fillna(0)


def approx_patients_by_branch(
    appointments: DataFrame, doctors: DataFrame, precision: int = 14
) -> DataFrame:
    """Count visits and approximate distinct patients per branch, for each month and overall (period ``all``).

    The estimates come from HyperLogLog sketches of ``2 ** precision`` registers (a standard error of 0.8% by
    default). The overall estimate merges the monthly sketches, so visits are scanned once.
    """
    doctor_branches = doctors.groupBy("doctor_id", "hospital_branch").agg(
        count("*").alias("visits")
    )
    visits = skew_safe_join(
        appointments.dropna(subset="appointment_date"), doctor_branches, "doctor_id"
    )
    # Sketches skip empty strings, so add a prefix to count an empty id like any other.
    prefixed_id = concat(lit("#"), "patient_id")
    monthly = visits.groupBy(
        "hospital_branch", year_month(col("appointment_date")).alias("month")
    ).agg(
        F.sum("visits").alias("visits"),
        hll_sketch_agg(prefixed_id, precision).alias("sketch"),
    )
    periods = monthly.withColumn("period", explode(array("month", lit("all"))))
    return periods.groupBy("hospital_branch", "period").agg(
        F.sum("visits").alias("visits"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_patients"),
    )


def approx_cost_quantiles(
    treatments: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate quantiles of finite costs per treatment type, with a rank error of at most ``1 / accuracy``."""
    costs = treatments.filter(finite_or_null(col("cost")).isNotNull())
    cost_stats = costs.groupBy("treatment_type").agg(
        count("*").alias("n_costs"),
        percentile_approx(
            "cost", [percentile / 100 for percentile in percentiles], accuracy
        ).alias("quantiles"),
    )
    quantile_exprs = [
        f"quantiles[{position}] AS p{percentile}"
        for position, percentile in enumerate(percentiles)
    ]
    return cost_stats.selectExpr("treatment_type", "n_costs", *quantile_exprs)

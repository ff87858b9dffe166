"""Feature engineering and prediction for next-month patient visits."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lag, lead, lit, log1p, struct

from factward.functions.times import month_number, month_number_of, month_start
from factward.models.logistic import LogisticModel, fit_logistic
from factward.workspace import materialize

FEATURES = ("visits", "visits_3m", "visits_to_date", "months_since_visit")


def _aggregate_active_months(
    appointments: DataFrame, end_month: date, statuses: Sequence[str] | None
) -> DataFrame:
    """Return one row per patient and month with a visit, including a running total and lag/lead values.

    Visits are aggregated before the window, so even a skewed patient's partition has at most one row per month.
    """
    visits = (
        appointments
        if statuses is None
        else appointments.filter(col("status").isin(*statuses))
    )
    grouped_visits = visits.dropna(subset="patient_id").groupBy(
        "patient_id", month_number("appointment_date").alias("at")
    )
    monthly_counts = grouped_visits.agg(count("*").alias("n")).filter(
        col("at") <= month_number_of(end_month)
    )
    patient_window = Window.partitionBy("patient_id").orderBy("at")
    month_struct = struct("at", "n")
    return monthly_counts.withColumns(
        {
            "visits_to_date": F.sum("n").over(patient_window),
            "second_last": lag(month_struct, 2).over(patient_window),
            "previous": lag(month_struct).over(patient_window),
            "upcoming": lead(month_struct).over(patient_window),
        }
    )


def _fill_inactive_months(active_months: DataFrame, end_month: date) -> DataFrame:
    """Gap-fill each patient's months without visits through ``end_month``, and compute the monthly features."""
    last_month = month_number_of(end_month)
    months = active_months.withColumn(
        "now", expr(f"explode(sequence(at, coalesce(upcoming.at - 1, {last_month})))")
    )
    rolling_sum_sql = " + ".join(
        f"if({prefix}at > now - 3, {prefix}n, 0)"
        for prefix in ("", "previous.", "second_last.")
    )
    return months.withColumn("month", month_start(col("now"))).selectExpr(
        "patient_id",
        "month",
        "if(now = at, n, 0) AS visits",
        f"{rolling_sum_sql} AS visits_3m",
        "visits_to_date",
        "now - at AS months_since_visit",
        f"CASE WHEN now + 1 = upcoming.at THEN upcoming.n WHEN now < {last_month} THEN 0 END AS next_month_visits",
    )


def patient_month_features(
    appointments: DataFrame, end_month: date, statuses: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per patient and month from the first visit through ``end_month``, including inactive months.

    The :data:`FEATURES` never use data from later months. ``next_month_visits`` is the prediction target and is
    null in the last month. If ``statuses`` is None, every appointment counts as a visit.
    """
    return _fill_inactive_months(
        _aggregate_active_months(appointments, end_month, statuses), end_month
    )


def _model_inputs() -> list[Column]:
    # Log-transform so that outliers, such as a record shared by thousands of walk-ins, cannot dominate the fit.
    return [log1p(name) for name in FEATURES]


def fit_return_model(features: DataFrame) -> LogisticModel | None:
    """Fit a next-month visit classifier. Most rows are duplicates, so they are aggregated into weighted examples."""
    label = (col("next_month_visits") > 0).cast("double").alias("label")
    weighted_df = (
        features.dropna(subset="next_month_visits")
        .groupBy(*FEATURES, label)
        .agg(count("*").alias("weight"))
    )
    return fit_logistic(
        weighted_df.withColumn("features", array_to_vector(array(*_model_inputs())))
    )


def predict_next_month(
    appointments: DataFrame,
    month: date,
    end_month: date | None = None,
    statuses: Sequence[str] | None = None,
) -> DataFrame:
    """Return each patient's features for ``month`` with ``p_visit``, the probability of a visit the next month.

    The model is trained on earlier months only, and ``p_visit`` is null if there are none. To backtest, set
    ``end_month`` to a later month; ``next_month_visits`` then holds the actual outcome.
    """
    end_month = end_month or month
    cutoff = lit(month.replace(day=1))
    features = _fill_inactive_months(
        materialize(
            _aggregate_active_months(appointments, end_month, statuses), "months"
        ),
        end_month,
    )
    model = fit_return_model(features.filter(col("month") < cutoff))
    p_visit = model.probability(_model_inputs()) if model else lit(None).cast("double")
    return features.filter(col("month") == cutoff).withColumn("p_visit", p_visit)

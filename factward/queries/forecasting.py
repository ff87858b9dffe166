"""Queries that predict which patients will visit next month."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from factward.operators import forecasting
from factward.queries.inputs import WITH_CURATED, curated

# The latest month with complete appointment data.
LAST_MONTH = date(2025, 12, 1)


def patient_month_features(
    spark: SparkSession, folder: str, last_month: date = LAST_MONTH
) -> DataFrame:
    """Build monthly visit history features for each patient, labelled with the next month's visit count."""
    return forecasting.patient_month_features(
        curated(spark, folder, "appointments"), last_month
    )


PATIENT_MONTH_FEATURES_SQL = f"""{WITH_CURATED},
active AS (
    SELECT patient_id, CAST(date_trunc('month', appointment_date) AS DATE) AS month, count(*) AS n
    FROM curated_appointments
    WHERE patient_id IS NOT NULL AND appointment_date <= last_day(DATE '{LAST_MONTH}') GROUP BY ALL
),
calendar AS (
    SELECT patient_id, CAST(unnest(generate_series(min(month), DATE '{LAST_MONTH}', INTERVAL 1 MONTH)) AS DATE) AS month
    FROM active GROUP BY patient_id
)
SELECT patient_id, month, coalesce(n, 0) AS visits,
       CAST(sum(coalesce(n, 0)) OVER (history ROWS 2 PRECEDING) AS BIGINT) AS visits_3m,
       CAST(sum(n) OVER history AS BIGINT) AS visits_to_date,
       CAST(date_diff('month', max(month) FILTER (n > 0) OVER history, month) AS INTEGER) AS months_since_visit,
       lead(coalesce(n, 0)) OVER history AS next_month_visits
FROM calendar LEFT JOIN active USING (patient_id, month)
WINDOW history AS (PARTITION BY patient_id ORDER BY month)"""


def predict_next_month(
    spark: SparkSession, folder: str, last_month: date = LAST_MONTH
) -> DataFrame:
    """Predict each patient's probability of a visit in the month after ``last_month``."""
    predictions = forecasting.predict_next_month(
        curated(spark, folder, "appointments"), last_month
    )
    return predictions.select("patient_id", *forecasting.FEATURES, "p_visit")


def backtest_next_month(
    spark: SparkSession, folder: str, last_month: date = LAST_MONTH
) -> DataFrame:
    """Predict visits in ``last_month`` from earlier data and return the predictions with the actual outcomes."""
    previous_month_end = last_month.replace(day=1) - timedelta(days=1)
    predictions = forecasting.predict_next_month(
        curated(spark, folder, "appointments"), previous_month_end, last_month
    )
    return predictions.selectExpr(
        "patient_id", "visits_3m", "p_visit", "next_month_visits > 0 AS visited"
    )

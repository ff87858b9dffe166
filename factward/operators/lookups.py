"""Batch exact-match lookups by record id or patient name.

Requests are raw user input; ids and names are matched ignoring case and leading or trailing spaces.
Every request produces at least one row and retains all its columns. The record tables must be standardized but
may contain duplicates: only the rows that match a request are deduplicated.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, last, lit, struct

from factward.functions.text import normalized
from factward.functions.times import clock_time
from factward.operators.frames import union_by_name
from factward.operators.joins import skew_safe_join, skew_safe_left_join, semi_join
from factward.operators.reports import treatment_counts
from factward.workspace import materialize

_NAME_COLUMNS = ["patient_first_name", "patient_last_name"]


def _materialize_requested_rows(
    table: DataFrame, requests: DataFrame, key: str
) -> DataFrame:
    """Materialize the distinct rows that match a requested key, so the table is scanned only once."""
    return materialize(semi_join(table, requests, key).distinct(), "matches")


def lookup_by_key(
    requests: DataFrame,
    table: DataFrame,
    key: str,
    answer: Sequence[str],
    via: Sequence[tuple[DataFrame, str]] = (),
    requested_id: str = "record_id",
) -> DataFrame:
    """Match each request's id against ``key`` and return the distinct ``answer`` values with a ``found`` flag.

    ``via`` lists additional ``(table, join key)`` pairs that can supply ``answer`` columns. Only the
    requested rows take part in those joins.
    """
    required_columns = {"_id", *answer, *[join_key for _, join_key in via]}

    def prune_columns(df: DataFrame) -> DataFrame:
        return df.select(*[name for name in df.columns if name in required_columns])

    keyed_requests = requests.withColumn("_id", normalized(requested_id))
    matches = _materialize_requested_rows(
        prune_columns(table.withColumn("_id", col(key))), keyed_requests, "_id"
    )
    for lookup_df, join_key in via:
        matches = skew_safe_left_join(
            matches,
            _materialize_requested_rows(prune_columns(lookup_df), matches, join_key),
            join_key,
        )
    results = matches.select("_id", *answer).distinct() if via else matches
    joined = skew_safe_left_join(
        keyed_requests, results.withColumn("found", lit(True)), "_id"
    )
    return joined.fillna(False, ["found"]).select(*requests.columns, "found", *answer)


def _distinct_patient_names(patients: DataFrame) -> DataFrame:
    return patients.select(*_NAME_COLUMNS, "patient_id").dropna().distinct()


def _lookup_by_patient_name(
    requests: DataFrame,
    patient_names: DataFrame,
    answer: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Join requests to patients by name, apply ``answer`` to the matches, and append the unmatched requests.

    The join result is materialized so that Spark knows its size and, when it is small, can join it to a large
    table without a shuffle.
    """
    keyed_requests = requests.withColumns(
        dict(zip(_NAME_COLUMNS, map(normalized, ("first_name", "last_name"))))
    )
    joined = materialize(
        skew_safe_left_join(keyed_requests, patient_names, _NAME_COLUMNS), "requests"
    )
    matched_results = answer(joined.filter("patient_id IS NOT NULL"))
    results = union_by_name(
        [matched_results, joined.filter("patient_id IS NULL")]
    ).drop(*_NAME_COLUMNS)
    return results.select(*dict.fromkeys([*requests.columns, *results.columns]))


def patient_ids_by_name(requests: DataFrame, patients: DataFrame) -> DataFrame:
    """Return the id of every patient with the requested name, along with the match count ``n_matches``."""
    patient_names = _distinct_patient_names(patients)
    name_counts = patient_names.groupBy(*_NAME_COLUMNS).agg(
        count("*").alias("n_matches")
    )
    results = _lookup_by_patient_name(
        requests,
        patient_names,
        lambda df: skew_safe_join(df, name_counts, _NAME_COLUMNS),
    )
    return results.fillna(0, ["n_matches"])


def records_by_name(
    requests: DataFrame, patients: DataFrame, records: DataFrame
) -> DataFrame:
    """Return the distinct ``records`` (any table with a ``patient_id``) for patients with the requested name."""

    def join_records(matches: DataFrame) -> DataFrame:
        return skew_safe_left_join(
            matches,
            _materialize_requested_rows(records, matches, "patient_id"),
            "patient_id",
        )

    return _lookup_by_patient_name(
        requests, _distinct_patient_names(patients), join_records
    )


def treatment_count_by_name(
    requests: DataFrame,
    patients: DataFrame,
    appointments: DataFrame,
    treatments: DataFrame,
) -> DataFrame:
    """Return ``n_treatments`` for each patient with the requested name, computed once even if requests repeat."""

    def join_treatment_counts(matches: DataFrame) -> DataFrame:
        visits = semi_join(
            appointments.select("patient_id", "appointment_id"), matches, "patient_id"
        )
        counts = treatment_counts(visits, treatments)
        return skew_safe_join(matches, counts, "patient_id", "left").fillna(
            0, ["n_treatments"]
        )

    return _lookup_by_patient_name(
        requests, _distinct_patient_names(patients), join_treatment_counts
    )


def first_appointment_after(
    df: DataFrame, appointments: DataFrame, as_of: str = "as_of"
) -> DataFrame:
    """Add the id, date and time of the patient's first appointment strictly after each row's ``as_of`` date.

    This is a forward as-of join that avoids a many-to-many join. Both sides are reduced to one row per patient
    and day, then a single window pass in descending date order backfills the next appointment onto the requested
    dates. Even a heavily skewed patient contributes at most two rows per day.
    """
    request_days = df.select("patient_id", col(as_of).alias("day")).dropna().distinct()
    time = clock_time(col("appointment_time"))
    appointment_id = col("appointment_id")
    sort_key = struct(
        "appointment_date",
        time.isNull(),
        time.alias("appointment_time"),
        appointment_id.isNull(),
        appointment_id,
    )
    candidates = semi_join(
        appointments.dropna(subset="appointment_date"), request_days, "patient_id"
    )
    first_per_day = candidates.groupBy(
        "patient_id", col("appointment_date").alias("day")
    ).agg(F.min(sort_key).alias("booking"))
    # Within a day, the request row sorts before the appointment row, so its frame includes only later appointments.
    window_desc = Window.partitionBy("patient_id").orderBy(
        desc("day"), col("booking").isNotNull()
    )
    next_booking = last("booking", ignorenulls=True).over(
        window_desc.rowsBetween(Window.unboundedPreceding, 0)
    )
    results = (
        union_by_name([first_per_day, request_days])
        .withColumn("coming", next_booking)
        .filter("booking IS NULL")
    )
    appointment_columns = [
        f"coming.appointment_{suffix}" for suffix in ("id", "date", "time")
    ]
    results = results.select(
        "patient_id", col("day").alias(as_of), *appointment_columns
    )
    return skew_safe_join(df, results, ["patient_id", as_of], "left")


def next_appointment(
    requests: DataFrame,
    patients: DataFrame,
    appointments: DataFrame,
    as_of: str = "as_of",
) -> DataFrame:
    """Return the first appointment after ``as_of`` for each patient with the requested name."""
    return _lookup_by_patient_name(
        requests,
        _distinct_patient_names(patients),
        lambda df: first_appointment_after(df, appointments, as_of),
    )

"""Date and time column expressions. None depends on the session time zone or the current date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    left,
    length,
    lit,
    lpad,
    make_date,
    month,
    pmod,
    unix_seconds,
    when,
    year,
)

_TIME_PATTERN = r"\A([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
_SECONDS_PER_DAY = 86_400


def clock_time(text: Column) -> Column:
    """Normalize H:mm:ss or HH:mm:ss to HH:mm:ss so it sorts lexicographically. Returns null for any other input."""
    return when(text.rlike(_TIME_PATTERN), lpad(text, 8, "0"))


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def year_month(date_col: Column) -> Column:
    """Format a date as yyyy-MM."""
    text = date_col.cast("string")
    return left(text, length(text) - len("-dd"))


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since year 0, for use in month arithmetic."""
    return year(date_col) * 12 + month(date_col) - 1


def month_number_of(day: date) -> int:
    return day.year * 12 + day.month - 1


def month_start(month_index: Column) -> Column:
    """Convert a :func:`month_number` value to the first day of that month."""
    return make_date(
        floor(month_index / 12).cast("int"), pmod(month_index, 12) + 1, lit(1)
    )

"""Numeric column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_string,
    lit,
    regexp_replace,
    try_divide,
    when,
)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def money_text(amount: Column) -> Column:
    """Format an amount to two decimal places, dropping at most one trailing zero: 250.0, 19.5, 10000045.25.

    Never uses scientific notation. Returns null if the amount is null or not finite.
    """
    amount = amount.cast("double")
    formatted = coalesce(
        amount.try_cast("decimal(38,2)").cast("string"), format_string("%.2f", amount)
    )
    return when(
        finite_or_null(amount).isNotNull(), regexp_replace(formatted, r"0\z", "")
    )

"""Keyword-based routing of questions to knowledge bases."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from factward.functions.text import contains_any, unicode_lower
from factward.functions.times import utc_date
from factward.hospital import ROUTING_RULES

Rules = Mapping[str, Sequence[str]]

NO_ROUTE = "none"


def route_by_keywords(
    df: DataFrame, text_column: str = "question", rules: Rules = ROUTING_RULES
) -> DataFrame:
    """Add ``kb`` from the first rule with a keyword in the lowercased text, or null if no rule matches.

    Keywords match as substrings, so "billion" is routed like "bill".
    """
    lower_text = col("_lowered")
    rule_matches = [
        when(contains_any(lower_text, map(str.lower, keywords)), kb)
        for kb, keywords in rules.items()
    ]
    route = coalesce(*rule_matches, lit(None).cast("string"))
    return (
        df.withColumn("_lowered", unicode_lower(text_column))
        .withColumn("kb", route)
        .drop("_lowered")
    )


def route_name() -> Column:
    """Return a routed question's ``kb`` for reporting, with null replaced by :data:`NO_ROUTE`."""
    return coalesce("kb", lit(NO_ROUTE))


def daily_route_counts(questions: DataFrame, rules: Rules = ROUTING_RULES) -> DataFrame:
    """Count questions by UTC date of ``asked_at`` and route. Supports batch and streaming DataFrames."""
    routed = route_by_keywords(questions, rules=rules)
    grouped = routed.groupBy(
        utc_date("asked_at").alias("day"), route_name().alias("kb")
    )
    return grouped.agg(count("*").alias("n_questions"))

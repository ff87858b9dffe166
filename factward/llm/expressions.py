"""Column expressions shared by the operators that stay inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    floor,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def record(**fields: Column) -> Column:
    return struct(*[value.alias(name) for name, value in fields.items()])


def all_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once.

    An expression named inside a lambda is otherwise computed again for every element of the array.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """The running sum, maximum or other associative fold of an array.

    The stride doubles with each pass, which takes n log n steps where appending to an array would take n².
    """

    def widen(folded: Column, stride: Column) -> Column:
        return transform(
            folded,
            lambda own, i: when(i < stride, own).otherwise(
                combine(folded[i - stride], own)
            ),
        )

    def scan(items: Column) -> Column:
        passes = sequence(lit(0), floor(log2(size(items) + 1)))
        return aggregate(
            transform(passes, lambda power: F.pow(2.0, power).cast("int")), items, widen
        )

    return let(values, scan)

"""Finding, describing and replacing stretches of a text with built-in functions.

Offsets count code points from 0, and a span's end is exclusive. The work stays close to linear in the length of
the text, however many spans it has.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    element_at,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    size,
    sort_array,
    split,
    transform,
    when,
    zip_with,
)

from factward.functions.text import contains_any
from factward.llm.expressions import all_matches, let, record, running


@dataclass(frozen=True)
class Detector:
    """The leftmost non-overlapping matches of a Java ``pattern``, less those that ``accept`` turns down.

    Every match contains one of the ``markers``, so texts without any are not searched.
    """

    kind: str
    pattern: str
    accept: Callable[[Column], Column] = isnotnull
    markers: Sequence[str] = ("",)


def find_match_spans(text: Column, pattern: str) -> Column:
    """``start``, ``end`` and ``value`` of each match of a pattern that never matches the empty string."""

    def span(value: Column, end: Column) -> Column:
        return record(start=end - length(value), end=end, value=value)

    def locate(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = running(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value)), add
        )
        return when(size(values) > 0, zip_with(values, ends, span)).otherwise(array())

    return let(all_matches(text, pattern), locate)


def detect_spans(text: Column, detectors: Sequence[Detector]) -> Column:
    """The spans ``(start, rank, end, kind, value)`` of all detectors, by start and then by the detector's rank."""

    def spans_of(rank: int, detector: Detector) -> Column:
        accepted = F.filter(
            find_match_spans(text, detector.pattern),
            lambda match: detector.accept(match.value),
        )
        spans = transform(
            accepted,
            lambda match: record(
                start=match.start,
                rank=lit(rank),
                end=match.end,
                kind=lit(detector.kind),
                value=match.value,
            ),
        )
        return when(contains_any(text, detector.markers), spans).otherwise(array())

    return sort_array(
        concat(*[spans_of(rank, detector) for rank, detector in enumerate(detectors)])
    )


def span_positions(spans: Column) -> Column:
    """Spans reduced to ``(kind, start, end)``, which can be published without giving their content away."""
    return transform(
        spans, lambda span: record(kind=span.kind, start=span.start, end=span.end)
    )


def format_spans(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def to_char_array(text: Column) -> Column:
    """A text as an array, in which an offset is reached at once; a string has to be walked from its start."""
    return split(text, "")


def slice_text(letters: Column, start: Column, end: Column) -> Column:
    """The text between two offsets of an array of :func:`characters`; empty if ``end`` comes first."""
    return array_join(F.slice(letters, start + 1, greatest(end - start, lit(0))), "")


def placeholder(span: Column) -> Column:
    return concat(lit("<"), span.kind, lit(">"))


def replace_spans(
    text: Column, spans: Column, filler: Callable[[Column], Column] = placeholder
) -> Column:
    """``text`` with ``filler(span)`` in place of each span. The spans are sorted by start and may overlap.

    A span that earlier ones cover completely gets no filler.
    """

    def rewrite(letters: Column, covered: Column) -> Column:
        def piece(span: Column, i: Column) -> Column:
            done = coalesce(get(covered, i - 1), lit(0))
            return when(
                span.end > done,
                concat(slice_text(letters, done, span.start), filler(span)),
            )

        rest = slice_text(letters, element_at(covered, -1), size(letters))
        return concat(array_join(transform(spans, piece), ""), rest)

    parts = record(letters=to_char_array(text), covered=running(spans.end, greatest))
    return when(
        size(spans) > 0, let(parts, lambda part: rewrite(part.letters, part.covered))
    ).otherwise(text)

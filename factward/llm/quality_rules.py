"""Heuristic quality rules, compiled from thresholds into a single projection with no shuffle or Python UDFs.

The signals follow those published with the Gopher corpus (Rae et al., 2021).
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    ltrim,
    regexp_count,
    rtrim,
    size,
    sort_array,
    split,
    substring,
    transform,
    try_divide,
    when,
)

from factward.llm.expressions import (
    WORD_PATTERN,
    all_matches,
    let,
    record,
    text_or_empty,
)
from factward.llm.frames import with_struct_fields

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a and are as at be by for from have in is it not of on that the this to was with
    als auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les pas pour que qui sur un une
    con del el es las lo los no para por se su una y
    """.split())

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 3

# Counts included in the output alongside the pass/fail result.
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Signals that rules can check, computed from a document's counts. A zero denominator gives null, which fails no rule.
SIGNALS: dict[str, Callable[[Column], Column]] = {
    "words": lambda counts: counts.n_words,
    "mean_word_length": lambda counts: try_divide(counts.word_chars, counts.n_words),
    "symbols_per_word": lambda counts: try_divide(counts.n_symbols, counts.n_words),
    "non_letter_share": lambda counts: try_divide(
        counts.n_non_letters, counts.word_chars
    ),
    "capital_share": lambda counts: try_divide(
        counts.n_capitals, counts.word_chars - counts.n_non_letters
    ),
    "stop_word_share": lambda counts: try_divide(counts.n_stop_words, counts.n_words),
    "repeated_word_share": lambda counts: try_divide(
        counts.n_repeat_words, counts.n_words
    ),
    "repeated_line_share": lambda counts: try_divide(
        counts.dup_line_chars, counts.line_chars
    ),
    "bullet_line_share": lambda counts: try_divide(
        counts.n_bullet_lines, counts.n_lines
    ),
    "ellipsis_line_share": lambda counts: try_divide(
        counts.n_ellipsis_lines, counts.n_lines
    ),
}


@dataclass(frozen=True)
class QualityRule:
    """A check that one of :data:`SIGNALS` is between ``least`` and ``most``, inclusive."""

    name: str
    signal: str
    least: float = float("-inf")
    most: float = float("inf")

    def __post_init__(self) -> None:
        if self.signal not in SIGNALS:
            raise ValueError(
                f"unknown signal {self.signal!r}; choose from {sorted(SIGNALS)}"
            )

    def is_broken(self, counts: Column) -> Column:
        return ~SIGNALS[self.signal](counts).between(self.least, self.most)


# These two rules apply to any language and any type of text.
BASE_RULES = (
    QualityRule("too_short", "words", least=50),
    QualityRule("repeated_phrases", "repeated_word_share", most=0.5),
)
PROSE_RULES = (
    *BASE_RULES,
    QualityRule("odd_word_length", "mean_word_length", least=2, most=12),
    QualityRule("symbols", "symbols_per_word", most=0.1),
    QualityRule("few_letters", "non_letter_share", most=0.4),
    QualityRule("shouting", "capital_share", most=0.5),
    QualityRule("few_stop_words", "stop_word_share", least=0.02),
    QualityRule("repeated_lines", "repeated_line_share", most=0.3),
    QualityRule("bullet_list", "bullet_line_share", most=0.9),
    QualityRule("teasers", "ellipsis_line_share", most=0.3),
)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``docs`` with text counts, the names of any ``broken_rules``, and a ``kept`` flag set if all rules pass.

    ``n_words``         word count; null text is treated as empty, so all its counts are 0
    ``word_chars``      code points in words
    ``n_symbols``       characters matching :data:`SYMBOL_PATTERN`
    ``n_dup_lines``     non-blank lines that duplicate an earlier line
    ``n_repeat_words``  words covered by a repeated trigram, including its first occurrence

    Only ``text`` is read, so duplicate rows get identical results and empty input gives empty output. Existing
    columns with these names are overwritten. For languages not covered by :data:`STOP_WORDS`, pass lowercase
    ``stop_words``.
    """
    return with_struct_fields(docs, _build_assessment(rules, stop_words))


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = PROSE_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, without adding columns."""
    return docs.filter(_build_assessment(rules, stop_words).kept)


def _build_assessment(
    rules: Sequence[QualityRule], stop_words: Collection[str]
) -> Column:
    def evaluate_rules(counts: Column) -> Column:
        count_fields = {name: counts[name].cast("long") for name in COUNT_COLUMNS}
        rule_results = array(
            *[when(rule.is_broken(counts), rule.name) for rule in rules]
        ).cast("array<string>")
        failed_rules = array_compact(rule_results)
        return record(
            **count_fields, broken_rules=failed_rules, kept=size(failed_rules) == 0
        )

    text = text_or_empty()
    tokenized = record(
        words=all_matches(text, WORD_PATTERN),
        lines=F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    return let(
        let(
            tokenized,
            lambda fields: _compute_text_counts(
                text, fields.words, fields.lines, stop_words
            ),
        ),
        evaluate_rules,
    )


def _compute_text_counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    def count_if(items: Column, predicate: Callable[[Column], Column]) -> Column:
        return size(F.filter(items, predicate))

    def count_chars(items: Column) -> Column:
        return length(array_join(items, ""))

    stop_word_variants = sorted(
        {
            to_case(word)
            for word in stop_words
            for to_case in (str.lower, str.capitalize, str.upper)
        }
    )
    return record(
        n_words=size(words),
        word_chars=count_chars(words),
        n_stop_words=count_if(words, lambda word: word.isin(stop_word_variants)),
        n_repeat_words=_count_repeated_words(words),
        n_symbols=regexp_count(text, lit(SYMBOL_PATTERN)),
        n_capitals=regexp_count(text, lit(r"\p{Lu}")),
        n_non_letters=regexp_count(text, lit(r"[^\p{L}\p{M}\s]")),
        n_lines=size(lines),
        line_chars=count_chars(lines),
        n_dup_lines=size(lines) - size(array_distinct(lines)),
        dup_line_chars=count_chars(lines) - count_chars(array_distinct(lines)),
        n_bullet_lines=count_if(
            lines, lambda line: substring(ltrim(line), 1, 2).isin("- ", "* ", "• ")
        ),
        n_ellipsis_lines=count_if(
            lines, lambda line: rtrim(line).endswith("...") | rtrim(line).endswith("…")
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated n-grams. Sorting makes duplicates adjacent, so only neighbors are compared."""

    def build_ngram(_: Column, start: Column) -> Column:
        return record(
            phrase=concat_ws(" ", *[words[start + i] for i in range(WINDOW_WORDS)]),
            start=start,
        )

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (get(sorted_ngrams, i - 1).phrase == ngram.phrase) | (
                get(sorted_ngrams, i + 1).phrase == ngram.phrase
            )

        def get_positions(ngram: Column) -> Column:
            return array(*[ngram.start + i for i in range(WINDOW_WORDS)])

        return size(
            array_distinct(
                flatten(transform(F.filter(sorted_ngrams, is_duplicate), get_positions))
            )
        )

    start_words = F.slice(words, 1, greatest(size(words) - (WINDOW_WORDS - 1), lit(0)))
    return let(sort_array(transform(start_words, build_ngram)), count_covered_words)

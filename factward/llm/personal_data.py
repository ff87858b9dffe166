"""Information-theoretic sanitisation of personal data, with built-in functions only.

Patterns find the protected entities: email addresses, IP addresses, card numbers and phone numbers. Masking them
is not enough when a nickname or street that always comes with one still gives it away. Following Sánchez and
Batet (2016), the share of an entity's information that a term discloses is

    PMI(entity; term) / IC(entity)  =  log(p(entity | term) / p(entity)) / -log p(entity)

with probabilities counted over the documents of the corpus. It is 1 if the term never occurs without the entity.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_prepend,
    array_union,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    forall,
    greatest,
    length,
    lit,
    log,
    lower,
    map_from_entries,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from factward.llm.expressions import all_matches, let, record, running, text_or_empty
from factward.llm.frames import (
    hint_shuffle_hash,
    join_document_results,
    document_key,
    materialize_result,
)
from factward.llm.spans import (
    Detector,
    to_char_array,
    detect_spans,
    find_match_spans,
    placeholder,
    span_positions,
    replace_spans,
)
from factward.operators.joins import skew_safe_join
from factward.workspace import materialize

_TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"
TERM_PATTERN = f"{_TERM_CHARACTER}{{3,}}+"
TERM_KIND = "term"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda part: coalesce(part.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_value(digit: Column, place: Column) -> Column:
        doubled = digit.cast("int") * (1 + place % 2)
        return when(doubled > 9, doubled - 9).otherwise(doubled)

    digits = _extract_digits(value)
    checksum = aggregate(
        transform(to_char_array(reverse(digits)), luhn_value),
        lit(0),
        lambda a, b: a + b,
    )
    return when(length(digits).between(14, 19), checksum % 10 == 0).otherwise(False)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


# The look-behinds and possessive repeats change no match. They keep a very long run of letters or digits from
# taking quadratic time or overflowing the stack.
_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
PII_DETECTORS = (
    Detector("email", _EMAIL_PATTERN, markers=["@"]),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    Detector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number, markers=["+"]),
)


def first_letters(term: Column) -> Column:
    """The generalisation that needs no taxonomy: ``90210`` becomes ``90*`` and ``miller`` becomes ``mi*``."""
    return concat(substring(term, 1, 2), lit("*"))


@dataclass(frozen=True)
class SanitizationPolicy:
    """What is protected, and how much a term may tell about it.

    ``max_disclosure``  a term that discloses more than this share of some entity has to go
    ``min_texts``       different texts in which term and entity must meet; one meeting is no evidence
    ``generalize``      the broader form of a lower-case term, or null if it has none
    """

    detectors: Sequence[Detector] = PII_DETECTORS
    max_disclosure: float = 0.95
    min_texts: int = 2
    generalize: Callable[[Column], Column] = first_letters


def sanitize(
    docs: DataFrame, policy: SanitizationPolicy = SanitizationPolicy()
) -> DataFrame:
    """``docs`` with its personal ``spans`` as ``(kind, start, end)``, and the ``sanitized`` text.

    An entity becomes ``<kind>``. A revealing term, of kind ``term``, is generalised or removed in every document,
    including those that do not name the entity. Spans are ordered by start, then by detector.

    A null text has no spans and stays null. Repeated rows get equal results; they count towards the probabilities
    but are one text as evidence. Ids may be null, an empty table stays empty, and input columns named ``spans`` or
    ``sanitized`` are replaced.
    """

    def terms_by_document() -> DataFrame:
        present = docs.select(
            document_key().alias("key"),
            explode(_extract_terms(text_or_empty())).alias("term"),
        )
        risky = materialize(
            revealing_terms(docs, policy).select("term", "replacement"),
            "revealing-terms",
        )
        pairs = collect_set(struct("term", "replacement"))
        return (
            present.join(risky, "term")
            .groupBy("key")
            .agg(map_from_entries(pairs).alias("replacements"))
        )

    def rewritten(spans: Column) -> Column:
        return record(
            spans=span_positions(spans),
            sanitized=replace_spans(col("text"), spans, lambda span: span.value),
        )

    found = materialize_result(docs.sparkSession, "document-terms", terms_by_document)
    return join_document_results(
        docs,
        found,
        lambda own: let(_spans_to_replace(own.replacements, policy), rewritten),
    )


def revealing_terms(
    docs: DataFrame, policy: SanitizationPolicy = SanitizationPolicy()
) -> DataFrame:
    """Each ``term`` that tells too much, with its greatest ``disclosure`` and its ``replacement``.

    The replacement is the term's broader form if that passes the same test, and otherwise the empty string.
    An entity that every document names carries no information, so nothing reveals it.
    """
    risky = materialize(
        _compute_disclosure_scores(docs, policy).filter(
            col("disclosure") > policy.max_disclosure
        ),
        "disclosures",
    )
    unsafe = risky.select(col("term").alias("broader"), lit("").alias("removed"))
    generalized = risky.withColumn("broader", policy.generalize(col("term"))).join(
        unsafe, "broader", "left"
    )
    return generalized.select(
        "term",
        "disclosure",
        coalesce("removed", "broader", lit("")).alias("replacement"),
    )


def _extract_terms(text: Column) -> Column:
    return array_distinct(
        transform(
            array_distinct(all_matches(text, TERM_PATTERN)), lambda term: lower(term)
        )
    )


def _extract_terms_with_generalizations(
    text: Column, policy: SanitizationPolicy
) -> Column:
    def widened(terms: Column) -> Column:
        return array_union(
            terms, array_compact(transform(terms, lambda term: policy.generalize(term)))
        )

    return let(_extract_terms(text), widened)


def _find_texts_with_entities(docs: DataFrame, policy: SanitizationPolicy) -> DataFrame:
    """Each different ``text`` that names ``entities``, with the number of ``rows`` that hold it."""

    def entity(span: Column) -> Column:
        # A number is the same entity however its digits are grouped.
        spelling = when(
            span.value.rlike(r"^[0-9\x20-]++$|^\+[0-9\x20().-]++$"),
            _extract_digits(span.value),
        )
        return xxhash64(span.kind, spelling.otherwise(lower(span.value)))

    entities = array_distinct(
        transform(detect_spans(text_or_empty(), policy.detectors), entity)
    )
    per_row = docs.select("text", explode(array(entities)).alias("entities")).filter(
        size("entities") > 0
    )
    texts = per_row.groupBy("text", "entities").agg(count("*").alias("rows"))
    return texts.withColumn("text_hash", xxhash64("text"))


def _find_frequent_entity_mentions(
    texts: DataFrame, policy: SanitizationPolicy
) -> DataFrame:
    """One row per text and ``entity`` that enough texts name, with the number of documents ``with_entity``.

    Entities of the very same texts are disclosed alike, so one stands for all. A long list of addresses is then
    not paired address by address with all its terms.
    """
    mentions = texts.select("text_hash", "rows", explode("entities").alias("entity"))
    counted = mentions.groupBy("entity").agg(
        F.sum("rows").alias("with_entity"),
        count("*").alias("texts"),
        bit_xor("text_hash").alias("texts_hash"),
    )
    alike = counted.filter(col("texts") >= policy.min_texts).groupBy(
        "with_entity", "texts", "texts_hash"
    )
    return skew_safe_join(
        mentions,
        alike.agg(F.min("entity").alias("entity")).drop("texts", "texts_hash"),
        "entity",
    )


def _compute_disclosure_scores(
    docs: DataFrame, policy: SanitizationPolicy
) -> DataFrame:
    """The greatest share of any entity's information that each term or broader form discloses.

    All counts are of whole documents. A term meets an entity in ``with_entity`` of them at most, so it cannot exceed
    a share s if it is in more than with_entity^s * documents^(1 - s). Such pairs are never counted.
    """
    n_documents = lit(docs.count())
    share = policy.max_disclosure
    ceiling = ceil(
        col("with_entity") * F.pow(n_documents / col("with_entity"), 1 - share)
    )
    rare_enough = col("with_term") <= col("ceiling")
    term = explode(_extract_terms_with_generalizations(text_or_empty(), policy)).alias(
        "term"
    )

    texts = materialize(_find_texts_with_entities(docs, policy), "mentioning-texts")
    mentions = materialize(
        _find_frequent_entity_mentions(texts, policy).withColumn("ceiling", ceiling),
        "mentions",
    )
    ceilings = mentions.groupBy("text_hash").agg(F.max("ceiling").alias("ceiling"))
    present = texts.join(hint_shuffle_hash(ceilings), "text_hash").select(
        "text_hash", "ceiling", term
    )
    with_term = docs.select(term).groupBy("term").agg(count("*").alias("with_term"))
    recurring = with_term.filter(col("with_term") >= policy.min_texts)
    candidates = (
        skew_safe_join(present, hint_shuffle_hash(recurring), "term")
        .filter(rare_enough)
        .drop("ceiling")
    )
    together = (
        skew_safe_join(candidates, hint_shuffle_hash(mentions), "text_hash")
        .filter(rare_enough)
        .groupBy("entity", "with_entity", "term", "with_term")
        .agg(F.sum("rows").alias("with_both"), count("*").alias("texts"))
        .filter(col("texts") >= policy.min_texts)
    )
    information = log(n_documents / col("with_entity"))
    mutual = information + log(col("with_both") / col("with_term"))
    return together.groupBy("term").agg(
        F.max(try_divide(mutual, information)).alias("disclosure")
    )


def _spans_to_replace(replacements: Column, policy: SanitizationPolicy) -> Column:
    """A text's entities and the revealing terms outside them, each with its replacement as its ``value``."""
    text = text_or_empty()
    term_rank = len(policy.detectors)

    def term_span(match: Column) -> Column:
        replacement = try_element_at(replacements, lower(match.value))
        return record(
            start=match.start,
            rank=lit(term_rank),
            end=match.end,
            kind=lit(TERM_KIND),
            value=replacement,
        )

    def without_covered_terms(spans: Column) -> Column:
        def uncovered(reached: Column) -> Column:
            return F.filter(
                spans, lambda span, i: (span.rank < term_rank) | (span.end > reached[i])
            )

        return let(running(array_prepend(spans.end, 0), greatest), uncovered)

    def with_terms(entities: Column) -> Column:
        terms = F.filter(
            transform(find_match_spans(text, TERM_PATTERN), term_span),
            lambda span: span.value.isNotNull(),
        )
        merged = let(sort_array(concat(entities, terms)), without_covered_terms)
        return when(replacements.isNull(), entities).otherwise(merged)

    masked = transform(
        detect_spans(text, policy.detectors),
        lambda span: span.withField("value", placeholder(span)),
    )
    return let(masked, with_terms)

"""Exact lookups for typed questions that mention a record or patient, which vector search usually misses.

Each question is parsed into a request (``kind`` and ``subject``) using built-in functions and one equi-join on
patient names. Questions are deduplicated, so each distinct text is parsed only once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    left,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
)

from factward.functions.text import unicode_lower
from factward.hospital import ID_DIGITS, RECORD_TABLES, ROUTING_RULES
from factward.operators.cases import Tables
from factward.operators.facts import record_facts
from factward.operators.frames import union_by_name
from factward.operators.joins import skew_safe_left_join
from factward.operators.relevance import (
    REQUEST_COLUMNS,
    full_name,
    find_records_for_requests,
    zero_pad,
)
from factward.operators.routing import Rules, route_by_keywords
from factward.operators.search.routed import TEXT_KEY, with_text_key
from factward.workspace import materialize

# Matches a record reference: either an id, or a record type followed by a number.
_RECORD_ID_PATTERN = (
    r"(?:^| )((?:[abt]|appointment |billing record |treatment id )[0-9]+)(?: |$)"
)


def _extract_words(column: str) -> Column:
    return regexp_extract_all(unicode_lower(column), lit(r"[\p{L}0-9]+"), 0)


def parse_questions(
    questions: DataFrame, patients: DataFrame, rules: Rules = ROUTING_RULES
) -> DataFrame:
    """Add each ``question``'s request ``kind`` and ``subject``, or nulls if it mentions no record or patient.

    The subject is the leftmost record id, whether or not that record exists. Otherwise it is the leftmost patient
    name, with ties broken by highest word count, then by code point order. Case and punctuation are ignored.
    """
    keyed = with_text_key(questions)
    routed = route_by_keywords(
        keyed.select(TEXT_KEY, "question").dropna().distinct(), rules=rules
    )
    words = col("words")
    mention = nullif(
        regexp_extract(array_join(words, " "), _RECORD_ID_PATTERN, 1), lit("")
    )
    record_id = concat(
        left(mention, lit(1)), zero_pad(regexp_extract(mention, "[0-9]+", 0), ID_DIGITS)
    )
    tokenized = routed.select(TEXT_KEY, "kb", _extract_words("question").alias("words"))
    parsed = materialize(
        tokenized.withColumn(
            "record", when(mention.contains(" "), record_id).otherwise(mention)
        ),
        "wordings",
    )

    with_names = parsed.join(
        _match_patient_names(parsed.filter("record IS NULL"), patients),
        TEXT_KEY,
        "left",
    )
    requests = with_names.select(
        TEXT_KEY,
        _request_kind().alias("kind"),
        coalesce("record", "name").alias("subject"),
    )
    return keyed.join(materialize(requests, "requests"), TEXT_KEY, "left").drop(
        TEXT_KEY
    )


def _match_patient_names(questions: DataFrame, patients: DataFrame) -> DataFrame:
    """Return the best-matching patient ``name`` per question by joining on word n-grams of every name length."""
    first = _extract_words("patient_first_name")
    last = _extract_words("patient_last_name")
    named_patients = patients.filter((size(first) > 0) & (size(last) > 0))
    names = named_patients.groupBy(concat(first, last).alias("phrase")).agg(
        F.min(full_name()).alias("name")
    )
    names = materialize(names, "names")
    name_lengths = names.select(collect_set(size("phrase"))).scalar()
    words, length = col("words"), col("length")
    exploded = questions.withColumn("length", name_lengths).withColumn(
        "length", explode(length)
    )
    eligible = exploded.filter(length <= size(words))
    ngrams = transform(
        sequence(lit(1), size(words) - length + 1),
        lambda start: F.slice(words, start, length),
    )
    candidates = eligible.select(
        TEXT_KEY, length, posexplode(ngrams).alias("start", "phrase")
    )
    best_match = F.min(struct("start", -length, "name"))["name"].alias("name")
    return candidates.join(names, "phrase").groupBy(TEXT_KEY).agg(best_match)


def _request_kind() -> Column:
    def contains_any(*keywords: str) -> Column:
        return arrays_overlap("words", lit(list(keywords)))

    prefix = left("record", lit(1))
    kb = col("kb")
    return (
        when(prefix == "b", "bill_amount")
        .when(prefix == "t", "treatment_type")
        .when(
            prefix == "a",
            when(contains_any("doctor", "who"), "appointment_doctor").otherwise(
                "appointment_treatment"
            ),
        )
        .when(col("name").isNull(), None)
        .when(
            kb == "appointments",
            when(contains_any("next"), "next_appointment").otherwise(
                "patient_appointments"
            ),
        )
        .when(kb == "treatments", "treatment_count")
        .when(kb == "billing", "patient_bills")
        .otherwise("patient_id")
    )


def answer_typed_questions(
    questions: DataFrame, tables: Tables, rules: Rules = ROUTING_RULES
) -> DataFrame:
    """Look up each ``question``'s records as ``kb, fact_id, fact``. "Next" means after its ``as_of`` date.

    Also adds the request's ``kind`` and ``subject``. Patients who share a name get separate results, each with its
    own ``patient_id`` and ``n_records``. A question or matched patient without records keeps one row, with
    ``n_records`` set to 0.
    """
    requests = materialize(
        parse_questions(questions, tables["patients"], rules), "asked"
    )
    # Only next_appointment depends on the date, so the other kinds share one lookup across all dates.
    requests = requests.withColumn(
        "after", when(col("kind") == "next_appointment", col("as_of"))
    )
    records = materialize(find_records_for_requests(requests, tables), "records")

    def build_facts(name: str) -> DataFrame:
        table = RECORD_TABLES[name]
        matched_ids = records.filter(col("kb") == name).select(
            col("fact_id").alias(table.id_column)
        )
        return record_facts(
            tables[name].join(matched_ids, table.id_column, "left_semi"), table
        )

    keyed = records.withColumn("answer", struct("request", "patient_id"))
    record_counts = materialize(
        keyed.groupBy("answer").agg(count("fact_id").alias("n_records")), "sizes"
    )
    answers = keyed.join(
        union_by_name(map(build_facts, RECORD_TABLES)).distinct(),
        ["kb", "fact_id"],
        "left",
    )
    answers = answers.join(record_counts, "answer").filter(
        "fact_id IS NOT NULL OR n_records = 0"
    )
    answers = materialize(answers.drop("answer"), "answers")
    joined = skew_safe_left_join(
        requests.withColumn("request", struct(*REQUEST_COLUMNS)), answers, "request"
    )
    answer_columns = [
        "kind",
        "subject",
        "patient_id",
        "kb",
        "fact_id",
        "fact",
        "n_records",
    ]
    return joined.fillna(0, ["n_records"]).select(*questions.columns, *answer_columns)

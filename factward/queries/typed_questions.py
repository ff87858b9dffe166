"""Parse free-text questions into structured requests and answer them by exact record lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from factward.functions.times import utc_date
from factward.hospital import RECORD_TABLES
from factward.operators import typed_questions
from factward.operators.frames import union_by_name
from factward.queries.evaluation import EVALUATION_DAY, RECORDS_SQL
from factward.queries.facts import facts_sql
from factward.queries.inputs import (
    WITH_CURATED,
    read_all_standardized,
    read_raw,
    read_standardized,
)
from factward.queries.retrieval import route_sql


def _all_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Union the logged, evaluation and example questions, each with its as-of date."""
    columns_by_source = {
        "questions": ("id", "question", utc_date("asked_at")),
        "eval_questions": ("id", "question", lit(EVALUATION_DAY)),
        "domain_examples": ("example_id", "text", lit(EVALUATION_DAY)),
    }
    return union_by_name(
        read_raw(spark, folder, name)
        .select(lit(name), *columns)
        .toDF("source", "id", "question", "as_of")
        for name, columns in columns_by_source.items()
    )


def parse_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each question's request kind and the record or patient it refers to."""
    parsed = typed_questions.parse_questions(
        _all_questions(spark, folder), read_standardized(spark, folder, "patients")
    )
    return parsed.drop("question", "as_of")


def _normalize_words_sql(text: str) -> str:
    return rf"' ' || array_to_string(regexp_extract_all(lower({text}), '[\p{{L}}0-9]+'), ' ') || ' '"


_WITH_REQUESTS = rf"""{WITH_CURATED},
typed AS (
    SELECT 'questions' AS source, id, question, CAST(make_timestamp(epoch_us(asked_at)) AS DATE) AS as_of FROM questions
    UNION ALL SELECT 'eval_questions', id, question, DATE '{EVALUATION_DAY}' FROM eval_questions
    UNION ALL SELECT 'domain_examples', example_id, text, DATE '{EVALUATION_DAY}' FROM domain_examples
),
full_names AS (
    SELECT DISTINCT patient_first_name || ' ' || patient_last_name AS name, {_normalize_words_sql("name")} AS phrase
    FROM curated_patients
    WHERE regexp_matches(patient_first_name, '[\p{{L}}0-9]') AND regexp_matches(patient_last_name, '[\p{{L}}0-9]')
),
wordings AS (
    SELECT question, {route_sql("question")} AS kb, {_normalize_words_sql("question")} AS words,
        regexp_extract(words, ' ([abt]|appointment |billing record |treatment id )([0-9]+) ', ['lead', 'digits']) AS m
    FROM (SELECT DISTINCT question FROM typed)
),
mentioned AS (
    SELECT question, first(name ORDER BY instr(words, phrase), -len(string_split(phrase, ' ')), name) AS name
    FROM wordings JOIN full_names ON contains(words, phrase) GROUP BY question
),
requests AS (
    SELECT source, id, as_of,
        CASE WHEN m.lead[1] = 'b' THEN 'bill_amount' WHEN m.lead[1] = 't' THEN 'treatment_type'
             WHEN m.lead[1] = 'a' AND regexp_matches(words, ' (doctor|who) ') THEN 'appointment_doctor'
             WHEN m.lead[1] = 'a' THEN 'appointment_treatment' WHEN name IS NULL THEN NULL
             WHEN kb = 'appointments' THEN if(contains(words, ' next '), 'next_appointment', 'patient_appointments')
             WHEN kb = 'treatments' THEN 'treatment_count' WHEN kb = 'billing' THEN 'patient_bills'
             ELSE 'patient_id' END AS kind,
        CASE WHEN length(m.lead) = 1 THEN m.lead || m.digits
             WHEN length(m.lead) > 1 THEN m.lead[1] || repeat('0', 6 - length(m.digits)) || m.digits
             ELSE name END AS subject
    FROM typed LEFT JOIN wordings USING (question) LEFT JOIN mentioned USING (question)
)"""

PARSE_QUESTIONS_SQL = f"{_WITH_REQUESTS} SELECT source, id, kind, subject FROM requests"


def answer_typed_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fact sentences and count of the records that match each question."""
    answers = typed_questions.answer_typed_questions(
        _all_questions(spark, folder), read_all_standardized(spark, folder)
    )
    return answers.drop("question", "as_of")


_FACTS_SQL = " UNION ".join(
    facts_sql(
        name, f"(SELECT * FROM curated_{name} WHERE {table.id_column} IS NOT NULL)"
    )
    for name, table in RECORD_TABLES.items()
)

ANSWER_TYPED_QUESTIONS_SQL = f"""{_WITH_REQUESTS},
expected AS (SELECT source || id AS id, kind, subject, as_of FROM requests),
{RECORDS_SQL},
bearers AS (SELECT * FROM named WHERE kind NOT LIKE 'appointment%' AND kind NOT IN ('bill_amount', 'treatment_type')),
listed AS (
    SELECT source, requests.id, requests.kind, subject, bearers.patient_id, kb, fact_id,
           count(fact_id) OVER (PARTITION BY source, requests.id, bearers.patient_id) AS n_records
    FROM requests LEFT JOIN bearers ON bearers.id = source || requests.id
    LEFT JOIN relevant ON relevant.id = source || requests.id
        AND relevant.patient_id IS NOT DISTINCT FROM bearers.patient_id
)
SELECT source, id, kind, subject, patient_id, kb, fact_id, fact, n_records
FROM listed LEFT JOIN ({_FACTS_SQL}) USING (kb, fact_id)"""

"""Evaluation metrics for the router, the domain classifier and retrieval."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from factward.hospital import KB_BY_KIND
from factward.operators import domain, metrics, relevance
from factward.operators.routing import route_by_keywords
from factward.queries.answering import train_and_reload_classifier
from factward.queries.inputs import (
    WITH_CURATED,
    read_all_standardized,
    clock_time_sql,
    read_raw,
)
from factward.queries.retrieval import WITH_HITS, route_sql, routed_knn_join
from factward.session import run_concurrently

# As-of date for the evaluation questions: "next appointment" means the first one after this date.
EVALUATION_DAY = date(2025, 1, 1)
CUTOFFS = (1, 2, 3)


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the classifier's baseline, which labels an example as domain if it contains a routing keyword."""
    examples = read_raw(spark, folder, "domain_examples").filter(
        "category IN ('domain', 'general')"
    )
    predictions = route_by_keywords(examples, "text").selectExpr(
        "category = 'domain' AS label", "kb IS NOT NULL AS routed"
    )
    return metrics.classification_metrics(predictions, "label", "routed")


CLASSIFICATION_METRICS_SQL = f"""
WITH judged AS (
    SELECT category = 'domain' AS actual, {route_sql("text")} IS NOT NULL AS predicted
    FROM domain_examples WHERE category IN ('domain', 'general')
),
counts AS (
    SELECT count(*) AS n, count(*) FILTER (actual AND predicted) AS tp,
           count(*) FILTER (predicted AND NOT actual) AS fp, count(*) FILTER (actual AND NOT predicted) AS fn,
           count(*) FILTER (NOT actual AND NOT predicted) AS tn
    FROM judged
)
SELECT *, tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1, (tp + tn) / greatest(n, 1) AS accuracy
FROM counts"""


def _scored_questions(spark: SparkSession, folder: str) -> DataFrame:
    labelled_questions = domain.with_manual_label(
        read_raw(spark, folder, "eval_questions")
    )
    return domain.score_domain(
        labelled_questions, train_and_reload_classifier(spark, folder)
    )


def evaluate_domain_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the trained classifier's precision, recall, F1 and accuracy on the hand-labelled questions."""
    metrics_df = metrics.classification_metrics(
        _scored_questions(spark, folder), "label", "is_domain"
    )
    return metrics_df.selectExpr("n", "tp + fn AS n_domain", *metrics_df.columns[1:])


def domain_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the classifier's precision-recall trade-off at thresholds from 10% to 90%."""
    return metrics.threshold_sweep(
        _scored_questions(spark, folder), "label", "p_domain"
    )


def routing_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Build the confusion matrix of expected versus routed knowledge bases for the evaluation questions."""
    return relevance.routing_confusion(read_raw(spark, folder, "eval_questions"))


ROUTING_CONFUSION_SQL = f"""
SELECT coalesce(MAP {KB_BY_KIND}[regexp_extract(lower(trim(expected_fact, ' ')), '^([^:]*):', 1)], 'none')
           AS needed_kb,
       coalesce({route_sql("question")}, 'none') AS routed_kb, count(*) AS n_questions
FROM eval_questions GROUP BY ALL"""


def relevance_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ground-truth facts for each evaluation question."""
    questions = read_raw(spark, folder, "eval_questions")
    return relevance.relevance_labels(
        questions, read_all_standardized(spark, folder), EVALUATION_DAY
    )


# Defines the CTEs `named` (patients matched by name) and `relevant` (ground-truth facts).
# Requires a relation `expected` with columns (id, kind, subject, as_of).
RECORDS_SQL = f"""
named AS (
    SELECT DISTINCT id, kind, as_of, patient_id
    FROM expected JOIN curated_patients ON subject = patient_first_name || ' ' || patient_last_name
    WHERE patient_id IS NOT NULL
),
answers AS (
    SELECT id, kind, patient_id, 'patients' AS kb, patient_id AS fact_id FROM named WHERE kind = 'patient_id'
    UNION SELECT id, kind, patient_id, 'appointments', appointment_id
        FROM named JOIN curated_appointments USING (patient_id) WHERE kind = 'patient_appointments'
    UNION SELECT id, kind, patient_id, 'billing', bill_id FROM named JOIN curated_billing USING (patient_id)
        WHERE kind = 'patient_bills'
    UNION SELECT id, kind, patient_id, 'treatments', treatment_id
        FROM named JOIN curated_appointments USING (patient_id)
        JOIN curated_treatments USING (appointment_id) WHERE kind = 'treatment_count'
    UNION SELECT id, kind, patient_id, 'appointments', first(appointment_id ORDER BY
            appointment_date, {clock_time_sql("appointment_time")} NULLS LAST, appointment_id NULLS LAST)
        FROM named JOIN curated_appointments USING (patient_id)
        WHERE kind = 'next_appointment' AND appointment_date > as_of GROUP BY id, kind, patient_id
    UNION SELECT id, kind, NULL, 'billing', bill_id FROM expected JOIN curated_billing ON bill_id = subject
        WHERE kind = 'bill_amount'
    UNION SELECT id, kind, NULL, 'treatments', treatment_id FROM expected
        JOIN curated_treatments ON treatment_id = subject WHERE kind = 'treatment_type'
    UNION SELECT id, kind, NULL, 'treatments', treatment_id FROM expected
        JOIN curated_treatments ON appointment_id = subject WHERE kind = 'appointment_treatment'
    UNION SELECT id, kind, NULL, 'doctors', doctor_id FROM expected
        JOIN curated_appointments ON appointment_id = subject
        JOIN curated_doctors USING (doctor_id) WHERE kind = 'appointment_doctor'
),
relevant AS (SELECT * FROM answers WHERE fact_id IS NOT NULL)"""

_RELEVANT_CTES = f"""
expected AS (
    SELECT id, label[:instr(label, ':') - 1] AS kind, label[instr(label, ':') + 1:] AS subject,
           DATE '{EVALUATION_DAY}' AS as_of
    FROM (SELECT id, lower(trim(expected_fact, ' ')) AS label FROM eval_questions) WHERE contains(label, ':')
), {RECORDS_SQL}"""

RELEVANCE_LABELS_SQL = (
    f"{WITH_CURATED}, {_RELEVANT_CTES} SELECT DISTINCT id, kb, fact_id FROM relevant"
)


def _hits_and_labels(spark: SparkSession, folder: str) -> list[DataFrame]:
    return run_concurrently(
        spark,
        lambda: routed_knn_join(spark, folder),
        lambda: relevance_labels(spark, folder),
    )


def evaluate_retrieval(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hit rate, precision, recall and MRR at k = 1 to 3 for routed search on the evaluation questions."""
    return metrics.retrieval_metrics(*_hits_and_labels(spark, folder), CUTOFFS)


def retrieval_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Break down the :func:`evaluate_retrieval` metrics by question kind to show where retrieval fails."""
    hits, labels = _hits_and_labels(spark, folder)
    question_kinds = relevance.with_parsed_label(
        read_raw(spark, folder, "eval_questions")
    ).select("id", "kind")
    return metrics.retrieval_metrics(
        hits, labels.join(question_kinds, "id"), CUTOFFS, by=["kind"]
    )


_WITH_SCORES = f"""{WITH_HITS}, {_RELEVANT_CTES},
scores AS (
    SELECT id, kind, k, count(DISTINCT fact_id) AS n_relevant,
           count(DISTINCT fact_id) FILTER (rank <= k) AS found, min(rank) FILTER (rank <= k) AS first_rank
    FROM (SELECT *, unnest({list(CUTOFFS)}) AS k FROM relevant) LEFT JOIN hits USING (id, kb, fact_id) GROUP BY ALL
)"""
_METRICS_SQL = """count(id) AS n_questions, coalesce(avg(sign(found)), 0) AS hit_rate,
       coalesce(avg(found / k), 0) AS precision, coalesce(avg(found / n_relevant), 0) AS recall,
       avg(coalesce(1 / first_rank, 0)) AS mrr"""

EVALUATE_RETRIEVAL_SQL = f"""{_WITH_SCORES}
SELECT k, {_METRICS_SQL} FROM (SELECT unnest({list(CUTOFFS)}) AS k) LEFT JOIN scores USING (k) GROUP BY k"""

RETRIEVAL_METRICS_SQL = (
    f"{_WITH_SCORES} SELECT kind, k, {_METRICS_SQL} FROM scores GROUP BY kind, k"
)

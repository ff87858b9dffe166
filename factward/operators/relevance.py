"""The records that really answer a request, and the requests that evaluation labels stand for.

A request has a ``kind``, a ``subject`` (a record's id or a patient's full name) and the day ``after`` which the
next appointment is wanted.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    get,
    greatest,
    inline,
    length,
    lit,
    lpad,
    map_from_arrays,
    replace,
    size,
    split,
    struct,
    substr,
    try_element_at,
    when,
)

from factward.functions.text import normalized
from factward.hospital import (
    KB_BY_KIND,
    ID_DIGITS,
    ID_PREFIX_BY_KIND,
    LABEL_PREFIXES,
    ROUTING_RULES,
)
from factward.operators.cases import Tables
from factward.operators.frames import union_by_name
from factward.operators.lookups import first_appointment_after
from factward.operators.routing import NO_ROUTE, Rules, route_by_keywords, route_name
from factward.workspace import materialize

log = logging.getLogger(__name__)

REQUEST_COLUMNS = ("kind", "subject", "after")

# What a label says when its question expects no record.
NO_LABEL = ("", "n/a")


def full_name() -> Column:
    return concat("patient_first_name", lit(" "), "patient_last_name")


def zero_pad(digits: Column, width: int) -> Column:
    return lpad(digits, greatest(length(digits), lit(width)), "0")


def _lookup_by_kind(values: Mapping[str, str]) -> Column:
    """The value for a row's ``kind``; null for an unknown kind."""
    return try_element_at(
        map_from_arrays(lit(list(values)), lit(list(values.values()))), "kind"
    )


def with_parsed_label(
    questions: DataFrame,
    prefixes: Mapping[str, str] | None = None,
    label: str = "expected_fact",
) -> DataFrame:
    """Add the ``kind`` and ``subject`` that a label stands for, or nulls if it cannot be read.

    A label is written KIND:SUBJECT. With ``prefixes`` it is one of those, which tells its kind, and then a name with
    underscores for spaces or a record's number.
    """
    written = normalized(label)
    if prefixes is None:
        parts = split(written, ":", 2)
        return questions.withColumns(
            {"kind": when(size(parts) == 2, parts[0]), "subject": get(parts, 1)}
        )
    readings = [
        when(
            written.startswith(prefix),
            array(lit(prefixes[prefix]), substr(written, lit(len(prefix) + 1))),
        )
        for prefix in sorted(prefixes, key=len, reverse=True)
    ]
    reading = coalesce(*readings, lit(None).cast("array<string>"))
    read = questions.withColumns(
        {"kind": reading[0], "subject": replace(reading[1], lit("_"), lit(" "))}
    )
    rest = col("subject")
    record = when(
        rest.rlike(r"\A[0-9]+\z"),
        concat(_lookup_by_kind(ID_PREFIX_BY_KIND), zero_pad(rest, ID_DIGITS)),
    )
    return read.withColumn("subject", coalesce(record, rest))


def find_records_for_requests(requests: DataFrame, tables: Tables) -> DataFrame:
    """The distinct ``kb, fact_id`` that answer each distinct ``request``, a struct of the columns :data:`REQUEST`.

    Each bearer of a name is answered apart, under their ``patient_id``. Every bearer and requested id also has one
    row without a record, so that those with none are listed. Each table is scanned once, for its ids only, and
    repeated rows do no harm.
    """
    asked = requests.select(
        struct(*REQUEST_COLUMNS).alias("request"), "kind", col("subject").alias("key")
    ).distinct()
    by_id = col("kind").isin(*ID_PREFIX_BY_KIND)
    names = (
        tables["patients"]
        .select(full_name().alias("key"), col("patient_id").alias("bearer"))
        .dropna()
    )
    named = asked.filter(col("kind").isin(*KB_BY_KIND) & ~by_id).join(names, "key")
    # Stored, so that the joins below know its size and need not shuffle the large tables to meet it.
    leads = materialize(
        union_by_name(
            [named.withColumn("key", col("bearer")).distinct(), asked.filter(by_id)]
        ),
        "leads",
    )

    def follow(
        rows: DataFrame, table: str, keys: Mapping[str, str], *wanted: str
    ) -> DataFrame:
        """The ``wanted`` columns of the table's rows whose column ``keys[kind]`` is the ``key`` of one of ``rows``."""
        entries = [
            struct(lit(name).alias("via"), col(name).alias("key"))
            for name in sorted({*keys.values()})
        ]
        keyed = tables[table].select(*wanted, inline(array(*entries)))
        return rows.withColumn("via", _lookup_by_kind(keys)).join(keyed, ["via", "key"])

    def onward(rows: DataFrame, key: str, *kinds: str) -> DataFrame:
        chosen = rows.filter(col("kind").isin(*kinds)) if kinds else rows
        return chosen.select("request", "kind", "bearer", col(key).alias("key"))

    to_visits = dict.fromkeys(
        ["patient_appointments", "next_appointment", "treatment_count"], "patient_id"
    )
    visit = [
        "appointment_id",
        "patient_id",
        "doctor_id",
        "appointment_date",
        "appointment_time",
    ]
    # The appointments of a patient are fetched once per kind, and not once for each day that is asked about.
    wanted = leads.select("kind", "key").distinct()
    visits = follow(
        wanted,
        "appointments",
        to_visits | {"appointment_doctor": "appointment_id"},
        *visit,
    )
    visits = materialize(visits.drop("via").distinct(), "visits")
    reached = leads.join(visits, ["kind", "key"])
    waiting = leads.filter("kind = 'next_appointment'").selectExpr(
        "*", "key AS patient_id", "request.after"
    )
    coming = first_appointment_after(
        waiting, visits.filter("kind = 'next_appointment'").select(visit), "after"
    )

    to_treatments = dict.fromkeys(
        ["treatment_count", "appointment_treatment"], "appointment_id"
    )
    treated = union_by_name(
        [leads.filter(by_id), onward(reached, "appointment_id", "treatment_count")]
    )
    treatments = follow(
        treated,
        "treatments",
        to_treatments | {"treatment_type": "treatment_id"},
        "treatment_id",
    )
    bills = follow(
        leads,
        "billing",
        {"patient_bills": "patient_id", "bill_amount": "bill_id"},
        "bill_id",
    )
    doctors = tables["doctors"].selectExpr("doctor_id AS key")
    records = [
        onward(leads, "key", "patient_id"),
        onward(reached, "appointment_id", "patient_appointments"),
        onward(reached, "doctor_id", "appointment_doctor").join(
            doctors, "key", "left_semi"
        ),
        onward(coming, "appointment_id"),
        onward(treatments, "treatment_id"),
        onward(bills, "bill_id"),
    ]
    found = union_by_name([*records, leads.select("request", "bearer")])
    kb = when(col("key").isNotNull(), _lookup_by_kind(KB_BY_KIND))
    return (
        found.select("request", "bearer", kb, "key")
        .toDF("request", "patient_id", "kb", "fact_id")
        .distinct()
    )


def _with_request(expecting: DataFrame, as_of: date) -> DataFrame:
    return expecting.withColumn("after", lit(as_of)).withColumn(
        "request", struct(*REQUEST_COLUMNS)
    )


def _find_relevant_facts(asked: DataFrame, tables: Tables) -> DataFrame:
    return (
        find_records_for_requests(asked, tables)
        .select("request", "kb", "fact_id")
        .dropna(subset="fact_id")
        .distinct()
    )


def relevance_labels(
    questions: DataFrame,
    tables: Tables,
    as_of: date,
    prefixes: Mapping[str, str] | None = None,
) -> DataFrame:
    """The distinct ``id, kb, fact_id`` of the records that each question's ``expected_fact`` stands for.

    "Next appointment" means after ``as_of``, and ``prefixes`` is as in :func:`with_expectation`.
    """
    asked = _with_request(with_parsed_label(questions, prefixes), as_of)
    return (
        asked.select("id", "request")
        .join(_find_relevant_facts(asked, tables), "request")
        .drop("request")
    )


def _is_unparseable(label: str) -> Column:
    return _lookup_by_kind(KB_BY_KIND).isNull() & ~normalized(label).isin(*NO_LABEL)


def count_unparseable_labels(expecting: DataFrame, label: str = "expected_fact") -> int:
    """How many rows of :func:`with_expectation` have a label but no known kind. Any at all are worth a warning."""
    if unreadable := expecting.filter(_is_unparseable(label)).count():
        log.warning("%d evaluation labels could not be read", unreadable)
    return unreadable


def audit_labels(
    questions: DataFrame,
    tables: Tables,
    as_of: date,
    prefixes: Mapping[str, str] | None = LABEL_PREFIXES,
    label: str = "expected_fact",
) -> DataFrame:
    """Add each label's ``kind``, ``subject``, ``n_relevant`` and ``status``: matched, unmatched, none or unreadable."""
    asked = _with_request(with_parsed_label(questions, prefixes, label), as_of)
    count_unparseable_labels(asked, label)
    counted = asked.join(
        _find_relevant_facts(asked, tables).groupBy("request").count(),
        "request",
        "left",
    )
    n_relevant = when(
        _lookup_by_kind(KB_BY_KIND).isNotNull(), coalesce("count", lit(0))
    )
    status = when(n_relevant > 0, "matched").when(n_relevant == 0, "unmatched")
    status = status.when(_is_unparseable(label), "unreadable").otherwise("none")
    return counted.select(
        *questions.columns,
        "kind",
        "subject",
        n_relevant.alias("n_relevant"),
        status.alias("status"),
    )


def routing_confusion(
    questions: DataFrame,
    rules: Rules = ROUTING_RULES,
    prefixes: Mapping[str, str] | None = None,
) -> DataFrame:
    """Questions per pair of the knowledge base that holds the answer and the one they are sent to."""
    routed = route_by_keywords(with_parsed_label(questions, prefixes), rules=rules)
    needed = coalesce(_lookup_by_kind(KB_BY_KIND), lit(NO_ROUTE))
    pairs = routed.groupBy(needed.alias("needed_kb"), route_name().alias("routed_kb"))
    return pairs.agg(count("*").alias("n_questions"))

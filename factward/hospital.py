"""The hospital data model: table schemas, foreign keys, fact templates and routing keywords."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
MONEY, INSTANT = DoubleType(), TimestampType()
VECTOR = ArrayType(FloatType())
PACKED_VECTOR = BinaryType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class RecordTable:
    """Definition of an exported table. The first column is the record id, which may have duplicates in the source.

    ``sentence`` is the template that renders a record as a fact. During curation, ``prefix`` is prepended to the
    column names in ``prefixed`` to avoid name collisions with other tables.
    """

    name: str
    schema: StructType
    sentence: str
    prefix: str = ""
    prefixed: tuple[str, ...] = ()

    @property
    def id_column(self) -> str:
        return self.schema.names[0]

    @property
    def curated_schema(self) -> StructType:
        rename_map = {name: self.prefix + name for name in self.prefixed}
        return schema_of(
            **{
                rename_map.get(field.name, field.name): field.dataType
                for field in self.schema
            }
        )


PERSON_COLUMNS = ("first_name", "last_name", "email")

# Schemas of the exported tables, and the templates that render their records as knowledge base facts.
PATIENTS = RecordTable(
    "patients",
    schema_of(
        patient_id=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        gender=TEXT,
        date_of_birth=DATE,
        contact_number=TEXT,
        address=TEXT,
        registration_date=DATE,
        insurance_provider=TEXT,
        insurance_number=TEXT,
        email=TEXT,
    ),
    "Patient {patient_first_name} {patient_last_name} with the id {patient_id} ({gender}) "
    "born {date_of_birth} lives at {address} with insurance from {insurance_provider}.",
    prefix="patient_",
    prefixed=PERSON_COLUMNS,
)
DOCTORS = RecordTable(
    "doctors",
    schema_of(
        doctor_id=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        specialization=TEXT,
        phone_number=TEXT,
        years_experience=INT,
        hospital_branch=TEXT,
        email=TEXT,
    ),
    "Doctor {doctor_first_name} {doctor_last_name} with the id {doctor_id} specializes in {specialization} "
    "with {years_experience} years experience at {hospital_branch}.",
    prefix="doctor_",
    prefixed=PERSON_COLUMNS,
)
APPOINTMENTS = RecordTable(
    "appointments",
    schema_of(
        appointment_id=TEXT,
        patient_id=TEXT,
        doctor_id=TEXT,
        appointment_date=DATE,
        appointment_time=TEXT,
        reason_for_visit=TEXT,
        status=TEXT,
    ),
    "Appointment {appointment_id} on {appointment_date} at {appointment_time:clock} "
    "for reason {reason_for_visit} with doctor {doctor_id} and patient {patient_id}.",
)
TREATMENTS = RecordTable(
    "treatments",
    schema_of(
        treatment_id=TEXT,
        appointment_id=TEXT,
        treatment_type=TEXT,
        description=TEXT,
        cost=MONEY,
        treatment_date=DATE,
    ),
    "Treatment {treatment_id} of type {treatment_type} for appointment id {appointment_id} "
    "described as {description} costing {cost:money} on {treatment_date}.",
)
BILLING = RecordTable(
    "billing",
    schema_of(
        bill_id=TEXT,
        patient_id=TEXT,
        treatment_id=TEXT,
        bill_date=DATE,
        amount=MONEY,
        payment_method=TEXT,
        payment_status=TEXT,
    ),
    "Billing record {bill_id} with the patient id {patient_id} dated {bill_date} amount {amount:money} "
    "paid via {payment_method} (status {payment_status}).",
)

RECORD_TABLES = {
    table.name: table
    for table in (PATIENTS, DOCTORS, APPOINTMENTS, TREATMENTS, BILLING)
}

SCHEMAS = {
    **{name: table.schema for name, table in RECORD_TABLES.items()},
    "export_lines": schema_of(
        file_name=TEXT, line_no=LONG, table_name=TEXT, delivered_at=INSTANT, line=TEXT
    ),
    "questions": schema_of(id=LONG, question=TEXT, asked_at=INSTANT),
    "domain_examples": schema_of(example_id=LONG, text=TEXT, category=TEXT),
    "eval_questions": schema_of(
        id=LONG, question=TEXT, domain_label=TEXT, expected_fact=TEXT
    ),
    "lookup_requests": schema_of(
        request_id=LONG,
        kind=TEXT,
        record_id=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        as_of=DATE,
    ),
    "fact_vectors": schema_of(vector_id=LONG, kb=TEXT, fact_id=TEXT, embedding=VECTOR),
    "query_vectors": schema_of(query_id=LONG, kb=TEXT, embedding=VECTOR),
    "documents": schema_of(doc_id=LONG, text=TEXT),
    "conversations": schema_of(conv_id=LONG, turn=LONG, role=TEXT, text=TEXT),
}

# Sort key that orders delivered lines from earliest to latest.
DELIVERY_ORDER = ("delivered_at", "file_name", "line_no")
DELIVERY_FIELDS = [SCHEMAS["export_lines"][name] for name in DELIVERY_ORDER]


class ForeignKey(NamedTuple):
    """A reference from ``column`` in ``table`` to the id column of the same name in ``target``."""

    table: str
    column: str
    target: str


FOREIGN_KEYS = (
    ForeignKey("appointments", "patient_id", "patients"),
    ForeignKey("appointments", "doctor_id", "doctors"),
    ForeignKey("treatments", "appointment_id", "appointments"),
    ForeignKey("billing", "patient_id", "patients"),
    ForeignKey("billing", "treatment_id", "treatments"),
)

# Keywords that route a question to a knowledge base, in order of precedence.
ROUTING_RULES = {
    "doctors": ("doctor", "specialization", "years experience"),
    "appointments": ("appointment", "visit", "schedule"),
    "treatments": ("treatment", "cost", "description"),
    "billing": ("bill", "payment", "amount"),
    "patients": ("patient",),
}

# Maps each request kind to the knowledge base that answers it.
KB_BY_KIND = {
    "patient_id": "patients",
    "next_appointment": "appointments",
    "patient_appointments": "appointments",
    "treatment_count": "treatments",
    "treatment_type": "treatments",
    "appointment_treatment": "treatments",
    "bill_amount": "billing",
    "patient_bills": "billing",
    "appointment_doctor": "doctors",
}

# Id prefix for each request kind that is looked up by record id. All other kinds are looked up by patient name.
ID_PREFIX_BY_KIND = {
    "bill_amount": "b",
    "treatment_type": "t",
    "appointment_treatment": "a",
    "appointment_doctor": "a",
}
ID_DIGITS = 6

# Maps the prefix of an evaluation label, such as billing_amount_record_7, to its request kind.
LABEL_PREFIXES = {
    "patient_id_of_": "patient_id",
    "next_appointment_of_": "next_appointment",
    "appointments_for_": "patient_appointments",
    "billing_records_": "patient_bills",
    "treatments_count_": "treatment_count",
    "billing_amount_record_": "bill_amount",
    "treatment_name_id_": "treatment_type",
    "treatment_for_appointment_": "appointment_treatment",
    "doctor_for_appointment_": "appointment_doctor",
}

"""Small synthetic test tables of edge-case values.

IDs have low cardinality so that duplicates, multiple versions and many-to-many relationships are common.
The CSV lines are deliberately malformed, and the questions and chat turns are fictional.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from factward.hospital import KB_BY_KIND, DATE, INT, MONEY, RECORD_TABLES, SCHEMAS

POOL_SIZES = {
    "patient_id": 12,
    "doctor_id": 8,
    "appointment_id": 40,
    "treatment_id": 40,
    "bill_id": 90,
}
ROW_COUNTS = {
    "patients": 24,
    "doctors": 14,
    "appointments": 110,
    "treatments": 80,
    "billing": 150,
}
NAMES = ["Ann", "Ann Lee", "Lee", "Zoë", "O'Neil", ""]
TEXTS = [
    *[
        "Attended",
        "Back pain",
        "X-ray",
        "F",
        "M",
        "",
        "   ",
        "\tx",
        "\xa0x",
        "a,b",
        'say "hi"',
        '"',
        '""',
        "a\\",
    ],
    *[
        '\\"',
        "two\nlines",
        "cr\rlf\r\n",
        "{cost} %s $1",
        "<s> x</s>",
        "#1",
        "null",
        "None",
        "\\N",
        "Осмотр 再診 🙂",
    ],
    *['\x00"', "\ufeffx", "long " * 700],
]
TIMES = [
    "9:10:00",
    "09:10:00",
    "10:00:00",
    "0:00:00",
    "23:59:59",
    "24:00:00",
    "9:10",
    "9:60:00",
    "9:10:00\n",
    "tbc",
]
DAYS = [
    *[
        date(1900, 1, 1),
        date(2024, 2, 29),
        date(2024, 12, 31),
        date(2025, 1, 1),
        date(2025, 1, 2),
        date(2025, 9, 30),
    ],
    *[date(2025, 10, 1), date(2025, 11, 30), date(2025, 12, 31), date(2026, 1, 1)],
]
AMOUNTS = [250.0, 19.5, 10000045.25, 0.0, -0.0, -12.3, 0.07, 771.2, 1e15, 19.999]
NON_FINITE_AMOUNTS = [math.nan, math.inf, -math.inf]
MALFORMED_FIELDS = [
    *[
        "2025-02-30",
        "2025-1-01",
        "0000-01-01",
        " 2025-01-01",
        "n/a",
        "1e3",
        "+1",
        "1.",
        ".5",
        "NaN",
        "-",
        "٣",
        "007",
    ],
    *[
        "2147483648",
        "-2147483648",
        "9223372036854775808",
        "1234567890",
        'a"b',
        '"open',
        '"a"b',
        '"a""',
        ' "a"',
    ],
]
QUESTIONS = [
    *[
        "Which doctor treats back pain?",
        "Next APPOINTMENT of p3",
        "cost of an x-ray",
        "Show bill b7",
        "patient Ann",
    ],
    *[
        "Who has 20 years experience?",
        "years  experience",
        "A billion cats",
        "impatient",
        "visit the doctor",
        "exit",
    ],
    *[
        "Hello",
        "Tell a joke",
        "",
        "  ",
        "再说",
        "<s>hi</s>",
        "<unk>",
        "{context} {question}",
        "bill\nb2",
        "visit " * 900,
    ],
]
VALUES_BY_NAME = {
    "first_name": NAMES,
    "last_name": NAMES[:3],
    "appointment_time": TIMES,
}
VALUES_BY_TYPE = {DATE: DAYS, INT: [-1, 19, 20, 99]}
ROLES = ["user", "assistant", "system", "User", "tool"]


class _TestDataGenerator(random.Random):
    def maybe(self, value, null_rate: float = 0.06):
        return None if self.random() < null_rate else value

    def respelled(self, value):
        if not isinstance(value, str):
            return value
        return self.choice([value, value, value.upper(), value.lower(), f"  {value} "])

    def record_id(self, column: str) -> str:
        number = 1 if self.random() < 0.15 else self.randrange(POOL_SIZES[column])
        return f"{column[0].upper()}{number}" if number else " "

    def value(self, field):
        if field.name in POOL_SIZES:
            return self.maybe(self.respelled(self.record_id(field.name)))
        if field.dataType == MONEY:
            return self.maybe(
                self.choice(NON_FINITE_AMOUNTS if self.random() < 0.04 else AMOUNTS)
            )
        candidates = (
            VALUES_BY_NAME.get(field.name)
            or VALUES_BY_TYPE.get(field.dataType)
            or TEXTS
        )
        return self.maybe(self.respelled(self.choice(candidates)))

    def records(self, table_name: str) -> list[tuple]:
        rows = [
            tuple(map(self.value, SCHEMAS[table_name]))
            for _ in range(ROW_COUNTS[table_name])
        ]
        near_duplicates = [
            tuple(map(self.respelled, row)) for row in self.sample(rows, 6)
        ]
        return rows + near_duplicates + rows[:3] + [(None,) * len(rows[0])] * 2

    def csv_line(self, table_name: str) -> str:
        def format_field(value) -> str:
            text = (
                ""
                if value is None
                else str(value).replace("\n", " ").replace("\r", " ")
            )
            omit_quotes = '"' not in text and "," not in text and self.random() < 0.7
            return text if omit_quotes else '"' + text.replace('"', '""') + '"'

        fields = [format_field(self.value(field)) for field in SCHEMAS[table_name]]
        if self.random() < 0.35:
            fields[self.randrange(len(fields))] = self.choice(MALFORMED_FIELDS)
        return ",".join(
            self.choices([fields, fields[:-2], [*fields, "more"], []], [17, 1, 1, 1])[0]
        )

    def export_lines(self) -> list[tuple]:
        rows = []
        for file_no, name in enumerate([*RECORD_TABLES] * 3):
            file, arrived_at = f"{self.choice('aZé')}{file_no}.csv", self.instant(
                days=2, step=86_400
            )
            lines = [
                ",".join(SCHEMAS[name].names),
                *[self.csv_line(name) for _ in range(self.choice([0, 2, 30, 30]))],
            ]
            rows += [
                (file, line_no, name, arrived_at, line)
                for line_no, line in enumerate(lines, 1)
                if (line_no, file_no) != (1, 4)
            ]
        numeric_lines = [
            'a,"b,c",,e,f',
            "007,2147483648,9223372036854775808,2024-02-29,9:00:00",
            "-1,1,1.5",
        ]
        return rows + [
            ("numbers.csv", line_no, "Billing", self.instant(), line)
            for line_no, line in enumerate(numeric_lines, 1)
        ]

    def instant(self, days: int = 3, step: int = 3600) -> datetime:
        return datetime(2025, 12, 30, tzinfo=timezone.utc) + timedelta(
            seconds=self.randrange(0, days * 86_400, step)
        )

    def question(self) -> str | None:
        return self.maybe(self.respelled(self.choice(QUESTIONS)))

    def subject(self, kind: str) -> tuple:
        id_column = {"bill": "bill_id", "appointment": "appointment_id"}.get(
            kind.split("_")[0], "treatment_id"
        )
        return self.record_id(id_column), self.choice(NAMES), self.choice(NAMES[:3])

    def request(self, request_id: int) -> tuple:
        kind = self.choice([*KB_BY_KIND, "Patient_ID"])
        subject = [self.maybe(self.respelled(part)) for part in self.subject(kind)]
        return request_id, kind, *subject, self.maybe(self.choice(DAYS))

    def turn(self) -> tuple:
        return (
            self.randrange(20),
            self.maybe(self.randrange(3)),
            self.maybe(self.choice(ROLES)),
            self.question(),
        )

    def labelled_question(self, question_id: int) -> tuple:
        kind = self.choice([*KB_BY_KIND, "other"])
        record_id, first, last = self.subject(kind)
        expected = self.choices(
            [f"{kind}:{record_id}", f"{kind}:{first} {last}", kind, "N/A", ":"],
            [6, 6, 1, 1, 1],
        )[0]
        label = self.choices(["domain", "non-domain", "unsure"], [5, 4, 1])[0]
        return (
            question_id,
            self.question(),
            self.maybe(self.respelled(label)),
            self.maybe(self.respelled(expected)),
        )

    def vector(self) -> list | None:
        """Generate a test vector. About a third are identical; the rest are unclustered, the hard case for IVF cells."""
        base = [self.randint(-8, 8) / 32 for _ in range(64)]
        edge_cases = [
            None,
            [],
            [0.0] * 64,
            base[:32],
            [math.nan, *base[1:]],
            [*base[1:], math.inf],
            [None, *base[1:]],
        ]
        return self.choices([base, [0.125] * 64, self.choice(edge_cases)], [6, 3.5, 1])[
            0
        ]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    gen = _TestDataGenerator(seed)
    fact_kbs = ["billing"] * 30 + ["doctors"] * 9 + ["Doctors", "", "a/b=c%41", "007"]
    query_kbs = [*fact_kbs[25:], "single", "none"]
    return {
        **{name: gen.records(name) for name in RECORD_TABLES},
        "export_lines": gen.export_lines(),
        "questions": [(n, gen.question(), gen.instant()) for n in range(90)],
        "domain_examples": [
            (n, gen.question(), gen.choice(["domain", "general", "Domain"]))
            for n in range(150)
        ],
        "eval_questions": [gen.labelled_question(n) for n in range(120)],
        "lookup_requests": [gen.request(n) for n in range(200)],
        "fact_vectors": [
            *[
                (
                    n,
                    gen.choice(fact_kbs),
                    gen.maybe(gen.record_id("bill_id")),
                    gen.vector(),
                )
                for n in range(500)
            ],
            (500, "single", "x", [1e30] * 64),
        ],
        "query_vectors": [
            (n, gen.maybe(gen.choice(query_kbs)), gen.vector()) for n in range(70)
        ],
        "documents": list(
            enumerate(
                [*TEXTS, None, *["a " * length + "</s>" for length in range(508, 512)]]
            )
        ),
        "conversations": [
            *[gen.turn() for _ in range(90)],
            *[(20, 1, "user", "again")] * 3,
            (21, 0, "tool", "skipped"),
        ],
    }


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table in ``SCHEMAS`` to ``output_dir`` as Parquet; those missing from ``tables`` are empty."""
    for name, schema in SCHEMAS.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)

"""Tests for file ingestion. All CSV lines are synthetic, and many are intentionally malformed."""

from __future__ import annotations

import csv
import io
import os
import random
from datetime import datetime, timezone

import pytest
from factward.plans.knowledge import (
    rebuild_knowledge_base,
    refresh_knowledge_base,
    store_knowledge,
)
from factward.queries.cases import case_table
from factward.queries.inputs import curated
from factward.session import session_settings
from factward.streaming.files import load_delivered_files
from tests.support import frame, to_sorted_rows


def make_export_lines(table, *lines, file="f.csv", day=1, header="header"):
    arrived_at = datetime(2026, 1, day, tzinfo=timezone.utc)
    return [
        (file, line_number, table, arrived_at, line)
        for line_number, line in enumerate([header, *lines], 1)
    ]


def test_loads_files_once_and_numbers_lines_across_splits(spark, tmp_path):
    inbox = tmp_path / "inbox"
    output_path = str(tmp_path / "lines")
    (inbox / "billing").mkdir(parents=True)
    assert load_delivered_files(spark, str(inbox), output_path).count() == 0
    files = {
        "a+b 100%.csv": ('\ufeffid\r\n\n"x\ry"\nlast', ["id", "", '"x', 'y"', "last"]),
        "large.csv": (
            "".join(f"é{n}\n" for n in range(3000)),
            [f"é{n}" for n in range(3000)],
        ),
    }
    expected = []
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 4000}):
        for day, (name, (content, lines)) in zip((9, 1), files.items()):
            (inbox / "billing" / name).write_bytes(content.encode())
            expected += make_export_lines(
                "billing", *lines[1:], file=name, day=day, header=lines[0]
            )
            os.utime(inbox / "billing" / name, (0, expected[-1][3].timestamp()))
            assert (
                to_sorted_rows(load_delivered_files(spark, str(inbox), output_path))
                == expected
            )
    assert (
        to_sorted_rows(load_delivered_files(spark, str(inbox), output_path)) == expected
    )

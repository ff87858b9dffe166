"""Helpers shared by the tests."""

from __future__ import annotations

import hashlib
import math
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def frame(spark: SparkSession, schema: str | StructType, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _sort_key(value: Any) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, float(f"{value:.5g}"))
    if isinstance(value, (list, tuple)):
        return (2, tuple(map(_sort_key, value)))
    return (2, value)


def to_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls first."""
    table = table.select(list(columns)) if columns else table
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return sorted(_to_rows(table), key=_sort_key)


def _to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _values_match(left: Any, right: Any) -> bool:
    if left == right:
        return True
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-6) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    return False


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and tolerating float32 rounding error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    # Rows with the same repr are equal, so only the rest need to be sorted and compared with tolerance.
    actual_rows = _to_rows(actual)
    expected_rows = _to_rows(expected)
    for left, right in zip(
        _find_extra_rows(actual_rows, expected_rows),
        _find_extra_rows(expected_rows, actual_rows),
        strict=True,
    ):
        assert _values_match(left, right), f"{left} != {right}"


def _find_extra_rows(rows: list[tuple], other_rows: list[tuple]) -> list[tuple]:
    unmatched_counts = Counter(map(repr, other_rows))
    extra_rows = []
    for row, row_repr in zip(rows, map(repr, rows)):
        unmatched_counts[row_repr] -= 1
        if unmatched_counts[row_repr] < 0:
            extra_rows.append(row)
    return sorted(extra_rows, key=_sort_key)


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Create an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def compute_reference_embedding(text: str, dims: int = 384) -> np.ndarray:
    """Compute the feature-hashing embedding with a naive reference implementation."""
    vector = np.zeros(dims)
    for word in re.findall("[a-z0-9]+", text.lower()):
        word_hash = int(hashlib.md5(word.encode()).hexdigest()[:8], 16)
        vector[word_hash % dims] += 1 if word_hash < 2**31 else -1
    return vector / (np.linalg.norm(vector) or 1)


def get_file_mtimes(directory: str | Path) -> dict[str, int]:
    """Return the modification time of every file under ``directory``, keyed by path."""
    return {
        str(file): file.stat().st_mtime_ns
        for file in Path(directory).rglob("*")
        if file.is_file()
    }


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def collect_shuffle_stats(df: DataFrame) -> list[tuple[list[str], int, list[int]]]:
    """Execute ``df`` and return each shuffle's columns, row count and partition sizes in bytes."""

    def to_list(scala_seq: Any) -> list:
        return [scala_seq.apply(i) for i in range(scala_seq.size())]

    def walk_plan(node: Any) -> Iterator[tuple]:
        if node.nodeName() == "ShuffleQueryStage" and node.mapStats().isDefined():
            n_rows = int(str(node.getRuntimeStatistics().rowCount().get()))
            partition_sizes = list(node.mapStats().get().bytesByPartitionId())
            yield [
                column.name() for column in to_list(node.output())
            ], n_rows, partition_sizes
        for child in (
            [node.plan()]
            if node.nodeName().endswith("QueryStage")
            else to_list(node.children())
        ):
            yield from walk_plan(child)

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan().executedPlan()))


def count_scanned_rows(spark: SparkSession, action: Callable[[], Any]) -> int:
    """Run ``action`` and return the number of input rows scanned by its tasks."""
    sc = spark.sparkContext._jsc.sc()
    job_tag = uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForTag(job_tag)
        for stage in tracker.getJobInfo(job).get().stageIds()
    }
    # Jobs also list skipped stages, which are the first to be evicted from the status store in a long session.
    retained_stages = filter(
        None, map(spark.sparkContext.statusTracker().getStageInfo, stage_ids)
    )
    executed_stage_ids = [
        stage.stageId for stage in retained_stages if stage.numCompletedTasks
    ]
    return sum(
        sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in executed_stage_ids
    )


def capture_write_plans(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Patch the Parquet writer and return a list that collects the physical plan of each subsequent write."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, *args: Any, **kwargs: Any) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return plans

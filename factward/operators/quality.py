"""Data quality checks for values merged by curation and rows duplicated or dropped by the case join."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, get, lit, struct, when

from factward.functions.text import normalized, quoted
from factward.hospital import FOREIGN_KEYS, ForeignKey
from factward.operators.cases import Tables
from factward.operators.cleaning import dedupe_rows
from factward.operators.frames import frame_from_values, union_by_name
from factward.operators.joins import (
    with_match_flag,
    find_duplicate_keys,
    skew_safe_join,
    anti_join,
)

# Reasons a bill is dropped, in the order its references are checked.
DROP_REASONS = (
    "no_treatment",
    "no_appointment",
    "other_patient",
    "no_patient",
    "no_doctor",
)

_CELLS_PER_TASK = 1 << 20


def _count_cell_values(table: DataFrame, start_index: int) -> DataFrame:
    """Count values per Arrow batch, returning the column index ``number``, string ``value`` and count ``n``."""

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for column_index, column in enumerate(batch.columns, start_index):
                values, counts = column.value_counts().flatten()
                column_indices = pa.repeat(
                    pa.scalar(column_index, pa.int32()), len(values)
                )
                yield pa.record_batch(
                    {"number": column_indices, "value": values, "n": counts}
                )

    # Adding zero normalizes -0.0 to 0.0; otherwise they would be cast to different strings.
    casts = [
        f"string({quoted(name)}{' + 0' if dtype in ('float', 'double') else ''})"
        for name, dtype in table.dtypes
    ]
    string_df = table.selectExpr(
        *[f"{expr} AS _{position}" for position, expr in enumerate(casts)]
    )
    return string_df.mapInArrow(count_values, "number int, value string, n bigint")


def profile_columns(tables: Tables) -> DataFrame:
    """Count null, blank and distinct values per column of raw tables, plus distinct values after cleaning.

    Each table's values are read once and pre-aggregated per batch, so frequent values add little shuffle and
    scan tasks keep no state between batches. Row counts determine the number of shuffle partitions.
    """
    columns, batch_counts = [], []
    for name, table in tables.items():
        batch_counts.append(_count_cell_values(table, len(columns)))
        columns += [(name, column, dtype == "string") for column, dtype in table.dtypes]
    table_name, column_name, is_string = (
        get(lit(list(values)), "number") for values in zip(*columns)
    )
    # Add a zero-count placeholder per column so that empty tables still appear in the profile.
    batch_counts.append(
        frame_from_values(
            batch_counts[0].sparkSession, "number", range(len(columns))
        ).selectExpr("*", "0 AS n")
    )

    n_cells = sum(table.count() * len(table.columns) for table in tables.values())
    n_partitions = max(
        batch_counts[0].sparkSession.sparkContext.defaultParallelism,
        n_cells // _CELLS_PER_TASK,
    )
    clean_value = (
        when(is_string, normalized("value")).otherwise(col("value")).alias("clean")
    )
    repartitioned = (
        union_by_name(batch_counts)
        .select("*", clean_value)
        .repartition(n_partitions, "number", "clean")
    )
    raw_counts = repartitioned.groupBy("number", "clean", "value").agg(
        F.expr("sum(n) AS n")
    )
    clean_counts = raw_counts.groupBy("number", "clean").agg(
        F.expr("sum(n) AS n"), F.expr("count(value) AS spellings")
    )
    profile = clean_counts.groupBy("number").agg(
        F.expr("sum(n) AS n_rows"),
        F.expr("sum(if(clean IS NULL, n, 0)) AS n_null"),
        F.expr("sum(if(clean = '', n, 0)) AS n_blank"),
        F.expr("sum(spellings) AS n_distinct"),
        F.expr("count(clean) AS n_distinct_clean"),
    )
    return profile.select(
        table_name.alias("table_name"), column_name.alias("column_name"), "*"
    ).drop("number")


def _find_table_conflicts(table: DataFrame) -> DataFrame:
    key, *value_columns = table.columns
    # Wrapping values in a struct makes nulls comparable, so a null differs from any non-null value.
    conflict_template = "min(struct({0})) != max(struct({0}))"
    differing_columns = [
        when(F.expr(conflict_template.format(quoted(name))), name)
        for name in value_columns
    ]
    duplicate_key_rows = skew_safe_join(
        table, find_duplicate_keys(table, key), key, "left_semi"
    ).distinct()
    versions = duplicate_key_rows.groupBy(col(quoted(key)).alias("record_id")).agg(
        count("*").alias("n_versions"),
        concat_ws(",", *differing_columns).alias("differing_columns"),
    )
    return versions.filter("n_versions > 1")


def find_key_conflicts(tables: Tables) -> DataFrame:
    """Find primary keys (each table's first column) with conflicting rows, and list the columns that differ.

    Full rows are compared only for duplicate keys. Exact duplicate rows are not conflicts.
    """
    return union_by_name(
        _find_table_conflicts(table).select(lit(name).alias("table_name"), "*")
        for name, table in tables.items()
    )


def find_foreign_key_violations(
    tables: Tables, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Find null or orphaned foreign key values and count the distinct rows for each.

    Only the violating rows are deduplicated, so the input tables may contain duplicates.
    """

    def count_violations(fk: ForeignKey) -> DataFrame:
        orphans = anti_join(tables[fk.table], tables[fk.target], fk.column).distinct()
        counts = (
            orphans.groupBy(fk.column)
            .count()
            .select(lit(fk.table), lit(fk.column), "*")
        )
        return counts.toDF("table_name", "column_name", "missing_id", "n_rows")

    return union_by_name(map(count_violations, foreign_keys))


def find_dropped_bills(tables: Tables) -> DataFrame:
    """Find bills dropped by the case join, each with the first of :data:`DROP_REASONS` that leaves it no match.

    Only id columns are read from the other tables. Duplicate rows in any table do not affect the result.
    """
    billing = tables["billing"]
    appointments = tables["appointments"]
    visit_keys = ["appointment_id", "patient_id"]
    flagged_visits = with_match_flag(
        appointments.select(*visit_keys, "doctor_id"),
        tables["doctors"],
        "doctor_id",
        "has_doctor",
    )
    visits = flagged_visits.groupBy(*visit_keys).agg(
        F.max("has_doctor").alias("has_doctor")
    )
    treatments = dedupe_rows(
        tables["treatments"].select("treatment_id", "appointment_id")
    )
    appointment_ids = (
        appointments.select("appointment_id")
        .distinct()
        .withColumn("has_appointment", lit(True))
    )
    treatments = treatments.join(appointment_ids, "appointment_id", "left").fillna(
        False, ["has_appointment"]
    )

    joined = with_match_flag(billing, tables["patients"], "patient_id", "has_patient")
    joined = joined.join(treatments, "treatment_id", "left")
    joined = joined.join(visits, visit_keys, "left")
    checks_passed = F.expr(
        """CASE WHEN has_appointment IS NULL THEN 0 WHEN NOT has_appointment THEN 1
                WHEN has_doctor IS NULL THEN 2 WHEN NOT has_patient THEN 3
                WHEN NOT has_doctor THEN 4 ELSE 5 END"""
    )
    reason = get(lit(list(DROP_REASONS)), F.max(checks_passed)).alias("reason")
    bills = joined.groupBy(struct(*billing.columns).alias("bill")).agg(reason)
    return bills.dropna(subset="reason").select("bill.*", "reason")

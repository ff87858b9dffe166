"""Parallel CSV reader that either parses each record into typed values or reports it as malformed.

Spark's built-in reader either splits on every line break, turning multiline quoted fields into spurious rows, or
reads each file in a single task. This reader splits files into lines and reassembles the few multiline records.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    explode,
    from_csv,
    lead,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from factward.functions.csv_fields import (
    CLOSING_LINE,
    OPENING_LINE,
    RECORD,
    split_fields,
)
from factward.sources.csv import FIELD_OPTIONS
from factward.sources.text_lines import number_lines, with_file_metadata
from factward.workspace import materialize

_MAX_DISTINCT_HEADERS = 100


def read_validated_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file or folder, returning one row per record.

    Valid records populate ``values``. Malformed records populate ``file``, ``record`` and ``problem``, which is
    ``quoting``, ``field_count`` or ``bad_value``. Lines may end in LF or CRLF. Empty lines and repeated headers are
    skipped, and a header that does not match ``schema`` raises ``ValueError``.
    """
    lines = with_file_metadata(spark.read.text(path, lineSep="\n"))
    lines_with_id = lines.withColumn("place", monotonically_increasing_id())
    lines_to_inspect = lines_with_id.filter(
        (col("split") == 0) | _has_unbalanced_quotes()
    )
    file_summaries = lines_to_inspect.groupBy("file").agg(
        min_by(_strip_trailing_cr("line"), struct("split", "place")).alias("header"),
        bool_or(_has_unbalanced_quotes()).alias("unbalanced"),
    )
    headers = dict(
        file_summaries.groupBy("header")
        .agg(bool_or("unbalanced"))
        .take(_MAX_DISTINCT_HEADERS + 1)
    )
    _validate_headers(list(headers), schema, path)

    records = (
        _merge_multiline_records(number_lines(lines))
        if any(headers.values())
        else lines
    ).select("file", _strip_trailing_cr("line").alias("record"))
    record, parsed = col("record"), col("parsed")
    options = {**FIELD_OPTIONS, "columnNameOfCorruptRecord": "_damaged"}
    parse_expr = from_csv(record, f"{schema.toDDL()}, _damaged STRING", options)
    problem = (
        when(record.contains('"') & ~record.rlike(RECORD), "quoting")
        .when(parsed["_damaged"].isNull(), None)
        .when(size(split_fields(record)) != len(schema), "field_count")
        .otherwise("bad_value")
    )
    validated = (
        records.filter(~record.isin("", *headers))
        .withColumn("parsed", parse_expr)
        .withColumn("problem", problem)
    )
    is_malformed = col("problem").isNotNull()
    error_cols = [
        when(is_malformed, col(name)).alias(name) for name in ("file", "record")
    ]
    return validated.select(
        when(~is_malformed, parsed.dropFields("_damaged")).alias("values"),
        *error_cols,
        "problem",
    )


def _has_unbalanced_quotes() -> Column:
    return col("line").contains('"') & (regexp_count("line", lit('"')) % 2 == 1)


def _strip_trailing_cr(column: str) -> Column:
    text = col(column)
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def _validate_headers(headers: list[str], schema: StructType, path: str) -> None:
    if len(headers) > _MAX_DISTINCT_HEADERS:
        raise ValueError(
            f"the files in {path} begin with too many different lines to be headers"
        )
    for names in csv.reader(headers):
        if [name.lower() for name in names] != [name.lower() for name in schema.names]:
            raise ValueError(f"a header in {path} names {names}, not {schema.names}")


def _merge_multiline_records(numbered_lines: DataFrame) -> DataFrame:
    """Merge the lines of each multiline record, from opening quote to closing quote, into a single row.

    An unmatched quote corrupts only its own line, not the rest of the file.
    """
    line = col("line")
    window = Window.partitionBy("file").orderBy("line_no")
    unbalanced = numbered_lines.filter(_has_unbalanced_quotes()).select(
        "file",
        "line_no",
        line.rlike(OPENING_LINE).alias("opens"),
        line.rlike(CLOSING_LINE).alias("closes"),
    )
    candidate_pairs = unbalanced.withColumns(
        {
            "turn": row_number().over(window),
            "last": lead("line_no").over(window),
            "fits": col("opens") & lead("closes", default=False).over(window),
        }
    )
    # A line such as a lone quote can either open or close a field. In a run of such lines, every other one opens.
    run_position = col("turn") - coalesce(
        F.max(when(~col("fits"), col("turn"))).over(window), lit(0)
    )
    spans = candidate_pairs.withColumn("since_misfit", run_position).filter(
        "since_misfit % 2 = 1"
    )
    span_lines = spans.select(
        "file", col("line_no").alias("first"), explode(sequence("line_no", "last"))
    )
    span_lines = materialize(
        span_lines.toDF("file", "first", "line_no"), "spanning-lines"
    )
    record_text = array_join(
        sort_array(collect_list(struct("line_no", "line")))["line"], "\n"
    ).alias("line")
    merged = (
        numbered_lines.join(span_lines, ["file", "line_no"])
        .groupBy("file", "first")
        .agg(record_text)
        .drop("first")
    )
    return merged.unionByName(
        numbered_lines.join(span_lines, ["file", "line_no"], "left_anti").select(
            "file", "line"
        )
    )

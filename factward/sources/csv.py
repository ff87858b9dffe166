"""Read and write CSV files with a header row and RFC 4180 quoting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# With a null marker that never occurs in text (Unicode noncharacters), Spark reads an empty field as null and a
# quoted empty field as the empty string. Without one, both become null.
_UNUSED_NULL_MARKER = chr(0xFDD0) * 3

QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
FIELD_OPTIONS = {**QUOTE_OPTIONS, "nullValue": _UNUSED_NULL_MARKER}
READ_OPTIONS = {**FIELD_OPTIONS, "header": True, "enforceSchema": False}

# Gzip files are not splittable, so limit their size.
_COMPRESSION_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 50_000}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    multiline: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Read a CSV file or folder.

    A header that does not match ``schema`` is an error. Without a schema, types are inferred in an extra pass
    over the data; time-only values stay strings, since parsing them as timestamps would add today's date.
    A value that cannot be parsed as its type becomes null, or fails the job if ``strict`` is set.

    ``multiline`` allows line breaks inside quoted fields. Each file is then read by a single task, so large tables
    should be split across many files. ``read_validated_csv`` needs neither option and reports malformed records.
    """
    reader = spark.read.options(
        **READ_OPTIONS, mode="FAILFAST" if strict else "PERMISSIVE"
    )
    if multiline:
        reader = reader.options(
            multiLine=True, lineSep=_detect_line_separator(spark, path)
        )
    if schema is None:
        return reader.csv(
            path,
            inferSchema=True,
            timestampFormat="yyyy-MM-dd['T'][ ]HH:mm:ss[.SSSSSS][XXX]",
        )
    return reader.csv(path, schema=schema)


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Return the header's line ending. Spark's auto-detection would normalize line breaks inside quoted fields."""
    header = spark.read.text(path, lineSep="\n").first()
    return "\r\n" if header and header.value.endswith("\r") else "\n"


def write_csv(df: DataFrame, path: str, compressed: bool = False) -> None:
    """Write a CSV folder, preserving leading and trailing whitespace and distinguishing empty strings from nulls."""
    writer = df.write.mode("overwrite").options(
        **QUOTE_OPTIONS, **(_COMPRESSION_OPTIONS if compressed else {}), header=True
    )
    writer.csv(
        path,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )

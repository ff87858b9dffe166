"""Rendering of rows as sentences ("facts") for retrieval and language model prompts."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, ifnull, lit

from factward.functions.numbers import money_text
from factward.functions.text import fill_template, quoted
from factward.functions.times import clock_time
from factward.hospital import DELIVERY_ORDER, RECORD_TABLES, RecordTable
from factward.operators.cases import Tables
from factward.operators.cleaning import fill_null_strings
from factward.operators.frames import frame_from_values, union_by_name

# Formatters for template fields such as {cost:money}, keyed by style.
FORMATTERS: dict[str, Callable[[Column], Column]] = {
    "money": money_text,
    "clock": clock_time,
}


def render_facts(
    df: DataFrame,
    kb: str,
    template: str,
    id_column: str | None = None,
    null_text: str = "None",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Render each row as ``kb, fact_id, fact``, followed by the columns in ``keep``.

    ``template`` references columns in braces, optionally with a style from :data:`FORMATTERS`. Values that are null
    or cannot be formatted are rendered as ``null_text``. ``id_column`` defaults to the first column.
    """
    null_placeholder = lit(null_text)

    def format_column(name: str, style: str) -> Column:
        if style and style not in FORMATTERS:
            raise ValueError(f"unknown style in the template field {{{name}:{style}}}")
        return (
            FORMATTERS[style](col(quoted(name)))
            if style
            else expr(f"string({quoted(name)})")
        )

    fact = fill_template(
        template,
        lambda name, style: ifnull(format_column(name, style), null_placeholder),
    )
    fact_id = format_column(id_column or df.columns[0], "")
    return df.select(lit(kb), fact_id, fact, *keep).toDF("kb", "fact_id", "fact", *keep)


def record_facts(curated_df: DataFrame, table: RecordTable) -> DataFrame:
    """Render the facts for one record table. Null strings, including null ids, become empty strings."""
    return render_facts(
        fill_null_strings(curated_df), table.name, table.sentence, table.id_column
    )


def record_facts_with_lineage(curated_df: DataFrame, table: RecordTable) -> DataFrame:
    """Return :func:`record_facts` plus ``record_id``, which unlike ``fact_id`` distinguishes null from empty ids.

    Delivery metadata columns are passed through when present.
    """
    delivery_cols = [name for name in DELIVERY_ORDER if name in curated_df.columns]
    df = curated_df.withColumn("record_id", col(table.id_column).cast("string")).fillna(
        "", curated_df.columns
    )
    return render_facts(
        df,
        table.name,
        table.sentence,
        table.id_column,
        keep=["record_id", *delivery_cols],
    )


def all_facts(
    curated_tables: Tables, tables: Mapping[str, RecordTable] = RECORD_TABLES
) -> DataFrame:
    """Union the facts from multiple record tables, using each table's name as its knowledge base."""
    return union_by_name(
        record_facts(df, tables[name]) for name, df in curated_tables.items()
    )


def fact_counts(facts: DataFrame, expected: Sequence[str] = ()) -> DataFrame:
    """Count facts and distinct fact ids per knowledge base. Those in ``expected`` are included even when empty."""
    id_counts = facts.groupBy("kb", "fact_id").agg(count("*").alias("n"))
    all_counts = (
        union_by_name(
            [id_counts, frame_from_values(facts.sparkSession, "kb", expected)]
        )
        if expected
        else id_counts
    )
    return all_counts.groupBy("kb").agg(
        coalesce(F.sum("n"), lit(0)).alias("n_facts"), count("fact_id").alias("n_ids")
    )

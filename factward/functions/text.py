"""String column expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, expr, lit


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def _unicode_lower_sql(sql_expr: str) -> str:
    # Without the collation, a JVM with a Turkish locale would turn I into a dotless i.
    return f"collate(lower(collate({sql_expr}, 'UNICODE')), 'UTF8_BINARY')"


def unicode_lower(column: str) -> Column:
    """Lowercase a column using Unicode rules, regardless of the system locale."""
    return expr(_unicode_lower_sql(quoted(column)))


def normalized_sql(column: str) -> str:
    return _unicode_lower_sql(f"trim({quoted(column)})")


def normalized(column: str) -> Column:
    """Trim spaces and lowercase as in :func:`unicode_lower`. Tabs and non-breaking spaces are preserved."""
    return expr(normalized_sql(column))


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    return reduce(
        or_, (text.contains(substring) for substring in substrings), lit(False)
    )


def fill_template(
    template: str, resolve_field: Callable[[str, str], Column] | None = None
) -> Column:
    """Substitute each ``{name}`` or ``{name:format_spec}`` in ``template``. Returns null if any value is null.

    ``resolve_field(name, format_spec)`` supplies each value; the default is the column with that name. Values are
    concatenated, so any braces and percent signs they contain are treated literally.
    """
    parts = []
    for literal, name, format_spec, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if name is not None:
            parts.append(
                resolve_field(name, format_spec) if resolve_field else col(quoted(name))
            )
    return concat(*parts)

"""Predefined queries. Each takes ``(spark, folder)``, where the folder contains one ``NAME.parquet`` per table.

Most have a matching ``*_SQL`` constant with the equivalent DuckDB query. The tests check that both return the
same result.
"""

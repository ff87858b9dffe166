"""Spark jobs that transform raw hospital CSV records into reports, knowledge bases, answers and training sets.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame transformations), ``sources`` (readers and
writers), ``models`` (encoders, vocabularies and generators called from Spark tasks), ``plans`` (file-based batch
jobs), ``streaming`` (their streaming equivalents) and ``queries`` (predefined queries over a directory of tables).
"""

__version__ = "0.1.0"

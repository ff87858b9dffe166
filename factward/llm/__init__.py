"""Operators that prepare a corpus of documents for training a language model.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

- Words are delimited by ASCII whitespace, and null text is treated as an empty string.
- Every row produces a result, even if its id is null or duplicated, and an empty corpus produces no rows.
- Text is never truncated, regardless of length.
- Other columns pass through unchanged, except that an output column overwrites an input column of the same name.
"""

"""Prepare a text corpus for language model training: extract, filter, deduplicate and pack.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, each returns the input rows with result columns appended, and:

- empty input produces an empty DataFrame with those columns;
- texts are never truncated, and null text is treated as empty;
- other columns are never read and pass through, including nulls, except that a result column
  overwrites an input column of the same name.
"""

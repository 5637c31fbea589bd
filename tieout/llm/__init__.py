"""Prepare text corpora for language model training: filter, deduplicate, mix and tokenize.

Operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column.
All operators follow these conventions:

- Null text is treated as empty, and text is never truncated.
- Extra columns never affect the result, regardless of their names. Reports ignore them, and
  filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.

Each operator documents how it handles ties, duplicate rows and null ids.
"""

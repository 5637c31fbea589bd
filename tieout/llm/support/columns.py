"""Column expressions that normalize a document table for the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, regexp_count

# ASCII whitespace for a regex character class: space, tab, LF, vertical tab, form feed, CR.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def doc_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return ``text`` as a string, treating null as empty."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary").alias("text")


def word_count() -> Column:
    """Count the whitespace-delimited words in ``text``."""
    return regexp_count(text_or_empty(), lit(f"[^{WHITESPACE_CHARS}]+")).cast("long")

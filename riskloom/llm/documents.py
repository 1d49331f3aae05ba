"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    greatest,
    lit,
    regexp_count,
    struct,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_KEY_TYPE = "struct<doc_id: long, text_hash: long>"
KEY_SCHEMA = f"key {_KEY_TYPE}"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def text_as_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, the format the NumPy code expects."""
    return text_or_empty().cast("binary").alias("text")


def document_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def document_key() -> Column:
    """Build a non-null join key that is equal only for rows with the same id and text."""
    return struct(document_id(), xxhash64(text_or_empty()).alias("text_hash")).alias(
        "key"
    )


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's ``key``, nesting its columns in ``row`` to avoid name collisions."""
    # Stored keys have nullable fields. Casting to that type in a join would add another shuffle.
    return docs.select(
        document_key().cast(_KEY_TYPE).alias("key"), struct("*").alias("row")
    )


def count_matches(text: Column, pattern: str) -> Column:
    """Count the matches of the regex ``pattern`` in ``text``, as a long."""
    return regexp_count(text, lit(pattern)).cast("long")


def covered_length(spans: Column) -> Column:
    """Return the length of the union of ``(start, end)`` spans, which must be sorted by start."""
    zero = lit(0).cast("long")

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end"])
        added_length = end - greatest(acc["end"], span["start"])
        return struct(end.alias("end"), (acc["total"] + added_length).alias("total"))

    return aggregate(spans, struct(zero.alias("end"), zero.alias("total")), merge_span)[
        "total"
    ]

"""Shared helpers for document keys, word counts and line operations."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    lit,
    regexp_count,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starloom.operators.joins import lookup_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def document_key() -> Column:
    """Build a ``document`` key that sorts by ID, nulls last, and distinguishes different texts with the same ID.

    It is never null, so it is safe as a join key. Only rows with the same ID and text share a key.
    """
    doc_id = col("doc_id").cast("long")
    fields = (
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )
    return struct(*fields).alias("document")


def word_count(text_column: str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null text."""
    return coalesce(regexp_count(text_column, lit(WORD_PATTERN)), lit(0)).cast("long")


def has_words(text_column: str = "text") -> Column:
    """Return whether the text contains at least one word, or null for null text."""
    return col(text_column).rlike(WORD_PATTERN)


def split_lines(text_column: str = "text") -> Column:
    """Split text on line feeds, keeping empty lines."""
    return split(text_column, "\n")


def apply_to_lines(text_column: str, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to the array of lines, preventing the optimizer from inlining the split into a per-line loop."""
    return transform(array(split_lines(text_column)), func)[0]


def remove_lines(
    docs: DataFrame, removals: DataFrame, how: str = "left", **extra_join_keys: Column
) -> DataFrame:
    """Remove the lines listed in ``removals``, which has one row of zero-based ``line_numbers`` per ``document``.

    All other columns pass through, regardless of name. With ``how="inner"``, unmatched documents are dropped.
    ``extra_join_keys`` maps additional join columns in ``removals`` to their expressions over ``docs``.
    """
    keyed_docs = docs.select(
        document_key(),
        *(key.alias(name) for name, key in extra_join_keys.items()),
        struct("*").alias("row")
    )
    joined_docs = lookup_join(keyed_docs, removals, ["document", *extra_join_keys], how)

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), "line_numbers"
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    cleaned_text = when(
        size("line_numbers") > 0, apply_to_lines("row.text", join_remaining_lines)
    ).otherwise(col("row.text"))
    return joined_docs.select(
        col("row").withField("text", cleaned_text).alias("row")
    ).select("row.*")


def get_column_type(df: DataFrame, column_name: str) -> str:
    """Return a column's type string, for the output schema of a function that passes the column through."""
    return df.schema[column_name].dataType.simpleString()

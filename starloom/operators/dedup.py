"""Deduplication and top-N selection per key, with results independent of input order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    explode,
    least,
    lit,
    sequence,
)

COPIES_PER_CHUNK = 10_000


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    count: int,
    name: str,
) -> DataFrame:
    """Return the first ``count`` rows per key, numbered from 1 in column ``name``.

    Spark applies the limit on both sides of the shuffle, so a task sends at most ``count`` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(name, row_number).filter(col(name) <= count)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column] = ()
) -> DataFrame:
    """Keep the first row per key by ``order_by``, breaking ties on the non-key columns, ascending with nulls last."""
    tiebreak_cols = [name for name in rows.columns if name not in keys] or keys
    sort_order = [*order_by, *(asc_nulls_last(name) for name in tiebreak_cols)]
    return top_per_key(rows, keys, sort_order, 1, "_position").drop("_position")


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Keep the latest row per key by ``version_cols``, treating null as the oldest version."""
    return first_per_key(rows, keys, [desc_nulls_last(name) for name in version_cols])


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, each with its ``row_count``."""
    return (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
        .filter(col("row_count") > 1)
    )


def repeat_rows(rows: DataFrame, num_copies: Column, name: str) -> DataFrame:
    """Repeat each row, numbering its copies from 1 in column ``name``. Copies are generated in chunks to avoid skew."""
    chunk_starts = sequence(lit(1), num_copies, lit(COPIES_PER_CHUNK))
    chunks = (
        rows.filter(num_copies > 0)
        .withColumn(name, explode(chunk_starts))
        .repartition(name, *rows.columns)
    )
    chunk_end = least(col(name) + COPIES_PER_CHUNK - 1, num_copies)
    return chunks.withColumn(name, explode(sequence(name, chunk_end)))

"""Many-to-one joins.

No table gets a broadcast hint. Dimensions grow with the business, so Spark broadcasts a side only when its
measured size allows and shuffles otherwise. Only Bloom filters, whose size is bounded, are always broadcast.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from starloom.functions.dates import month_number
from starloom.session import get_broadcast_threshold, estimate_size_bytes

FILTER_WORDS = 1 << 19

_ROUTE = "_route"


def lookup_join(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose join key may be skewed, to a lookup ``table`` with few rows per key.

    Adaptive query execution splits a skewed join partition only if both inputs come directly from a shuffle
    and nothing downstream relies on the join's partitioning. An adjacent join or aggregation on the same key
    would reuse that partitioning and silently keep the hot key in one task. The extra, derived join column
    forces dedicated shuffles for this join, so it can always be split. The column is nearly always false, so
    its size in a compressed shuffle is negligible.
    """
    keys = [on] if isinstance(on, str) else list(on)
    routing_col = (
        F.hash(*(_cast_to_common_type(rows, table, key) for key in keys)) == 0
    ).alias(_ROUTE)
    return (
        rows.select("*", routing_col)
        .join(table.select("*", routing_col), [*keys, _ROUTE], how)
        .drop(_ROUTE)
    )


def semi_join(table: DataFrame, batch: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of a large ``table`` whose keys occur in a materialized ``batch``.

    An outer join from the batch would shuffle the whole table. This needs only a scan if the batch can be
    broadcast, and otherwise shuffles just the rows that pass a Bloom filter built from the batch.
    """
    batch_keys_df = batch.select(*keys).distinct()
    if _exceeds_broadcast_threshold(batch_keys_df):
        table = _apply_bloom_filter(table, batch, keys, "left_semi")
    return lookup_join(table, batch_keys_df, keys, "left_semi")


def anti_join(table: DataFrame, batch: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of a materialized ``table`` with no match in ``batch``, limiting shuffles like ``semi_join``."""
    if not _exceeds_broadcast_threshold(batch.select(*keys)):
        return table.join(batch, list(keys), "left_anti")
    candidates_df = _apply_bloom_filter(table, batch, keys, "left_semi")
    return candidates_df.join(batch, list(keys), "left_anti").unionByName(
        _apply_bloom_filter(table, batch, keys, "left_anti")
    )


def lookup_key(
    rows: DataFrame, dimension: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Add a dimension's surrogate key, or null where the natural key is null or unmatched."""
    return lookup_join(rows, dimension.select(natural_key, surrogate_key), natural_key)


def lookup_role_keys(
    rows: DataFrame,
    dimension: DataFrame,
    natural_key: str,
    surrogate_key: str,
    roles: Mapping[str, str],
) -> DataFrame:
    """Add surrogate keys from a role-playing dimension. ``roles`` maps each new key column to its join column."""
    for role_key, join_key in roles.items():
        role_df = dimension.select(
            col(natural_key).alias(join_key), col(surrogate_key).alias(role_key)
        )
        rows = lookup_join(rows, role_df, join_key)
    return rows


def join_aggregate(
    parents: DataFrame, children: DataFrame, on: str, *aggregates: Column
) -> DataFrame:
    """Add aggregates of each parent's child rows, or nulls if it has none.

    Children are aggregated before the join, which prevents fan-out and reduces large groups before the shuffle.
    """
    return parents.join(children.groupBy(on).agg(*aggregates), on, "left")


def lookup_as_of(rows: DataFrame, history: DataFrame, key: str, day: str) -> DataFrame:
    """Join each row to the version in ``history`` that was valid on its ``day``, adding nulls if there is none.

    Versions run from ``start_date`` (inclusive) to ``end_date`` (exclusive, null for the current version)
    and do not overlap. Closed versions are exploded into one row per month they span, so a row is compared
    with at most 31 of them regardless of the length of its key's history.
    """
    attributes = [name for name in history.columns if name != key]
    version = struct(*attributes)
    current_df = history.filter(col("end_date").isNull()).select(
        key, version.alias("_open")
    )
    closed_df = history.filter(col("end_date").isNotNull()).select(
        col(key).alias("_key"),
        explode(sequence(month_number("start_date"), month_number("end_date"))).alias(
            "_month"
        ),
        version.alias("_closed"),
    )
    join_condition = (
        (col(key) == col("_key"))
        & (month_number(day) == col("_month"))
        & (col(day) >= col("_closed.start_date"))
        & (col(day) < col("_closed.end_date"))
    )
    valid_version = when(col(day) >= col("_open.start_date"), col("_open")).otherwise(
        col("_closed")
    )
    joined_df = lookup_join(rows, current_df, key).join(
        closed_df, join_condition, "left"
    )
    return joined_df.select(
        *rows.columns, *(valid_version[name].alias(name) for name in attributes)
    )


def _exceeds_broadcast_threshold(keys: DataFrame) -> bool:
    """Return whether ``keys`` may be too large to broadcast, allowing for the column that ``lookup_join`` adds."""
    return 1.5 * estimate_size_bytes(keys) > get_broadcast_threshold(keys.sparkSession)


def _apply_bloom_filter(
    table: DataFrame, batch: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Semi-join or anti-join ``table`` to a Bloom filter, in which each key of ``batch`` sets three bits of a word."""
    key_hash = xxhash64(*(_cast_to_common_type(table, batch, key) for key in keys))
    word_index = shiftrightunsigned(key_hash, 18) % FILTER_WORDS
    mask = lit(0).cast("long")
    for shift in (0, 6, 12):
        bit_position = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_position)
        )
    bloom_df = batch.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    return table.join(
        broadcast(bloom_df),
        (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) == mask),
        how,
    )


def _cast_to_common_type(rows: DataFrame, table: DataFrame, key: str) -> Column:
    """Cast a join key to the common type of both sides, since equal values of different types hash differently."""
    if rows.schema[key].dataType == table.schema[key].dataType:
        return col(key)
    return col(key).cast(rows.select(key).union(table.select(key)).schema[key].dataType)

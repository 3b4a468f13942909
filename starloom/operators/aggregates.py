"""Aggregation helpers. Exact modes and quantiles are computed from value counts, without collecting whole groups."""

from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    inline,
    lit,
    struct,
    when,
)

from starloom.functions import ColumnOrName, column
from starloom.operators.joins import lookup_join

MEDIAN = Fraction(1, 2)


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables that have the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, tables)


def named(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``select`` and ``agg``."""
    return [expression.alias(name) for name, expression in expressions.items()]


def sum_where(count: ColumnOrName, condition: Column | None = None) -> Column:
    """Sum partial counts, optionally only where ``condition`` holds. Return 0 if there are none."""
    count = column(count)
    return coalesce(
        F.sum(count if condition is None else when(condition, count)), lit(0)
    )


def aggregate_rows(
    rows: DataFrame, aggregate_sets: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Return one row per set of global aggregates, all computed in a single pass over ``rows``."""
    structs = array(*(struct(*named(expressions)) for expressions in aggregate_sets))
    return rows.agg(structs.alias("lines")).select(inline("lines"))


def union_with_labels(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union tables, tagging each row with its table's label in ``label_col``. Missing columns are null."""
    labelled_tables = (
        df.withColumn(label_col, lit(label)) for label, df in tables.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_tables
    )


def group_by_label(
    rows: DataFrame, label_col: str, labels: Iterable[str]
) -> GroupedData:
    """Group ``union_with_labels`` output by label in one shuffle. A null row per label preserves empty tables."""
    placeholders = rows.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(labels))).alias(label_col)
    )
    return rows.unionByName(placeholders, allowMissingColumns=True).groupBy(label_col)


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate value counts, one row per value, to the non-null mode. Ties go to the smallest value."""
    sort_key = struct((-col(count_col)).alias("rarity"), col(value_col).alias("value"))
    return F.min(when(col(value_col).isNotNull(), sort_key))["value"]


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Prepare a histogram, one row per key and value, for ``quantile``.

    Adds ``last_position``, the cumulative count within the group in ascending value order, and ``group_size``.
    """
    window = Window.partitionBy(*keys)
    return histogram.withColumns(
        {
            "last_position": F.sum(count_col).over(window.orderBy(value_col)),
            "group_size": F.sum(count_col).over(window),
        }
    )


def quantile(value_col: str, q: Fraction) -> Column:
    """Aggregate ``with_cumulative_counts`` rows to the value at position ``ceil(q * n)``, using integer arithmetic."""
    return F.min(when(_reaches_quantile(col("last_position"), q), col(value_col)))


def exact_median(
    rows: DataFrame, key: str, value_col: str, band_width: int
) -> DataFrame:
    """Compute each key's ``group_size`` and ``median``, the non-null value at position ``ceil(n / 2)``.

    Intended for fixed-precision values whose cardinality may be too high to sort in one task. Values are counted in
    buckets of ``band_width`` to locate the median's bucket, and only that bucket's distinct values are sorted.
    """
    histogram = rows.dropna(subset=[value_col]).groupBy(key, value_col).count()
    histogram = histogram.withColumn("band", floor(col(value_col) / band_width))
    buckets = with_cumulative_counts(
        histogram.groupBy(key, "band").agg(F.sum("count").alias("count")),
        [key],
        "band",
        "count",
    )
    count_below = col("last_position") - col("count")
    median_buckets = buckets.filter(
        _reaches_quantile(col("last_position"), MEDIAN)
        & ~_reaches_quantile(count_below, MEDIAN)
    )
    candidates = lookup_join(
        histogram,
        median_buckets.select(key, "band", "group_size", count_below.alias("below")),
        [key, "band"],
        "inner",
    )
    position = col("below") + F.sum("count").over(
        Window.partitionBy(key).orderBy(value_col)
    )
    return (
        candidates.withColumn("last_position", position)
        .groupBy(key, "group_size")
        .agg(quantile(value_col, MEDIAN).alias("median"))
    )


def _reaches_quantile(position: Column, q: Fraction) -> Column:
    return position * q.denominator >= col("group_size") * q.numerator

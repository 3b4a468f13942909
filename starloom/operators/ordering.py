"""Dense keys, running totals and lag values, without sorting a whole table or a hot key in one task.

Rows are range-partitioned using sampled boundaries. The boundaries are fixed as literals, so a retried task
assigns every row to the same range. Each range is sorted independently, and only a total or a boundary row is
carried over to the next. The choice of boundaries affects only load balance, never the result.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    from_json,
    get,
    isnull,
    lag,
    lead,
    lit,
    rand,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from starloom.functions import ColumnOrName, column, null_to_false
from starloom.operators.dedup import first_per_key
from starloom.scratch import materialize
from starloom.session import estimate_size_bytes

MAX_RANGES = 32_768
RANGES_PER_PARTITION = 4
SAMPLES_PER_RANGE = 20
ESTIMATED_ROW_BYTES = 128

_RANGE_COLUMN = "_range"


@dataclass(frozen=True)
class Ranges:
    """Range boundaries for a sort order, stored as the levels of a binary search tree. An empty table has no levels."""

    order_by: Sequence[ColumnOrName]
    levels: Sequence[Column]

    @classmethod
    def sample(cls, df: DataFrame, order_by: Sequence[ColumnOrName]) -> "Ranges":
        """Build ranges with roughly equal row counts. The sample size is independent of the table size."""
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        range_count = min(num_partitions * RANGES_PER_PARTITION, MAX_RANGES - 1)
        keys_df = df.select(_sort_key(order_by).alias("key"))
        # Estimate the row count from the table size, so count() is needed only if the sample is too small.
        estimated_rows = estimate_size_bytes(keys_df) // ESTIMATED_ROW_BYTES
        boundaries = _sample_range_boundaries(keys_df, estimated_rows, range_count)
        if (
            estimated_rows > range_count * SAMPLES_PER_RANGE
            and len(boundaries) < range_count / 2
        ):
            boundaries = _sample_range_boundaries(keys_df, df.count(), range_count)
        strides = (2**power for power in reversed(range(len(boundaries).bit_length())))
        key_type = keys_df.schema["key"].dataType
        return cls(
            order_by,
            [
                _array_literal(boundaries[stride - 1 :: 2 * stride], key_type)
                for stride in strides
            ],
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's range index (the number of boundaries below it), using one comparison per tree level."""
        ranged_df = df.withColumns(
            {"_sort_key": _sort_key(self.order_by), _RANGE_COLUMN: lit(0)}
        )
        node = col(_RANGE_COLUMN)
        for boundaries in self.levels:
            ranged_df = ranged_df.withColumn(
                _RANGE_COLUMN,
                node * 2
                + null_to_false(col("_sort_key") > get(boundaries, node)).cast("int"),
            )
        return ranged_df.drop("_sort_key")

    def spread(self, df: DataFrame) -> DataFrame:
        """Replicate rows that have only the first sort column (non-null) to each range that can contain their value."""
        if len(self.order_by) == 1:
            return self.assign(df)
        value = column(self.order_by[0])
        endpoints = ("_first", "_last")

        def get_child_index(endpoint: str, boundaries: Column) -> Column:
            boundary = get(boundaries, col(endpoint))
            is_past_boundary = (
                value > boundary["part_0"]
                if endpoint == "_first"
                else value >= boundary["part_0"]
            )
            return col(endpoint) * 2 + coalesce(
                is_past_boundary, boundary.isNotNull()
            ).cast("int")

        ranged_df = df.withColumns(dict.fromkeys(endpoints, lit(0)))
        for boundaries in self.levels:
            ranged_df = ranged_df.withColumns(
                {
                    endpoint: get_child_index(endpoint, boundaries)
                    for endpoint in endpoints
                }
            )
        return ranged_df.withColumn(_RANGE_COLUMN, explode(sequence(*endpoints))).drop(
            *endpoints
        )

    def attach(self, df: DataFrame, parents: Sequence[DataFrame]) -> DataFrame:
        """Assign ranges and add the minimum of each column of ``parents``, keyed on the first sort column.

        Parent rows are included in the shuffle that sorts the ranges, which avoids a separate join shuffle.
        A hot key is split across ranges like any other part of the sort order. Null and unmatched keys get nulls.
        """
        if not parents:
            return self.assign(df)
        key = self.order_by[0]
        parents_df = self.spread(_union_by_name(parents).dropna(subset=[key]))
        combined_df = _union_by_name(
            [self.assign(df).withColumn("_is_row", lit(True)), parents_df]
        )
        key_window = Window.partitionBy(_RANGE_COLUMN, key)
        min_values = {
            name: F.min(name).over(key_window)
            for name in parents_df.columns
            if name not in (key, _RANGE_COLUMN)
        }
        sorted_df = combined_df.repartition(_RANGE_COLUMN).sortWithinPartitions(
            _RANGE_COLUMN, *self.order_by
        )
        return sorted_df.withColumns(min_values).filter("_is_row").drop("_is_row")

    def sum_so_far(self, amount: Column) -> Column:
        """Return the running total of ``amount`` within each range, including the current row."""
        range_window = Window.partitionBy(_RANGE_COLUMN).orderBy(*self.order_by)
        return F.sum(amount).over(
            range_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )


def with_dense_key(
    df: DataFrame,
    name: str,
    order_by: Sequence[ColumnOrName],
    after: int = 0,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Prepend a column that numbers the rows from ``after + 1``, without gaps, in ascending order."""
    numbered_df = with_running_totals(df, order_by, {name: lit(1)}, origin)
    return numbered_df.select((col(name) + after).alias(name), *df.columns)


def with_dense_key_and_parents(
    df: DataFrame,
    name: str,
    order_by: Sequence[str],
    parents: Sequence[DataFrame],
    origin: DataFrame,
) -> DataFrame:
    """Add a dense key and the columns of ``parents`` in one shuffle. See ``with_dense_key`` and ``Ranges.attach``."""
    ranges = Ranges.sample(origin, order_by)
    totals, schema = _collect_range_totals(ranges.assign(origin), {name: count("*")})
    return _assign_row_numbers(df, parents, ranges, totals, schema[name])


def deduplicate_with_dense_key(
    df: DataFrame,
    name: str,
    natural_key: str,
    enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
    parents: Sequence[DataFrame] = (),
) -> DataFrame:
    """Deduplicate by natural key and number the rows from 1 in key order.

    Duplicates are rare, so the pass that sizes the ranges also checks whether deduplication is needed.
    ``enrich`` joins extra columns before numbering. ``parents`` add columns by natural key, as in ``Ranges.attach``.
    """
    ranges = Ranges.sample(df, [natural_key])
    counts = {
        "rows": count("*"),
        name: count_distinct(natural_key) + F.max(isnull(natural_key).cast("int")),
    }
    totals, schema = _collect_range_totals(ranges.assign(df), counts)
    if any(total["rows"] > total[name] for total in totals.values()):
        df = first_per_key(df, [natural_key])
    return _assign_row_numbers(enrich(df), parents, ranges, totals, schema[name])


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    amounts: Mapping[str, Column],
    origin: DataFrame | None = None,
) -> DataFrame:
    """Add an inclusive running total of each amount, in ascending order. Amounts must be non-null.

    The sort columns are scanned eagerly, and at most ``MAX_RANGES`` boundaries and totals are collected to
    the driver, so ``df`` should be a materialized table. If it is such a table with extra columns joined on,
    pass the base table as ``origin`` so that the joins run only once.
    """
    origin = df if origin is None else origin
    ranges = Ranges.sample(origin, order_by)
    if not ranges.levels:
        sums_df = df.select(
            *(F.sum(amount).alias(name) for name, amount in amounts.items())
        )
        return df.withColumns(
            {field.name: lit(None).cast(field.dataType) for field in sums_df.schema}
        )
    totals, schema = _collect_range_totals(
        ranges.assign(origin), {name: F.sum(amount) for name, amount in amounts.items()}
    )
    running_totals = {
        name: ranges.sum_so_far(amounts[name])
        + _sum_preceding_ranges(totals, schema[name])
        for name in amounts
    }
    return ranges.assign(df).withColumns(running_totals).drop(_RANGE_COLUMN)


def materialize_with_running_total(
    df: DataFrame,
    name: str,
    amount: Column,
    ranges: Ranges,
    compression: str | None = None,
) -> DataFrame:
    """Add a running total like ``with_running_totals``, materializing the rows once to avoid costly recomputation."""
    materialized_df = materialize(
        ranges.assign(df).withColumn(name, ranges.sum_so_far(amount)), name, compression
    )
    totals, schema = _collect_range_totals(materialized_df, {name: F.sum(amount)})
    return materialized_df.withColumn(
        name, col(name) + _sum_preceding_ranges(totals, schema[name])
    ).drop(_RANGE_COLUMN)


def with_lag(
    df: DataFrame, name: str, value: ColumnOrName, key: str, ranges: Ranges
) -> DataFrame:
    """Add the ``lag`` of ``value``, partitioned by ``key``. The sort order of ``ranges`` must start with ``key``.

    If a key spans several ranges, only its first and last row in each range are shuffled to a single task.
    """
    range_window = Window.partitionBy(key, _RANGE_COLUMN).orderBy(*ranges.order_by)
    flagged_df = ranges.assign(df).withColumns(
        {
            name: lag(value).over(range_window),
            "_opens": lag(lit(False), default=True).over(range_window),
            "_closes": lead(lit(False), default=True).over(range_window),
        }
    )
    is_boundary_row = col("_opens") | col("_closes")
    cross_range_lag = lag(value).over(Window.partitionBy(key).orderBy(*ranges.order_by))
    boundary_df = flagged_df.filter(is_boundary_row).withColumn(
        name, when(col("_opens"), cross_range_lag).otherwise(col(name))
    )
    return (
        flagged_df.filter(~is_boundary_row)
        .unionByName(boundary_df)
        .select(*df.columns, name)
    )


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _assign_row_numbers(
    df: DataFrame,
    parents: Sequence[DataFrame],
    ranges: Ranges,
    totals: Mapping[int, Row],
    count_field: StructField,
) -> DataFrame:
    if not totals:
        combined_df = _union_by_name([df, *(parent.limit(0) for parent in parents)])
        return combined_df.select(lit(None).cast("bigint").alias(count_field.name), "*")
    row_number = ranges.sum_so_far(lit(1)) + _sum_preceding_ranges(totals, count_field)
    return (
        ranges.attach(df, parents)
        .select(row_number.cast("bigint").alias(count_field.name), "*")
        .drop(_RANGE_COLUMN)
    )


def _sample_range_boundaries(
    keys_df: DataFrame, row_count: int, range_count: int
) -> list[str]:
    """Return up to ``range_count`` sorted keys as JSON. The sample size is bounded even if ``row_count`` is wrong."""
    sample_size = range_count * SAMPLES_PER_RANGE
    sample_df = keys_df.withColumn("draw", rand(seed=0)).filter(
        col("draw") < sample_size / max(row_count, 1)
    )
    boundaries = F.filter(
        sort_array(collect_list("key")), lambda _, index: index % SAMPLES_PER_RANGE == 0
    )
    return (
        sample_df.orderBy("draw")
        .limit(sample_size)
        .agg(transform(boundaries, lambda boundary: to_json(boundary)))
        .first()[0]
    )


def _collect_range_totals(
    ranged_df: DataFrame, aggregates: Mapping[str, Column]
) -> tuple[dict[int, Row], StructType]:
    totals_df = ranged_df.groupBy(_RANGE_COLUMN).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return {row[_RANGE_COLUMN]: row for row in totals_df.collect()}, totals_df.schema


def _sum_preceding_ranges(totals: Mapping[int, Row], field: StructField) -> Column:
    """Return the sum of ``field`` over all ranges preceding the current row's range."""
    range_totals = (
        totals[index][field.name] if index in totals else 0
        for index in range(max(totals, default=0))
    )
    return _array_literal(
        map(str, accumulate(range_totals, initial=0)), field.dataType
    )[col(_RANGE_COLUMN)]


def _sort_key(order_by: Sequence[ColumnOrName]) -> Column:
    return struct(
        *(
            column(sort_col).alias(f"part_{index}")
            for index, sort_col in enumerate(order_by)
        )
    )


def _array_literal(json_values: Iterable[str], element_type: DataType) -> Column:
    """Build an array literal that is a single query plan node regardless of its length."""
    return from_json(lit(f"[{','.join(json_values)}]"), ArrayType(element_type))

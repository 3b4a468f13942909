"""Test relational operators against brute-force results and check their query plans under data skew."""

import random
from datetime import date, timedelta
from decimal import Decimal
from itertools import accumulate, pairwise
from statistics import median_low

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, spark_partition_id, when

from starloom.operators import aggregates, dedup, joins, ordering
from tests.support import (
    get_physical_plan,
    table,
    collect_tuples,
    create_isolated_session,
)


@pytest.fixture
def cramped(spark):
    """Return a session with auto-broadcast disabled and AQE thresholds low enough to split a few thousand rows."""
    return create_isolated_session(
        spark,
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        },
    )


def make_skewed_df(spark, row_count=60_000):
    """Return a DataFrame in which a third of the rows have key 0."""
    return spark.range(row_count, numPartitions=8).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )


def max_partition_rows(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(keys=st.lists(st.none() | st.text(max_size=3), max_size=200))
@example(keys=[None, "", "a", "a", "B", "Ａ", "\U0001f600", '"', "\\", "\x00"] * 30)
def test_dense_keys_follow_code_point_order(spark, keys):
    numbered_df = ordering.with_dense_key(
        table(spark, "id string", zip(keys)), "key", ["id"], after=10
    )
    sorted_keys = sorted(keys, key=lambda key: (key is not None, key or ""))
    assert collect_tuples(numbered_df) == list(enumerate(sorted_keys, start=11))


def test_dense_keys_balance_partitions_when_leading_column_is_skewed(cramped):
    numbered_df = ordering.with_dense_key(
        make_skewed_df(cramped), "number", ["key", "id"]
    )
    assert max_partition_rows(numbered_df.filter(col("number") > 0)) < 6_000
    sorted_ids = sorted(range(60_000), key=lambda id_: (id_ if id_ % 3 else 0, id_))
    assert collect_tuples(numbered_df, "number", "id") == list(
        enumerate(sorted_ids, start=1)
    )


def test_dense_keys_are_stable_across_task_retries(spark):
    def fail_first_attempts(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a lost executor, made up for the test")

    source_df = spark.range(1_000, numPartitions=2)
    flaky_df = source_df.mapInArrow(fail_first_attempts, source_df.schema)
    numbered_df = ordering.with_dense_key(flaky_df, "key", ["id"], origin=source_df)
    retried_df = numbered_df.mapInArrow(fail_first_attempts, numbered_df.schema)
    assert collect_tuples(retried_df) == [(id_ + 1, id_) for id_ in range(1_000)]


def test_running_totals_of_decimals_are_exact(spark):
    amounts = [
        Decimal(cents) / 100
        for cents in random.Random(1).sample(range(-(10**9), 10**10), 500)
    ]
    df = table(spark, "amount decimal(10,2)", zip(amounts))
    totals_df = ordering.with_running_totals(
        df, [-col("amount")], {"total": col("amount")}
    )
    amounts_desc = sorted(amounts, reverse=True)
    assert collect_tuples(totals_df) == sorted(
        zip(amounts_desc, accumulate(amounts_desc))
    )


def test_lag_crosses_range_partition_boundaries(spark):
    times = {
        key: sorted(random.Random(key).sample(range(200), size))
        for key, size in enumerate([1, 2, 15, 150])
    }
    df = table(
        spark,
        "key int, time int",
        ((key, time) for key in times for time in times[key]),
    )
    lagged_df = ordering.with_lag(
        df, "before", "time", "key", ordering.Ranges.sample(df, ["key", "time"])
    )
    assert collect_tuples(lagged_df) == [
        (key, time, previous)
        for key in times
        for previous, time in pairwise([None, *times[key]])
    ]


def test_lookup_join_splits_skewed_partition_unlike_plain_join(cramped):
    df = make_skewed_df(cramped)
    counts_df = df.groupBy("key").count()
    plain_join_df = df.join(counts_df, "key", "left")
    lookup_join_df = joins.lookup_join(df, counts_df, "key")

    assert collect_tuples(lookup_join_df) == collect_tuples(plain_join_df)
    assert "skew=true" in get_physical_plan(lookup_join_df)
    assert "skew=true" not in get_physical_plan(plain_join_df)


def test_lookups_keep_unmatched_rows_and_never_match_null_keys(spark):
    df = table(
        spark,
        "origin string, destination string",
        [("a", "b"), ("b", "?"), (None, "a")],
    )
    locations_df = table(spark, "zip string, key int", [("a", 1), ("b", 2), (None, 3)])
    result_df = joins.lookup_role_keys(
        df, locations_df, "zip", "key", {"from": "origin", "to": "destination"}
    )
    assert collect_tuples(result_df, "from", "to") == [(None, 1), (1, 2), (2, None)]


@pytest.mark.parametrize("other_type", ["bigint", "decimal(12,2)", "double"])
def test_lookup_join_matches_keys_of_different_types(spark, other_type):
    df, lookup_df = (
        spark.range(5).select(col("id").cast(data_type))
        for data_type in ("int", other_type)
    )
    assert collect_tuples(
        joins.lookup_join(df, lookup_df, "id", "inner")
    ) == collect_tuples(df)


def test_range_partitions_are_balanced_despite_inaccurate_size_estimate(cramped):
    filtered_df = cramped.range(3_000_000, numPartitions=4).filter(col("id") % 600 == 0)
    numbered_df = ordering.with_dense_key(filtered_df, "number", ["id"])
    assert max_partition_rows(
        numbered_df.filter(col("number") == col("id") / 600 + 1)
    ) in range(150, 600)


def test_deduplication_assigns_one_dense_key_per_distinct_key(cramped):
    df = make_skewed_df(cramped, 600).withColumn("key", nullif("key", lit(1)))
    expected = [(None, 1), (0, 0), *((id_, id_) for id_ in range(2, 600) if id_ % 3)]
    deduplicated_df = ordering.deduplicate_with_dense_key(df, "number", "key")
    assert collect_tuples(deduplicated_df, "number", "key", "id") == [
        (number, *row) for number, row in enumerate(expected, start=1)
    ]


def test_as_of_lookup_returns_version_valid_on_each_date(spark):
    days = [date(2017, 12, 20) + timedelta(offset) for offset in range(120)]
    intervals = {
        1: [(3, 4), (4, 12), (12, 90), (90, None)],
        2: [(10, 20), (60, 70)],
        3: [],
    }
    versions = [
        (key, days[start], end and days[end])
        for key in intervals
        for start, end in intervals[key]
    ]
    rows = [(key, day) for key in [None, *intervals] for day in [None, *days]]

    result_df = joins.lookup_as_of(
        table(spark, "key int, day date", rows),
        table(spark, "key int, start_date date, end_date date", versions),
        "key",
        "day",
    )

    def find_version_start(key, day):
        starts = (
            start
            for version_key, start, end in versions
            if version_key == key and day and start <= day < (end or date.max)
        )
        return next(starts, None)

    assert collect_tuples(result_df, "key", "day", "start_date") == [
        (key, day, find_version_start(key, day)) for key, day in rows
    ]


def test_deduplication_is_independent_of_input_order(spark):
    rows = [
        ("a", 2, None),
        ("a", 2, "y"),
        ("a", 2, "x"),
        ("a", 1, "a"),
        ("a", None, "a"),
        (None, None, None),
    ]
    for input_rows in (rows, rows[::-1]):
        notes_df = table(spark, "key string, version int, note string", input_rows)
        latest_df = dedup.latest_per_key(notes_df, ["key"], ["version"])
        assert collect_tuples(latest_df) == [(None, None, None), ("a", 2, "x")]


def test_partial_deduplication_runs_before_shuffle(spark):
    plan = get_physical_plan(dedup.first_per_key(make_skewed_df(spark), ["key"]))
    assert "Partial" in plan.partition("Exchange")[2]


def test_repeat_rows_distributes_large_counts_across_partitions(cramped, monkeypatch):
    monkeypatch.setattr(dedup, "COPIES_PER_CHUNK", 100)
    counts = [("a", 0), ("b", 1), ("c", 100), ("d", 5_001), ("e", None)]
    repeated_df = dedup.repeat_rows(
        table(cramped, "key string, times bigint", counts), col("times"), "copy"
    )
    assert collect_tuples(repeated_df, "key", "copy") == [
        (key, i + 1) for key, count in counts for i in range(count or 0)
    ]
    assert max_partition_rows(repeated_df) < 1_000


def test_medians_are_exact_across_buckets(spark):
    rng = random.Random(2)
    values = {
        size: [rng.randint(-30, 30) for _ in range(size)]
        for size in (1, 2, 3, 10, 11, 400)
    }
    rows = [(key, value) for key in values for value in [*values[key], None]]
    medians_df = aggregates.exact_median(
        table(spark, "key int, value int", rows), "key", "value", band_width=7
    )
    assert collect_tuples(medians_df) == [
        (size, size, median_low(values[size])) for size in values
    ]

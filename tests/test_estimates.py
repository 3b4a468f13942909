"""Test that sketches and samples stay within their documented error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, when

from starloom import schemas
from starloom.functions import sql
from starloom.functions.orders import PURCHASED_AT, DELIVERED_AT
from starloom.mining import queries as mining
from starloom.operators.heavy_hitters import heavy_hitters
from starloom.reports import buyers
from starloom.reports import queries as reports
from starloom.sources.tables import TableFolder
from tests.support import run_sql, collect_tuples

STATE = sql.state_label("customer_state")


@pytest.fixture(params=["odd_dir", "large_sample_dir"])
def source_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_buyers_within_error_bound(spark, source_dir):
    exact_sql = f"""
        SELECT state, month, count(*), count(DISTINCT customer_unique_id)
        FROM (
            SELECT *, {STATE} AS state, {sql.month_key("order_purchase_timestamp")} AS month
            FROM src_orders JOIN src_customers USING (customer_id)
        ) WHERE month IS NOT NULL GROUP BY CUBE (state, month)"""
    estimates_df = reports.approx_distinct_buyers(spark, source_dir)
    estimated_rows = collect_tuples(
        estimates_df, "state", "purchase_month", "order_count", "buyers", "level"
    )

    exact_rows = collect_tuples(run_sql(source_dir, exact_sql))
    for (*group, estimate, level), (*exact_group, exact_count) in zip(
        estimated_rows, exact_rows, strict=True
    ):
        assert group == exact_group
        assert level == (
            "_".join(name for name, value in zip(("state", "month"), group) if value)
            or "total"
        )
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_delivery_quantiles_within_rank_error_bound(spark, source_dir):
    exact_sql = f"""
        SELECT {STATE}, list(took ORDER BY took)
        FROM (SELECT *, {sql.hours(PURCHASED_AT, DELIVERED_AT)} AS took FROM src_orders)
        LEFT JOIN src_customers USING (customer_id) WHERE {sql.IS_DELIVERED} AND took IS NOT NULL GROUP BY 1"""
    hours = dict(collect_tuples(run_sql(source_dir, exact_sql)))
    estimates = collect_tuples(reports.approx_delivery_quantiles(spark, source_dir))

    assert [(state, count) for state, count, *_ in estimates] == [
        (state, len(hours[state])) for state in hours
    ]
    for state, count, *quantiles in estimates:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(hours[state], value - 1e-9) + 1,
                bisect_right(hours[state], value + 1e-9) + 1,
            )
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.002 * count + 1
            )


def test_seller_and_product_heavy_hitters_within_error_bound(spark, source_dir):
    result_rows = collect_tuples(mining.approx_heavy_hitters(spark, source_dir))
    for kind in ("seller", "product"):
        exact_sql = f"SELECT {kind}_id, count(*) FROM src_items WHERE {kind}_id IS NOT NULL GROUP BY 1"
        exact_counts = dict(collect_tuples(run_sql(source_dir, exact_sql)))
        total = sum(exact_counts.values())
        estimates = {
            id_: count
            for row_kind, id_, count, total_rows in result_rows
            if row_kind == kind and total_rows == total
        }

        assert {
            id_ for id_ in exact_counts if exact_counts[id_] >= 0.005 * total
        } <= estimates.keys()
        assert all(exact_counts[id_] >= 0.004 * total for id_ in estimates)
        assert all(
            abs(estimates[id_] - exact_counts[id_]) <= 0.001 * total
            for id_ in estimates
        )


def test_heavy_hitters_when_cardinality_far_exceeds_counters(spark):
    bucket = col("id") % 1000
    value = (
        when(bucket < 333, -1)
        .when(bucket < 338, -2)
        .when(bucket < 341, -3)
        .otherwise(col("id"))
    )
    df = spark.range(600_000, numPartitions=6).select(
        value.cast("string").alias("value")
    )

    estimates = dict(
        collect_tuples(
            heavy_hitters(df, "value", share=0.005, slack=0.001), "id", "estimated_rows"
        )
    )

    assert estimates.keys() == {"-1", "-2"}
    assert abs(estimates["-1"] - 199_800) <= 600 and abs(estimates["-2"] - 3_000) <= 600


def test_buyer_sample_includes_all_related_rows_and_is_subset_of_larger_sample(
    spark, sample_dir, folder
):
    exact_sql = """
        SELECT customer_unique_id, count(DISTINCT customer_id), count(order_id),
            coalesce(sum(items), 0)::BIGINT, coalesce(sum(payments), 0)::BIGINT
        FROM src_customers LEFT JOIN src_orders USING (customer_id)
        LEFT JOIN (SELECT order_id, count(*) AS items FROM src_items GROUP BY 1) USING (order_id)
        LEFT JOIN (SELECT order_id, count(*) AS payments FROM src_payments GROUP BY 1) USING (order_id) GROUP BY 1"""
    all_buyers = set(collect_tuples(run_sql(sample_dir, exact_sql)))
    sampled_buyers = collect_tuples(
        reports.sample_orders_consistent(spark, sample_dir, folder.root)
    )

    assert set(sampled_buyers) <= all_buyers
    assert abs(len(sampled_buyers) - 0.1 * len(all_buyers)) <= 1.5 * math.sqrt(
        len(all_buyers)
    )
    for column_index, name in enumerate(
        ("src_customers", "src_orders", "src_items", "src_payments"), start=1
    ):
        assert folder.read_as_stored(name).schema == schemas.TABLE_SCHEMAS[name]
        assert folder.read(name).count() == sum(
            buyer[column_index] for buyer in sampled_buyers
        )

    buyers.write_buyer_sample(TableFolder(spark, sample_dir), folder, share=0.2)
    assert {buyer[:1] for buyer in sampled_buyers} < set(
        collect_tuples(folder.read("src_customers"), "customer_unique_id")
    )


def test_full_buyer_sample_excludes_only_orphan_rows(spark, odd_dir, folder):
    sources = TableFolder(spark, odd_dir)
    buyers.write_buyer_sample(sources, folder, share=1)

    def get_excluded_ids(name):
        return {
            row[0]
            for row in set(collect_tuples(sources.read(name)))
            ^ set(collect_tuples(folder.read(name)))
        }

    assert get_excluded_ids("src_customers") == set()
    assert get_excluded_ids("src_orders") == {"o4"}
    assert get_excluded_ids("src_items") == {"o4", "lost", "lost "}
    assert get_excluded_ids("src_payments") == {"new"}

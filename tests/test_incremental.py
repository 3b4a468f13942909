"""Test that incremental merges are independent of batch order, idempotent, and recoverable after interruption."""

import pytest
from pyspark.sql.functions import col

from starloom import schemas
from starloom.incremental import sql
from starloom.incremental.changes import (
    apply_changes,
    iter_equal_period_batches,
    iter_monthly_batches,
)
from starloom.incremental.facts import DeliveryFact, MonthlyPaymentFact
from starloom.incremental.orders import OrderTable, StableOrderDimension, diff_snapshots
from starloom.incremental.queries import fact_sale_incremental
from starloom.incremental.sales import SaleFact
from starloom.incremental.sellers import SellerHistory
from starloom.sources.keyed import KeyedTable
from starloom.sources.tables import TableFolder
from starloom.warehouse.sql import FACT_SALE
from tests.support import (
    assert_same_table,
    list_data_files,
    run_sql,
    table,
    collect_tuples,
)


@pytest.fixture(scope="module")
def sources(spark, odd_dir):
    return TableFolder(spark, odd_dir)


@pytest.fixture(scope="module")
def batches(sources):
    return dict(iter_monthly_batches(sources.read("order_changes")))


def test_order_merge_handles_out_of_order_batches_and_replay_is_noop(
    sources, batches, folder
):
    orders = OrderTable(folder)
    orders.load(sources.read("src_orders"))
    orders.merge(batches[201811])
    orders.merge(batches[201810])
    files_after_merge = set(orders.read().inputFiles())

    OrderTable(folder).merge(batches[201811])

    assert set(orders.read().inputFiles()) == files_after_merge
    assert_same_table(orders.read().toArrow(), run_sql(sources.root, sql.ORDERS_UPSERT))


def test_replay_assigns_no_new_surrogate_keys(sources, batches, folder):
    StableOrderDimension(folder).load(sources.read("src_orders"))
    for month in (201810, 201810, 201811, 201810):
        StableOrderDimension(folder).merge(batches[month], month)
    assert_same_table(
        StableOrderDimension(folder).read().toArrow(),
        run_sql(sources.root, sql.DIM_ORDER_STABLE_KEYS),
    )


def test_delivery_merge_handles_out_of_order_batches_and_writes_only_changed_orders(
    spark, sources, batches, folder
):
    fact = DeliveryFact(folder)
    items = sources.read("src_items")
    fact.load(sources.read("src_orders"), items)
    initial_files = list_data_files(folder.root)
    for month in (201811, 201810, 201811):
        fact.merge(batches[month], items)

    assert_same_table(
        fact.read().toArrow(), run_sql(sources.root, sql.FACT_DELIVERY_INCREMENTAL)
    )
    written_df = spark.read.parquet(
        *map(str, list_data_files(folder.root) - initial_files)
    )
    assert set(collect_tuples(written_df, "order_id")) == set(
        collect_tuples(sources.read("order_changes"), "order_id")
    )


def test_sale_merge_applies_item_and_order_changes_after_interruption_and_replay(
    spark, sources, folder, monkeypatch
):
    original_upsert = KeyedTable.upsert

    def interrupt_sale_upsert(keyed_table, rows):
        if keyed_table.path.endswith("fact_sale"):
            raise KeyboardInterrupt
        original_upsert(keyed_table, rows)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(KeyedTable, "upsert", interrupt_sale_upsert)
        fact_sale_incremental(spark, sources.root, folder.root)
    fact = SaleFact(folder)
    assert_same_table(fact.read().toArrow(), run_sql(sources.root, FACT_SALE))

    merged_df = fact_sale_incremental(spark, sources.root, folder.root, reload=False)
    fact.merge(sources.read("item_changes"), sources.read("order_changes"), 201901)

    assert set(fact.read().inputFiles()) == set(merged_df.inputFiles())
    columns = (
        "order_id",
        "order_item_id",
        "sale_sk",
        "order_key",
        "sale_date_key",
        "price",
    )
    sales = {row[:2]: row[2:] for row in collect_tuples(merged_df, *columns)}
    assert sales["new", 1] == (15, 11, 20181105, 7)
    assert sales["o1", 1] == (4, 2, None, 100)
    assert (sales["o5", 2], sales["o5", 3]) == (
        (10, 6, 19700101, None),
        (11, 6, 19700101, 4),
    )
    assert ("o7", 1) not in sales


def test_late_arriving_seller_change_turns_noop_update_into_new_version(
    sources, folder
):
    history = SellerHistory(folder)
    history.load(sources.read("src_sellers"))
    early_batch, late_batch = iter_equal_period_batches(
        sources.read("seller_changes"), 2
    )

    def merge_and_get_cities(batch):
        history.merge(batch)
        return [
            city
            for _, city in collect_tuples(
                history.read().filter(col("seller_id") == "s1"), "version_no", "city"
            )
        ]

    assert merge_and_get_cities(early_batch) == ["são paulo", "santos"]
    assert merge_and_get_cities(late_batch) == ["são paulo", "santos", None, "santos"]
    assert merge_and_get_cities(early_batch) == ["são paulo", "santos", None, "santos"]


def test_backfill_skips_unaffected_partitions_and_clears_stale_ones(
    spark, sources, batches, folder
):
    fact = MonthlyPaymentFact(folder)
    fact.load(sources.read("src_payments"), sources.read("src_orders"))
    initial_files = list_data_files(fact.path)

    assert fact.backfill(sources.read("order_changes")) == [0, 201601, 201701, 201811]

    unchanged_partitions = {
        path.parent.name for path in initial_files & list_data_files(fact.path)
    }
    assert unchanged_partitions == {
        f"payment_month={month}" for month in (197001, 201805, 201809, 201901)
    }
    assert spark.read.parquet(fact.path).filter("payment_month = 201701").isEmpty()
    files_after_backfill = list_data_files(fact.path)
    assert fact.backfill(batches[201811]) == []
    assert list_data_files(fact.path) == files_after_backfill


def test_backfill_interrupted_between_partitions_completes_on_rerun(
    sources, folder, monkeypatch
):
    fact = MonthlyPaymentFact(folder)
    changes = sources.read("order_changes")
    fact.load(sources.read("src_payments"), sources.read("src_orders"))
    original_write = fact._write

    def write_one_partition_and_interrupt(rows, mode):
        original_write(rows.filter("payment_month = 0"), mode)
        raise KeyboardInterrupt

    monkeypatch.setattr(fact, "_write", write_one_partition_and_interrupt)
    with pytest.raises(KeyboardInterrupt):
        fact.backfill(changes)
    MonthlyPaymentFact(folder).backfill(changes)

    expected = collect_tuples(
        run_sql(sources.root, sql.FACT_PAYMENT_MONTH_BACKFILL),
        "payment_month",
        "rows_after",
    )
    assert collect_tuples(fact.read().groupBy("payment_month").count()) == [
        row for row in expected if row[1]
    ]


def test_applying_all_changes_at_once_matches_incremental_merge(sources):
    updated_df = apply_changes(
        sources.read("src_orders"), sources.read("order_changes")
    )
    assert_same_table(updated_df.toArrow(), run_sql(sources.root, sql.ORDERS_UPSERT))


def test_snapshot_diff_uses_null_safe_equality(spark):
    old = [
        ("gone", "c", "created"),
        ("same", "c", None),
        ("moved", "c", None, "2018-01-01", "2018-01-02"),
    ]
    new = [
        ("come", "c", None),
        ("same", "c", None),
        ("moved", "c", "shipped", "2018-01-01", None),
    ]
    assert collect_tuples(
        diff_snapshots(
            table(spark, schemas.ORDERS, old), table(spark, schemas.ORDERS, new)
        )
    ) == [
        ("come", "added", None, None, None),
        ("gone", "removed", None, "created", None),
        ("moved", "changed", "order_status,order_approved_at", None, "shipped"),
    ]

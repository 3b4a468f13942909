"""Incremental jobs that read a directory of source tables and change feeds.

Each job runs a full load into ``target`` (scratch space by default) and then applies the change feed.
With ``reload=False``, the full load is skipped and the feed is applied to the table from an earlier run.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.incremental.changes import iter_equal_period_batches, iter_monthly_batches
from starloom.incremental.facts import DeliveryFact, MonthlyPaymentFact
from starloom.incremental.orders import OrderTable, StableOrderDimension
from starloom.incremental.sales import SaleFact
from starloom.incremental.sellers import (
    SellerHistory,
    join_seller_address_as_of,
    build_seller_history,
)
from starloom.session import run_concurrently
from starloom.sources.tables import (
    TableFolder,
    resolve_output_folder,
    read_table,
    read_tables,
)
from starloom.warehouse import star

SELLER_BATCHES = 2


def orders_upsert(
    spark: SparkSession, source_dir: str, target: str | None = None, reload: bool = True
) -> DataFrame:
    """Upsert monthly CDC batches into the orders table and return the current orders."""
    table = OrderTable(resolve_output_folder(spark, target))
    if reload:
        table.load(read_table(spark, source_dir, "src_orders"))
    for _, batch in iter_monthly_batches(
        read_table(spark, source_dir, "order_changes")
    ):
        table.merge(batch)
    return table.read()


def dim_order_stable_keys(
    spark: SparkSession, source_dir: str, target: str | None = None, reload: bool = True
) -> DataFrame:
    """Merge monthly CDC batches into the order dimension, preserving existing surrogate keys."""
    dimension = StableOrderDimension(resolve_output_folder(spark, target))
    if reload:
        dimension.load(read_table(spark, source_dir, "src_orders"))
    for month, batch in iter_monthly_batches(
        read_table(spark, source_dir, "order_changes")
    ):
        dimension.merge(batch, month)
    return dimension.read()


def fact_delivery_incremental(
    spark: SparkSession, source_dir: str, target: str | None = None, reload: bool = True
) -> DataFrame:
    """Merge order changes into the delivery fact table and return its current rows."""
    changes, items = read_tables(spark, source_dir, "order_changes", "src_items")
    fact = DeliveryFact(resolve_output_folder(spark, target))
    if reload:
        fact.load(read_table(spark, source_dir, "src_orders"), items)
    fact.merge(changes, items)
    return fact.read()


def fact_sale_incremental(
    spark: SparkSession, source_dir: str, target: str | None = None, reload: bool = True
) -> DataFrame:
    """Merge monthly item and order changes into the sales fact table and return its current rows."""
    sources = TableFolder(spark, source_dir)
    fact = SaleFact(resolve_output_folder(spark, target))
    if reload:
        star.build_tables(
            ["dim_customer", "dim_seller", "dim_product"],
            star.create_staging_reader(sources),
            fact.folder,
        )
        fact.load(sources.read("src_items"), sources.read("src_orders"))
    feeds = [sources.read("item_changes"), sources.read("order_changes")]
    monthly_batches = run_concurrently(
        spark, lambda feed: dict(iter_monthly_batches(feed)), feeds
    )
    for month in sorted(set().union(*monthly_batches)):
        fact.merge(
            *(
                batches.get(month, feed.limit(0))
                for batches, feed in zip(monthly_batches, feeds)
            ),
            month
        )
    return fact.read()


def fact_payment_month_backfill(
    spark: SparkSession, source_dir: str, target: str | None = None, reload: bool = True
) -> DataFrame:
    """Backfill payments from order changes and report the effect on each month partition."""
    fact = MonthlyPaymentFact(resolve_output_folder(spark, target))
    if reload:
        fact.load(*read_tables(spark, source_dir, "src_payments", "src_orders"))
    return fact.backfill_report(read_table(spark, source_dir, "order_changes"))


def dim_seller_history(
    spark: SparkSession, source_dir: str, target: str | None = None, reload: bool = True
) -> DataFrame:
    """Merge seller changes in arrival order and return the SCD Type 2 history."""
    history = SellerHistory(resolve_output_folder(spark, target))
    if reload:
        history.load(read_table(spark, source_dir, "src_sellers"))
    for batch in iter_equal_period_batches(
        read_table(spark, source_dir, "seller_changes"), SELLER_BATCHES
    ):
        history.merge(batch)
    return history.read()


def fact_sale_seller_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each sale with its seller's address as of the sale date, without writing any tables."""
    history = build_seller_history(
        *read_tables(spark, source_dir, "src_sellers", "seller_changes")
    )
    return join_seller_address_as_of(
        *read_tables(spark, source_dir, "src_items", "src_orders"), history
    )

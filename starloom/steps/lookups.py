"""Steps that join, discover or overwrite tables."""

from pyspark.sql import DataFrame, SparkSession

from starloom.functions import money
from starloom.operators.joins import (
    join_aggregate,
    lookup_join,
    lookup_key,
    lookup_role_keys,
)
from starloom.plans import staging
from starloom.schemas import SOURCES
from starloom.sources.tables import TableFolder, resolve_output_folder, read_tables
from starloom.warehouse import dimensions, facts

ITEM_KEY = ("order_id", "order_item_id")


def staged_orders(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite only the orders staging table under ``target``, and return it."""
    source_reader = staging.make_folder_reader(TableFolder(spark, source_dir))
    return staging.stage_source(
        source_reader, SOURCES["orders"], resolve_output_folder(spark, target)
    )


def items_of_known_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add the order status to each item, dropping items with no matching order."""
    items, orders = read_tables(spark, source_dir, "src_items", "src_orders")
    return lookup_join(items, orders, "order_id", "inner").select(
        *ITEM_KEY, "order_status"
    )


def payments_with_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add the order's customer ID and approval timestamp to each payment, keeping unmatched payments."""
    payments, orders = read_tables(spark, source_dir, "src_payments", "src_orders")
    return lookup_join(
        payments,
        orders.select("order_id", "customer_id", "order_approved_at"),
        "order_id",
    )


def orders_with_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per order with its payment total, or null if it has no payments."""
    orders, payments = read_tables(spark, source_dir, "src_orders", "src_payments")
    paid_total = money.sum_or_null("payment_value").alias("paid_total")
    return join_aggregate(orders.select("order_id"), payments, "order_id", paid_total)


def item_product_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up each item's product key."""
    items, products = read_tables(spark, source_dir, "src_items", "src_products")
    product_dim = dimensions.dim_product(products)
    return lookup_key(items, product_dim, "product_id", "product_key").select(
        *ITEM_KEY, "product_key"
    )


def item_seller_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up each item's seller key in the current seller rows."""
    items, sellers = read_tables(spark, source_dir, "src_items", "src_sellers")
    current_sellers = facts.filter_current_rows(dimensions.build_seller_lookup(sellers))
    return lookup_key(items, current_sellers, "seller_id", "seller_key").select(
        *ITEM_KEY, "seller_key"
    )


def item_location_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up each item's customer and seller geolocation keys."""
    items, orders, customers, sellers, geo = read_tables(
        spark,
        source_dir,
        "src_items",
        "src_orders",
        "src_customers",
        "src_sellers",
        "raw_geo",
    )
    enriched_items = lookup_join(
        lookup_join(items, sellers, "seller_id"),
        lookup_join(orders, customers, "customer_id"),
        "order_id",
    )
    role_columns = {
        f"geo_{role}_key": f"{role}_zip_code_prefix" for role in ("customer", "seller")
    }
    items_with_keys = lookup_role_keys(
        enriched_items,
        dimensions.dim_geolocation(geo),
        "zip_code_prefix",
        "geo_key",
        role_columns,
    )
    return items_with_keys.select(*ITEM_KEY, *role_columns)


def english_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Translate each product's category to English, keeping the original if the source has no translation."""
    translated = dimensions.with_english_category(
        *read_tables(spark, source_dir, "src_products", "src_categories")
    )
    return translated.select("product_id", "category_name_en")


def overridden_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Translate each product's category using a separate, optional translation table in the source folder."""
    source_folder = TableFolder(spark, source_dir)
    return staging.translate_categories(
        source_folder.read("src_products"), source_folder
    )

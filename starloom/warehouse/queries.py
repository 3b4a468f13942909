"""Build individual warehouse tables directly from a directory of source tables.

Each function overwrites its table under ``target`` (scratch space by default) and returns the written table.
Surrogate keys come from the dimensions stored under ``target``, so each fact table can be rebuilt independently.
A missing dimension is derived from the sources, with the same keys it will have once it is persisted.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.dedup import find_duplicate_keys
from starloom.quality import checks
from starloom.scratch import materialize
from starloom.session import run_concurrently
from starloom.sources.tables import (
    TableFolder,
    resolve_output_folder,
    read_table,
    read_tables,
)
from starloom.warehouse import cleansing, dimensions, facts


def clean_geolocation(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Write one location per zip code and validate that the zip code is unique and non-null."""
    output = resolve_output_folder(spark, target)
    table_name = "stg_geo"
    written_df = output.replace(
        table_name,
        cleansing.clean_geolocation(read_table(spark, source_dir, "raw_geo")),
    )
    key_checks = [
        checks.not_null(table_name, cleansing.GEO_ZIP),
        checks.unique(table_name, cleansing.GEO_ZIP),
    ]
    checks.require_passed(checks.run_checks(key_checks, output.read))
    return written_df


def clean_reviews_typed(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Cast raw reviews to their target types and write those with a parsable score."""
    typed_df = cleansing.clean_reviews_typed(
        read_table(spark, source_dir, "raw_reviews")
    )
    return resolve_output_folder(spark, target).replace("typed_reviews", typed_df)


def clean_reviews_latest(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Write the latest answer per review. IDs that collide after truncation are listed in ``review_id_collisions``."""
    output = resolve_output_folder(spark, target)
    latest_df = cleansing.clean_reviews_latest(
        read_table(spark, source_dir, "raw_reviews")
    )
    written_df = output.replace("stg_reviews", latest_df)
    output.replace(
        "review_id_collisions", find_duplicate_keys(written_df, ["review_id"])
    )
    return written_df


def review_reject_reasons(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Write the raw reviews rejected during cleansing to a quarantine table."""
    rejected_df = cleansing.rejected_reviews(
        read_table(spark, source_dir, "raw_reviews")
    )
    return resolve_output_folder(spark, target).replace("rejected_reviews", rejected_df)


def dim_customer(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Build the customer dimension."""
    dim_df = dimensions.dim_customer(read_table(spark, source_dir, "src_customers"))
    return resolve_output_folder(spark, target).replace("dim_customer", dim_df)


def dim_seller(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Build the seller dimension."""
    dim_df = dimensions.dim_seller(
        *read_tables(spark, source_dir, "src_sellers", "src_items", "src_orders")
    )
    return resolve_output_folder(spark, target).replace("dim_seller", dim_df)


def dim_product(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Build the product dimension."""
    dim_df = dimensions.dim_product(
        *read_tables(spark, source_dir, "src_products", "src_categories")
    )
    return resolve_output_folder(spark, target).replace("dim_product", dim_df)


def dim_geolocation(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Build the geolocation dimension from all raw points per zip code, not the single row kept in staging."""
    dim_df = dimensions.dim_geolocation(read_table(spark, source_dir, "raw_geo"))
    return resolve_output_folder(spark, target).replace("dim_geolocation", dim_df)


def dim_paymenttype(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Build the payment type dimension."""
    dim_df = dimensions.dim_paymenttype(read_table(spark, source_dir, "src_payments"))
    return resolve_output_folder(spark, target).replace("dim_paymenttype", dim_df)


def dim_orderstatus(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Build the order status dimension."""
    dim_df = dimensions.dim_orderstatus(read_table(spark, source_dir, "src_orders"))
    return resolve_output_folder(spark, target).replace("dim_orderstatus", dim_df)


def dim_order(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Build the order dimension."""
    orders, items, customers = read_tables(
        spark, source_dir, "src_orders", "src_items", "src_customers"
    )
    warehouse = resolve_output_folder(spark, target)
    dims = _build_dimensions(
        warehouse,
        dim_customer=lambda: dimensions.dim_customer(customers),
        dim_orderstatus=lambda: dimensions.dim_orderstatus(orders),
    )
    return warehouse.replace("dim_order", dimensions.dim_order(orders, items, *dims))


def fact_sale(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Build the sales fact table."""
    items, orders, customers, sellers, products = read_tables(
        spark,
        source_dir,
        "src_items",
        "src_orders",
        "src_customers",
        "src_sellers",
        "src_products",
    )
    warehouse = resolve_output_folder(spark, target)
    dims = _build_dimensions(
        warehouse,
        dim_order=lambda: _orders_with_customer_key(warehouse, orders, customers),
        dim_seller=lambda: dimensions.build_seller_lookup(sellers),
        dim_product=lambda: dimensions.dim_product(products),
    )
    return warehouse.replace("fact_sale", facts.fact_sale(items, orders, *dims))


def fact_payment(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Build the payment fact table."""
    payments, orders = read_tables(spark, source_dir, "src_payments", "src_orders")
    warehouse = resolve_output_folder(spark, target)
    dims = _build_dimensions(
        warehouse,
        dim_order=lambda: dimensions.build_order_members(orders),
        dim_paymenttype=lambda: dimensions.dim_paymenttype(payments),
    )
    return warehouse.replace(
        "fact_payment", facts.fact_payment(payments, orders, *dims)
    )


def fact_delivery(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Build the delivery fact table."""
    orders, items, products, customers, sellers, geo = read_tables(
        spark,
        source_dir,
        "src_orders",
        "src_items",
        "src_products",
        "src_customers",
        "src_sellers",
        "raw_geo",
    )
    warehouse = resolve_output_folder(spark, target)
    dims = _build_dimensions(
        warehouse,
        dim_order=lambda: dimensions.build_order_members(orders),
        dim_customer=lambda: dimensions.dim_customer(customers),
        dim_seller=lambda: dimensions.build_seller_lookup(sellers),
        dim_geolocation=lambda: dimensions.build_location_lookup(geo),
    )
    return warehouse.replace(
        "fact_delivery", facts.fact_delivery(orders, items, products, *dims)
    )


def fact_reviews(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Build the review fact table."""
    raw_reviews, orders, customers = read_tables(
        spark, source_dir, "raw_reviews", "src_orders", "src_customers"
    )
    warehouse = resolve_output_folder(spark, target)
    reviews = materialize(cleansing.clean_reviews_latest(raw_reviews), "reviews")
    dims = _build_dimensions(
        warehouse,
        dim_order=lambda: _orders_with_customer_key(warehouse, orders, customers),
    )
    return warehouse.replace("fact_reviews", facts.fact_reviews(reviews, *dims))


def _build_dimensions(
    warehouse: TableFolder, **builders: Callable[[], DataFrame]
) -> list[DataFrame]:
    def read_or_build(name: str) -> DataFrame:
        return warehouse.read(name) if warehouse.is_complete(name) else builders[name]()

    return run_concurrently(warehouse.spark, read_or_build, builders)


def _orders_with_customer_key(
    warehouse: TableFolder, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    (customer_dim,) = _build_dimensions(
        warehouse, dim_customer=lambda: dimensions.dim_customer(customers)
    )
    return dimensions.build_order_members(
        orders, lambda df: dimensions.with_customer_key(df, customer_dim)
    )

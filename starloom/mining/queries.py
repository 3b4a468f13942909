"""Entry points that run the mining jobs on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from starloom.mining import geography, identity, products
from starloom.sources.tables import read_table, read_tables


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return product pairs that frequently appear in the same order."""
    return products.find_copurchased_pairs(read_table(spark, source_dir, "src_items"))


def product_copurchase_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each product's centrality in the co-purchase graph."""
    return products.compute_copurchase_rank(read_table(spark, source_dir, "src_items"))


def frequent_category_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sets of categories that are frequently ordered together."""
    return products.mine_frequent_category_sets(
        *read_tables(spark, source_dir, "src_items", "src_products")
    )


def approx_heavy_hitters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sellers and products with an estimated 0.5% or more of all units sold."""
    return products.find_heavy_hitter_ids(read_table(spark, source_dir, "src_items"))


def customer_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group the customer accounts that belong to the same person."""
    return identity.resolve_identities(
        *read_tables(spark, source_dir, "src_customers", "src_orders", "raw_reviews")
    )


def zip_robust_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a position for each zip that is robust to outlier coordinates."""
    return geography.compute_median_zip_positions(
        read_table(spark, source_dir, "raw_geo")
    )


def nearest_seller_by_zip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the seller count and nearest seller within 50 km of each customer zip."""
    return geography.find_nearest_sellers(
        *read_tables(spark, source_dir, "src_customers", "src_sellers", "raw_geo")
    )


def delivery_hub_placement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place eight delivery hubs by clustering order destinations."""
    return geography.place_hubs(
        *read_tables(spark, source_dir, "src_orders", "src_customers", "raw_geo")
    )

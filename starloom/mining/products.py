"""Market basket analysis of products and categories."""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, collect_list, lit, size, sort_array

from starloom.operators import baskets
from starloom.operators.aggregates import union_tables
from starloom.operators.heavy_hitters import heavy_hitters
from starloom.operators.joins import lookup_join
from starloom.scratch import materialize


def find_copurchased_pairs(items: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with confidence and lift."""
    basket_items = baskets.memberships(items, "order_id", "product_id")
    order_count = baskets.count_baskets(basket_items)
    confidence = col("together") / col("item_baskets")
    return baskets.find_frequent_pairs(basket_items, min_orders).select(
        col("item").alias("product_a"),
        col("partner").alias("product_b"),
        col("together").alias("pair_orders"),
        col("item_baskets").alias("orders_a"),
        col("partner_baskets").alias("orders_b"),
        confidence.alias("confidence"),
        (confidence * order_count / col("partner_baskets")).alias("lift"),
    )


def compute_copurchase_rank(items: DataFrame) -> DataFrame:
    """Compute the co-purchase graph degree and PageRank of each product that shares an order with another."""
    basket_items = baskets.memberships(items, "order_id", "product_id")
    return (
        baskets.count_partners(basket_items)
        .join(baskets.page_rank(basket_items), "item")
        .select(
            col("item").alias("product_id"),
            col("partners").alias("neighbours"),
            "score",
        )
    )


def mine_frequent_category_sets(
    items: DataFrame,
    products: DataFrame,
    min_orders: int = 3,
    min_support: Fraction = Fraction(2, 1000),
) -> DataFrame:
    """Mine frequent itemsets of two or more categories with parallel FP-growth.

    Infrequent categories are filtered out before collecting each order's basket, which bounds the basket size.
    """
    categories = products.select(
        "product_id", col("product_category_name").alias("category")
    ).dropna()
    order_categories = lookup_join(items, categories, "product_id", "inner").select(
        "order_id", "category"
    )
    order_categories = materialize(order_categories.distinct(), "order-categories")
    order_count = order_categories.select("order_id").distinct().count()
    min_count = max(min_orders, ceil(min_support * order_count))

    frequent_categories = (
        order_categories.groupBy("category").count().filter(col("count") >= min_count)
    )
    by_order = lookup_join(
        order_categories, frequent_categories, "category", "left_semi"
    ).groupBy("order_id")
    category_baskets = by_order.agg(collect_list("category").alias("items")).filter(
        size("items") > 1
    )
    category_baskets = materialize(category_baskets.select("items"), "category-baskets")
    # FP-growth converts minSupport back to a count; subtract 0.5 so floating-point error cannot raise it by one.
    adjusted_support = (min_count - 0.5) / max(category_baskets.count(), min_count)
    return (
        FPGrowth(minSupport=adjusted_support)
        .fit(category_baskets)
        .freqItemsets.filter((size("items") > 1) & (col("freq") >= min_count))
        .select(
            array_join(sort_array("items"), "|").alias("categories"),
            size("items").alias("set_size"),
            col("freq").alias("order_count"),
            (col("freq") / order_count).alias("support"),
        )
    )


def find_heavy_hitter_ids(
    items: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find sellers and products that account for at least ``min_share`` of units sold, within ``tolerance``."""
    return union_tables(
        heavy_hitters(items, f"{kind}_id", min_share, tolerance).select(
            lit(kind).alias("kind"), "*"
        )
        for kind in ("seller", "product")
    )

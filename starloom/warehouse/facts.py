"""Builders for the four fact tables.

Each preserves the grain and row count of its source: a row with no matching order, seller, product or location
is kept with a null foreign key. Sales and reviews get their customer key from the order dimension, which already
looked it up in the customer dimension; this avoids a shuffle by customer. Surrogate keys are assigned last, after
IDs have been replaced with smaller dimension keys, which also leaves the output files in runs sorted by natural
key. When that key starts with the order ID, order-level columns are joined in the same shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, hour

from starloom import schemas
from starloom.functions import codes, dates, money
from starloom.functions.orders import (
    APPROVED_AT,
    PURCHASED_AT,
    delivery_date_keys,
    delivery_measures,
    is_delivered,
)
from starloom.functions.reviews import (
    ANSWERED_AT,
    CREATED_AT,
    has_comment,
    is_negative,
    review_date_keys,
)
from starloom.operators.aggregates import named
from starloom.operators.joins import lookup_join, lookup_key, lookup_role_keys
from starloom.operators.ordering import with_dense_key_and_parents, with_dense_key
from starloom.schemas import conform


def filter_current_rows(dimension: DataFrame) -> DataFrame:
    """Return the current version of each dimension member. Facts join to it regardless of their own date."""
    return dimension.filter("is_current")


def aggregate_order_items(items: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the minimum seller ID, total freight and mean item weight per order in one pass over the items."""
    weights = products.groupBy("product_id").agg(
        F.min("product_weight_g").alias("weight_g")
    )
    return (
        lookup_join(items, weights, "product_id")
        .groupBy("order_id")
        .agg(
            F.min("seller_id").alias("seller_id"),
            money.sum_or_null("freight_value").alias("freight_value"),
            avg("weight_g").alias("avg_weight_g"),
        )
    )


def sale_time_columns() -> dict[str, Column]:
    """Return the sale date key and purchase hour expressions, derived from the order timestamps."""
    return {
        "sale_date_key": dates.date_key(APPROVED_AT),
        "purchase_hour": hour(PURCHASED_AT),
    }


def fact_sale(
    items: DataFrame,
    orders: DataFrame,
    order_dim: DataFrame,
    seller_dim: DataFrame,
    product_dim: DataFrame,
) -> DataFrame:
    """Build the sales fact: one row per order item, with the order's approval date and purchase hour."""
    order_lookups = [
        order_dim.select("order_id", "order_key", "customer_key"),
        _select_order_times(orders, sale_time_columns()),
    ]
    sales = lookup_key(
        items, filter_current_rows(seller_dim), "seller_id", "seller_key"
    )
    sales = lookup_key(sales, product_dim, "product_id", "product_key")
    sales = with_dense_key_and_parents(
        sales, "sale_sk", ["order_id", "order_item_id"], order_lookups, origin=items
    )
    return conform(sales, schemas.FACT_SALE)


def fact_payment(
    payments: DataFrame,
    orders: DataFrame,
    order_dim: DataFrame,
    payment_type_dim: DataFrame,
) -> DataFrame:
    """Build the payment fact: one row per payment, with the order's approval date.

    Payments are kept separate from sales to avoid join fan-out between the two grains.
    """
    payment_dates = _select_order_times(
        orders, {"payment_date_key": dates.date_key(APPROVED_AT)}
    )
    order_lookups = [order_dim.select("order_id", "order_key"), payment_dates]
    keyed_payments = lookup_key(
        payments, payment_type_dim, "payment_type", "payment_type_key"
    )
    keyed_payments = with_dense_key_and_parents(
        keyed_payments,
        "payment_sk",
        ["order_id", "payment_sequential"],
        order_lookups,
        origin=payments,
    )
    return conform(keyed_payments, schemas.FACT_PAYMENT)


def fact_delivery(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    order_dim: DataFrame,
    customer_dim: DataFrame,
    seller_dim: DataFrame,
    geo_dim: DataFrame,
) -> DataFrame:
    """Build the delivery fact: one row per delivered order, even if its delivery timestamp is missing.

    Each row has timing measures, a single seller, and the seller and customer location keys.
    """
    delivered_orders = orders.filter(is_delivered()).withColumns(
        delivery_date_keys() | delivery_measures()
    )
    sellers = _with_geo_key(filter_current_rows(seller_dim), geo_dim, "geo_seller_key")
    customers = _with_geo_key(customer_dim, geo_dim, "geo_customer_key")
    item_summary = aggregate_order_items(items, products)
    item_summary = lookup_join(
        item_summary,
        sellers.select("seller_id", "seller_key", "geo_seller_key"),
        "seller_id",
    )
    order_lookups = [
        order_dim.select("order_id", "order_key"),
        item_summary.drop("seller_id"),
    ]
    deliveries = lookup_join(
        delivered_orders,
        customers.select("customer_id", "customer_key", "geo_customer_key"),
        "customer_id",
    )
    deliveries = with_dense_key_and_parents(
        deliveries, "delivery_sk", ["order_id"], order_lookups, origin=delivered_orders
    )
    return conform(deliveries, schemas.FACT_DELIVERY)


def fact_reviews(reviews: DataFrame, order_dim: DataFrame) -> DataFrame:
    """Build the review fact: one row per scored review.

    There is no seller or product key because an order may have several of each.
    """
    review_measures = reviews.dropna(subset=["review_score"]).select(
        "review_id",
        "order_id",
        "review_score",
        *named(review_date_keys()),
        has_comment().alias("has_comment"),
        dates.elapsed_hours(CREATED_AT, ANSWERED_AT).alias("answer_time_hours"),
    )
    keyed_reviews = lookup_join(
        review_measures,
        order_dim.select("order_id", "order_key", "customer_key"),
        "order_id",
    )
    # Truncated review IDs can collide, so use the remaining columns as tie-breakers.
    enriched = with_dense_key(
        keyed_reviews, "review_sk", review_measures.columns, origin=review_measures
    ).withColumns(
        {
            "review_score_label": codes.score_label("review_score"),
            "is_negative": is_negative(),
        }
    )
    return conform(enriched, schemas.FACT_REVIEWS)


def _select_order_times(
    orders: DataFrame, time_columns: dict[str, Column]
) -> DataFrame:
    return orders.select("order_id", *named(time_columns))


def _with_geo_key(party_dim: DataFrame, geo_dim: DataFrame, role_key: str) -> DataFrame:
    return lookup_role_keys(
        party_dim, geo_dim, "zip_code_prefix", "geo_key", {role_key: "zip_code_prefix"}
    )

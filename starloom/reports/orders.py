"""Order reports: drill-across over all four facts, monthly funnel and seller scorecard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    try_divide,
    when,
)

from starloom.functions import dates, money
from starloom.functions.orders import (
    APPROVED_AT,
    SHIPPED_AT,
    PURCHASED_AT,
    DELIVERED_AT,
    delivery_days,
    is_delivered,
    is_late,
    is_terminal,
)
from starloom.functions.reviews import has_valid_score
from starloom.operators.joins import join_aggregate, lookup_join


def order_drill_across(
    orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return one row per order with its sales, payment, review and delivery metrics."""
    order_metrics = join_aggregate(
        orders,
        items,
        "order_id",
        count("*").alias("item_count"),
        count_distinct("seller_id").alias("seller_count"),
        money.sum_or_null(money.item_revenue()).alias("item_total"),
    )
    paid_total = money.sum_or_null("payment_value").alias("paid_total")
    order_metrics = join_aggregate(
        order_metrics,
        payments,
        "order_id",
        count("*").alias("payment_count"),
        paid_total,
    )
    avg_score = avg("review_score").alias("avg_review_score")
    order_metrics = join_aggregate(
        order_metrics, reviews, "order_id", count("*").alias("review_count"), avg_score
    )
    return order_metrics.fillna(
        0, ["item_count", "seller_count", "payment_count", "review_count"]
    ).select(
        "order_id",
        "order_status",
        *(name for name in order_metrics.columns if name not in orders.columns),
        when(is_delivered(), delivery_days()).alias("delivery_days"),
        when(is_delivered(), is_late()).alias("is_late"),
    )


def order_funnel_by_month(orders: DataFrame) -> DataFrame:
    """Count orders reaching each funnel stage by purchase month; null purchase timestamps map to month 0."""
    return (
        orders.groupBy(dates.month_key_or_zero(PURCHASED_AT).alias("purchase_month"))
        .agg(
            count("*").alias("order_count"),
            count(APPROVED_AT).alias("approved_orders"),
            count(SHIPPED_AT).alias("shipped_orders"),
            count(DELIVERED_AT).alias("received_orders"),
            count_if(is_terminal()).alias("terminal_orders"),
            count_if(is_delivered()).alias("successful_orders"),
        )
        .withColumn("success_rate", try_divide("successful_orders", "terminal_orders"))
    )


def seller_scorecard(
    sellers: DataFrame, items: DataFrame, orders: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Compute revenue, missed shipping deadlines, late deliveries and review metrics per seller.

    Only reviews of single-seller orders count, so a seller is never scored on another seller's shipment.
    """
    seller_items = items.dropna(subset=["seller_id"])
    shipments = seller_items.groupBy("order_id", "seller_id").agg(
        F.sum(money.item_revenue()).alias("revenue"),
        F.min("shipping_limit_date").alias("deadline"),
    )
    reviews_by_order = reviews.filter(has_valid_score()).groupBy("order_id")
    single_seller_orders = (
        shipments.groupBy("order_id").count().filter(col("count") == 1)
    )
    single_seller_scores = reviews_by_order.agg(
        count("*").alias("reviews"), F.sum("review_score").alias("points")
    ).join(single_seller_orders, "order_id", "left_semi")
    scorecard = join_aggregate(
        sellers.select("seller_id"),
        lookup_join(
            shipments,
            orders.join(single_seller_scores, "order_id", "left"),
            "order_id",
            "inner",
        ),
        "seller_id",
        count("*").alias("order_count"),
        money.total("revenue").alias("revenue"),
        count_if(col(SHIPPED_AT) > col("deadline")).alias("missed_handovers"),
        count_if(is_delivered()).alias("delivered_orders"),
        count_if(is_delivered() & is_late()).alias("late_orders"),
        F.sum("reviews").alias("review_count"),
        (F.sum("points") / F.sum("reviews")).alias("avg_review_score"),
    )
    return scorecard.fillna(
        0, [name for name in scorecard.columns if name != "avg_review_score"]
    )

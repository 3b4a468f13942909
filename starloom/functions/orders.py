"""Business rules for order columns. Flags are never null: unknown conditions evaluate to false."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from starloom.functions import dates, null_to_false

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"

# Terminal order statuses.
DELIVERED = "delivered"
ABANDONED_STATUSES = ("unavailable", "canceled")


def is_delivered() -> Column:
    """Return whether the status is exactly ``delivered``. Supports Parquet predicate pushdown."""
    return col("order_status").eqNullSafe(DELIVERED)


def is_abandoned() -> Column:
    """Return whether the order is canceled or unavailable."""
    return null_to_false(col("order_status").isin(*ABANDONED_STATUSES))


def is_terminal() -> Column:
    """Return whether the order is delivered or abandoned."""
    return is_delivered() | is_abandoned()


def is_late() -> Column:
    """Return whether the order arrived after its estimated delivery time, with no grace period."""
    return null_to_false(col(DELIVERED_AT) > col(ESTIMATED_DELIVERY_AT))


def delivery_days() -> Column:
    """Return whole days from purchase to customer delivery."""
    return dates.elapsed_days(PURCHASED_AT, DELIVERED_AT)


def order_date_keys() -> dict[str, Column]:
    """Return the date keys for the order dimension."""
    return {
        "purchase_date_key": dates.date_key(PURCHASED_AT),
        "approved_date_key": dates.date_key(APPROVED_AT),
        "estimated_delivery_key": dates.date_key(ESTIMATED_DELIVERY_AT),
    }


def delivery_date_keys() -> dict[str, Column]:
    """Return the date keys for the delivery fact table."""
    return {
        "delivered_date_key": dates.date_key(DELIVERED_AT),
        "approved_date_key": dates.date_key(APPROVED_AT),
    }


def delivery_measures() -> dict[str, Column]:
    """Return the duration of each delivery stage and the delay relative to the estimate."""
    return {
        "delivery_days": delivery_days(),
        "processing_days": dates.elapsed_days(APPROVED_AT, SHIPPED_AT),
        "transit_days": dates.elapsed_days(SHIPPED_AT, DELIVERED_AT),
        "estimated_delivery_days": dates.elapsed_days(
            PURCHASED_AT, ESTIMATED_DELIVERY_AT
        ),
        "is_late": is_late(),
        "delay_days": dates.delay_days(ESTIMATED_DELIVERY_AT, DELIVERED_AT),
    }

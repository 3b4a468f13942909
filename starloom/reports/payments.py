"""Reports on payment types and installment schedules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from starloom.functions import dates, null_to_false, money
from starloom.functions.codes import PAYMENT_TYPES
from starloom.functions.orders import APPROVED_AT
from starloom.operators.joins import lookup_join

MAX_INSTALLMENTS = 24


def payment_mix_by_month(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Sum payments per approval month, pivoted by type; unapproved or missing orders map to month 0."""
    payment_type = col("payment_type")
    type_conditions = {name: payment_type == name for name in PAYMENT_TYPES} | {
        "other": ~null_to_false(payment_type.isin(*PAYMENT_TYPES))
    }
    installments = col("payment_installments")
    card_installments = when(
        (payment_type == "credit_card") & (installments >= 1), installments
    )
    per_order = payments.groupBy("order_id").agg(
        *(
            F.sum(when(condition, col("payment_value"))).alias(name)
            for name, condition in type_conditions.items()
        ),
        count("*").alias("payments"),
        count(card_installments).alias("card_payments"),
        F.sum(card_installments).alias("card_installments"),
    )
    return (
        per_order.join(orders, "order_id", "left")
        .groupBy(dates.month_key_or_zero(APPROVED_AT).alias("payment_month"))
        .agg(
            *(money.total(name).alias(name) for name in type_conditions),
            count("*").alias("order_count"),
            count_if(col("payments") > 1).alias("split_orders"),
            try_divide(F.sum("card_installments"), F.sum("card_payments")).alias(
                "avg_card_installments"
            ),
        )
    )


def installment_schedule(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the amount due per month by splitting payments into their installments.

    Later installments are equal and truncated to whole cents; the first, due on approval, includes the
    remainder. Payments are pre-aggregated by first month and installment count to avoid exploding
    individual payment rows.
    """
    approval_months = orders.dropna(subset=[APPROVED_AT]).select(
        "order_id", dates.month_number(APPROVED_AT).alias("first")
    )
    num_installments = least(
        greatest("payment_installments", lit(1)), lit(MAX_INSTALLMENTS)
    )
    plans = (
        lookup_join(
            payments.dropna(subset=["payment_value"]),
            approval_months,
            "order_id",
            "inner",
        )
        .withColumn("length", num_installments)
        .groupBy("first", "length")
        .agg(
            count("*").alias("payments"),
            money.total("payment_value").alias("whole"),
            money.total(expr("(payment_value * 100 div length) * 0.01")).alias(
                "each_later"
            ),
        )
    )
    is_later_installment = col("months_on") > 0
    amount = when(is_later_installment, plans.each_later).otherwise(
        plans.whole - plans.each_later * (plans.length - 1)
    )
    return (
        plans.withColumn("months_on", explode(sequence(lit(0), plans.length - 1)))
        .groupBy(
            dates.month_number_to_key(col("first") + col("months_on")).alias(
                "due_month"
            )
        )
        .agg(
            F.sum("payments").alias("installment_count"),
            money.total(amount).alias("amount_due"),
            money.total(when(is_later_installment, amount)).alias(
                "amount_from_earlier"
            ),
        )
    )

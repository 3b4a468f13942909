"""Reconciliation of monetary totals between tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from starloom.functions import ColumnOrName, column, money
from starloom.functions.dates import month_key_or_zero
from starloom.functions.orders import PURCHASED_AT
from starloom.operators.aggregates import union_tables, sum_where
from starloom.quality import verdicts
from starloom.schemas import TOTAL


def order_payment_mismatches(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Find orders with no items, no payments, or payments that differ from price plus freight beyond the tolerance."""
    billed = items.groupBy("order_id").agg(
        money.total(money.item_revenue()).alias("billed")
    )
    paid = payments.groupBy("order_id").agg(money.total("payment_value").alias("paid"))
    mismatch_type = (
        when(isnull("billed"), "no_items")
        .when(isnull("paid"), "no_payments")
        .when(
            verdicts.exceeds_tolerance("billed", "paid"),
            when(paid.paid > billed.billed, "overpaid").otherwise("underpaid"),
        )
    )
    return (
        billed.join(paid, "order_id", "full")
        .filter(mismatch_type.isNotNull())
        .select(
            "order_id",
            money.coalesce_zero("billed").alias("billed"),
            money.coalesce_zero("paid").alias("paid"),
            (money.coalesce_zero("paid") - money.coalesce_zero("billed"))
            .cast(TOTAL)
            .alias("difference"),
            mismatch_type.alias("kind"),
        )
    )


def reconcile_facts(
    items: DataFrame,
    payments: DataFrame,
    orders: DataFrame,
    sale_fact: DataFrame,
    payment_fact: DataFrame,
) -> DataFrame:
    """Reconcile row counts and totals of the sales and payment facts with their sources to find months to reload."""
    reports = {
        "fact_sale": reconcile_by_month(items, sale_fact, orders, money.item_revenue()),
        "fact_payment": reconcile_by_month(
            payments, payment_fact, orders, "payment_value"
        ),
    }
    return union_tables(
        report.select(lit(table).alias("table_name"), "*")
        for table, report in reports.items()
    )


def reconcile_by_month(
    source: DataFrame, target: DataFrame, orders: DataFrame, amount: ColumnOrName
) -> DataFrame:
    """Reconcile two order line tables by purchase month. Lines with no matching order or timestamp go to month 0."""

    def aggregate_by_order(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy("order_id").agg(
            count("*").alias(f"{prefix}_rows"),
            F.sum(column(amount)).alias(f"{prefix}_total"),
        )

    monthly_totals = (
        aggregate_by_order(source, "source")
        .unionByName(aggregate_by_order(target, "target"), allowMissingColumns=True)
        .join(orders, "order_id", "left")
        .groupBy(month_key_or_zero(PURCHASED_AT).alias("purchase_month"))
        .agg(
            *(sum_where(name).alias(name) for name in ("source_rows", "target_rows")),
            *(
                money.total(name).alias(name)
                for name in ("source_total", "target_total")
            ),
        )
    )
    return monthly_totals.withColumns(
        {
            "count_status": verdicts.fail_if(col("source_rows") != col("target_rows")),
            "total_status": verdicts.totals_verdict("source_total", "target_total"),
        }
    )

"""Buyer analytics. A buyer is a person with one or more customer accounts; most use a new account for each order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    try_mod,
    unix_date,
    when,
    xxhash64,
)

from starloom.functions import codes, dates, money, deterministic_uniform
from starloom.functions.orders import PURCHASED_AT, is_abandoned, is_delivered
from starloom.operators.aggregates import sum_where
from starloom.operators.joins import join_aggregate, lookup_join
from starloom.operators.ordering import with_running_totals
from starloom.schemas import TOTAL
from starloom.scratch import materialize
from starloom.sources.tables import TableFolder
from starloom.warehouse.parties import BUYER_ID_COLUMN, with_buyer

NUM_SCORE_BUCKETS = 5

# 2^14 registers give a standard error of 0.8% in at most 16 KB per sketch.
SKETCH_PRECISION = 14


def compute_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly buyer retention, with cohorts defined by first purchase month."""
    valid_orders = with_buyer(
        orders.filter(isnotnull(PURCHASED_AT) & ~is_abandoned()), customers
    )
    monthly_activity = valid_orders.groupBy(
        BUYER_ID_COLUMN, dates.month_number(PURCHASED_AT).alias("month")
    ).count()
    cohorts = (
        monthly_activity.withColumn(
            "cohort", F.min("month").over(Window.partitionBy(BUYER_ID_COLUMN))
        )
        .groupBy(
            dates.month_number_to_key("cohort").alias("cohort_month"),
            (col("month") - col("cohort")).alias("months_since"),
        )
        .agg(F.sum("count").alias("order_count"), count("*").alias("active_buyers"))
    )
    # Every buyer is active in the cohort's first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_buyers").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumns(
        {"cohort_size": cohort_size, "retention": col("active_buyers") / cohort_size}
    )


def compute_rfm_scores(
    orders: DataFrame, customers: DataFrame, payments: DataFrame
) -> DataFrame:
    """Score each buyer with a delivered order from 1 to 5 on recency, frequency and monetary value.

    Scores are quintiles based on the fraction of buyers with a strictly worse value, so ties get the same score.
    """
    delivered_orders = orders.filter(is_delivered() & isnotnull(PURCHASED_AT))
    order_totals = join_aggregate(
        delivered_orders, payments, "order_id", F.sum("payment_value").alias("paid")
    )
    orders_by_buyer = with_buyer(order_totals, customers).groupBy(BUYER_ID_COLUMN)
    buyers = materialize(
        orders_by_buyer.agg(
            unix_date(dates.to_calendar_date(F.max(PURCHASED_AT))).alias("last_day"),
            count("*").alias("frequency"),
            money.total("paid").alias("monetary"),
        ),
        "buyers",
    )
    buyer_count, as_of_day = buyers.agg(count("*"), F.max("last_day")).first()
    scores = _quintile_scores(
        buyers, buyer_count, ["last_day", "frequency", "monetary"]
    )
    return buyers.select(
        BUYER_ID_COLUMN,
        (lit(as_of_day).cast("int") - col("last_day")).alias("recency_days"),
        "frequency",
        "monetary",
        *(
            score.alias(name)
            for name, score in zip(("r_score", "f_score", "m_score"), scores)
        ),
    )


def buyer_sketches(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of buyers and an exact order count per state and purchase month."""
    return (
        with_buyer(orders.dropna(subset=[PURCHASED_AT]), customers)
        .groupBy(
            codes.state_label("customer_state").alias("state"),
            dates.month_key(PURCHASED_AT).alias("purchase_month"),
        )
        .agg(
            count("*").alias("order_count"),
            hll_sketch_agg(xxhash64(BUYER_ID_COLUMN), SKETCH_PRECISION).alias("sketch"),
        )
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers by state and month, by state, by month and overall, using only ``buyer_sketches``."""
    level = codes.label(
        grouping_id().cast("int"),
        dict(enumerate(["state_month", "state", "month", "total"])),
    )
    return (
        sketches.cube("state", "purchase_month")
        .agg(
            level.alias("level"),
            F.sum("order_count").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
        )
        .select("level", "state", "purchase_month", "order_count", "buyers")
    )


def write_buyer_sample(
    sources: TableFolder, target: TableFolder, share: float = 0.1, seed: int = 0
) -> None:
    """Write a sample of buyers, with all their accounts, orders, items and payments, to ``target``.

    Sampling uses a hash of the buyer ID, so the selection is stable across runs and as the data grows.
    """
    is_sampled = deterministic_uniform(BUYER_ID_COLUMN, seed) < share

    def read_child_rows(table: str, parent_df: DataFrame, join_key: str) -> DataFrame:
        child_df = sources.read(table)
        return lookup_join(
            child_df, parent_df.select(join_key), join_key, "left_semi"
        ).select(*child_df.columns)

    accounts = target.replace(
        "src_customers", sources.read("src_customers").filter(is_sampled)
    )
    orders = target.replace(
        "src_orders", read_child_rows("src_orders", accounts, "customer_id")
    )
    target.replace_all(
        {
            table: read_child_rows(table, orders, "order_id")
            for table in ("src_items", "src_payments")
        }
    )


def count_rows_per_buyer(
    customers: DataFrame, orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Count accounts, orders, items and payments per buyer."""
    orders = join_aggregate(orders, items, "order_id", count("*").alias("item_count"))
    orders = join_aggregate(
        orders, payments, "order_id", count("*").alias("payment_count")
    )
    count_aggs = [
        sum_where(name).alias(name) for name in ("item_count", "payment_count")
    ]
    accounts = join_aggregate(
        customers, orders, "customer_id", count("*").alias("order_count"), *count_aggs
    )
    return accounts.groupBy(BUYER_ID_COLUMN).agg(
        count("*").alias("account_count"),
        sum_where("order_count").alias("order_count"),
        *count_aggs,
    )


def _quintile_scores(
    df: DataFrame, row_count: int, measures: list[str]
) -> list[Column]:
    """Return a quintile score expression for each measure, where higher values are better.

    Only distinct values are ranked, and only each score's lower bound is collected to the driver.
    """
    unpivoted = df.select(*(col(name).cast(TOTAL) for name in measures)).unpivot(
        [], measures, "measure", "value"
    )
    histogram = materialize(unpivoted.groupBy("measure", "value").count(), "histogram")
    ranked = with_running_totals(
        histogram, ["measure", "value"], {"through": col("count")}
    )
    # Each preceding measure adds row_count to the running total; the modulo removes that offset.
    count_below = try_mod(col("through") - col("count"), lit(row_count))
    score = call_function("div", count_below * NUM_SCORE_BUCKETS, lit(row_count)) + 1
    lower_bounds = (
        ranked.groupBy("measure", score.alias("score"))
        .agg(F.min("value").alias("least"))
        .collect()
    )
    lower_bounds.sort(key=lambda row: -row.score)
    return [
        coalesce(
            *(
                when(col(name) >= row.least, row.score)
                for row in lower_bounds
                if row.measure == name
            ),
            lit(1),
        )
        for name in measures
    ]

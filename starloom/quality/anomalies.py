"""Report well-formed but implausible rows so that they can be corrected at the source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    upper,
    when,
)

from starloom.functions.dates import elapsed_hours
from starloom.functions.orders import (
    APPROVED_AT,
    SHIPPED_AT,
    PURCHASED_AT,
    DELIVERED_AT,
    is_delivered,
)
from starloom.functions.text import normalize_text
from starloom.operators.aggregates import exact_median, most_frequent, union_tables
from starloom.operators.joins import lookup_join
from starloom.scratch import materialize

# Each rule maps to a (later, earlier) pair of timestamp columns; the first must not precede the second.
SEQUENCE_RULES = {
    "approval_before_purchase": (APPROVED_AT, PURCHASED_AT),
    "carrier_before_approval": (SHIPPED_AT, APPROVED_AT),
    "delivery_before_carrier": (DELIVERED_AT, SHIPPED_AT),
    "delivery_before_purchase": (DELIVERED_AT, PURCHASED_AT),
}

# At this width, a decimal(10,2) price falls into one of 100,000 buckets, each with 100,000 possible values.
PRICE_BAND_WIDTH = 1_000


def find_timeline_violations(orders: DataFrame) -> DataFrame:
    """Return one row per order and violated rule, checking timestamp order and consistency with the order status."""

    def build_violation(rule: str, is_violated: Column, hours_early: Column) -> Column:
        return when(
            is_violated,
            struct(lit(rule).alias("rule"), hours_early.alias("hours_early")),
        )

    null_hours = lit(None).cast("double")
    violations = array(
        *(
            build_violation(
                rule, col(later) < col(earlier), elapsed_hours(later, earlier)
            )
            for rule, (later, earlier) in SEQUENCE_RULES.items()
        ),
        build_violation(
            "delivered_without_time", is_delivered() & isnull(DELIVERED_AT), null_hours
        ),
        build_violation(
            "time_without_delivered",
            ~is_delivered() & isnotnull(DELIVERED_AT),
            null_hours,
        ),
    )
    return orders.select("order_id", inline(violations)).dropna(subset=["rule"])


def price_outliers(items: DataFrame, factor: int = 5, min_rows: int = 5) -> DataFrame:
    """Return items priced at least ``factor`` times above or below their product's exact median."""
    priced_df = items.filter(isnotnull("product_id") & (col("price") > 0))
    medians_df = exact_median(
        priced_df, "product_id", "price", PRICE_BAND_WIDTH
    ).filter(col("group_size") >= min_rows)
    price, median = col("price"), col("median")
    direction = when(price >= median * factor, "high").when(
        price * factor <= median, "low"
    )
    return (
        lookup_join(priced_df, medians_df, "product_id", "inner")
        .filter(direction.isNotNull())
        .select(
            "order_id",
            "order_item_id",
            "product_id",
            "price",
            median.alias("median_price"),
            col("group_size").alias("priced_rows"),
            direction.alias("direction"),
        )
    )


def city_spelling_map(
    geo: DataFrame, customers: DataFrame, sellers: DataFrame
) -> DataFrame:
    """Map each city spelling to the most frequent spelling in its state with the same normalized text."""
    cities_df = union_tables(
        df.select(
            upper(f"{prefix}_state").alias("state"),
            col(f"{prefix}_city").alias("spelling"),
        )
        for prefix, df in {
            "geolocation": geo,
            "customer": customers,
            "seller": sellers,
        }.items()
    )
    counts_df = (
        cities_df.dropna()
        .groupBy("state", "spelling")
        .agg(count("*").alias("row_count"))
    )
    spellings_df = materialize(
        counts_df.withColumn("folded", normalize_text("spelling")), "spellings"
    )
    canonical_df = spellings_df.groupBy("state", "folded").agg(
        most_frequent("spelling", "row_count").alias("usual_spelling")
    )
    return lookup_join(spellings_df, canonical_df, ["state", "folded"]).select(
        "state", "spelling", "folded", "usual_spelling", "row_count"
    )

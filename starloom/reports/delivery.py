"""Reports on delivery times, freight costs and the effect of delays on reviews."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    greatest,
    inline,
    isnull,
    lead,
    lit,
    percentile_approx,
    sequence,
    struct,
    try_divide,
    when,
)

from starloom.functions import codes, dates, money
from starloom.functions.geometry import haversine_km, product_volume
from starloom.functions.orders import (
    ESTIMATED_DELIVERY_AT,
    PURCHASED_AT,
    DELIVERED_AT,
    delivery_days,
    is_abandoned,
    is_delivered,
    is_late,
)
from starloom.functions.reviews import has_comment, has_valid_score, is_negative
from starloom.operators.aggregates import (
    MEDIAN,
    named,
    quantile,
    sum_where,
    with_cumulative_counts,
)
from starloom.operators.joins import join_aggregate, lookup_join
from starloom.warehouse.dimensions import compute_zip_centroids
from starloom.warehouse.parties import with_coordinates, with_state

# Exclusive upper bound of each band, in kilometres (distance) or whole days (delay).
DISTANCE_LIMITS = {"local": 100, "regional": 500, "long": 1_500}
DELAY_LIMITS = {"late_0": 1, "late_1_3": 4, "late_4_7": 8}

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def delivery_by_route(
    orders: DataFrame, items: DataFrame, sellers: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute the late rate and exact percentiles of delivery days per seller state and customer state.

    Orders are pre-aggregated into a histogram of delivery days, so even the busiest route has only a few
    hundred rows to sort.
    """
    delivered = orders.filter(is_delivered()).select(
        "order_id",
        "customer_id",
        delivery_days().alias("days"),
        is_late().alias("is_late"),
    )
    order_routes = join_aggregate(
        delivered, items, "order_id", F.min("seller_id").alias("seller_id")
    )
    order_routes = with_state(
        with_state(order_routes, sellers, "seller", "seller_state"),
        customers,
        "customer",
        "customer_state",
    )
    route_keys = ["seller_state", "customer_state"]
    histogram = order_routes.groupBy(*route_keys, "days").agg(
        count("*").alias("orders"),
        count("days").alias("timed"),
        count_if("is_late").alias("late"),
    )
    return (
        with_cumulative_counts(histogram, route_keys, "days", "timed")
        .groupBy(*route_keys)
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("late").alias("late_orders"),
            (F.sum("late") / F.sum("orders")).alias("late_rate"),
            try_divide(F.sum(col("days") * col("timed")), F.sum("timed")).alias(
                "avg_days"
            ),
            quantile("days", MEDIAN).alias("median_days"),
            quantile("days", Fraction(9, 10)).alias("p90_days"),
        )
    )


def approx_delivery_quantiles(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 delivery times in hours per customer state."""
    durations = orders.filter(is_delivered()).select(
        "customer_id", dates.elapsed_hours(PURCHASED_AT, DELIVERED_AT).alias("hours")
    )
    percentiles = (50, 90, 99)
    approx_quantiles = percentile_approx(
        "hours", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        with_state(durations.dropna(subset=["hours"]), customers, "customer")
        .groupBy("state")
        .agg(
            count("*").alias("order_count"),
            *(
                approx_quantiles[index].alias(f"p{percentile}_hours")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def freight_by_distance_and_size(
    items: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    geo: DataFrame,
) -> DataFrame:
    """Aggregate freight costs by seller-to-customer distance band and product size bucket."""
    zip_centroids = compute_zip_centroids(geo)
    destinations = lookup_join(
        orders, with_coordinates(customers, zip_centroids, "customer"), "customer_id"
    )
    volumes = products.select("product_id", product_volume().alias("volume"))
    enriched_items = lookup_join(
        items.dropna(subset=["freight_value"]), volumes, "product_id"
    )
    enriched_items = lookup_join(
        enriched_items, with_coordinates(sellers, zip_centroids, "seller"), "seller_id"
    )
    return (
        lookup_join(enriched_items, destinations, "order_id")
        .withColumn(
            "km",
            haversine_km("seller_lat", "seller_lng", "customer_lat", "customer_lng"),
        )
        .groupBy(
            codes.band("km", DISTANCE_LIMITS, "remote").alias("distance_band"),
            codes.size_bucket("volume").alias("size_bucket"),
        )
        .agg(
            count("*").alias("item_count"),
            money.total("freight_value").alias("freight_total"),
            (F.sum("freight_value").cast("double") / count("*")).alias("avg_freight"),
            avg("km").alias("avg_km"),
        )
    )


def open_order_backlog(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count open and overdue orders at the end of each calendar day, per customer state.

    To avoid exploding each order into one row per open day, emit a +1 delta at the start of each interval
    and a -1 delta at its end, then take a running sum of the daily net deltas.
    """
    is_missing_delivery_time = is_delivered() & isnull(DELIVERED_AT)
    purchase_date, estimated_date, delivery_date = (
        dates.to_calendar_date(timestamp_col)
        for timestamp_col in (PURCHASED_AT, ESTIMATED_DELIVERY_AT, DELIVERED_AT)
    )
    eligible_orders = with_state(
        orders.filter(
            purchase_date.isNotNull() & ~is_abandoned() & ~is_missing_delivery_time
        ),
        customers,
        "customer",
    )
    start_dates = {
        "open_orders": purchase_date,
        "overdue_orders": when(
            estimated_date.isNotNull(), greatest(purchase_date, estimated_date)
        ),
    }

    def build_delta_event(counter: str, day: Column, delta: int) -> Column:
        is_nonempty_interval = start_dates[counter].isNotNull() & (
            delivery_date.isNull() | (start_dates[counter] < delivery_date)
        )
        return when(
            is_nonempty_interval,
            struct(*named({"counter": lit(counter), "day": day, "by": lit(delta)})),
        )

    delta_events = [
        build_delta_event(name, day, delta)
        for name, start_date in start_dates.items()
        for day, delta in ((start_date, 1), (delivery_date, -1))
    ]
    daily_deltas = (
        eligible_orders.select("state", inline(array(*delta_events)))
        .filter(col("day") <= dates.CALENDAR_END)
        .groupBy("state", greatest("day", lit(dates.CALENDAR_START)).alias("day"))
        .agg(
            *(
                sum_where("by", col("counter") == name).alias(name)
                for name in start_dates
            )
        )
    )
    state_window = Window.partitionBy("state").orderBy("day")
    last_day = coalesce(
        date_sub(lead("day").over(state_window), 1), lit(dates.CALENDAR_END)
    )
    running_totals = daily_deltas.withColumns(
        {name: F.sum(name).over(state_window) for name in start_dates}
        | {"last_day": last_day}
    )
    return running_totals.filter(col("open_orders") > 0).select(
        "state", explode(sequence("day", "last_day")).alias("full_date"), *start_dates
    )


def review_score_by_delay(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate review scores and comment rates for delivered orders by delivery delay band."""
    delay = dates.delay_days(ESTIMATED_DELIVERY_AT, DELIVERED_AT)
    delay_band = (
        when(delay.isNull(), "unknown")
        .when(is_late(), codes.band(delay, DELAY_LIMITS, "late_8_plus"))
        .otherwise("on_time")
    )
    order_delay_bands = orders.filter(is_delivered()).select(
        "order_id", delay_band.alias("delay_band")
    )
    return (
        lookup_join(
            reviews.filter(has_valid_score()), order_delay_bands, "order_id", "inner"
        )
        .groupBy("delay_band")
        .agg(
            count("*").alias("review_count"),
            avg("review_score").alias("avg_score"),
            avg(is_negative().cast("int")).alias("negative_share"),
            avg(has_comment().cast("int")).alias("comment_share"),
        )
    )

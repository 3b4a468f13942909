"""Steps that aggregate, deduplicate or number rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_if

from starloom.functions import dates, money
from starloom.functions.orders import PURCHASED_AT, is_delivered
from starloom.operators.dedup import first_per_key, find_duplicate_keys
from starloom.operators.ordering import with_dense_key
from starloom.sources.tables import read_table, read_tables
from starloom.warehouse import cleansing, dimensions, facts


def zip_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the mean latitude and longitude per zip code."""
    avg_coordinates = (
        avg(f"geolocation_{axis}").alias(f"avg_{axis}") for axis in ("lat", "lng")
    )
    return dimensions.group_by_zip(read_table(spark, source_dir, "raw_geo")).agg(
        *avg_coordinates
    )


def zip_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the most frequent city spelling per zip code."""
    return dimensions.aggregate_by_zip(read_table(spark, source_dir, "raw_geo")).select(
        "zip_code_prefix", "city"
    )


def zip_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the lexicographically largest state code per zip code."""
    return dimensions.group_by_zip(read_table(spark, source_dir, "raw_geo")).agg(
        F.max("geolocation_state").alias("state")
    )


def first_order_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the earliest purchase date per seller ID."""
    return dimensions.first_order_dates(
        *read_tables(spark, source_dir, "src_items", "src_orders")
    )


def order_item_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count items per order ID."""
    return (
        read_table(spark, source_dir, "src_items")
        .groupBy("order_id")
        .agg(count("*").alias("item_count"))
    )


def order_freight(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum each order's freight across all its sellers."""
    return _load_order_item_aggregates(spark, source_dir).select(
        "order_id", "freight_value"
    )


def order_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the mean item weight per order."""
    return _load_order_item_aggregates(spark, source_dir).select(
        "order_id", "avg_weight_g"
    )


def order_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the single seller that each order's delivery is attributed to."""
    return _load_order_item_aggregates(spark, source_dir).select(
        "order_id", "seller_id"
    )


def observed_payment_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distinct payment types in the source."""
    return dimensions.get_distinct_codes(
        read_table(spark, source_dir, "src_payments"), "payment_type"
    )


def order_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the expected row counts of the order dimension and the delivery fact table."""
    orders = read_table(spark, source_dir, "src_orders")
    return orders.agg(
        count("*").alias("order_count"),
        count_if(is_delivered()).alias("delivered_orders"),
    )


def total_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the total source revenue that the sales fact table must match."""
    return read_table(spark, source_dir, "src_items").agg(
        money.total(money.item_revenue()).alias("revenue")
    )


def repeat_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find buyers with multiple rows in the customer dimension."""
    return find_duplicate_keys(
        read_table(spark, source_dir, "src_customers"), ["customer_unique_id"]
    )


def first_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate customers to one full row per buyer, using the same tie-breaking as the dimensions."""
    return first_per_key(
        read_table(spark, source_dir, "src_customers"), ["customer_unique_id"]
    )


def winning_answers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deduplicate raw reviews by review ID, before score validation."""
    return cleansing.deduplicate_reviews(read_table(spark, source_dir, "raw_reviews"))


def sale_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Generate each item's surrogate key for the sales fact table."""
    natural_key = ["order_id", "order_item_id"]
    return with_dense_key(
        read_table(spark, source_dir, "src_items").select(*natural_key),
        "sale_sk",
        natural_key,
    )


def trading_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a date spine from the first purchase date to the last, inclusive."""
    start_date, end_date = _get_purchase_date_range(spark, source_dir)
    return dimensions.build_date_spine(
        spark, start_date or date.max, end_date or date.min
    )


def covering_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the date dimension, extending its default range to cover all purchase dates."""
    bounds = [
        dates.CALENDAR_START,
        dates.CALENDAR_END,
        *filter(None, _get_purchase_date_range(spark, source_dir)),
    ]
    return dimensions.dim_date(spark, min(bounds), max(bounds))


def _get_purchase_date_range(
    spark: SparkSession, source_dir: str
) -> tuple[date | None, date | None]:
    purchase_date = dates.to_calendar_date(PURCHASED_AT)
    return (
        read_table(spark, source_dir, "src_orders")
        .agg(F.min(purchase_date), F.max(purchase_date))
        .first()
    )


def _load_order_item_aggregates(spark: SparkSession, source_dir: str) -> DataFrame:
    return facts.aggregate_order_items(
        *read_tables(spark, source_dir, "src_items", "src_products")
    )

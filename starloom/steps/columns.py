"""Steps that apply row-level transformations and filters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, hour

from starloom import schemas
from starloom.functions import codes, dates, orders, reviews
from starloom.functions.geometry import product_volume
from starloom.functions.orders import ESTIMATED_DELIVERY_AT, PURCHASED_AT, DELIVERED_AT
from starloom.operators.aggregates import named
from starloom.sources.tables import TableFolder, read_table
from starloom.warehouse import cleansing, dimensions


def renamed_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rename product columns to match the product dimension."""
    return read_table(spark, source_dir, "src_products").withColumnsRenamed(
        dimensions.PRODUCT_COLUMN_MAPPING
    )


def delivered_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return delivered orders, which feed the delivery fact table."""
    return _read_orders(spark, source_dir).filter(orders.is_delivered())


def points_with_zip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return geolocation points with a non-null zip code."""
    return read_table(spark, source_dir, "raw_geo").dropna(subset=[cleansing.GEO_ZIP])


def customers_with_text_zips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return customers with the zip code cast to string, regardless of its stored type."""
    return cleansing.cast_zips_to_string(
        TableFolder(spark, source_dir).read_as_stored("src_customers")
    )


def strictly_typed_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cast orders from their stored types to the declared schema. An invalid cast fails the job."""
    return schemas.conform(
        TableFolder(spark, source_dir).read_as_stored("src_orders"), schemas.ORDERS
    )


def normalized_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's city as normalized in the dimension, and the state label used in reports."""
    customers = dimensions.with_address(
        read_table(spark, source_dir, "src_customers"), "customer"
    )
    return _select_derived_columns(
        customers, city=col("city"), state=codes.state_label("state")
    )


def seller_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each seller's state to its region."""
    return _select_derived_columns(
        read_table(spark, source_dir, "src_sellers"),
        region=codes.state_region("seller_state"),
    )


def product_volumes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each product's package volume."""
    return _select_derived_columns(
        read_table(spark, source_dir, "src_products"),
        product_volume_cm3=product_volume(),
    )


def product_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each product to a size bucket."""
    return _select_derived_columns(
        read_table(spark, source_dir, "src_products"),
        size_bucket=codes.size_bucket(product_volume()),
    )


def status_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag whether each order has a terminal status and whether it was delivered."""
    return _select_derived_columns(
        _read_orders(spark, source_dir),
        is_terminal=orders.is_terminal(),
        is_success=orders.is_delivered(),
    )


def status_descriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each order's status to its description."""
    return _select_derived_columns(
        _read_orders(spark, source_dir),
        description_vn=codes.describe_code("order_status", codes.ORDER_STATUSES),
    )


def late_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag whether each order arrived after its estimated delivery date."""
    return _select_derived_columns(
        _read_orders(spark, source_dir), is_late=orders.is_late()
    )


def order_date_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive each order's purchase, approval and estimated delivery date keys."""
    return _select_derived_columns(
        _read_orders(spark, source_dir), **orders.order_date_keys()
    )


def purchase_calendar_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract calendar attributes from each purchase timestamp."""
    return _select_derived_columns(
        _read_orders(spark, source_dir), **dates.calendar_parts(PURCHASED_AT)
    )


def holiday_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag whether each purchase was made on a holiday."""
    return _select_derived_columns(
        _read_orders(spark, source_dir),
        is_holiday_brazil=dates.is_holiday(PURCHASED_AT),
    )


def purchase_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the hour from each purchase timestamp."""
    return _select_derived_columns(
        _read_orders(spark, source_dir), purchase_hour=hour(PURCHASED_AT)
    )


def delivery_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each order's time from purchase to delivery, in whole days."""
    return _select_derived_columns(
        _read_orders(spark, source_dir), delivery_days=orders.delivery_days()
    )


def delivery_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each order's delay past its estimated delivery date, in whole days."""
    return _select_derived_columns(
        _read_orders(spark, source_dir),
        delay_days=dates.delay_days(ESTIMATED_DELIVERY_AT, DELIVERED_AT),
    )


def cut_review_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each raw review ID with the truncated ID that cleansing produces."""
    return _select_derived_columns(
        _read_raw_reviews(spark, source_dir),
        cut_review_id=reviews.truncate_id("review_id"),
    )


def converted_review_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse each raw review's score and timestamps. Unparseable values become null."""
    return _select_derived_columns(
        _read_raw_reviews(spark, source_dir), **reviews.typed_columns()
    )


def comment_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag whether each raw review has a comment message."""
    return _select_derived_columns(
        _read_raw_reviews(spark, source_dir), has_comment=reviews.has_comment()
    )


def score_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each raw review's score to its label."""
    typed_reviews = cleansing.typed_reviews(_read_raw_reviews(spark, source_dir))
    return _select_derived_columns(
        typed_reviews, review_score_label=codes.score_label("review_score")
    )


def answer_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each raw review's response time in hours."""
    typed_reviews = cleansing.typed_reviews(_read_raw_reviews(spark, source_dir))
    return _select_derived_columns(
        typed_reviews,
        answer_time_hours=dates.elapsed_hours(reviews.CREATED_AT, reviews.ANSWERED_AT),
    )


def _select_derived_columns(rows: DataFrame, **expressions: Column) -> DataFrame:
    return rows.select(rows.columns[0], *named(expressions))


def _read_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "src_orders")


def _read_raw_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "raw_reviews")

"""Builders for the eight dimension tables.

Surrogate keys are consecutive from 1 in natural key order, so a rerun on the same data produces the same keys.
A new natural key shifts all subsequent surrogate keys, so facts must be rebuilt along with their dimensions.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    lit,
    lower,
    try_divide,
)

from starloom import schemas
from starloom.functions import codes, dates
from starloom.functions.geometry import product_volume
from starloom.functions.orders import (
    PURCHASED_AT,
    is_delivered,
    is_terminal,
    order_date_keys,
)
from starloom.operators.aggregates import most_frequent, named
from starloom.operators.joins import lookup_join, lookup_key
from starloom.operators.ordering import deduplicate_with_dense_key, with_dense_key
from starloom.schemas import conform
from starloom.scratch import materialize

# Maps source product columns to their names in the dimension.
PRODUCT_COLUMN_MAPPING = {
    "product_category_name": "category_name_pt",
    "product_name_lenght": "name_length",
    "product_description_lenght": "description_length",
    "product_photos_qty": "photos_qty",
    "product_weight_g": "weight_g",
    "product_length_cm": "length_cm",
    "product_height_cm": "height_cm",
    "product_width_cm": "width_cm",
}


def build_date_spine(
    spark: SparkSession,
    start: date = dates.CALENDAR_START,
    end: date = dates.CALENDAR_END,
) -> DataFrame:
    """Generate one ``full_date`` row per day from ``start`` to ``end``, inclusive."""
    day_offsets = spark.range(0, (end - start).days + 1, numPartitions=1)
    return day_offsets.select(
        date_add(lit(start), col("id").cast("int")).alias("full_date")
    )


def with_address(df: DataFrame, party_type: str) -> DataFrame:
    """Add the standard address columns for a ``customer`` or ``seller``, lowercasing the city and copying the rest."""
    return df.withColumns(
        {
            "zip_code_prefix": col(f"{party_type}_zip_code_prefix"),
            "city": lower(f"{party_type}_city"),
            "state": col(f"{party_type}_state"),
        }
    )


def with_english_category(
    products: DataFrame, translations: DataFrame | None
) -> DataFrame:
    """Add ``category_name_en``, falling back to the original name when there is no translation."""
    category_col = "product_category_name"
    if translations is None:
        return products.withColumn("category_name_en", col(category_col))
    english_names = translations.groupBy(category_col).agg(
        F.min("product_category_name_english").alias("category_name_en")
    )
    return lookup_join(products, english_names, category_col).withColumn(
        "category_name_en", coalesce("category_name_en", category_col)
    )


def first_order_dates(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the earliest purchase date for each seller, regardless of order status."""
    purchase_dates = orders.select(
        "order_id", dates.to_calendar_date(PURCHASED_AT).alias("day")
    )
    seller_purchases = lookup_join(
        items.select("order_id", "seller_id"), purchase_dates, "order_id", "inner"
    )
    return seller_purchases.groupBy("seller_id").agg(
        F.min("day").alias("first_order_date")
    )


def aggregate_by_zip(points: DataFrame) -> DataFrame:
    """Return the mean coordinates, most frequent city spelling and maximum state for each non-null zip code.

    Partial sums are rolled up through three successively coarser groupings, so the input is scanned once and
    each task shuffles only a few rows even for a skewed zip code.
    """
    partial_sums = {
        "points": count("*"),
        "lat_sum": F.sum("geolocation_lat"),
        "lat_count": count("geolocation_lat"),
        "lng_sum": F.sum("geolocation_lng"),
        "lng_count": count("geolocation_lng"),
    }
    by_address = points.groupBy(
        col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        col("geolocation_city").alias("city"),
        col("geolocation_state").alias("state"),
    ).agg(*named(partial_sums))
    by_city = (
        by_address.dropna(subset=["zip_code_prefix"])
        .groupBy("zip_code_prefix", "city")
        .agg(
            F.max("state").alias("state"),
            *(F.sum(name).alias(name) for name in partial_sums),
        )
    )
    return by_city.groupBy("zip_code_prefix").agg(
        try_divide(F.sum("lat_sum"), F.sum("lat_count")).alias("avg_lat"),
        try_divide(F.sum("lng_sum"), F.sum("lng_count")).alias("avg_lng"),
        most_frequent("city", "points").alias("city"),
        F.max("state").alias("state"),
    )


def group_by_zip(points: DataFrame) -> GroupedData:
    """Group points by non-null zip code, aliased as ``zip_code_prefix``."""
    zip_code = col("geolocation_zip_code_prefix")
    return points.filter(zip_code.isNotNull()).groupBy(
        zip_code.alias("zip_code_prefix")
    )


def compute_zip_centroids(points: DataFrame) -> DataFrame:
    """Return the mean ``lat`` and ``lng`` per ``zip_code_prefix``, dropping zip codes that lack either."""
    return (
        group_by_zip(points)
        .agg(avg("geolocation_lat").alias("lat"), avg("geolocation_lng").alias("lng"))
        .dropna()
    )


def get_distinct_codes(df: DataFrame, code_col: str) -> DataFrame:
    """Return the distinct non-null values of a column."""
    return df.select(code_col).dropna().distinct()


def dim_date(
    spark: SparkSession,
    start: date = dates.CALENDAR_START,
    end: date = dates.CALENDAR_END,
    holidays: Iterable[str] = dates.HOLIDAYS,
) -> DataFrame:
    """Build the date dimension: one row per day, with date parts and weekend and holiday flags."""
    attributes = dates.calendar_parts("full_date") | {
        "date_key": dates.date_key("full_date"),
        "is_holiday_brazil": dates.is_holiday("full_date", holidays),
    }
    return conform(
        build_date_spine(spark, start, end).withColumns(attributes), schemas.DIM_DATE
    )


def dim_customer(customers: DataFrame) -> DataFrame:
    """Build the customer dimension: one row per account, so a buyer with several accounts has several rows."""
    accounts = with_address(
        deduplicate_with_dense_key(customers, "customer_key", "customer_id"), "customer"
    )
    return conform(accounts, schemas.DIM_CUSTOMER)


def build_seller_lookup(sellers: DataFrame) -> DataFrame:
    """Build the seller lookup for fact tables: the seller dimension without the first order date."""
    return with_address(
        deduplicate_with_dense_key(sellers, "seller_key", "seller_id"), "seller"
    ).withColumns(
        {
            "region": codes.state_region("state"),
            "start_date": lit(dates.CALENDAR_START),
            "end_date": lit(None),
            "is_current": lit(True),
        }
    )


def dim_seller(sellers: DataFrame, items: DataFrame, orders: DataFrame) -> DataFrame:
    """Build the seller dimension: one row per seller, valid from calendar start, with region and first order date."""
    enriched = build_seller_lookup(sellers).join(
        first_order_dates(items, orders), "seller_id", "left"
    )
    return conform(enriched, schemas.DIM_SELLER)


def dim_product(
    products: DataFrame, translations: DataFrame | None = None
) -> DataFrame:
    """Build the product dimension: one row per product, with both category names, volume and size bucket."""
    members = deduplicate_with_dense_key(products, "product_key", "product_id")
    enriched = with_english_category(members, translations).withColumns(
        {
            "product_volume_cm3": product_volume(),
            "size_bucket": codes.size_bucket(product_volume()),
        }
    )
    return conform(
        enriched.withColumnsRenamed(PRODUCT_COLUMN_MAPPING), schemas.DIM_PRODUCT
    )


def build_location_lookup(points: DataFrame) -> DataFrame:
    """Build the location lookup for fact tables, mapping each zip code to its surrogate key."""
    zip_codes = get_distinct_codes(points, "geolocation_zip_code_prefix").toDF(
        "zip_code_prefix"
    )
    return _add_surrogate_key_to_aggregate(zip_codes, "geo_key", "zip_code_prefix")


def dim_geolocation(points: DataFrame) -> DataFrame:
    """Build the geolocation dimension: one row per zip code.

    The city is lowercased after the most frequent spelling is selected, so case variants are counted separately.
    """
    zip_codes = _add_surrogate_key_to_aggregate(
        aggregate_by_zip(points), "geo_key", "zip_code_prefix"
    )
    enriched = zip_codes.withColumns(
        {"city": lower("city"), "region": codes.state_region("state")}
    )
    return conform(enriched, schemas.DIM_GEOLOCATION)


def dim_paymenttype(payments: DataFrame) -> DataFrame:
    """Build the payment type dimension: one row per distinct type in ``payments``."""
    payment_types = _add_surrogate_key_to_aggregate(
        get_distinct_codes(payments, "payment_type"), "payment_type_key", "payment_type"
    )
    enriched = payment_types.withColumn(
        "description_vn", codes.describe_code("payment_type", codes.PAYMENT_TYPES)
    )
    return conform(enriched, schemas.DIM_PAYMENTTYPE)


def dim_orderstatus(orders: DataFrame) -> DataFrame:
    """Build the order status dimension: one row per distinct status in ``orders``."""
    enriched = _add_surrogate_key_to_aggregate(
        get_distinct_codes(orders, "order_status"), "status_key", "order_status"
    ).withColumns(
        {
            "is_terminal": is_terminal(),
            "is_success": is_delivered(),
            "description_vn": codes.describe_code("order_status", codes.ORDER_STATUSES),
        }
    )
    return conform(enriched, schemas.DIM_ORDERSTATUS)


def build_order_members(
    orders: DataFrame,
    enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
    parents: Sequence[DataFrame] = (),
) -> DataFrame:
    """Return one row per order with its surrogate key and date keys. ``enrich`` and ``parents`` add more columns."""
    return deduplicate_with_dense_key(
        orders,
        "order_key",
        "order_id",
        lambda df: enrich(df.withColumns(order_date_keys())),
        parents,
    )


def with_customer_key(orders: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Add ``customer_key`` to each order, or null if there is no matching customer."""
    return lookup_key(orders, customer_dim, "customer_id", "customer_key")


def dim_order(
    orders: DataFrame, items: DataFrame, customer_dim: DataFrame, status_dim: DataFrame
) -> DataFrame:
    """Build the order dimension: one row per order of any status, linking customers to all four fact tables."""

    def add_dimension_keys(df: DataFrame) -> DataFrame:
        return with_customer_key(
            lookup_key(df, status_dim, "order_status", "status_key"), customer_dim
        )

    members = build_order_members(
        orders,
        add_dimension_keys,
        [items.groupBy("order_id").agg(count("*").alias("item_count"))],
    )
    return conform(
        members.withColumnRenamed("status_key", "order_status_key"), schemas.DIM_ORDER
    )


def _add_surrogate_key_to_aggregate(
    aggregated: DataFrame, surrogate_key: str, natural_key: str
) -> DataFrame:
    """Add a surrogate key to an aggregate, materializing it first to avoid recomputation."""
    return with_dense_key(
        materialize(aggregated, surrogate_key), surrogate_key, [natural_key]
    )

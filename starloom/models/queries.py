"""Entry points that train and evaluate the models on a directory of source tables.

Each writes its predictions and a ``metrics`` table under ``target``, or to scratch space if no target is given.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.models import categories, delivery, forecast, recommendations, reviews
from starloom.sources.tables import resolve_output_folder, read_table, read_tables
from starloom.warehouse.cleansing import clean_reviews_latest


def predict_late_delivery(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Predict the probability that each recent order arrives late, using purchase-time features."""
    return delivery.predict_lateness(
        _load_delivery_examples(spark, source_dir), resolve_output_folder(spark, target)
    )


def predict_delivery_days(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Predict each recent order's delivery time in days, using purchase-time features."""
    return delivery.predict_days(
        _load_delivery_examples(spark, source_dir), resolve_output_folder(spark, target)
    )


def classify_negative_reviews(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Predict the probability that each recent review is negative, using only its text."""
    latest_reviews = clean_reviews_latest(read_table(spark, source_dir, "raw_reviews"))
    return reviews.classify_negative(
        latest_reviews, resolve_output_folder(spark, target)
    )


def review_complaint_topics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the dominant topic of each negative review that has a message. No output is written."""
    return reviews.assign_complaint_topics(
        clean_reviews_latest(read_table(spark, source_dir, "raw_reviews"))
    )


def impute_product_category(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Predict a category for every product from its numeric features."""
    return categories.impute_categories(
        read_table(spark, source_dir, "src_products"),
        resolve_output_folder(spark, target),
    )


def forecast_daily_orders(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Return four weeks of forecast and actual daily orders per customer state."""
    tables = read_tables(spark, source_dir, "src_orders", "src_customers")
    return forecast.forecast_orders(*tables, resolve_output_folder(spark, target))


def recommend_products(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Recommend five products per buyer, excluding those the buyer has already purchased."""
    tables = read_tables(spark, source_dir, "src_items", "src_orders", "src_customers")
    return recommendations.recommend(*tables, resolve_output_folder(spark, target))


def _load_delivery_examples(spark: SparkSession, source_dir: str) -> DataFrame:
    table_names = (
        "src_orders",
        "src_items",
        "src_products",
        "src_customers",
        "src_sellers",
        "raw_geo",
    )
    return delivery.build_delivery_examples(
        *read_tables(spark, source_dir, *table_names)
    )

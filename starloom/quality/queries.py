"""Data quality reports for a directory of source tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from starloom.errors import ConversionFailed, ValidationFailed
from starloom.functions import dates
from starloom.functions.orders import delivery_date_keys, is_delivered, order_date_keys
from starloom.functions.reviews import review_date_keys
from starloom.quality import anomalies, constraints, profiles, reconciliation
from starloom.schemas import SOURCES
from starloom.scratch import materialize
from starloom.session import run_concurrently
from starloom.sources.csv_archive import unpack_to_scratch_inbox
from starloom.sources.csv_files import load_layout
from starloom.sources.tables import resolve_output_folder, read_table, read_tables
from starloom.warehouse.cleansing import clean_reviews_latest
from starloom.warehouse.dimensions import dim_date

log = logging.getLogger(__name__)


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check primary key and not-null constraints on the accepted CSV files of each layout."""
    inbox = unpack_to_scratch_inbox(spark, source_dir)
    source_dfs = run_concurrently(
        spark, lambda source: load_layout(spark, inbox, source).rows, SOURCES.values()
    )
    return constraints.primary_key_report(dict(zip(SOURCES, source_dfs)))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orphan rows for each of the nine foreign keys between the source tables."""
    tables = {
        layout: read_table(spark, source_dir, source.table)
        for layout, source in SOURCES.items()
    }
    return constraints.foreign_key_report(
        tables | {"reviews": clean_reviews_latest(tables["reviews"])}
    )


def check_calendar_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report date keys that a refresh would write outside the calendar range, without building the warehouse."""
    return constraints.measure_calendar_coverage(
        _build_date_key_tables(spark, source_dir)
    )


def dim_date_widened(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite ``dim_date`` with a range extended to cover every referenced date key, then verify coverage."""
    date_keys = materialize(
        constraints.get_referenced_date_keys(_build_date_key_tables(spark, source_dir)),
        "date-keys",
    )
    data_bounds = [
        dates.from_date_key(key)
        for key in date_keys.agg(F.min("date_key"), F.max("date_key")).first()
        if key
    ]
    bounds = [dates.CALENDAR_START, dates.CALENDAR_END, *data_bounds]
    calendar = resolve_output_folder(spark, target).replace(
        "dim_date", dim_date(spark, min(bounds), max(bounds))
    )
    if unmatched_count := date_keys.join(calendar, "date_key", "left_anti").count():
        raise ValidationFailed(
            f"{unmatched_count} date keys lie outside the written calendar"
        )
    return calendar


def check_strict_casts(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Attempt a strict load of the raw reviews and return the conversion report, even if casts fail."""
    output = resolve_output_folder(spark, target)
    try:
        profiles.load_reviews_strictly(
            read_table(spark, source_dir, "raw_reviews"), output
        )
    except ConversionFailed as exc:
        log.warning("%s", exc)
    return output.read("conversion_report")


def profile_null_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile missing values in every column of the nine source tables before cleansing."""
    table_names = [source.table for source in SOURCES.values()]
    return profiles.compute_null_rates(
        dict(zip(table_names, read_tables(spark, source_dir, *table_names)))
    )


def duplicate_review_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate review IDs in the raw reviews."""
    return profiles.duplicate_review_keys(read_table(spark, source_dir, "raw_reviews"))


def order_timeline_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find orders that cause negative or missing durations."""
    return anomalies.find_timeline_violations(
        read_table(spark, source_dir, "src_orders")
    )


def price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find item price outliers that suggest a misplaced decimal point."""
    return anomalies.price_outliers(read_table(spark, source_dir, "src_items"))


def city_spelling_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each city name variant in the geolocation, customer and seller tables to its most frequent spelling."""
    return anomalies.city_spelling_map(
        *read_tables(spark, source_dir, "raw_geo", "src_customers", "src_sellers")
    )


def order_payment_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find orders whose paid and billed amounts do not match."""
    return reconciliation.order_payment_mismatches(
        *read_tables(spark, source_dir, "src_items", "src_payments")
    )


def _build_date_key_tables(
    spark: SparkSession, source_dir: str
) -> dict[str, DataFrame]:
    """Derive the date keys a refresh would write, with sales and payments aggregated to one row per order."""
    orders, items, payments, raw_reviews = read_tables(
        spark, source_dir, "src_orders", "src_items", "src_payments", "raw_reviews"
    )
    orders_with_keys = orders.withColumns(order_date_keys())

    def count_with_approval_key(order_lines: DataFrame, key: str) -> DataFrame:
        line_counts = order_lines.groupBy("order_id").agg(count("*").alias("row_count"))
        return line_counts.join(
            orders_with_keys.withColumnRenamed("approved_date_key", key),
            "order_id",
            "left",
        )

    return {
        "dim_order": orders_with_keys,
        "fact_sale": count_with_approval_key(items, "sale_date_key"),
        "fact_payment": count_with_approval_key(payments, "payment_date_key"),
        "fact_delivery": orders.filter(is_delivered()).withColumns(
            delivery_date_keys()
        ),
        "fact_reviews": clean_reviews_latest(raw_reviews).withColumns(
            review_date_keys()
        ),
    }

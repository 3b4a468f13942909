"""Entry points that run each report against a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from starloom.reports import buyers, delivery, orders, payments, sales
from starloom.sources.tables import (
    TableFolder,
    resolve_output_folder,
    read_table,
    read_tables,
)
from starloom.warehouse import star
from starloom.warehouse.cleansing import clean_reviews_latest


def monthly_revenue_by_seller_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly revenue by seller region."""
    tables = read_tables(spark, source_dir, "src_items", "src_orders", "src_sellers")
    return sales.monthly_revenue_by_seller_region(*tables)


def monthly_revenue_from_star(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Build the sales star schema under ``target`` and query it for monthly revenue by seller region."""
    warehouse = resolve_output_folder(spark, target)
    table_names = ("fact_sale", "dim_date", "dim_seller")
    star.build_tables(
        table_names,
        star.create_staging_reader(TableFolder(spark, source_dir)),
        warehouse,
    )
    return sales.monthly_revenue_from_star(*map(warehouse.read, table_names))


def category_revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue by category, year and quarter, with subtotals."""
    tables = read_tables(
        spark, source_dir, "src_items", "src_orders", "src_products", "src_categories"
    )
    return sales.category_revenue_rollup(*tables)


def daily_revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return gap-filled daily revenue with rolling and prior-year metrics."""
    return sales.daily_revenue_trend(
        *read_tables(spark, source_dir, "src_items", "src_orders")
    )


def sales_by_day_type_and_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales by day type and purchase hour."""
    return sales.sales_by_day_type_and_hour(
        *read_tables(spark, source_dir, "src_items", "src_orders")
    )


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten products by revenue per category and year."""
    tables = read_tables(
        spark, source_dir, "src_items", "src_orders", "src_products", "src_categories"
    )
    return sales.top_products_per_category(*tables)


def seller_revenue_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sellers ranked by revenue, with cumulative shares and ABC classes."""
    return sales.seller_revenue_concentration(
        read_table(spark, source_dir, "src_items")
    )


def payment_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly payment totals by payment type."""
    return payments.payment_mix_by_month(
        *read_tables(spark, source_dir, "src_payments", "src_orders")
    )


def installment_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the installments due in each month."""
    return payments.installment_schedule(
        *read_tables(spark, source_dir, "src_payments", "src_orders")
    )


def order_drill_across(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales, payment, delivery and review metrics per order."""
    tables = read_tables(spark, source_dir, "src_orders", "src_items", "src_payments")
    return orders.order_drill_across(*tables, _load_latest_reviews(spark, source_dir))


def order_funnel_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return counts of approved, shipped and delivered orders per purchase month."""
    return orders.order_funnel_by_month(read_table(spark, source_dir, "src_orders"))


def seller_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue, shipping performance and review metrics per seller."""
    tables = read_tables(spark, source_dir, "src_sellers", "src_items", "src_orders")
    return orders.seller_scorecard(*tables, _load_latest_reviews(spark, source_dir))


def delivery_by_route(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the late rate and delivery days per seller state and customer state."""
    tables = read_tables(
        spark, source_dir, "src_orders", "src_items", "src_sellers", "src_customers"
    )
    return delivery.delivery_by_route(*tables)


def approx_delivery_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return approximate delivery time percentiles per customer state."""
    return delivery.approx_delivery_quantiles(
        *read_tables(spark, source_dir, "src_orders", "src_customers")
    )


def freight_by_distance_and_size(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return freight costs by distance band and product size bucket."""
    table_names = (
        "src_items",
        "src_orders",
        "src_customers",
        "src_sellers",
        "src_products",
        "raw_geo",
    )
    return delivery.freight_by_distance_and_size(
        *read_tables(spark, source_dir, *table_names)
    )


def open_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return open and overdue order counts per day and customer state."""
    return delivery.open_order_backlog(
        *read_tables(spark, source_dir, "src_orders", "src_customers")
    )


def review_score_by_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return review scores by delivery delay band."""
    return delivery.review_score_by_delay(
        _load_latest_reviews(spark, source_dir),
        read_table(spark, source_dir, "src_orders"),
    )


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return buyer retention for cohorts defined by month of first purchase."""
    return buyers.compute_cohort_retention(
        *read_tables(spark, source_dir, "src_orders", "src_customers")
    )


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return recency, frequency and monetary (RFM) scores per buyer."""
    return buyers.compute_rfm_scores(
        *read_tables(spark, source_dir, "src_orders", "src_customers", "src_payments")
    )


def approx_distinct_buyers(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Write buyer sketches under ``target`` and use them to estimate distinct buyers at four aggregation levels."""
    sketches = buyers.buyer_sketches(
        *read_tables(spark, source_dir, "src_orders", "src_customers")
    )
    return buyers.estimate_distinct_buyers(
        resolve_output_folder(spark, target).replace("buyer_sketches", sketches)
    )


def sample_orders_consistent(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Write a 10% sample of buyers and all their related rows under ``target``; return row counts per buyer."""
    sample_folder = resolve_output_folder(spark, target)
    buyers.write_buyer_sample(TableFolder(spark, source_dir), sample_folder)
    return buyers.count_rows_per_buyer(
        *map(
            sample_folder.read,
            ("src_customers", "src_orders", "src_items", "src_payments"),
        )
    )


def _load_latest_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_reviews_latest(read_table(spark, source_dir, "raw_reviews"))

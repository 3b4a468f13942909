"""Streaming queries that replay source tables in several waves, restarting the stream between waves.

Each query writes its tables and checkpoint under ``target``, which must be a new location, or to a scratch
directory if ``target`` is omitted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.schemas import SOURCES
from starloom.sources.tables import resolve_output_folder, read_table, read_tables
from starloom.streaming import order_feed, source_feeds
from starloom.streaming.replay import StreamReplay


def stream_csv_ingest(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest the payment CSV files and return the valid records."""
    payments_source = SOURCES["payments"]
    replay = StreamReplay(spark)
    records = read_table(spark, source_dir, "csv_records").filter(
        col("layout") == payments_source.layout
    )
    inbox = replay.csv_inbox("payments", records)
    return replay.run(
        source_feeds.csv_ingest(
            inbox, resolve_output_folder(spark, target), payments_source
        )
    )


def stream_daily_seller_revenue(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Return the item count and revenue per seller and day."""
    items, orders = read_tables(spark, source_dir, "src_items", "src_orders")
    replay = StreamReplay(spark)
    inbox = replay.parquet_inbox("items", items)
    return replay.run(
        source_feeds.daily_seller_revenue(
            inbox, resolve_output_folder(spark, target), orders
        )
    )


def stream_reviews_latest(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Return the latest record for each review, enriched with its customer ID."""
    raw_reviews, orders = read_tables(spark, source_dir, "raw_reviews", "src_orders")
    replay = StreamReplay(spark)
    inbox = replay.parquet_inbox("reviews", raw_reviews)
    return replay.run(
        source_feeds.latest_reviews(inbox, resolve_output_folder(spark, target), orders)
    )


def stream_order_payment_match(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Return payments matched to their orders, regardless of which arrived first."""
    orders, payments = read_tables(spark, source_dir, "src_orders", "src_payments")
    replay = StreamReplay(spark)
    replay.parquet_inbox("orders", orders)
    replay.parquet_inbox("payments", payments)
    return replay.run(
        source_feeds.order_payment_match(
            replay.inboxes, resolve_output_folder(spark, target)
        )
    )


def stream_order_state(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Return the current state of each order in the change feed."""
    replay, inbox = _create_order_changes_replay(spark, source_dir)
    return replay.run(
        order_feed.order_states(inbox, resolve_output_folder(spark, target))
    )


def stream_status_transitions(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Return the count and duration statistics for each order status transition."""
    replay, inbox = _create_order_changes_replay(spark, source_dir)
    return replay.run(
        order_feed.status_transitions(inbox, resolve_output_folder(spark, target))
    )


def stream_feed_health(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Return daily health metrics for the change feed."""
    replay, inbox = _create_order_changes_replay(spark, source_dir)
    return replay.run(
        order_feed.feed_health(inbox, resolve_output_folder(spark, target))
    )


def _create_order_changes_replay(
    spark: SparkSession, source_dir: str
) -> tuple[StreamReplay, str]:
    replay = StreamReplay(spark)
    return replay, replay.parquet_inbox(
        "changes", read_table(spark, source_dir, "order_changes")
    )

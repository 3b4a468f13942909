"""Streaming jobs for incoming payments, items and reviews."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, isnull, lit

from starloom import schemas
from starloom.functions import dates, money, reviews
from starloom.functions.orders import APPROVED_AT
from starloom.operators.dedup import first_per_key
from starloom.operators.joins import lookup_join, semi_join
from starloom.scratch import materialize
from starloom.sources import csv_files
from starloom.sources.csv_records import with_file_position
from starloom.sources.keyed import KeyedTable
from starloom.sources.tables import TableFolder
from starloom.streaming.job import AppendTable, StreamJob, held, create_inbox_reader
from starloom.warehouse.cleansing import clean_reviews_typed, deduplicate_reviews

DAILY_REVENUE_SCHEMA = schemas.columns(
    seller_id=schemas.TEXT,
    sale_date=schemas.DATE,
    item_count=schemas.LONG,
    revenue=schemas.TOTAL,
    last_batch=schemas.LONG,
)
LATEST_REVIEWS_SCHEMA = schemas.concat_schemas(
    schemas.RAW_REVIEWS, schemas.columns(customer_id=schemas.TEXT)
)


def csv_ingest(inbox: str, target: TableFolder, source: schemas.Source) -> StreamJob:
    """Append valid CSV records to the source's staging table and invalid ones to ``quarantine``."""
    text_stream = (
        create_inbox_reader(target.spark, csv_files.LINES_SCHEMA)
        .options(**csv_files.LINE_OPTIONS)
        .text(inbox)
    )
    lines = with_file_position(text_stream).withColumn(
        "file_name", col("_metadata.file_path")
    )
    staging_table = AppendTable(target, source.staging_table, source.schema)
    quarantine_table = AppendTable(target, "quarantine", csv_files.QUARANTINE_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = csv_files.load_lines(
            batch_df, source.schema, line_breaks=source.expects_line_breaks
        )
        staging_table.append(parsed.rows, batch_id)
        quarantine_table.append(parsed.bad_records, batch_id)

    return StreamJob(lines, process_batch, staging_table.read, target)


def daily_seller_revenue(
    inbox: str, target: TableFolder, orders: DataFrame
) -> StreamJob:
    """Aggregate incoming items into ``daily_revenue``; those missing a seller, order or approval go to ``set_aside``.

    Each total stores the ID of the last batch applied to it, so a replayed batch is not double-counted.
    """
    revenue_table = KeyedTable.at(
        target, "daily_revenue", DAILY_REVENUE_SCHEMA, "seller_id", "sale_date"
    )
    rejected_table = AppendTable(target, "set_aside", schemas.ITEMS)
    sale_dates = orders.select(
        "order_id", dates.to_calendar_date(APPROVED_AT).alias("sale_date")
    )
    is_valid_sale = isnotnull("seller_id") & isnotnull("sale_date")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with held(
            lookup_join(
                batch_df, semi_join(sale_dates, batch_df, "order_id"), "order_id"
            )
        ) as items:
            rejected_table.append(items.filter(~is_valid_sale), batch_id)
            grouped_sales = items.filter(is_valid_sale).groupBy(*revenue_table.key)
            batch_totals = grouped_sales.agg(
                count("*").alias("items"),
                money.total(money.item_revenue()).alias("amount"),
            )
            joined = batch_totals.join(
                revenue_table.rows_for(batch_totals.select(*revenue_table.key)),
                list(revenue_table.key),
                "left",
            )
            updated_columns = {
                "item_count": money.coalesce_zero("item_count") + col("items"),
                "revenue": money.coalesce_zero("revenue") + col("amount"),
                "last_batch": lit(batch_id),
            }
            revenue_table.upsert(
                joined.filter(~col("last_batch").eqNullSafe(batch_id)).withColumns(
                    updated_columns
                )
            )

    items_stream = create_inbox_reader(target.spark, schemas.ITEMS).parquet(inbox)
    return StreamJob(
        items_stream,
        process_batch,
        lambda: revenue_table.read().drop("last_batch"),
        target,
    )


def latest_reviews(inbox: str, target: TableFolder, orders: DataFrame) -> StreamJob:
    """Upsert the latest raw record for each review, with its order's customer ID, into ``winning_reviews``.

    Records are stored as raw strings, including invalid scores, because later rows are ranked against those values.
    """
    latest_table = KeyedTable.at(
        target, "winning_reviews", LATEST_REVIEWS_SCHEMA, "review_id"
    )
    order_customers = orders.select(
        col("order_id").alias("cut_order_id"), "customer_id"
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        candidates = (
            latest_table.rows_for(batch_df.select("review_id"))
            .drop("customer_id")
            .unionByName(batch_df)
        )
        latest = deduplicate_reviews(candidates).withColumn(
            "cut_order_id", reviews.truncate_id("order_id")
        )
        latest = materialize(latest, "latest")
        latest_table.upsert(
            lookup_join(
                latest,
                semi_join(order_customers, latest, "cut_order_id"),
                "cut_order_id",
            )
        )

    def read_result() -> DataFrame:
        return clean_reviews_typed(
            latest_table.read().withColumn("raw_review_id", col("review_id"))
        ).select(
            "raw_review_id",
            "order_id",
            "customer_id",
            "review_score",
            reviews.is_negative().alias("is_negative"),
            reviews.has_comment().alias("has_comment"),
        )

    return StreamJob(
        create_inbox_reader(target.spark, schemas.RAW_REVIEWS).parquet(inbox),
        process_batch,
        read_result,
        target,
    )


def order_payment_match(inbox: str, target: TableFolder) -> StreamJob:
    """Append each payment to ``matched_payments`` once it and its order reach the ``payments`` and ``orders`` inboxes.

    Without a watermark, a stream-stream join would keep every payment in state indefinitely, with all payments for
    an order in one task. Instead, order headers and early-arriving payments are appended to tables. Each batch scans
    both tables once for its own order IDs, and shuffles and writes only the rows for those orders. Only the first
    occurrence of an order is used, so an early payment is matched exactly once.
    """
    orders = create_inbox_reader(target.spark, schemas.ORDERS).parquet(
        f"{inbox}/orders"
    )
    orders = orders.select(
        "order_id", "customer_id", dates.date_key(APPROVED_AT).alias("payment_date_key")
    )
    payments = (
        create_inbox_reader(target.spark, schemas.PAYMENTS)
        .parquet(f"{inbox}/payments")
        .drop("payment_installments")
    )
    combined_stream = payments.unionByName(
        orders.withColumn("is_order", lit(True)), allowMissingColumns=True
    )

    headers_table = AppendTable(target, "order_headers", orders.schema)
    early_payments_table = AppendTable(target, "early_payments", payments.schema)
    matched_table = AppendTable(
        target, "matched_payments", combined_stream.drop("is_order").schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with held(batch_df):
            existing_orders = materialize(
                semi_join(headers_table.read_before(batch_id), batch_df, "order_id"),
                "headers",
            )
            batch_orders = first_per_key(
                batch_df.filter("is_order").select(*orders.columns), ["order_id"]
            )
            new_orders = headers_table.append(
                batch_orders.join(existing_orders, "order_id", "left_anti"), batch_id
            )
            batch_payments = batch_df.filter(isnull("is_order")).select(
                *payments.columns
            )
            early_payments_table.append(
                lookup_join(
                    batch_payments,
                    existing_orders.unionByName(new_orders),
                    "order_id",
                    "left_anti",
                ),
                batch_id,
            )
            candidates = batch_payments.unionByName(
                semi_join(
                    early_payments_table.read_before(batch_id), new_orders, "order_id"
                )
            )
            matched_table.append(
                lookup_join(
                    candidates,
                    existing_orders.unionByName(new_orders),
                    "order_id",
                    "inner",
                ),
                batch_id,
            )

    return StreamJob(combined_stream, process_batch, matched_table.read, target)

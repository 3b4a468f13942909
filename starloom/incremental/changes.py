"""Change data capture (CDC) helpers for feeds with late, out-of-order and duplicate records.

Each stored row carries the version of its last change, and deleted rows are kept as tombstones. A change is
applied only if it is newer, so batch order does not matter and replays are idempotent.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, unix_date

from starloom import files, schemas
from starloom.functions.dates import month_key
from starloom.operators.dedup import latest_per_key
from starloom.scratch import create_scratch_dir
from starloom.sources.keyed import KeyedTable

VERSION_COLUMNS = ("changed_at", "change_id")
CDC_METADATA_SCHEMA = schemas.columns(
    changed_at=schemas.TIMESTAMP, change_id=schemas.LONG, is_deleted=schemas.BOOLEAN
)


def add_initial_cdc_metadata(df: DataFrame) -> DataFrame:
    """Add CDC metadata for an initial load, with null versions so that any change supersedes these rows."""
    return df.withColumns(
        {name: lit(None) for name in VERSION_COLUMNS} | {"is_deleted": lit(False)}
    )


def get_latest_changes(changes_df: DataFrame) -> DataFrame:
    """Return the latest change for each order by event time, not arrival time."""
    return latest_per_key(changes_df, ["order_id"], VERSION_COLUMNS)


def apply_changes(orders_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Recompute the orders snapshot by applying all upserts and deletes."""
    latest_changes_df = get_latest_changes(changes_df)
    unchanged_df = orders_df.join(latest_changes_df, "order_id", "left_anti")
    return unchanged_df.unionByName(
        latest_changes_df.filter(~col("is_deleted")).select(*orders_df.columns)
    )


def get_unapplied_changes(changes_df: DataFrame, table: KeyedTable) -> DataFrame:
    """Return each order's latest change if newer than the table's version, with the existing row in ``stored``."""
    stored_df = table.rows_for(changes_df.select("order_id")).select(
        "order_id", struct("*").alias("stored")
    )
    is_newer = isnull("stored.change_id") | (
        struct(*VERSION_COLUMNS)
        > struct(*(f"stored.{name}" for name in VERSION_COLUMNS))
    )
    return (
        get_latest_changes(changes_df)
        .join(stored_df, "order_id", "left")
        .filter(is_newer)
    )


def iter_monthly_batches(changes_df: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield a ``(yyyyMM, batch)`` pair for each ``received_at`` month, oldest first. The feed is read only once."""
    spark = changes_df.sparkSession
    batches_dir = f"{create_scratch_dir(spark, 'batches')}/changes"
    changes_df.withColumn("month", month_key("received_at")).write.partitionBy(
        "month"
    ).parquet(batches_dir)
    for month in sorted(
        int(name.removeprefix("month=")) for name in files.children(spark, batches_dir)
    ):
        yield month, spark.read.schema(changes_df.schema).parquet(
            f"{batches_dir}/month={month}"
        )


def iter_equal_period_batches(
    changes_df: DataFrame, num_batches: int
) -> Iterator[DataFrame]:
    """Yield ``num_batches`` batches covering equal-length ``received_at`` date ranges, oldest first."""
    received_day = unix_date(col("received_at").cast("date"))
    min_day, max_day = (
        changes_df.agg(F.min(received_day), F.max(received_day)).fillna(0).first()
    )
    days_per_batch = (max_day - min_day) // num_batches + 1
    for start_day in range(
        min_day, min_day + num_batches * days_per_batch, days_per_batch
    ):
        yield changes_df.filter(
            received_day.between(start_day, start_day + days_per_batch - 1)
        )

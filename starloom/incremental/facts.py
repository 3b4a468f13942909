"""Fact tables maintained incrementally from order change data capture (CDC) records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from starloom import schemas
from starloom.functions import dates, money
from starloom.functions.orders import (
    APPROVED_AT,
    delivery_date_keys,
    delivery_measures,
    is_delivered,
)
from starloom.incremental.changes import (
    CDC_METADATA_SCHEMA,
    get_unapplied_changes,
    add_initial_cdc_metadata,
)
from starloom.operators.joins import join_aggregate, lookup_join, semi_join
from starloom.scratch import materialize
from starloom.sources.journal import Journal
from starloom.sources.keyed import KeyedTable
from starloom.sources.tables import TableFolder, create_local_df

PARTITION_COLUMN = "payment_month"


class DeliveryFact:
    """Fact table of delivery times and freight for delivered orders, keyed by order ID."""

    COLUMNS = (
        "order_id",
        "delivered_date_key",
        "delivery_days",
        "processing_days",
        "transit_days",
        "delay_days",
        "is_late",
        "freight_value",
    )

    def __init__(self, folder: TableFolder):
        fact_schema = StructType([schemas.FACT_DELIVERY[name] for name in self.COLUMNS])
        self.table = KeyedTable.at(
            folder,
            "fact_delivery",
            schemas.concat_schemas(fact_schema, CDC_METADATA_SCHEMA),
            "order_id",
        )

    def load(self, orders: DataFrame, items: DataFrame) -> None:
        """Overwrite the table from a full extract."""
        self.table.replace(
            self._measured(
                add_initial_cdc_metadata(orders.filter(is_delivered())), items
            )
        )

    def merge(self, changes: DataFrame, items: DataFrame) -> None:
        """Upsert changed orders, soft-deleting those that were deleted or are no longer delivered."""
        changed_orders = get_unapplied_changes(changes, self.table).withColumn(
            "is_deleted", col("is_deleted") | ~is_delivered()
        )
        self.table.upsert(
            self._measured(changed_orders, semi_join(items, changes, "order_id"))
        )

    def read(self) -> DataFrame:
        """Return the currently delivered orders, excluding soft-deleted rows."""
        return self.table.read().filter(~col("is_deleted")).select(*self.COLUMNS)

    @staticmethod
    def _measured(orders: DataFrame, items: DataFrame) -> DataFrame:
        total_freight = money.sum_or_null("freight_value").alias("freight_value")
        orders_with_measures = orders.withColumns(
            delivery_date_keys() | delivery_measures()
        )
        return join_aggregate(orders_with_measures, items, "order_id", total_freight)


class MonthlyPaymentFact:
    """Payment fact table partitioned by approval month. Month 0 holds payments with no approval date or order."""

    SCHEMA = schemas.concat_schemas(
        schemas.PAYMENTS,
        schemas.columns(payment_date_key=schemas.INT, payment_month=schemas.INT),
    )

    def __init__(self, folder: TableFolder):
        self.folder = folder
        self.path = folder.path("monthly_payments")
        self.last_changes = KeyedTable.at(
            folder, "last_order_changes", schemas.ORDER_CHANGES, "order_id"
        )

    def load(self, payments: DataFrame, orders: DataFrame) -> None:
        """Overwrite the table from a full extract and reset the backfill state."""
        Journal.start(self.folder.spark, self._journal_root).begin_run()
        self.last_changes.replace(
            create_local_df(self.folder.spark, schemas.ORDER_CHANGES)
        )
        date_keys = orders.select(
            "order_id", dates.date_key(APPROVED_AT).alias("payment_date_key")
        )
        self._write(
            self._with_month(lookup_join(payments, date_keys, "order_id")), "static"
        )

    def read(self) -> DataFrame:
        """Return the stored payments with their date key and month."""
        return self.folder.spark.read.schema(self.SCHEMA).parquet(self.path)

    def backfill(self, changes: DataFrame) -> list[int]:
        """Overwrite the old and new month partitions of payments whose date key changes in this batch.

        Returns the affected months. Their new rows are staged before any partition is overwritten, so the
        next run can complete an interrupted backfill without losing payments that move between partitions.
        """
        previous_journal = Journal.latest(self.folder.spark, self._journal_root)
        if list(previous_journal.finished()) == ["prepare"]:
            self._publish(previous_journal, previous_journal.begin_run())
        journal = Journal.start(self.folder.spark, self._journal_root)
        run_id = journal.begin_run()
        self.last_changes.upsert(get_unapplied_changes(changes, self.last_changes))
        self._prepare(self.last_changes.rows_for(changes.select("order_id")))
        journal.record("prepare", run_id)
        return self._publish(journal, run_id)

    def backfill_report(self, changes: DataFrame) -> DataFrame:
        """Run a backfill and return a before-and-after comparison of each month partition."""
        counts_before = materialize(
            self.read().groupBy(PARTITION_COLUMN).agg(count("*").alias("rows_before")),
            "months",
        )
        rewritten_months = self.backfill(changes)
        aggregates = count("*").alias("rows_after"), money.total("payment_value").alias(
            "total_after"
        )
        report = counts_before.join(
            self.read().groupBy(PARTITION_COLUMN).agg(*aggregates),
            PARTITION_COLUMN,
            "full",
        ).fillna(0)
        return report.withColumn(
            "rewritten", col(PARTITION_COLUMN).isin(rewritten_months)
        )

    @property
    def _journal_root(self) -> str:
        return f"{self.folder.root}/backfill_journal"

    def _prepare(self, latest_changes: DataFrame) -> None:
        new_key = when(~col("is_deleted"), dates.date_key(APPROVED_AT))
        new_keys = materialize(
            latest_changes.select(
                "order_id", struct(new_key.alias("key")).alias("new")
            ),
            "date-keys",
        )
        changed_payments = lookup_join(
            self.read(), new_keys, "order_id", "inner"
        ).filter("NOT payment_date_key <=> new.key")
        affected_partitions = changed_payments.select(
            explode(array(PARTITION_COLUMN, self._month("new.key"))).alias(
                PARTITION_COLUMN
            )
        )
        months = self._months(
            self.folder.replace("backfill_months", affected_partitions.distinct())
        )
        date_key = when(isnotnull("new"), col("new.key")).otherwise(
            col("payment_date_key")
        )
        payments_to_rewrite = lookup_join(
            self.read().filter(col(PARTITION_COLUMN).isin(months)), new_keys, "order_id"
        )
        self.folder.replace(
            "backfill_rows",
            self._with_month(
                payments_to_rewrite.withColumn("payment_date_key", date_key)
            ),
        )

    def _publish(self, journal: Journal, run_id: int) -> list[int]:
        staged_payments = self.folder.read("backfill_rows")
        months = self._months(self.folder.read("backfill_months"))
        self._write(staged_payments, "dynamic")
        # Dynamic partition overwrite skips partitions with no incoming rows, so clear those explicitly.
        for month in set(months) - set(self._months(staged_payments)):
            empty_df = create_local_df(self.folder.spark, self.SCHEMA).drop(
                PARTITION_COLUMN
            )
            empty_df.write.parquet(
                f"{self.path}/{PARTITION_COLUMN}={month}", mode="overwrite"
            )
        journal.record("publish", run_id)
        return months

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = df.hint("rebalance", PARTITION_COLUMN).write.option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.parquet(self.path, mode="overwrite", partitionBy=PARTITION_COLUMN)

    def _with_month(self, payments: DataFrame) -> DataFrame:
        return schemas.conform(
            payments.withColumn(PARTITION_COLUMN, self._month("payment_date_key")),
            self.SCHEMA,
        )

    @staticmethod
    def _month(date_key_column: str) -> Column:
        return coalesce(
            (col(date_key_column) / 100).cast("int"), lit(dates.UNKNOWN_MONTH_KEY)
        )

    @staticmethod
    def _months(df: DataFrame) -> list[int]:
        return sorted(
            row[PARTITION_COLUMN]
            for row in df.select(PARTITION_COLUMN).distinct().collect()
        )

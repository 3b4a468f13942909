"""Incremental order processing: CDC upserts, a dimension with stable surrogate keys, and snapshot diffs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, isnotnull, isnull, lit, struct, when

from starloom import schemas
from starloom.incremental.changes import (
    CDC_METADATA_SCHEMA,
    get_unapplied_changes,
    add_initial_cdc_metadata,
)
from starloom.operators.ordering import with_dense_key
from starloom.scratch import materialize
from starloom.sources.keyed import KeyedTable
from starloom.sources.tables import TableFolder


class OrderTable:
    """Orders table maintained by merging CDC batches."""

    def __init__(self, folder: TableFolder):
        self.table = KeyedTable.at(
            folder,
            "orders",
            schemas.concat_schemas(schemas.ORDERS, CDC_METADATA_SCHEMA),
            "order_id",
        )

    def load(self, orders: DataFrame) -> None:
        """Overwrite the table from a full extract."""
        self.table.replace(add_initial_cdc_metadata(orders))

    def merge(self, changes: DataFrame) -> None:
        """Upsert a CDC batch, writing only orders with unapplied changes."""
        self.table.upsert(get_unapplied_changes(changes, self.table))

    def read(self) -> DataFrame:
        """Return the current orders, excluding soft-deleted rows."""
        return (
            self.table.read().filter(~col("is_deleted")).select(*schemas.ORDERS.names)
        )


class StableOrderDimension:
    """Order dimension whose surrogate keys are never changed or reused, even after a deletion."""

    COLUMNS = schemas.columns(
        order_key=schemas.LONG,
        order_id=schemas.TEXT,
        added_month=schemas.INT,
        order_status=schemas.TEXT,
    )

    def __init__(self, folder: TableFolder):
        self.table = KeyedTable.at(
            folder,
            "dim_order",
            schemas.concat_schemas(self.COLUMNS, CDC_METADATA_SCHEMA),
            "order_id",
        )

    def load(self, orders: DataFrame) -> None:
        """Overwrite the table from a full extract, assigning the same surrogate keys as a full refresh."""
        keyed_orders = with_dense_key(orders, "order_key", ["order_id"])
        self.table.replace(
            add_initial_cdc_metadata(keyed_orders).withColumn("added_month", lit(None))
        )

    def merge(self, changes: DataFrame, month: int) -> None:
        """Upsert the CDC batch for a ``yyyyMM`` month. New orders get the next surrogate keys, in ID order."""
        unapplied_changes = materialize(
            get_unapplied_changes(changes, self.table), "changes"
        )
        updates = unapplied_changes.filter(isnotnull("stored")).select(
            "*", "stored.order_key", "stored.added_month"
        )
        new_orders = unapplied_changes.filter(isnull("stored")).withColumn(
            "added_month", lit(month)
        )
        inserts = with_dense_key(
            new_orders,
            "order_key",
            ["order_id"],
            after=self.table.high_water_mark("order_key"),
        )
        self.table.upsert(updates.unionByName(inserts))

    def read(self) -> DataFrame:
        """Return all orders, including soft-deleted rows."""
        return self.table.read().select(*self.COLUMNS.names, "is_deleted")


def diff_snapshots(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Return the orders added, removed or changed between two snapshots, with the names of changed columns."""
    before, after = col("before"), col("after")
    changed_columns = (
        when(~before[name].eqNullSafe(after[name]), name)
        for name in old_snapshot.columns
    )
    change_kind = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    return (
        old_snapshot.select("order_id", struct(*old_snapshot.columns).alias("before"))
        .join(
            new_snapshot.select(
                "order_id", struct(*old_snapshot.columns).alias("after")
            ),
            "order_id",
            "full",
        )
        .filter(~before.eqNullSafe(after))
        .select(
            "order_id",
            change_kind.alias("change_kind"),
            when(change_kind == "changed", concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
            before["order_status"].alias("old_status"),
            after["order_status"].alias("new_status"),
        )
    )

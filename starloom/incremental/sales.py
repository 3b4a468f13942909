"""Sales fact table with stable surrogate keys, maintained incrementally from item and order changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct

from starloom import schemas
from starloom.incremental.changes import (
    CDC_METADATA_SCHEMA,
    VERSION_COLUMNS,
    add_initial_cdc_metadata,
)
from starloom.incremental.orders import OrderTable, StableOrderDimension
from starloom.operators.aggregates import named
from starloom.operators.dedup import latest_per_key
from starloom.operators.joins import lookup_join, lookup_key, semi_join
from starloom.operators.ordering import with_dense_key
from starloom.scratch import materialize
from starloom.session import run_concurrently
from starloom.sources.keyed import KeyedTable
from starloom.sources.tables import TableFolder
from starloom.warehouse import facts

ITEM_KEY_COLUMNS = ["order_id", "order_item_id"]
ITEM_SOURCE_COLUMNS = [
    *ITEM_KEY_COLUMNS,
    "seller_key",
    "product_key",
    "price",
    "freight_value",
    *CDC_METADATA_SCHEMA.names,
]


class SaleFact:
    """Sales fact table, stored alongside the orders table and order dimension that supply its dates and order keys.

    Customer, seller and product keys come from the dimensions in the same folder. A deleted item is kept as a
    tombstone with its ``sale_sk``, so the surrogate key is never reused.
    """

    def __init__(self, folder: TableFolder):
        self.folder = folder
        self.orders = OrderTable(folder)
        self.order_dim = StableOrderDimension(folder)
        self.table = KeyedTable.at(
            folder,
            "fact_sale",
            schemas.concat_schemas(schemas.FACT_SALE, CDC_METADATA_SCHEMA),
            *ITEM_KEY_COLUMNS,
        )

    def load(self, items: DataFrame, orders: DataFrame) -> None:
        """Overwrite the tables from a full extract, producing the same rows as a full refresh."""
        run_concurrently(
            self.folder.spark,
            lambda table: table.load(orders),
            [self.orders, self.order_dim],
        )
        keyed_orders = lookup_key(
            orders, self.folder.read("dim_customer"), "customer_id", "customer_key"
        )
        customer_keys = keyed_orders.select("order_id", "customer_key")
        order_keys = self.order_dim.read().unionByName(
            customer_keys, allowMissingColumns=True
        )
        sellers = self.folder.read("dim_seller")
        products = self.folder.read("dim_product")
        self.table.replace(
            add_initial_cdc_metadata(
                facts.fact_sale(items, orders, order_keys, sellers, products)
            )
        )

    def merge(
        self, item_changes: DataFrame, order_changes: DataFrame, month: int
    ) -> None:
        """Upsert the CDC batch for a ``yyyyMM`` month in a single commit containing only the changed sales.

        Orders are merged first. If the job fails before the sales commit, the batch can safely be replayed.
        """
        merge_tasks = [
            lambda: self.orders.merge(order_changes),
            lambda: self.order_dim.merge(order_changes, month),
        ]
        run_concurrently(self.folder.spark, lambda task: task(), merge_tasks)
        affected_order_ids = materialize(
            item_changes.select("order_id")
            .union(order_changes.select("order_id"))
            .distinct(),
            "ids",
        )
        stored_sales = materialize(
            self.table.rows_for(affected_order_ids), "stored-sales"
        )
        keyed_changes = self._with_keys(item_changes, "seller", "product")

        latest_items = latest_per_key(
            keyed_changes.select(*ITEM_SOURCE_COLUMNS).union(
                stored_sales.select(*ITEM_SOURCE_COLUMNS)
            ),
            ITEM_KEY_COLUMNS,
            VERSION_COLUMNS,
        )
        comparison_struct = struct(
            *(name for name in stored_sales.columns if name != "sale_sk")
        )
        sales_before = stored_sales.select(
            *ITEM_KEY_COLUMNS, "sale_sk", comparison_struct.alias("before")
        )
        sales = lookup_join(
            latest_items, self._headers(affected_order_ids), "order_id"
        ).join(sales_before, ITEM_KEY_COLUMNS, "left")
        changed_sales = materialize(
            sales.filter(~comparison_struct.eqNullSafe(col("before"))).drop("before"),
            "altered-sales",
        )

        new_sales = changed_sales.filter(isnull("sale_sk")).drop("sale_sk")
        inserts = with_dense_key(
            new_sales,
            "sale_sk",
            ITEM_KEY_COLUMNS,
            after=self.table.high_water_mark("sale_sk"),
        )
        self.table.upsert(
            changed_sales.filter(isnotnull("sale_sk")).unionByName(inserts)
        )

    def read(self) -> DataFrame:
        """Return the current sales, excluding soft-deleted rows."""
        return (
            self.table.read()
            .filter(~col("is_deleted"))
            .select(*schemas.FACT_SALE.names)
        )

    def _headers(self, order_ids: DataFrame) -> DataFrame:
        """Return the order-level fact columns for the given orders. Deleted orders keep only their ID and key."""
        active_orders = materialize(
            self.orders.table.rows_for(order_ids).filter(~col("is_deleted")), "orders"
        )
        keyed_orders = self._with_keys(active_orders, "customer")
        order_attributes = keyed_orders.select(
            "order_id", "customer_key", *named(facts.sale_time_columns())
        )
        order_keys = self.order_dim.table.rows_for(order_ids).select(
            "order_id", "order_key"
        )
        return order_keys.join(order_attributes, "order_id", "left")

    def _with_keys(self, batch: DataFrame, *dimensions: str) -> DataFrame:
        keyed_batch = batch
        for dimension in dimensions:
            dim_rows = semi_join(
                self.folder.read(f"dim_{dimension}"), batch, f"{dimension}_id"
            )
            current_rows = (
                facts.filter_current_rows(dim_rows)
                if dimension == "seller"
                else dim_rows
            )
            keyed_batch = lookup_key(
                keyed_batch, current_rows, f"{dimension}_id", f"{dimension}_key"
            )
        return keyed_batch

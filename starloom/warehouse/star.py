"""Table dependencies and build order for the star schema."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from starloom import schemas
from starloom.functions import any_null, column, money
from starloom.operators.aggregates import group_by_label, union_with_labels
from starloom.scratch import materialize
from starloom.session import run_concurrently
from starloom.sources.tables import TableFolder
from starloom.warehouse import cleansing, dimensions, facts

StagingReader = Callable[[str], DataFrame]


class TableSpec(NamedTuple):
    """A table's build function and the names of its input tables, in argument order."""

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]


TABLE_SPECS = {
    "dim_date": TableSpec(dimensions.dim_date, ()),
    "dim_customer": TableSpec(dimensions.dim_customer, ("stg_customers",)),
    "dim_seller": TableSpec(
        dimensions.dim_seller, ("stg_sellers", "stg_items", "stg_orders")
    ),
    "dim_product": TableSpec(
        dimensions.dim_product, ("stg_products", "stg_categories")
    ),
    "dim_geolocation": TableSpec(dimensions.dim_geolocation, ("stg_geo",)),
    "dim_paymenttype": TableSpec(dimensions.dim_paymenttype, ("stg_payments",)),
    "dim_orderstatus": TableSpec(dimensions.dim_orderstatus, ("stg_orders",)),
    "dim_order": TableSpec(
        dimensions.dim_order,
        ("stg_orders", "stg_items", "dim_customer", "dim_orderstatus"),
    ),
    "fact_sale": TableSpec(
        facts.fact_sale,
        ("stg_items", "stg_orders", "dim_order", "dim_seller", "dim_product"),
    ),
    "fact_payment": TableSpec(
        facts.fact_payment,
        ("stg_payments", "stg_orders", "dim_order", "dim_paymenttype"),
    ),
    "fact_delivery": TableSpec(
        facts.fact_delivery,
        (
            "stg_orders",
            "stg_items",
            "stg_products",
            "dim_order",
            "dim_customer",
            "dim_seller",
            "dim_geolocation",
        ),
    ),
    "fact_reviews": TableSpec(facts.fact_reviews, ("stg_reviews", "dim_order")),
}

# Tables in a layer depend only on staging and earlier layers, so they can be built concurrently.
BUILD_LAYERS = (
    (
        "dim_date",
        "dim_customer",
        "dim_seller",
        "dim_product",
        "dim_geolocation",
        "dim_paymenttype",
        "dim_orderstatus",
    ),
    ("dim_order",),
    ("fact_sale", "fact_payment", "fact_delivery", "fact_reviews"),
)

# Each table's foreign keys to dimensions, excluding the date dimension.
DIMENSION_KEYS = {
    "dim_order": ("customer_key", "order_status_key"),
    "fact_sale": ("customer_key", "seller_key", "product_key", "order_key"),
    "fact_payment": ("payment_type_key", "order_key"),
    "fact_delivery": (
        "seller_key",
        "customer_key",
        "order_key",
        "geo_customer_key",
        "geo_seller_key",
    ),
    "fact_reviews": ("customer_key", "order_key"),
}


def create_staging_reader(sources: TableFolder) -> StagingReader:
    """Return a reader that resolves staging table names to their Parquet sources. Only reviews need cleansing."""
    source_tables = {
        source.staging_table: source.table for source in schemas.SOURCES.values()
    }

    def read_staging(table_name: str) -> DataFrame:
        df = sources.read(source_tables[table_name])
        return (
            materialize(cleansing.clean_reviews_latest(df), table_name)
            if table_name == "stg_reviews"
            else df
        )

    return read_staging


def build_table(
    name: str, read_staging: StagingReader, warehouse: TableFolder
) -> DataFrame:
    """Build and overwrite one table, using surrogate keys from the dimensions already in ``warehouse``."""
    build, inputs = TABLE_SPECS[name]
    input_dfs = [
        warehouse.read(table) if table in TABLE_SPECS else read_staging(table)
        for table in inputs
    ]
    return warehouse.replace(
        name, build(*input_dfs) if input_dfs else build(warehouse.spark)
    )


def build_tables(
    names: Iterable[str],
    read_staging: StagingReader,
    warehouse: TableFolder,
    keep_stored: bool = False,
) -> None:
    """Build the given tables and the dimensions they depend on. With ``keep_stored``, skip those already written."""
    required = set(names)
    for layer in reversed(BUILD_LAYERS):
        required.update(
            *(TABLE_SPECS[name].inputs for name in layer if name in required)
        )
    for layer in BUILD_LAYERS:
        pending = [
            name
            for name in layer
            if name in required and not (keep_stored and warehouse.is_complete(name))
        ]
        run_concurrently(
            warehouse.spark,
            lambda name: build_table(name, read_staging, warehouse),
            pending,
        )


def compute_table_metrics(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Return each table's row count, maximum key, count of rows with an unresolved foreign key, and total amount."""
    amounts = {
        "fact_sale": money.item_revenue(),
        "fact_payment": "payment_value",
        "fact_delivery": "freight_value",
    }

    def select_metric_columns(name: str) -> DataFrame:
        df = read_table(name)
        return df.select(
            (lit(None) if name == "dim_date" else df[0]).alias("key"),
            any_null(DIMENSION_KEYS.get(name, ())).alias("unresolved"),
            column(amounts.get(name, lit(None))).cast(schemas.TOTAL).alias("amount"),
        )

    return group_by_label(
        union_with_labels(
            {name: select_metric_columns(name) for name in TABLE_SPECS}, "table_name"
        ),
        "table_name",
        TABLE_SPECS,
    ).agg(
        count("unresolved").alias("row_count"),
        F.max("key").alias("max_key"),
        count_if("unresolved").alias("unresolved_rows"),
        when(col("table_name").isin(*amounts), money.total("amount")).alias("amount"),
    )

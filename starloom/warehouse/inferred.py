"""Inferred members: placeholders for referenced customers, sellers, products and orders missing from the sources.

Placeholders let fact rows resolve their foreign keys, so those rows stay in reports. A repaired dimension gains an
``is_inferred`` column. Each step reads the stored state and overwrites one whole table, so the repair is
idempotent: rerunning completes an interrupted repair and adds nothing to a finished one.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from starloom import schemas
from starloom.functions import any_null, codes, dates, null_to_false
from starloom.operators.aggregates import union_tables, sum_where
from starloom.operators.joins import lookup_join, semi_join
from starloom.operators.ordering import with_dense_key
from starloom.scratch import materialize
from starloom.session import run_concurrently
from starloom.sources.tables import TableFolder


class InferredMemberSpec(NamedTuple):
    """The staging tables that reference an entity, and the default attribute values for its placeholders."""

    used_in: tuple[str, ...]
    attributes: dict[str, object]


INFERRED_MEMBER_SPECS = {
    "customer": InferredMemberSpec(("stg_orders",), {}),
    "seller": InferredMemberSpec(
        ("stg_items",),
        {
            "region": codes.UNKNOWN,
            "start_date": dates.CALENDAR_START,
            "is_current": True,
        },
    ),
    "product": InferredMemberSpec(("stg_items",), {"size_bucket": codes.UNKNOWN}),
    "order": InferredMemberSpec(("stg_items", "stg_payments"), {}),
}
FACT_COUNT_COLUMNS = {
    "fact_sale": "sale_rows",
    "fact_payment": "payment_rows",
    "fact_delivery": "delivery_rows",
    "fact_reviews": "review_rows",
}


def infer_members(staging: TableFolder, warehouse: TableFolder) -> DataFrame:
    """Add placeholders, backfill the foreign keys they resolve, and return the ``build_placeholder_report`` result."""
    run_concurrently(
        warehouse.spark,
        lambda entity: _add_placeholders(entity, staging, warehouse),
        INFERRED_MEMBER_SPECS,
    )
    unresolved_orders = _materialize_unresolved_ids(
        staging.read("stg_orders"), ["order_id"], ["customer"], warehouse
    )
    unresolved_items = _materialize_unresolved_ids(
        staging.read("stg_items"),
        ["order_id", "order_item_id"],
        ["seller", "product"],
        warehouse,
    )

    def lookup_placeholder_keys(entity: str, df: DataFrame, *grain: str) -> DataFrame:
        """Return the placeholder key for each ``grain`` group in ``df`` whose minimum ID matches a placeholder."""
        min_ids = df.groupBy(*grain).agg(F.min(f"{entity}_id").alias(f"{entity}_id"))
        return lookup_join(
            min_ids, _read_placeholders(entity, warehouse), f"{entity}_id", "inner"
        ).select(*grain, f"{entity}_key")

    customer_keys = materialize(
        lookup_placeholder_keys("customer", unresolved_orders, "order_id"),
        "customer-keys",
    )
    order_keys = materialize(_read_placeholders("order", warehouse), "order-keys")
    item_lookups = [
        lookup_placeholder_keys(entity, unresolved_items, "order_id", "order_item_id")
        for entity in ("seller", "product")
    ]
    lookups_by_table = {
        "dim_order": [customer_keys],
        "fact_sale": [order_keys, customer_keys, *item_lookups],
        "fact_payment": [order_keys],
        "fact_delivery": [
            customer_keys,
            lookup_placeholder_keys("seller", unresolved_items, "order_id"),
        ],
        "fact_reviews": [order_keys, customer_keys],
    }
    run_concurrently(
        warehouse.spark,
        lambda table: _backfill_keys(table, lookups_by_table[table], warehouse),
        lookups_by_table,
    )
    return build_placeholder_report(warehouse)


def build_placeholder_report(warehouse: TableFolder) -> DataFrame:
    """Return each stored placeholder with the number of rows that reference it in each fact table."""

    def build_entity_report(entity: str) -> DataFrame:
        surrogate_key = f"{entity}_key"
        # Placeholders have the highest keys in their dimension, so this filter skips most other rows.
        in_placeholder_range = col(surrogate_key) >= lit(
            _read_placeholders(entity, warehouse).agg(F.min(surrogate_key)).first()[0]
        )
        reference_counts = union_tables(
            warehouse.read(fact)
            .filter(in_placeholder_range)
            .groupBy(surrogate_key)
            .agg(lit(fact).alias("fact"), count("*").alias("rows"))
            for fact in FACT_COUNT_COLUMNS
            if surrogate_key in schemas.WAREHOUSE[fact].names
        )
        member_columns = lit(f"dim_{entity}").alias("table_name"), col(
            f"{entity}_id"
        ).alias("member_id")
        count_columns = (
            sum_where("rows", col("fact") == fact).alias(name)
            for fact, name in FACT_COUNT_COLUMNS.items()
        )
        placeholder_counts = _read_placeholders(entity, warehouse).join(
            reference_counts, surrogate_key, "left"
        )
        return placeholder_counts.groupBy(
            *member_columns, col(surrogate_key).alias("member_key")
        ).agg(*count_columns)

    return union_tables(map(build_entity_report, INFERRED_MEMBER_SPECS))


def read_without_placeholders(table: str, warehouse: TableFolder) -> DataFrame:
    """Read a warehouse table without its placeholders, so it can be reconciled against the source."""
    if table.removeprefix("dim_") not in INFERRED_MEMBER_SPECS:
        return warehouse.read(table)
    return (
        _read_with_inferred_flag(table, warehouse)
        .filter(~col("is_inferred"))
        .drop("is_inferred")
    )


def _read_with_inferred_flag(table: str, warehouse: TableFolder) -> DataFrame:
    if table in FACT_COUNT_COLUMNS:
        return warehouse.read(table)
    schema_with_flag = schemas.concat_schemas(
        schemas.WAREHOUSE[table], schemas.columns(is_inferred=schemas.BOOLEAN)
    )
    df = warehouse.spark.read.schema(schema_with_flag).parquet(warehouse.path(table))
    return df.withColumn("is_inferred", null_to_false(col("is_inferred")))


def _read_placeholders(entity: str, warehouse: TableFolder) -> DataFrame:
    return (
        _read_with_inferred_flag(f"dim_{entity}", warehouse)
        .filter("is_inferred")
        .select(f"{entity}_id", f"{entity}_key")
    )


def _add_placeholders(
    entity: str, staging: TableFolder, warehouse: TableFolder
) -> None:
    table = f"dim_{entity}"
    natural_key = f"{entity}_id"
    surrogate_key = f"{entity}_key"
    members, (referencing_tables, attributes) = (
        _read_with_inferred_flag(table, warehouse),
        INFERRED_MEMBER_SPECS[entity],
    )
    referenced_ids = (
        union_tables(
            staging.read(source).select(natural_key) for source in referencing_tables
        )
        .dropna()
        .distinct()
    )
    missing_ids = materialize(
        referenced_ids.join(members, natural_key, "left_anti"), "missing"
    )
    if missing_ids.isEmpty():
        return
    new_members = with_dense_key(
        missing_ids,
        surrogate_key,
        [natural_key],
        after=members.agg(F.max(surrogate_key)).first()[0] or 0,
    )
    placeholders = new_members.withColumns(
        {
            name: lit(value)
            for name, value in (attributes | {"is_inferred": True}).items()
        }
    )
    warehouse.replace(
        table, members.unionByName(placeholders, allowMissingColumns=True)
    )


def _materialize_unresolved_ids(
    staged_df: DataFrame, grain: list[str], entities: list[str], warehouse: TableFolder
) -> DataFrame:
    """Materialize the IDs in ``staged_df`` for orders that have a null key for any of ``entities`` in the warehouse."""
    unresolved_order_ids = union_tables(
        warehouse.read(table).filter(any_null(foreign_keys)).select("order_id")
        for table in ("dim_order", *FACT_COUNT_COLUMNS)
        if (
            foreign_keys := [
                f"{entity}_key"
                for entity in entities
                if f"{entity}_key" in schemas.WAREHOUSE[table].names
            ]
        )
    )
    staged_ids = staged_df.select(*grain, *(f"{entity}_id" for entity in entities))
    return materialize(
        semi_join(
            staged_ids, materialize(unresolved_order_ids.distinct(), "gaps"), "order_id"
        ),
        "unresolved",
    )


def _backfill_keys(
    table: str, lookups: list[DataFrame], warehouse: TableFolder
) -> None:
    """Backfill null foreign keys from ``lookups``, each of which holds the join keys followed by one foreign key.

    Only rows with a null foreign key are joined; the rest are copied unchanged.
    """
    df = _read_with_inferred_flag(table, warehouse)
    has_null_key = any_null(lookup.columns[-1] for lookup in lookups)
    backfilled = df.filter(has_null_key)
    if backfilled.isEmpty():
        return
    for lookup in lookups:
        *join_keys, foreign_key = lookup.columns
        joined = lookup_join(
            backfilled, lookup.withColumnRenamed(foreign_key, "found"), join_keys
        )
        backfilled = joined.withColumn(
            foreign_key, coalesce(foreign_key, "found")
        ).drop("found")
    warehouse.replace(table, df.filter(~has_null_key).unionByName(backfilled))

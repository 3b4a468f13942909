"""Primary and foreign key checks, since Parquet does not enforce constraints as a database would."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
)

from starloom.functions import any_null, dates
from starloom.operators.aggregates import (
    aggregate_rows,
    group_by_label,
    union_with_labels,
    union_tables,
    sum_where,
)
from starloom.quality import verdicts
from starloom.schemas import SOURCES, Source


class ForeignKey(NamedTuple):
    """A column in the child layout that references the parent layout's key."""

    child: str
    column: str
    parent: str


FOREIGN_KEYS = (
    ForeignKey("orders", "customer_id", "customers"),
    ForeignKey("items", "order_id", "orders"),
    ForeignKey("items", "product_id", "products"),
    ForeignKey("items", "seller_id", "sellers"),
    ForeignKey("payments", "order_id", "orders"),
    ForeignKey("reviews", "order_id", "orders"),
    ForeignKey("products", "product_category_name", "categories"),
    ForeignKey("customers", "customer_zip_code_prefix", "geo"),
    ForeignKey("sellers", "seller_zip_code_prefix", "geo"),
)

DATE_KEYS = {
    "dim_order": ("purchase_date_key", "approved_date_key", "estimated_delivery_key"),
    "fact_sale": ("sale_date_key",),
    "fact_payment": ("payment_date_key",),
    "fact_delivery": ("delivered_date_key", "approved_date_key"),
    "fact_reviews": ("review_date_key", "creation_date_key"),
}


def primary_key_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows missing a required value, and duplicate non-null keys, for each layout in ``tables``."""
    keys = union_with_labels(
        {
            layout: _select_key_columns(SOURCES[layout], df)
            for layout, df in tables.items()
        },
        "layout",
    )
    key_counts = keys.groupBy(*keys.drop("incomplete").columns).agg(
        count("*").alias("rows"), count_if("incomplete").alias("incomplete")
    )
    report = group_by_label(key_counts, "layout", tables).agg(
        sum_where("rows").alias("total_rows"),
        sum_where("incomplete").alias("null_rows"),
        count_if((col("rows") > 1) & col("has_key")).alias("duplicate_keys"),
    )
    return report.withColumn(
        "status", verdicts.fail_if(col("null_rows") + col("duplicate_keys") > 0)
    )


def foreign_key_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count orphans for each foreign key between the layouts in ``tables``. Orphans do not fail the check."""
    keys_by_fk = {
        f"{fk.child}_{fk.parent}": _union_child_and_parent_keys(fk, tables)
        for fk in FOREIGN_KEYS
    }
    key_counts = (
        union_with_labels(keys_by_fk, "reference")
        .groupBy("reference", "value")
        .agg(
            count_if(~col("is_parent")).alias("children"),
            bool_or("is_parent").alias("is_known"),
        )
    )
    is_orphan = isnotnull("value") & ~col("is_known")
    report = group_by_label(key_counts, "reference", keys_by_fk).agg(
        sum_where("children").alias("child_rows"),
        sum_where("children", isnull("value")).alias("null_rows"),
        sum_where("children", is_orphan).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_values"),
    )
    return report.withColumn("status", lit(verdicts.INFO))


def measure_calendar_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows a join to the date dimension would drop, for each date key in the warehouse ``tables``.

    A table may be pre-aggregated, with a ``row_count`` column giving the number of original rows per row.
    """
    report = union_tables(
        _compute_date_key_metrics(name, tables[name]) for name in DATE_KEYS
    )
    return report.withColumn("status", verdicts.fail_if(col("outside_rows") > 0))


def get_referenced_date_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the distinct non-null ``date_key`` values referenced by the warehouse ``tables``."""
    keys = (
        tables[name].select(explode(array(*DATE_KEYS[name])).alias("date_key"))
        for name in DATE_KEYS
    )
    return union_tables(keys).dropna().distinct()


def _select_key_columns(source: Source, df: DataFrame) -> DataFrame:
    return df.select(
        *(col(name).alias(f"key_{index}") for index, name in enumerate(source.key)),
        (~any_null(source.key)).alias("has_key"),
        any_null(source.key + source.mandatory).alias("incomplete"),
    )


def _union_child_and_parent_keys(
    fk: ForeignKey, tables: Mapping[str, DataFrame]
) -> DataFrame:
    (parent_key,) = SOURCES[fk.parent].key
    child_keys = tables[fk.child].select(fk.column, lit(False))
    return child_keys.union(tables[fk.parent].select(parent_key, lit(True))).toDF(
        "value", "is_parent"
    )


def _compute_date_key_metrics(table: str, df: DataFrame) -> DataFrame:
    start_key, end_key = (
        dates.date_key(lit(day)) for day in (dates.CALENDAR_START, dates.CALENDAR_END)
    )
    row_count = col("row_count") if "row_count" in df.columns else lit(1)
    return aggregate_rows(
        df,
        (
            {
                "table_name": lit(table),
                "column_name": lit(key),
                "total_rows": sum_where(row_count),
                "null_rows": sum_where(row_count, isnull(key)),
                "outside_rows": sum_where(
                    row_count, ~col(key).between(start_key, end_key)
                ),
                "min_key": F.min(key),
                "max_key": F.max(key),
            }
            for key in DATE_KEYS[table]
        ),
    )

"""Steps that run the warehouse quality gate, one kind of check at a time.

The checks validate the existing warehouse under ``target`` against the sources, without rebuilding it.
Any required tables that are missing are built first, under ``target`` or in a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starloom.functions.orders import is_delivered
from starloom.plans.refresh import Refresh
from starloom.quality.checks import expect_no_rows, run_checks, expect_any_row
from starloom.quality.gate import build_warehouse_checks
from starloom.quality.verdicts import percentage
from starloom.sources.tables import TableFolder, resolve_output_folder
from starloom.warehouse import star
from starloom.warehouse.inferred import read_without_placeholders


def row_count_checks(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Check that table row counts match their sources."""
    return _run_checks_by_kind(spark, source_dir, target, "row_count")


def mandatory_key_checks(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Check that mandatory keys in the fact tables are not null."""
    return _run_checks_by_kind(spark, source_dir, target, "not_null")


def uniqueness_checks(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Check that the delivery fact table has one row per order."""
    return _run_checks_by_kind(spark, source_dir, target, "unique")


def null_rate_checks(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Check that nullable columns stay within their null rate thresholds."""
    return _run_checks_by_kind(spark, source_dir, target, "null_rate")


def informative_checks(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Report profiling counts, which are monitored but never fail."""
    return _run_checks_by_kind(spark, source_dir, target, "profile")


def money_checks(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Reconcile monetary totals between the fact tables and their sources."""
    return _run_checks_by_kind(spark, source_dir, target, "total")


def range_checks(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Check that durations and scores are within valid ranges."""
    return _run_checks_by_kind(spark, source_dir, target, "range")


def source_sanity_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the sources before a refresh: at least one delivered order, and no negative prices or payments."""
    checks = [
        expect_any_row("src_orders", is_delivered(), "some order is delivered"),
        expect_no_rows("src_items", col("price") < 0, "no price is negative"),
        expect_no_rows(
            "src_payments", col("payment_value") < 0, "no payment is negative"
        ),
    ]
    return _with_percentage(run_checks(checks, TableFolder(spark, source_dir).read))


def _run_checks_by_kind(
    spark: SparkSession, source_dir: str, target: str | None, kind: str
) -> DataFrame:
    checks = [check for check in build_warehouse_checks() if check.kind == kind]
    warehouse = Refresh(resolve_output_folder(spark, target)).warehouse
    read_staged = star.create_staging_reader(TableFolder(spark, source_dir))
    missing_tables = {
        check.table for check in checks if not warehouse.is_complete(check.table)
    }
    star.build_tables(missing_tables, read_staged, warehouse, keep_stored=True)

    def read_table(table: str) -> DataFrame:
        return (
            read_without_placeholders(table, warehouse)
            if table in star.TABLE_SPECS
            else read_staged(table)
        )

    return _with_percentage(run_checks(checks, read_table).drop("check_no"))


def _with_percentage(report: DataFrame) -> DataFrame:
    return report.withColumn("pct", percentage("observed", "total"))

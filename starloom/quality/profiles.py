"""Raw data profiling: null rates, cast failures and duplicate review IDs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, trim, when
from pyspark.sql.types import StructField

from starloom.errors import ConversionFailed
from starloom.functions import casts, reviews
from starloom.operators.aggregates import aggregate_rows, union_tables
from starloom.quality import verdicts
from starloom.schemas import TEXT
from starloom.sources.tables import TableFolder
from starloom.warehouse.cleansing import cast_reviews_strict


def compute_null_rates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile nulls and blank strings in every column, scanning each table once."""

    def build_metrics(table: str, field: StructField) -> dict[str, Column]:
        is_blank = trim(field.name) == "" if field.dataType == TEXT else lit(False)
        return {
            "table_name": lit(table),
            "column_name": lit(field.name),
            "total_rows": count("*"),
            "null_rows": count("*") - count(field.name),
            "blank_rows": count_if(is_blank),
        }

    profile = union_tables(
        aggregate_rows(df, (build_metrics(table, field) for field in df.schema))
        for table, df in tables.items()
    )
    return profile.withColumns(
        {
            "null_pct": verdicts.percentage("null_rows", "total_rows"),
            "status": verdicts.rate_verdict("null_rows", "total_rows"),
        }
    )


def conversion_report(raw_reviews: DataFrame) -> DataFrame:
    """Count successful and failed casts per non-string review column, with the minimum invalid value as an example."""
    cast_exprs = reviews.typed_columns()
    failure_exprs = {
        f"{name}_failed": when(casts.is_cast_failure(name, expr), col(name))
        for name, expr in cast_exprs.items()
    }
    report = aggregate_rows(
        raw_reviews.withColumns(failure_exprs),
        (
            {
                "column_name": lit(name),
                "null_rows": count("*") - count(name),
                "converted_rows": count(name) - count(failure_column),
                "failed_rows": count(failure_column),
                "example": F.min(failure_column),
            }
            for name, failure_column in zip(cast_exprs, failure_exprs)
        ),
    )
    return report.withColumn("status", verdicts.fail_if(col("failed_rows") > 0))


def load_reviews_strictly(
    raw_reviews: DataFrame, target: TableFolder, table: str = "strict_reviews"
) -> DataFrame:
    """Cast and write the reviews. If any cast fails, raise ``ConversionFailed`` and leave the table unchanged.

    The ``conversion_report`` table is written in both cases.
    """
    report = target.replace("conversion_report", conversion_report(raw_reviews))
    failures = [
        f"{row.column_name}: {row.failed_rows} values, such as {row.example!r}"
        for row in report.filter(col("status") == verdicts.FAIL).collect()
    ]
    if failures:
        raise ConversionFailed(
            "\n".join([f"{table} was not loaded; unreadable values in", *failures])
        )
    return target.replace(table, cast_reviews_strict(raw_reviews))


def duplicate_review_keys(raw_reviews: DataFrame) -> DataFrame:
    """Find duplicate review IDs after truncation. One distinct row means exact duplicates; more mean a conflict."""
    record_counts = (
        raw_reviews.dropna(subset=["review_id"]).groupBy(*raw_reviews.columns).count()
    )
    return (
        record_counts.groupBy(reviews.truncate_id("review_id").alias("review_id"))
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("distinct_rows"),
            count_distinct(reviews.truncate_id("order_id")).alias("distinct_orders"),
            count_distinct("review_score").alias("distinct_scores"),
        )
        .filter(col("row_count") > 1)
    )

"""Queries that load the CSV files archived in a source directory's ``csv_records`` table.

Each query writes its tables under ``target`` (a scratch directory by default) and returns the main table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace

from starloom.schemas import SOURCES
from starloom.sources.csv_archive import unpack_to_scratch_inbox
from starloom.sources.csv_files import load_inbox
from starloom.sources.tables import resolve_output_folder


def csv_typed_load(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Load all valid records from the item files as typed rows, without enforcing the error budget."""
    source = SOURCES["items"]
    output = resolve_output_folder(spark, target)
    load_inbox(
        unpack_to_scratch_inbox(spark, source_dir, [source.layout]),
        output,
        [source],
        budgeted=False,
    )
    return output.read(source.table)


def csv_raw_landing(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Load the review files into a raw landing table of string columns for downstream cleansing.

    The stored table preserves the original line breaks; the returned DataFrame normalizes CRLF to LF.
    """
    source = SOURCES["reviews"]
    output = resolve_output_folder(spark, target)
    load_inbox(
        unpack_to_scratch_inbox(spark, source_dir, [source.layout]), output, [source]
    )
    normalized_cols = {
        name: replace(col(name), lit("\r\n"), lit("\n")) for name in source.schema.names
    }
    return output.read(source.table).withColumns(normalized_cols)


def csv_error_budget(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Load all nine layouts and report whether each file stayed within its error budget."""
    return load_inbox(
        unpack_to_scratch_inbox(spark, source_dir),
        resolve_output_folder(spark, target),
        list(SOURCES.values()),
    )

"""Copy the nine sources from Parquet or a SQL database into a staging area."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from starloom.errors import CopyFailed
from starloom.operators.aggregates import union_tables
from starloom.schemas import SOURCES, Source, conform
from starloom.session import run_concurrently
from starloom.sources.jdbc import Database
from starloom.sources.tables import TableFolder
from starloom.warehouse.cleansing import cleanse, get_zip_columns, cast_zips_to_string
from starloom.warehouse.dimensions import with_english_category

log = logging.getLogger(__name__)

SourceReader = Callable[[Source], DataFrame]

# A staging table whose name contains one of these holds category translations.
TRANSLATION_NAME_PARTS = ("translation", "category_name")


def make_folder_reader(folder: TableFolder) -> SourceReader:
    """Return a Parquet source reader that uses the stored schema, so that missing columns are detected."""
    return lambda source: folder.read_as_stored(source.table)


def make_database_reader(
    database: Database, table_names: Mapping[str, str] | None = None
) -> SourceReader:
    """Return a database source reader that partitions by key range. ``table_names`` overrides names by layout."""
    return lambda source: database.read_table(
        (table_names or {}).get(source.layout, source.table), source.key[0]
    )


def stage_source(
    reader: SourceReader, source: Source, staging: TableFolder
) -> DataFrame:
    """Overwrite one staging table with its cleansed source rows, cast to the declared schema."""
    try:
        return staging.replace(
            source.staging_table,
            cleanse(source.layout, conform(reader(source), source.schema)),
        )
    except Exception as error:
        raise CopyFailed(
            f"{source.staging_table} could not be staged: {error}"
        ) from error


def stage_sources(reader: SourceReader, staging: TableFolder) -> dict[str, DataFrame]:
    """Overwrite all nine staging tables, creating the staging area if needed, and return them by name."""
    staged_dfs = run_concurrently(
        staging.spark,
        lambda source: stage_source(reader, source, staging),
        SOURCES.values(),
    )
    return {
        source.staging_table: df for source, df in zip(SOURCES.values(), staged_dfs)
    }


def extract_table(
    database: Database, table: str, key: str, staging: TableFolder, staging_table: str
) -> DataFrame:
    """Overwrite a staging table with a copy of any database table, casting only its zip code columns to strings."""
    return staging.replace(
        staging_table, cast_zips_to_string(database.read_table(table, key))
    )


def build_staging_report(staged_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, distinct IDs and zip codes with leading zeros (which a numeric cast would drop) per staging table."""

    def compute_metrics(table: str, df: DataFrame) -> DataFrame:
        zip_columns = get_zip_columns(df)
        leading_zero_count = (
            count_if(col(zip_columns[0]).startswith("0"))
            if zip_columns
            else lit(None).cast("bigint")
        )
        return df.agg(
            lit(table).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(df.columns[0]).alias("distinct_ids"),
            leading_zero_count.alias("leading_zero_zips"),
        )

    return union_tables(
        compute_metrics(table, df) for table, df in staged_tables.items()
    )


def translate_categories(products: DataFrame, staging: TableFolder) -> DataFrame:
    """Translate each product's category to English using the translation table in staging, if there is one."""
    table = staging.find(TRANSLATION_NAME_PARTS)
    if table is None:
        log.warning(
            "no translation table in %s; categories keep their original names",
            staging.root,
        )
    return with_english_category(
        products, staging.read(table) if table else None
    ).select(
        "product_id",
        col("product_category_name").alias("category_name_pt"),
        "category_name_en",
        lit(table).cast("string").alias("lookup_table"),
    )

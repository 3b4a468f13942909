"""Build a validated warehouse from an inbox of CSV files in one run.

CSV files enforce no constraints, so rows with a missing required value or duplicate key are quarantined before staging.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from starloom.functions import any_null
from starloom.operators.aggregates import union_tables
from starloom.operators.dedup import first_per_key, find_duplicate_keys
from starloom.operators.joins import lookup_join
from starloom.plans.refresh import Refresh
from starloom.schemas import SOURCES, Source
from starloom.sources.csv_files import load_inbox
from starloom.warehouse.cleansing import CLEANERS_BY_LAYOUT


def build_from_csv(inbox: str, refresh: Refresh) -> DataFrame:
    """Load the files into ``landed`` under the refresh's target, run the refresh on them, and summarise each table.

    Bad records and the file report are written to ``landed``, and rows that violate a constraint to ``set_aside``.
    """
    landing = refresh.target.subfolder("landed")
    quarantine = refresh.target.subfolder("set_aside")
    load_inbox(inbox, landing, list(SOURCES.values()))
    rejected_by_layout = {
        layout: get_rejected_rows(landing.read(source.table), source)
        for layout, source in SOURCES.items()
    }
    rejected_counts_df = union_tables(
        df.agg(
            lit(source.staging_table).alias("table_name"),
            count("*").alias("set_aside_rows"),
        )
        for source, df in zip(
            SOURCES.values(), quarantine.replace_all(rejected_by_layout)
        )
    )
    refresh.run(lambda source: get_valid_rows(landing.read(source.table), source))
    summary_df = refresh.full_summary().join(rejected_counts_df, "table_name", "left")
    return summary_df.select(
        "table_name",
        "row_count",
        "set_aside_rows",
        "unresolved_rows",
        "amount",
        "failed_checks",
    )


def get_valid_rows(df: DataFrame, source: Source) -> DataFrame:
    """Drop rows missing a required value and deduplicate by key, keeping the row whose other columns sort first.

    Locations and reviews are returned unchanged, as they are handled during cleansing.
    """
    return (
        df
        if source.layout in CLEANERS_BY_LAYOUT
        else first_per_key(df.dropna(subset=_required_columns(source)), source.key)
    )


def get_rejected_rows(df: DataFrame, source: Source) -> DataFrame:
    """Return the rows that ``get_valid_rows`` drops, each with its rejection ``reason``."""
    if source.layout in CLEANERS_BY_LAYOUT:
        df = df.limit(0)
    complete_df = df.dropna(subset=_required_columns(source))
    duplicates_df = lookup_join(
        complete_df,
        find_duplicate_keys(complete_df, source.key),
        source.key,
        "left_semi",
    ).select(*df.columns)
    rejected_by_reason = {
        "missing_value": df.filter(any_null(_required_columns(source))),
        "repeated_key": duplicates_df.exceptAll(
            first_per_key(duplicates_df, source.key)
        ),
    }
    return union_tables(
        rejected_df.withColumn("reason", lit(reason))
        for reason, rejected_df in rejected_by_reason.items()
    )


def _required_columns(source: Source) -> list[str]:
    return [*source.key, *source.mandatory]

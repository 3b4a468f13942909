"""Initial load from an inbox of CSV files into typed, cleansed source tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from starloom.operators.aggregates import group_by_label, union_with_labels, sum_where
from starloom.quality.constraints import foreign_key_report, primary_key_report
from starloom.schemas import SOURCES
from starloom.sources.csv_files import load_inbox
from starloom.sources.tables import TableFolder
from starloom.warehouse.cleansing import CLEANERS_BY_LAYOUT


def bootstrap(inbox: str, target: TableFolder) -> DataFrame:
    """Overwrite the nine ``src_`` tables with the files in ``inbox`` and return a summary per layout.

    Raw locations and reviews are also kept, in ``raw_geo`` and ``raw_reviews``, so that ``target`` can be
    the source of a refresh. Primary key violations and orphaned rows are reported in ``primary_key_report``
    and ``foreign_key_report``; the offending rows are not removed.
    """
    file_report = load_inbox(inbox, target, list(SOURCES.values()))
    landed_tables = {
        layout: target.read(source.table) for layout, source in SOURCES.items()
    }
    cleansed_tables = target.replace_all(
        {
            f"src_{layout}": clean(landed_tables[layout])
            for layout, clean in CLEANERS_BY_LAYOUT.items()
        }
    )
    tables = landed_tables | dict(zip(CLEANERS_BY_LAYOUT, cleansed_tables))
    *_, summary_df = target.replace_all(
        {
            "primary_key_report": primary_key_report(tables),
            "foreign_key_report": foreign_key_report(tables),
            "bootstrap_report": _summarise_load(file_report, tables),
        }
    )
    return summary_df


def _summarise_load(file_report: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    row_markers_df = union_with_labels(
        {layout: df.select(lit(1).alias("row")) for layout, df in tables.items()},
        "layout",
    )
    return group_by_label(
        row_markers_df.unionByName(file_report, allowMissingColumns=True),
        "layout",
        tables,
    ).agg(
        count("file_name").alias("files"),
        count_if(~col("accepted")).alias("rejected_files"),
        sum_where("bad_records").alias("bad_records"),
        sum_where("loaded_rows").alias("loaded_rows"),
        count("row").alias("table_rows"),
    )

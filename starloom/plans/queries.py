"""Entry points that run the end-to-end jobs on a folder of source tables.

Each job writes under ``target``, or to scratch space if it is omitted, and returns a report on its output.
"""

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.bootstrap import bootstrap
from starloom.plans.from_csv import build_from_csv
from starloom.plans.staging import (
    make_folder_reader,
    stage_sources,
    build_staging_report,
)
from starloom.sources.csv_archive import unpack_to_scratch_inbox
from starloom.sources.tables import TableFolder, resolve_output_folder
from starloom.warehouse.inferred import infer_members


def bootstrap_sources(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Load the archived CSV files into nine source tables, and count files and rows per layout."""
    return bootstrap(
        unpack_to_scratch_inbox(spark, source_dir), resolve_output_folder(spark, target)
    )


def stage_all_sources(
    spark: SparkSession, source_dir: str, target: str | None = None
) -> DataFrame:
    """Copy the nine sources into a staging area, and return metrics for each staging table."""
    reader = make_folder_reader(TableFolder(spark, source_dir))
    return build_staging_report(
        stage_sources(reader, resolve_output_folder(spark, target))
    )

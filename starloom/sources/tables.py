"""Read and write folders of Parquet tables. The source, staging and warehouse layers each use one folder."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom import files, schemas
from starloom.scratch import create_scratch_dir
from starloom.session import run_concurrently

log = logging.getLogger(__name__)

SUFFIX = ".parquet"
SUPERSEDED = "_superseded"
CODEC_SETTING = "spark.sql.parquet.compression.codec"
CODEC = "zstd"


def create_local_df(
    spark: SparkSession, schema: StructType, rows: Iterable[Sequence[object]] = ()
) -> DataFrame:
    """Create a small DataFrame from local rows, with exact size statistics for the optimizer."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_and_count(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write Parquet and return the row count observed during the write. Session config can override the codec."""
    observation = Observation()
    codec = df.sparkSession.conf.get(CODEC_SETTING, None) or CODEC
    df.observe(observation, count(lit(1)).alias("rows")).write.mode(mode).parquet(
        path, compression=codec
    )
    return observation.get["rows"]


@dataclass(frozen=True)
class TableFolder:
    """A namespace that maps table ``name`` to the file or folder ``<root>/<name>.parquet``."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}{SUFFIX}"

    def subfolder(self, name: str) -> "TableFolder":
        return TableFolder(self.spark, f"{self.root}/{name}")

    def names(self) -> list[str]:
        """Return the sorted names of the tables in the folder."""
        entries = files.children(self.spark, self.root)
        return sorted(
            entry.removesuffix(SUFFIX) for entry in entries if entry.endswith(SUFFIX)
        )

    def is_complete(self, name: str) -> bool:
        """Return whether the table has a ``_SUCCESS`` marker from a completed write."""
        return files.exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def find(self, substrings: Sequence[str]) -> str | None:
        """Return the first table name that contains any of the substrings when lowercased, or None."""
        return next(
            (
                name
                for name in self.names()
                if any(part in name.lower() for part in substrings)
            ),
            None,
        )

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema, or with the stored schema if none is declared."""
        if name in schemas.TABLE_SCHEMAS:
            return self.spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
                self.path(name)
            )
        return self.read_as_stored(name)

    def read_as_stored(self, name: str) -> DataFrame:
        """Read a table with the schema stored in its Parquet files."""
        return self.spark.read.parquet(self.path(name))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table's data and schema, and return the new table. A failed write preserves the old one."""
        return self.load_batches(name, [df], df.schema)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Overwrite independent tables concurrently and return the new tables."""
        return run_concurrently(
            self.spark, lambda name: self.replace(name, tables[name]), tables
        )

    def load_batches(
        self, name: str, batches: Iterable[DataFrame], schema: StructType
    ) -> DataFrame:
        """Overwrite a table with the first batch, append the rest, and return the new table.

        Every batch is cast to ``schema``, so column types do not depend on batch order. To recover from
        a load interrupted between batches, rerun it.
        """
        path, batches = self.path(name), iter(batches)
        first_df = next(batches, None)
        first_df = (
            create_local_df(self.spark, schema)
            if first_df is None
            else _cast_to_schema(first_df, schema)
        )
        row_count = self._write_and_switch(name, first_df)
        log.info("%s: %d rows written", name, row_count)
        for batch in batches:
            row_count += write_and_count(_cast_to_schema(batch, schema), path, "append")
            log.info("%s: %d rows written", name, row_count)
        return self.spark.read.schema(schema).parquet(path)

    def superseded_folders(self) -> list[str]:
        """List the paths of replaced tables for a retention job to expire. The library never deletes them."""
        folder = f"{self.root}/{SUPERSEDED}"
        return [f"{folder}/{name}" for name in files.children(self.spark, folder)]

    def _write_and_switch(self, name: str, df: DataFrame) -> int:
        """Write a table. If it already exists, write to a temporary folder and swap it in only on success."""
        path = self.path(name)
        if not files.exists(self.spark, path):
            return write_and_count(df, path, "error")
        with files.temporary_folder(self.spark, self.root, "_draft") as temp_dir:
            row_count = write_and_count(df, f"{temp_dir}/rows", "error")
            files.make_folder(self.spark, f"{self.root}/{SUPERSEDED}")
            backup_path = f"{self.root}/{SUPERSEDED}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{name.replace('/', '-')}"
            files.move(self.spark, path, backup_path)
            try:
                files.move(self.spark, f"{temp_dir}/rows", path)
            except BaseException:
                files.move(self.spark, backup_path, path)
                raise
        return row_count


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df if df.schema == schema else schemas.conform(df, schema)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table from a folder."""
    return TableFolder(spark, folder).read(name)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables from a folder, in the given order."""
    return [read_table(spark, folder, name) for name in names]


def resolve_output_folder(spark: SparkSession, target: str | None) -> TableFolder:
    """Return a job's output folder: ``target`` if given, otherwise a new scratch directory."""
    return TableFolder(spark, target or create_scratch_dir(spark, "output"))

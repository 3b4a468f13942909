"""A merge-on-read Parquet table that writes upserts as deltas instead of rewriting the table."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import StructType

from starloom import files
from starloom.operators.aggregates import union_tables
from starloom.operators.joins import semi_join, anti_join
from starloom.schemas import conform
from starloom.sources.tables import TableFolder, create_local_df, write_and_count

# Compaction rewrites the base only once the deltas reach this fraction of its row count.
REWRITE_THRESHOLD = 0.2


class _Commit(NamedTuple):
    """A committed write that covers all versions from ``since`` through ``version``."""

    version: int
    since: int
    rows: int


@dataclass(frozen=True)
class KeyedTable:
    """A base snapshot plus deltas, where the latest version containing a key holds all rows for that key.

    Each write goes to its own version directory and becomes visible only once its marker is in ``commits``.
    Committed files are immutable, so an interrupted write leaves the previous state readable.
    Keys must not be null, and concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...]
    max_deltas: int = 16

    @classmethod
    def at(
        cls, folder: TableFolder, name: str, schema: StructType, *key_cols: str
    ) -> "KeyedTable":
        """Return the keyed table ``name`` in ``folder``. It is empty until the first write."""
        return cls(folder.spark, f"{folder.root}/{name}", schema, key_cols)

    def read(self) -> DataFrame:
        """Return the current rows. Only the deltas are ranked; an anti join removes their keys from the base."""
        live_commits = self._live()
        base_df = self._rows(live_commits[:1]).drop("_version")
        if len(live_commits) <= 1:
            return base_df
        deltas_df = self._rows(live_commits[1:])
        return self._newest(deltas_df).unionByName(
            anti_join(base_df, deltas_df, *self.key)
        )

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys_df``, whose columns must be some or all of the key columns."""
        return self._newest(
            semi_join(self._rows(self._live()), keys_df, *keys_df.columns)
        )

    def high_water_mark(self, column: str) -> int:
        """Return the maximum of a counter column, or 0 for an empty table. Upserts must never decrease the counter."""
        return self._rows(self._live()).agg(F.max(column)).first()[0] or 0

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._write(df, since=0)

    def upsert(self, df: DataFrame) -> None:
        """Insert the rows of ``df``, replacing all existing rows with the same keys.

        Once there are more than ``max_deltas`` deltas, they are compacted into one, or into the base if large enough.
        """
        self._write(df)
        live_commits = self._live()
        deltas = live_commits[1:]
        if len(deltas) <= self.max_deltas:
            return
        if (
            sum(delta.rows for delta in deltas)
            >= REWRITE_THRESHOLD * live_commits[0].rows
        ):
            self.replace(self.read())
        else:
            self._write(self._newest(self._rows(deltas)), since=deltas[0].since)

    def superseded_folders(self) -> list[str]:
        """List the superseded version directories, which a retention job can delete."""
        live_commits = self._live()
        return [
            self._folder(commit.version)
            for commit in self._commits()
            if commit not in live_commits
        ]

    def _write(self, df: DataFrame, since: int | None = None) -> None:
        """Write and commit a new version. An empty write is committed only if ``since`` is given."""
        version = max((commit.version for commit in self._commits()), default=0) + 1
        row_count = write_and_count(conform(df, self.schema), self._folder(version))
        if row_count or since is not None:
            commit = _Commit(version, version if since is None else since, row_count)
            files.write_marker(
                self.spark, f"{self.path}/commits/{'-'.join(map(str, commit))}"
            )

    def _commits(self) -> list[_Commit]:
        markers = files.children(self.spark, f"{self.path}/commits")
        return sorted(_Commit(*map(int, marker.split("-"))) for marker in markers)

    def _live(self) -> list[_Commit]:
        live_commits = []
        for commit in self._commits():
            live_commits = [
                *(
                    earlier
                    for earlier in live_commits
                    if earlier.version < commit.since
                ),
                commit,
            ]
        return live_commits

    def _folder(self, version: int) -> str:
        return f"{self.path}/versions/{version:09d}"

    def _rows(self, commits: Sequence[_Commit]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        dfs_by_version = {
            commit.version: reader.parquet(self._folder(commit.version))
            for commit in commits
        }
        dfs_by_version = dfs_by_version or {0: create_local_df(self.spark, self.schema)}
        return union_tables(
            df.withColumn("_version", lit(version))
            for version, df in dfs_by_version.items()
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy(*self.key).orderBy(desc("_version"))
        )
        return (
            df.withColumn("_age", version_rank)
            .filter(col("_age") == 1)
            .select(*self.schema.names)
        )

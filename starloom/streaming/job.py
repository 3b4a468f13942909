"""Shared streaming components: a file source reader, checkpointing and idempotent sinks."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from starloom import files
from starloom.schemas import conform
from starloom.scratch import short_lived_scratch
from starloom.session import default_settings, is_local_mode
from starloom.sources.tables import TableFolder, create_local_df

STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Approximate micro-batch size limit when processing a backlog.
MAX_BATCH_BYTES = 64 * 2**30


def create_inbox_reader(spark: SparkSession, schema: StructType) -> DataStreamReader:
    """Create a stream reader that recursively discovers new files under a folder."""
    return spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxBytesPerTrigger=MAX_BATCH_BYTES
    )


@contextmanager
def held(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a batch for multiple writes. Lineage is preserved, so Spark can recompute it after executor loss."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with callbacks to write each micro-batch under ``target`` and read the result.

    On restart, Spark may replay the last batch to ``store`` with the same batch ID. Every ``store`` in this
    package is idempotent, which gives exactly-once semantics.
    """

    rows: DataFrame
    store: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    target: TableFolder
    output_mode: str = "append"

    @property
    def checkpoint(self) -> str:
        return f"{self.target.root}/checkpoint"

    def start(self, **trigger: object) -> StreamingQuery:
        """Start or resume the stream, passing keyword arguments to ``DataStreamWriter.trigger``."""
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .foreachBatch(self._store_batch)
            .trigger(**trigger)
        )
        spark = self.target.spark
        settings = dict(STATE_STORE_SETTINGS)
        if is_local_mode(spark):
            # State partitions are never coalesced, and Spark's default of 200 is meant for a cluster.
            settings["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        with default_settings(spark, settings):
            return writer.start(checkpointLocation=self.checkpoint)

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()

    def _store_batch(self, batch: DataFrame, batch_id: int) -> None:
        with short_lived_scratch():
            self.store(batch, batch_id)


@dataclass(frozen=True)
class AppendTable:
    """A table partitioned by batch ID, so a replayed batch overwrites its partition instead of adding duplicates."""

    folder: TableFolder
    name: str
    schema: StructType

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch to its partition and return the stored rows."""
        conform(df, self.schema).write.parquet(
            self._batch_path(batch_id), mode="overwrite"
        )
        return self._read(self._batch_path(batch_id))

    def read(self) -> DataFrame:
        """Read all batches."""
        return self._read(self.folder.path(self.name)).drop("batch_no")

    def read_before(self, batch_id: int) -> DataFrame:
        """Read all batches before ``batch_id``. The result is the same when that batch is replayed."""
        df = self._read(self.folder.path(self.name))
        return (
            df.filter(col("batch_no") < batch_id).drop("batch_no")
            if "batch_no" in df.columns
            else df
        )

    def _batch_path(self, batch_id: int) -> str:
        return f"{self.folder.path(self.name)}/batch_no={batch_id}"

    def _read(self, path: str) -> DataFrame:
        spark = self.folder.spark
        if not files.exists(spark, path):
            return create_local_df(spark, self.schema)
        return spark.read.schema(self.schema).parquet(path)

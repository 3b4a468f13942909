"""Replay stored tables through a stream for backfills and test runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from starloom import files
from starloom.errors import JobError
from starloom.scratch import create_scratch_dir
from starloom.sources.csv_archive import unpack_records
from starloom.streaming.job import StreamJob


class StreamReplay:
    """Replays tables into inbox directories in waves, assigned by row hash rather than by event time or key.

    The stream is stopped after each wave and resumes from its checkpoint for the next.
    """

    def __init__(self, spark: SparkSession, waves: int = 3):
        self.spark = spark
        self.waves = waves
        self.root = create_scratch_dir(spark, "replay")
        self.inboxes = f"{self.root}/inboxes"

    def parquet_inbox(self, name: str, df: DataFrame) -> str:
        """Stage ``df`` as Parquet files partitioned by wave and return the inbox path they will be moved to."""
        self._with_wave(df).write.partitionBy("wave").parquet(
            f"{self.root}/held/{name}"
        )
        return self._inbox(name)

    def csv_inbox(self, name: str, records: DataFrame) -> str:
        """Stage archived records as CSV files split by wave and return the inbox path they will be moved to."""
        unpack_records(
            self._with_wave(records), f"{self.root}/held/{name}", split_by=["wave"]
        )
        return self._inbox(name)

    def run(self, job: StreamJob) -> DataFrame:
        """Move the waves into the inboxes one at a time, running ``job`` after each, and return its final result."""
        if files.exists(self.spark, job.checkpoint):
            raise JobError(
                f"{job.target.root} already holds a stream, which would count the replayed rows again"
            )
        inbox_names = files.children(self.spark, f"{self.root}/held")
        for wave in range(self.waves):
            for name in inbox_names:
                staged_path = f"{self.root}/held/{name}/wave={wave}"
                if files.exists(self.spark, staged_path):
                    files.move(
                        self.spark, staged_path, f"{self._inbox(name)}/wave-{wave}"
                    )
            job.catch_up()
        return job.result()

    def _with_wave(self, df: DataFrame) -> DataFrame:
        return df.withColumn("wave", pmod(xxhash64(*df.columns), lit(self.waves)))

    def _inbox(self, name: str) -> str:
        inbox = f"{self.inboxes}/{name}"
        files.make_folder(self.spark, inbox)
        return inbox

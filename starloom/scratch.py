"""Intermediate results, kept in the cluster's shared folder so that they outlive any executor."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from starloom import files
from starloom.session import default_settings, is_local_mode

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the session names for checkpoints. Only a one-machine session may leave it unset."""
    named = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if named:
        return named
    if is_local_mode(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
    )


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, empty shared folder that lasts until the application, or a ``short_lived_scratch`` block, ends."""
    parent = get_checkpoint_dir(spark)
    label = f"starloom-{label}"
    if scope := _scope.get():
        return scope.enter_context(files.temporary_folder(spark, parent, label))
    return files.make_temporary_folder(spark, parent, label)


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Give up the scratch tables that this thread makes within a block, such as a batch of an endless stream."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def materialize(
    rows: DataFrame, label: str, compression: str | None = None
) -> DataFrame:
    """Compute ``rows`` once into a scratch table and return that table.

    This cuts the lineage as ``checkpoint`` does. Being Parquet, the copy can also be read column by
    column, and its true size is known when later joins are planned. Spark is told to release the shuffles
    behind it at once, so a job of many steps needs only the disk of its largest.
    """
    return _write_and_reload(
        rows, create_scratch_dir(rows.sparkSession, label), compression
    )


def stores_only_its_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Materialize what a function of a DataFrame returns, and give up the scratch tables that it made on the way."""

    @wraps(step)
    def run(rows: DataFrame, *arguments: object, **options: object) -> DataFrame:
        folder = create_scratch_dir(rows.sparkSession, step.__name__)
        with short_lived_scratch():
            return _write_and_reload(step(rows, *arguments, **options), folder)

    return run


def materialize_with_ids(rows: DataFrame, name: str) -> DataFrame:
    """Store ``rows`` with a unique number each, which is cheaper to shuffle than a text id.

    The numbers have gaps, and rise within each partition. They are only ever read back from the stored table,
    so a retried task cannot change them later.
    """
    return materialize(rows.withColumn(name, monotonically_increasing_id()), name)


def _write_and_reload(
    rows: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    spark, path = rows.sparkSession, f"{folder}/rows"
    with default_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)

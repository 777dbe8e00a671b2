"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from limnostar.session import temporary_settings
from limnostar.sources.filesystem import TemporaryFolder

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, defaulting to a temporary one in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    temp_folder = TemporaryFolder(spark, f"file:{tempfile.gettempdir()}", "limnostar")
    sc.setCheckpointDir(temp_folder.location)
    return sc.getCheckpointDir()


def scratch_location(spark: SparkSession) -> str:
    """Return a unique scratch path, valid until the application or the current scope ends."""
    parent = (
        _scope.get()
        or TemporaryFolder(spark, get_checkpoint_folder(spark), "limnostar").location
    )
    return f"{parent}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Clean up the scratch space allocated inside the block on exit.

    DataFrames materialised inside must not be used afterwards. Long-running applications wrap
    each unit of work in a scope so that scratch files do not accumulate.
    """
    with TemporaryFolder(spark, get_checkpoint_folder(spark), "limnostar") as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame, target_session: SparkSession | None = None) -> DataFrame:
    """Write the DataFrame to shared Parquet storage and read it back to truncate its lineage.

    Unlike a cache, this survives executor loss, and readers get column pruning, filter pushdown
    and accurate size statistics for join planning. Upstream shuffle files are deleted
    immediately, so a multi-step job only needs enough disk for its largest step. The result is
    bound to ``target_session``, which defaults to the session of ``df``.
    """
    spark = target_session or df.sparkSession
    location = scratch_location(spark)
    with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def checkpoint_partitions(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame. Unlike :func:`materialize`, this keeps partitioning and order."""
    spark = df.sparkSession
    folder = get_checkpoint_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()

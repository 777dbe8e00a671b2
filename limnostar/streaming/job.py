"""Shared streaming infrastructure: file sources, checkpoints and exactly-once batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from limnostar.schemas import TABLE_SCHEMAS
from limnostar.session import temporary_settings
from limnostar.sources.scratch import materialize, scratch_scope

# Split a large backlog into several micro-batches, so that a failure replays only one of them.
BYTES_PER_BATCH = 2**40
# For state that grows with the data: keep it on disk, and checkpoint only what changed.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` as a file stream, using its declared schema."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    # Use a glob to also match single-file tables, because a plain path must be a folder.
    return reader.parquet(f"{folder}/{{{name}}}.parquet")


class StreamingJob(ABC):
    """Base class for jobs that write micro-batches as named loads to tables under ``output``.

    The checkpoint is also stored under ``output``. On restart, Spark replays the unfinished batch
    with the same batch id, and each table skips loads it has already committed. A job restarted
    on the same folder therefore neither loses nor duplicates rows.
    """

    name: str
    output_mode = "append"
    state_settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, output: str) -> None:
        self._spark = spark
        self._checkpoint = f"{output}/_checkpoints/{self.name}"

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def store(self, batch_df: DataFrame, load: str) -> None:
        """Write one micro-batch of :meth:`transform` output under the given load name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval``, or with ``availableNow`` if unset."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self._checkpoint)
            .foreachBatch(self._store_batch)
            .trigger(**trigger)
        )
        with temporary_settings(self._spark, self.state_settings):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the stored result."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Evaluate the batch exactly once, even if it is used twice or already committed, because
        # Spark only advances its streaming state when the batch is evaluated.
        with scratch_scope(self._spark):
            self.store(materialize(batch_df, self._spark), f"{self.name}-{batch_id}")

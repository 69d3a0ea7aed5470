"""Base class for Structured Streaming jobs."""

from abc import ABC, abstractmethod
from math import ceil
from typing import ClassVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from malthouse.session import default_settings
from malthouse.sources.tables import TABLE_SCHEMAS
from malthouse.storage import files
from malthouse.storage.scratch import scratch_folder

# RocksDB keeps unbounded (non-watermarked) state off the heap; changelog checkpointing uploads only per-batch changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# By default Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


class StreamJob(ABC):
    """A streaming job that stores its output tables and checkpoint under ``root``.

    Restarting with the same root resumes from the checkpoint. Spark then replays the in-flight
    micro-batch, so ``absorb`` must be idempotent.
    """

    # Name of the source table.
    TABLE: ClassVar[str]

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations. New and updated rows are passed to ``absorb``."""

    @abstractmethod
    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the output tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a streaming DataFrame.

        Without a ``trigger_interval`` such as ``"1 minute"``, process all available data and stop.
        """
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self.absorb)
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        with default_settings(stream.sparkSession, _STATE_SETTINGS):
            return writer.start(checkpointLocation=f"{self.root}/progress")

    def watch(
        self,
        input_dir: str,
        trigger_interval: str | None = None,
        files_per_batch: int = 1000,
        pattern: str = "*",
    ) -> StreamingQuery:
        """Start the query on Parquet files arriving in ``input_dir``."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[self.TABLE])
        reader = reader.options(
            maxFilesPerTrigger=files_per_batch,
            pathGlobFilter=pattern,
            maxFileAge=_MAX_FILE_AGE,
        )
        return self.start(reader.parquet(input_dir), trigger_interval)

    def backfill(self, path: str, num_batches: int = 2) -> None:
        """Backfill from an existing table.

        Process one file as a trial run, then restart and process the rest in about ``num_batches`` micro-batches.
        The table is read in place unless it has too few files, in which case it is first copied into smaller ones.
        """
        reader = self.spark.read.schema(TABLE_SCHEMAS[self.TABLE])
        source_df = reader.parquet(path)
        if len(source_df.inputFiles()) <= num_batches:
            path = scratch_folder(self.spark, "inbox")
            source_df.write.option(
                "maxRecordsPerFile", ceil(source_df.count() / (num_batches + 1))
            ).parquet(path)
            source_df = reader.parquet(path)

        first_file, *remaining_files = sorted(source_df.inputFiles())
        self.watch(
            path, pattern=files.escape_glob(unquote(first_file.rpartition("/")[2]))
        ).awaitTermination()
        if remaining_files:
            self.watch(
                path, files_per_batch=ceil(len(remaining_files) / num_batches)
            ).awaitTermination()

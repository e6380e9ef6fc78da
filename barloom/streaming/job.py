"""Base class for streaming jobs with exactly-once micro-batch commits."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barloom.partitioning import get_shuffle_partitions
from barloom.sources.versioned import VersionedTable
from barloom.workspace import cached, setting

AQE_SETTING = "spark.sql.adaptive.enabled"
LISTING_PARALLELISM_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class StreamJob(ABC):
    """A streaming job that commits each micro-batch as a version of the tables in `folder`.

    Batch n reads the state before version n and commits only version n. Retries are therefore idempotent:
    a batch rerun after a restart sees the same state and writes only the missing commits.
    State is never evicted, so no watermark limits how late a row may arrive.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.tables = []

    def table(
        self, name: str, schema: str, keys: Sequence[str] = (), **layout: str
    ) -> VersionedTable:
        self.tables.append(
            VersionedTable(self.spark, f"{self.folder}/{name}", schema, keys, **layout)
        )
        return self.tables[-1]

    def snapshot(self) -> None:
        """Snapshot each table so later batches avoid reading many small files. Call while the job is stopped."""
        for table in self.tables:
            table.snapshot()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply stateless transformations ahead of micro-batch processing."""
        return stream

    def batches_of(self, stream: DataFrame) -> DataFrame:
        """Return the stream whose micro-batches are passed to `process`."""
        return self.prepare(stream)

    @abstractmethod
    def process(self, batch: DataFrame, version: int) -> None:
        """Commit the changes produced by the batch."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job; `trigger` is passed to `DataStreamWriter.trigger`."""
        writer = self.batches_of(stream).writeStream.foreachBatch(self._run_batch)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        # Cap listing parallelism: Spark defaults to one task per new file, and a backlog has many files.
        with setting(
            self.spark, LISTING_PARALLELISM_SETTING, get_shuffle_partitions(self.spark)
        ):
            self.start(stream, availableNow=True).awaitTermination()

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Streaming disables AQE, including skew join handling, so restore the job session's setting.
        with setting(
            batch.sparkSession, AQE_SETTING, self.spark.conf.get(AQE_SETTING)
        ), cached(batch):
            self.process(batch, batch_id)

"""Base classes and helpers for streaming jobs: triggers, checkpointing and idempotent retries."""

import uuid
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from postlens.runtime import cached
from postlens.sources.files import Folder
from postlens.sources.table import Load

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_writer(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a query triggered every ``interval``, or with ``availableNow`` if none is given."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


class StreamJob(ABC):
    """Base class for jobs that write each micro-batch to tables.

    After a restart, Spark replays the unfinished batch. It gets the same ``Load``, so tables that
    already committed it skip it and the others write it.
    """

    interval = "2 seconds"

    def __init__(self, spark: SparkSession, checkpoint: str):
        self.spark = spark
        self.checkpoint = checkpoint

    @abstractmethod
    def process(self, batch_df: DataFrame, load_id: Load) -> None:
        """Process one micro-batch and write the results."""

    def start(self, stream_df: DataFrame, live: bool = True) -> StreamingQuery:
        """Start from the checkpoint and, if ``live``, keep triggering every ``interval``."""
        # Batch IDs reset with a new checkpoint, so each checkpoint gets its own writer ID.
        writer_id = Folder(self.spark, self.checkpoint).settle(
            "writer", uuid.uuid4().hex
        )
        writer = stream_df.writeStream.outputMode("update").foreachBatch(
            lambda batch_df, batch_id: self._handle(batch_df, Load(writer_id, batch_id))
        )
        return start_writer(writer, self.checkpoint, self.interval if live else None)

    def drain(self, stream_df: DataFrame) -> None:
        """Process all available input, then stop."""
        self.start(stream_df, live=False).awaitTermination()

    def _handle(self, batch_df: DataFrame, load_id: Load) -> None:
        self.process(batch_df, load_id)


class LiveTable(StreamJob):
    """A job that incrementally maintains a result, with its tables and checkpoint in one folder."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, f"{path}/checkpoint")

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""


class DeduplicatingTable(LiveTable):
    """A live table that processes each distinct row once, however late its duplicates arrive.

    Previously seen rows are tracked in Spark's state store. This state is unbounded, so it is kept
    on disk in RocksDB unless the session configures another provider.
    """

    @abstractmethod
    def rows(self, stream_df: DataFrame) -> DataFrame:
        """Return the rows to process, with only the deduplication key columns."""

    def start(self, stream_df: DataFrame, live: bool = True) -> StreamingQuery:
        rows_df = self.rows(stream_df)
        # dropDuplicates would shuffle all duplicates of a row to one task, whereas an aggregation
        # combines them map-side. A row is new if it has been seen only in the current batch.
        new_rows_df = (
            rows_df.withColumn("batch_time", F.current_timestamp())
            .groupBy(*rows_df.columns)
            .agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
            .filter("is_new")
            .drop("is_new")
        )
        # A query copies the session config when it starts, so these keys can be unset afterwards.
        missing_keys = [
            k for k in _ROCKSDB_STATE_CONFIG if self.spark.conf.get(k, None) is None
        ]
        for key in missing_keys:
            self.spark.conf.set(key, _ROCKSDB_STATE_CONFIG[key])
        try:
            return super().start(new_rows_df, live)
        finally:
            for key in missing_keys:
                self.spark.conf.unset(key)

    def _handle(self, batch_df: DataFrame, load_id: Load) -> None:
        # Spark commits state only for a fully consumed batch. Caching consumes it even on a retry
        # where the tables have already been written.
        with cached(batch_df):
            self.process(batch_df, load_id)

"""The message topic between the collector and its consumers, backed by Kafka or a folder."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from postlens import schemas
from postlens.sources.files import Folder
from postlens.sources.inputs import read_parquet, stream_parquet

PARTITIONS = 20
_KAFKA_SCHEME = "kafka://"

# Spark puts partition columns last. A stream that starts on an empty folder cannot discover the
# partitioning, so its columns would be misaligned unless the schema declares them in this order.
_FOLDER_COLUMNS = dict(
    sorted(schemas.MESSAGE.items(), key=lambda c: c[0] == "topic_partition")
)


class Topic(Protocol):
    """Interface for publishing and consuming messages."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the earliest offset, with the columns of ``schemas.MESSAGE``."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all currently retained messages as a batch."""

    def writer(self, encoded_df: DataFrame) -> DataStreamWriter:
        """Return a writer for a stream of ``arrival_no``, ``partition_key`` and ``msg_value``."""


def _partition_expr(num_partitions: int) -> str:
    return f"pmod(xxhash64(partition_key), {num_partitions:d})"


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. A message's offset is its post's position in the feed."""

    path: str
    partitions: int = PARTITIONS

    def stream(self, spark: SparkSession) -> DataFrame:
        Folder(spark, self.path).make()
        return stream_parquet(spark, self.path, _FOLDER_COLUMNS)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_parquet(spark, self.path, schemas.MESSAGE)

    def writer(self, encoded_df: DataFrame) -> DataStreamWriter:
        messages_df = encoded_df.selectExpr(
            "current_timestamp() AS received_at",
            f"{_partition_expr(self.partitions)} AS topic_partition",
            "arrival_no AS msg_offset",
            "CAST(NULL AS BINARY) AS msg_key",
            "msg_value",
        )
        # Rebalance to avoid small files: otherwise every task writes a file to every partition.
        rebalanced_df = messages_df.hint("rebalance", "topic_partition")
        writer = rebalanced_df.writeStream.format("parquet").partitionBy(
            "topic_partition"
        )
        return writer.option("path", self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once publishing. Requires Spark's Kafka connector."""

    brokers: str
    name: str
    partitions: int = PARTITIONS
    max_messages_per_batch: int = 10_000_000

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.option(
            "maxOffsetsPerTrigger", self.max_messages_per_batch
        )
        # Split each batch into this many tasks regardless of skew across topic partitions.
        min_partitions = spark.sparkContext.defaultParallelism
        return self._subscribe(reader.option("minPartitions", min_partitions))

    def read(self, spark: SparkSession) -> DataFrame:
        return self._subscribe(spark.read)

    def _subscribe(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return self.from_records(
            reader.format("kafka")
            .option("kafka.bootstrap.servers", self.brokers)
            .options(subscribe=self.name, startingOffsets="earliest")
            .load()
        )

    def writer(self, encoded_df: DataFrame) -> DataStreamWriter:
        return (
            self.to_records(encoded_df)
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", self.brokers)
            .option("kafka.compression.type", "snappy")
            .option("topic", self.name)
        )

    @staticmethod
    def from_records(records_df: DataFrame) -> DataFrame:
        """Map the Kafka connector's columns to ``schemas.MESSAGE``."""
        return records_df.selectExpr(
            "timestamp AS received_at",
            "bigint(partition) AS topic_partition",
            "offset AS msg_offset",
            "key AS msg_key",
            "value AS msg_value",
        )

    def to_records(self, encoded_df: DataFrame) -> DataFrame:
        """Select the ``partition`` and ``value`` columns for the Kafka sink."""
        return encoded_df.selectExpr(
            f"int({_partition_expr(self.partitions)}) AS partition",
            "msg_value AS value",
        )


def open_topic(location: str) -> Topic:
    """Return a Kafka topic for ``kafka://host:port,host:port/name``, otherwise a folder topic."""
    if not location.startswith(_KAFKA_SCHEME):
        return FolderTopic(location)
    brokers, _, name = location.removeprefix(_KAFKA_SCHEME).partition("/")
    if not brokers or not name:
        raise ValueError(f"Expected kafka://<brokers>/<topic>, got {location}")
    return KafkaTopic(brokers, name)

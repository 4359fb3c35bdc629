"""The ride topic, backed by Kafka or by a folder of Parquet files."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fareline.frames import empty_frame
from fareline.functions.clock import utc_clock
from fareline.schemas import MESSAGE_SCHEMA, to_ddl
from fareline.sources import files
from fareline.sources.arrivals import stream_files
from fareline.sources.tables import Table

RIDE_TOPIC = "taxi-stream-events"
BATCH_MESSAGES_PER_CORE = 1_000_000

_NEXT_OFFSET = "_next_offset"
# The bits of ``monotonically_increasing_id`` that hold the row index within a task.
_ROW_INDEX_MASK = 2**33 - 1


class Topic(Protocol):
    """A log of text messages conforming to ``schemas.MESSAGE_SCHEMA``."""

    spark: SparkSession

    def stream(self) -> DataFrame:
        """Stream the topic from its earliest offset, or resume from a checkpoint."""

    def publish(self, payloads: DataFrame) -> None:
        """Append one unkeyed message for each value in the ``payload`` column."""


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema.

    The record timestamp is used as ``received_at``. Unlike processing time, it is stable when a
    batch is replayed, so a message always lands in the same date partition.
    """
    return records.select(
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        utc_clock(F.col("timestamp")).alias("received_at"),
        F.col("value").cast("string").alias("payload"),
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package on the classpath.

    Attributes:
        options: Additional connector options, such as security settings.
    """

    spark: SparkSession
    servers: str
    name: str = RIDE_TOPIC
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def stream(self) -> DataFrame:
        """Stream the topic with a task per core, even if it has fewer Kafka partitions."""
        num_cores = self.spark.sparkContext.defaultParallelism
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "minPartitions": str(num_cores),
            "maxOffsetsPerTrigger": str(num_cores * BATCH_MESSAGES_PER_CORE),
            **self.options,
        }
        return from_kafka_records(self.spark.readStream.load(format="kafka", **options))

    def publish(self, payloads: DataFrame) -> None:
        """Publish the messages. The Kafka sink is at-least-once, so task retries can send duplicates."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        payloads.select(F.col("payload").alias("value")).write.save(
            format="kafka", **options
        )


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic for deployments without a broker. Supports one publisher at a time."""

    spark: SparkSession
    path: str
    name: str = RIDE_TOPIC
    partitions: int = 3

    def create(self) -> "FolderTopic":
        """Create the folder if it is missing, so that a consumer can start before any publisher."""
        if not files.exists(self.spark, self.path):
            self.append(empty_frame(self.spark, MESSAGE_SCHEMA))
        return self

    def stream(self) -> DataFrame:
        """Stream messages from files as they arrive."""
        return stream_files(self.spark, self.path, MESSAGE_SCHEMA)

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        if not files.exists(self.spark, self.path):
            return empty_frame(self.spark, MESSAGE_SCHEMA)
        return self.spark.read.schema(to_ddl(MESSAGE_SCHEMA)).parquet(self.path)

    def publish(self, payloads: DataFrame) -> None:
        """Append messages with offsets above all existing ones, without scanning the topic.

        Offsets are interleaved across tasks, so gaps occur only when task row counts differ.
        """
        start_offset = self._next_offset()
        num_tasks = self.spark.sparkContext.defaultParallelism
        row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
        messages = (
            payloads.coalesce(num_tasks)
            .withColumn(
                "msg_offset",
                start_offset + row_index * num_tasks + F.spark_partition_id(),
            )
            .withColumns(
                {
                    "topic": F.lit(self.name),
                    "partition_no": F.pmod(F.hash("msg_offset"), self.partitions),
                    "received_at": utc_clock(F.current_timestamp()),
                }
            )
        )
        observation = Observation()
        next_offset = F.coalesce(F.max("msg_offset") + 1, F.lit(start_offset)).alias(
            "following"
        )
        self.append(messages.observe(observation, next_offset))
        files.write_marker(
            self.spark, f"{self.path}/{_NEXT_OFFSET}", str(observation.get["following"])
        )

    def append(self, messages: DataFrame) -> None:
        """Append messages that already have offsets and receipt timestamps."""
        table = self._table()
        # A topic is append-only, so any existing files are valid.
        if not table.exists():
            table.mark_complete()
        files.write_marker(self.spark, f"{self.path}/{_NEXT_OFFSET}")
        table.append(messages.select(*MESSAGE_SCHEMA))

    def _next_offset(self) -> int:
        """Return the next offset saved by the last publisher, or derive it from the messages."""
        if saved_offset := files.read_marker(self.spark, f"{self.path}/{_NEXT_OFFSET}"):
            return int(saved_offset)
        return self.read().agg(F.coalesce(F.max("msg_offset") + 1, F.lit(0))).first()[0]

    def _table(self) -> Table:
        return Table(self.spark, self.path, MESSAGE_SCHEMA)

"""Kafka-backed and file-backed message topics.

Both return rows of `partition_id`, `msg_offset`, `received_at` and `payload`.
"""

import re
import uuid
from collections.abc import Mapping
from datetime import UTC, datetime, timedelta
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get_json_object,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from aislepulse.folder import FileEntry, HadoopDirectory
from aislepulse.functions.times import parse_event_time
from aislepulse.operators.relational import with_column_evaluated_once
from aislepulse.schemas import MESSAGE_ID, MESSAGES

MESSAGES_PER_FILE = 2_000_000

# Default Kafka producer options, which callers can override.
PRODUCER_DEFAULTS = {
    "kafka.compression.type": "snappy",
    "kafka.acks": "1",
    "kafka.linger.ms": "10",
}

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33
_PUBLISH_ORDER = ("event_time", "line_no")
_TASK_AND_FILE_NUMBER = re.compile(r"part-(\d+)-.*c(\d+)\.")


class Topic(Protocol):
    """Interface for publishing and consuming messages."""

    def publish(self, messages: DataFrame) -> None:
        """Publish one unkeyed message per row of `event_time`, `line_no` and `payload`.

        Messages are sent in event-time order because streaming consumers drop late events.
        """

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""

    def stream(self, intake: int | None = None) -> DataFrame:
        """Stream from the earliest message, with `intake` as the per-trigger rate limit."""


class KafkaTopic:
    """A Kafka topic, where `intake` limits messages per trigger. Requires Spark's Kafka connector.

    No consumer group is set: offsets are tracked in each stream's checkpoint, and streams sharing
    a group could each receive only part of the topic. Publishing requires the `partitions` option
    to be set to the topic's partition count.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.options = {"kafka.bootstrap.servers": servers, **(options or {})}
        self.partitions = int(self.options.pop("partitions", 0))

    def publish(self, messages: DataFrame) -> None:
        if self.partitions < 1:
            raise ValueError("to publish, set the topic option partitions=<number>")
        records = to_kafka(messages, self.partitions)
        records.write.format("kafka").options(**self.write_options()).save()

    def read(self) -> DataFrame:
        return from_kafka(
            self.spark.read.format("kafka").options(**self.read_options()).load()
        )

    def stream(self, intake: int | None = None) -> DataFrame:
        reader = self.spark.readStream.format("kafka")
        return from_kafka(reader.options(**self.read_options(intake)).load())

    def read_options(self, intake: int | None = None) -> dict[str, str]:
        """Return the connector options for reading the topic."""
        rate_limit = {"maxOffsetsPerTrigger": str(intake)} if intake else {}
        return {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **rate_limit,
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        """Return the connector options for publishing to the topic."""
        return {"topic": self.name, **PRODUCER_DEFAULTS, **self.options}


def to_kafka(messages: DataFrame, partitions: int) -> DataFrame:
    """Build Kafka sink records so that one task writes each partition in event-time order.

    Hash partitioning spreads every time range evenly across partitions, so a stream started after
    the job finishes advances through event time at the same rate in all of them.
    """
    partition_id = pmod(xxhash64("line_no", "payload"), lit(partitions)).cast("int")
    partitioned = messages.withColumn("partition", partition_id).repartitionById(
        partitions, "partition"
    )
    ordered = partitioned.sortWithinPartitions(*_PUBLISH_ORDER)
    return ordered.select("partition", col("payload").alias("value"))


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema."""
    return records.select(
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("received_at"),
        col("value").alias("payload"),
    )


class FileTopic:
    """A topic backed by a directory of Parquet files, where `intake` limits files per trigger.

    Published messages use their event time as `received_at`, and their offsets start after the
    highest existing offset.
    """

    def __init__(
        self, spark: SparkSession, path: str, messages_per_file: int = MESSAGES_PER_FILE
    ):
        self.spark = spark
        self.folder = HadoopDirectory(spark, path)
        self.messages_per_file = messages_per_file

    def publish(self, messages: DataFrame) -> None:
        ordered = messages.repartitionByRange(*_PUBLISH_ORDER).sortWithinPartitions(
            *_PUBLISH_ORDER
        )
        row_index = monotonically_increasing_id() % 2**_ROW_BITS
        self._add_in_order(
            ordered.select(
                spark_partition_id().cast("bigint").alias("partition_id"),
                (row_index + self._next_offset()).alias("msg_offset"),
                col("event_time").alias("received_at"),
                "payload",
            )
        )

    def replay(self, archive: DataFrame, files: int) -> None:
        """Append archived messages unchanged, so that streams consume them in arrival order."""
        order = ("received_at", *MESSAGE_ID)
        self._add_in_order(
            archive.repartitionByRange(files, *order).sortWithinPartitions(*order)
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(MESSAGES).parquet(self.folder.path)

    def stream(self, intake: int | None = None) -> DataFrame:
        rate_limit = {"maxFilesPerTrigger": intake} if intake else {}
        return (
            self.spark.readStream.schema(MESSAGES)
            .options(**rate_limit)
            .parquet(self.folder.path)
        )

    def _next_offset(self) -> int:
        if not self.folder.glob("*.parquet"):
            return 0
        return self.read().agg(zeroifnull(F.max("msg_offset") + 1)).first()[0]

    def _add_in_order(self, sorted_messages: DataFrame) -> None:
        """Write files to a hidden staging directory, then move them into the topic in order.

        The file stream source orders files by modification time, which would otherwise depend on
        task completion order.
        """
        staging_dir = f"_pending-{uuid.uuid4().hex}"
        writer = sorted_messages.write.option(
            "maxRecordsPerFile", self.messages_per_file
        )
        writer.parquet(self.folder.child(staging_dir))

        existing_mtimes = [file.modified_at for file in self.folder.glob("*.parquet")]
        mtime = max([datetime.now(UTC), *existing_mtimes])
        for file in sorted(
            self.folder.glob(f"{staging_dir}/*.parquet"), key=_file_sort_key
        ):
            mtime += timedelta(milliseconds=2)
            self.folder.move(
                file.name, file.name.removeprefix(f"{staging_dir}/"), mtime
            )


class EventTimeTopic:
    """A topic wrapper that sets each message's `received_at` to its event time.

    The broker timestamps historical exports at publish time, so views that count only on-time
    events would otherwise treat all of them as late.
    """

    def __init__(self, topic: Topic):
        self.topic = topic

    def publish(self, messages: DataFrame) -> None:
        self.topic.publish(messages)

    def read(self) -> DataFrame:
        return self._backdated(self.topic.read())

    def stream(self, intake: int | None = None) -> DataFrame:
        return self._backdated(self.topic.stream(intake))

    @staticmethod
    def _backdated(messages: DataFrame) -> DataFrame:
        raw_event_time = get_json_object(col("payload").cast("string"), "$.event_time")
        received_at = coalesce(parse_event_time("event_time"), "received_at")
        with_event_time = with_column_evaluated_once(
            messages, "event_time", raw_event_time
        )
        return with_event_time.withColumn("received_at", received_at).drop("event_time")


def open_topic(
    spark: SparkSession, address: str, options: Mapping[str, str] | None = None
) -> Topic:
    """Open a Kafka topic for `kafka://<servers>/<name>`, or a file topic for any other address."""
    if address.startswith("kafka://"):
        servers, _, name = address.removeprefix("kafka://").partition("/")
        if not servers or not name:
            raise ValueError(f"expected kafka://<servers>/<topic>, got {address}")
        return KafkaTopic(spark, servers, name, options)
    return FileTopic(spark, address)


def _file_sort_key(file: FileEntry) -> tuple[int, ...]:
    return tuple(map(int, _TASK_AND_FILE_NUMBER.search(file.name).groups()))

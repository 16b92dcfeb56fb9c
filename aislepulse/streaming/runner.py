"""Helpers for running streaming queries that can be stopped and resumed at any point."""

import logging
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from itertools import count
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if
from pyspark.sql.streaming import StreamingQuery

from aislepulse.folder import HadoopDirectory
from aislepulse.functions.times import format_interval
from aislepulse.operators.refine import is_on_time, messages_to_events
from aislepulse.session import temporary_settings
from aislepulse.sources.topic import Topic
from aislepulse.storage.swap import Batch

log = logging.getLogger(__name__)

STATE_SETTINGS = {
    # Running scores are never evicted, so state lives on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge events into sessions before the shuffle to reduce skew from very active users.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# The local filesystem has its own checksums, and the default manager spawns processes per rename.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}

_POLL_SECONDS = 0.1
_POLLS_PER_CALLBACK = 30
_TIMELINESS_OBSERVATION = "punctuality"

# A query copies the session config on start, so config changes are serialized across threads.
_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger, rate limit and state partitioning settings for a streaming query.

    Attributes:
        interval: trigger interval. If None, the query processes all available input and stops.
        intake: maximum input per trigger, in source-specific units.
        state_partitions: fixed on first start; defaults to the number of shuffle partitions.
    """

    interval: timedelta | None = None
    intake: int | None = None
    state_partitions: int | None = None


class MaterializedView(Protocol):
    """A stored result maintained by a streaming query."""

    def start(self, topic: Topic, config: Pace) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint."""

    def read(self) -> DataFrame:
        """Return the current result."""


def start_stream(
    df: DataFrame,
    write_batch: Callable[[DataFrame, Batch], None],
    checkpoint_path: str,
    config: Pace,
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a query that computes each micro-batch of `df` once and passes it to `write_batch`.

    After a crash, Spark replays the last micro-batch with the same `Batch`, which lets tables
    detect the replay. A new checkpoint directory resets batch IDs and gets a new writer ID.
    """
    spark = df.sparkSession
    checkpoint_dir = HadoopDirectory(spark, checkpoint_path)
    may_be_replay = not checkpoint_dir.put_if_absent("writer", uuid.uuid4().hex)
    writer_id = checkpoint_dir.read_text("writer")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal may_be_replay
        batch_df.persist()
        try:
            if may_be_replay:
                # Spark commits state only if the batch is computed, and `write_batch` may skip it.
                batch_df.count()
                may_be_replay = False
            write_batch(batch_df, Batch(writer_id, batch_id))
        finally:
            batch_df.unpersist()
        log.info("%s: wrote batch %d", checkpoint_path, batch_id)

    stream_writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    if config.interval is None:
        stream_writer = stream_writer.trigger(availableNow=True)
    else:
        stream_writer = stream_writer.trigger(
            processingTime=format_interval(config.interval)
        )
    with _START_LOCK, temporary_settings(
        spark, _build_stream_config(spark, checkpoint_dir, config, output_mode)
    ):
        return stream_writer.option("checkpointLocation", checkpoint_path).start()


def read_on_time_events(topic: Topic, config: Pace) -> DataFrame:
    """Return a stream of the topic's on-time events. `DroppedEvents` counts the rest."""
    events = messages_to_events(topic.stream(config.intake))
    dropped_count = (F.count("*") - count_if(is_on_time())).alias("left_out")
    return events.observe(_TIMELINESS_OBSERVATION, dropped_count).where(is_on_time())


@contextmanager
def stopping(streams: list[StreamingQuery]) -> Iterator[list[StreamingQuery]]:
    """Stop all streams on exit, including any added to the list inside the block."""
    try:
        yield streams
    finally:
        for stream in streams:
            if stream.isActive:
                stream.stop()


def await_streams(
    streams: Sequence[StreamingQuery],
    until_all_end: bool,
    meanwhile: Callable[[], object] = lambda: None,
) -> None:
    """Block until any stream terminates, or all if `until_all_end`. Failures raise immediately.

    The `meanwhile` callback runs every few seconds while waiting, and once more at the end.
    """
    any_or_all = all if until_all_end else any
    poll_counter = count(1)
    while not any_or_all(
        [stream.awaitTermination(_POLL_SECONDS) for stream in streams]
    ):
        if next(poll_counter) % _POLLS_PER_CALLBACK == 0:
            meanwhile()
    meanwhile()


class DroppedEvents:
    """Counts the events dropped by a stream's on-time filter or watermark.

    Spark retains progress only for recent batches, so `update` must be called while the stream
    runs. Duplicates of an event that were merged before the shuffle count once.
    """

    def __init__(self, stream: StreamingQuery):
        self.total = 0
        self._stream = stream
        self._last_batch = -1
        self._last_report = None

    def update(self) -> int:
        """Count and warn about events dropped since the last call, and return the running total."""
        last_progress = self._stream.lastProgress
        if last_progress is None or last_progress.timestamp == self._last_report:
            return self.total
        self._last_report = last_progress.timestamp
        for progress in self._stream.recentProgress:
            if progress.batchId > self._last_batch and progress.numInputRows:
                dropped = sum(
                    op.numRowsDroppedByWatermark for op in progress.stateOperators
                )
                if _TIMELINESS_OBSERVATION in progress.observedMetrics:
                    dropped += progress.observedMetrics[_TIMELINESS_OBSERVATION][
                        "left_out"
                    ]
                if dropped:
                    log.warning(
                        "batch %d left out %d late events", progress.batchId, dropped
                    )
                self.total, self._last_batch = self.total + dropped, progress.batchId
        return self.total


def _build_stream_config(
    spark: SparkSession, checkpoint_dir: HadoopDirectory, config: Pace, output_mode: str
) -> dict[str, str]:
    """Build the Spark settings for starting a query. Session settings override the defaults."""
    defaults = STATE_SETTINGS | (LOCAL_DISK_SETTINGS if checkpoint_dir.is_local else {})
    if output_mode == "update":
        # A no-data micro-batch would emit nothing; the next batch with input evicts the state.
        defaults["spark.sql.streaming.noDataMicroBatches.enabled"] = "false"
    settings = {name: spark.conf.get(name, value) for name, value in defaults.items()}
    if config.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(config.state_partitions)
    return settings

"""Bootstrap running scores from the lake to recover from a lost checkpoint.

The topic retains only recent messages, so replaying it alone would lose all older events. Instead,
the lake's totals seed an increments table. One stream appends increments for the messages that were
not in the lake, and the regular score streams aggregate that table.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from aislepulse.functions.events import has_event_time
from aislepulse.functions.times import date_parts
from aislepulse.layouts import StoreLayout
from aislepulse.operators.refine import messages_to_events
from aislepulse.operators.relational import null_safe_join, stack
from aislepulse.operators.scores import compute_running_totals
from aislepulse.rules import EVENT_KEY
from aislepulse.schemas import DATE_PARTS
from aislepulse.sources.topic import Topic
from aislepulse.storage.swap import Batch
from aislepulse.storage.table import Table
from aislepulse.storage.warehouse import Warehouse
from aislepulse.streaming.application import ScoreSink
from aislepulse.streaming.runner import Pace, await_streams, start_stream, stopping

_BOOTSTRAP_BATCH = Batch("lake", 0)
_KEY_COLUMNS = (
    "event_time timestamp, user_id string, product_id string, event_type string"
)
_SCORED_COLUMNS = "category_code string, event_weight bigint"


class BootstrappedScores:
    """Running user and product scores, seeded from a lake snapshot and updated from the topic."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.sinks = {
            "user": ScoreSink.users(warehouse),
            "product": ScoreSink.products(warehouse),
        }
        # The lake keeps ingesting the same messages, so its initial snapshot is stored separately.
        self.counted = Table(
            warehouse.spark,
            warehouse.path("recovery/counted_events"),
            f"{_KEY_COLUMNS}, {_SCORED_COLUMNS}, year int, month int, day int",
            DATE_PARTS,
        )
        self.increments = {
            name: Table(
                warehouse.spark,
                warehouse.path(f"recovery/{name}_increments"),
                f"{name}_id string, event_time timestamp, {_SCORED_COLUMNS}",
            )
            for name in self.sinks
        }

    def seed(self, lake_events: DataFrame) -> None:
        """Seed both stores from the lake. Calls after the first successful one are no-ops."""
        columns = {
            "event_weight": col("event_weight").cast("bigint"),
            **date_parts("event_time"),
        }
        self.counted.append(lake_events.withColumns(columns), _BOOTSTRAP_BATCH)
        for name, sink in self.sinks.items():
            layout = sink.store.layout
            increments = self.increments[name]
            totals = compute_running_totals(
                self.counted.read(), layout.entry, "event_weight"
            )
            increments.append(totals, _BOOTSTRAP_BATCH)
            if not sink.store.revisions.holds(_BOOTSTRAP_BATCH):
                scores = increments.read().withColumnRenamed(
                    "event_weight", layout.score
                )
                sink.write(scores, _BOOTSTRAP_BATCH)

    def run(self, topic: Topic, config: Pace, *other_streams: StreamingQuery) -> None:
        """Consume the topic until it is drained or any stream, including `other_streams`, ends."""
        with stopping(list(other_streams)) as streams:
            streams.append(self._start_increments(topic, config))
            if config.interval is None:
                streams[-1].awaitTermination()
            score_config = Pace(config.interval, None, config.state_partitions)
            for name, sink in self.sinks.items():
                checkpoint_path = self.warehouse.progress_path(
                    f"recovered_{name}_scores"
                )
                streams.append(
                    sink.start(
                        self.increments[name].stream(), checkpoint_path, score_config
                    )
                )
            await_streams(streams, until_all_end=config.interval is None)

    def read(self) -> DataFrame:
        """Return both stores' entries with their current `score` and initial `lake_score`."""
        return stack(
            *(
                self._entries(name, sink.store.layout)
                for name, sink in self.sinks.items()
            )
        )

    def _entries(self, name: str, layout: StoreLayout) -> DataFrame:
        initial_scores = compute_running_totals(
            self.counted.read(), layout.entry, "lake_score"
        ).drop("event_time")
        entries = self.sinks[name].store.read(datetime.now(UTC))
        return null_safe_join(entries, initial_scores, layout.entry, "left").select(
            lit(name).alias("store"),
            col(f"{name}_id").alias("member_id"),
            "category_code",
            zeroifnull("lake_score").alias("lake_score"),
            col(layout.score).alias("score"),
            "event_time",
        )

    def _start_increments(self, topic: Topic, config: Pace) -> StreamingQuery:
        events = messages_to_events(topic.stream(config.intake)).select(
            *self.counted.schema.names
        )
        checkpoint_path = self.warehouse.progress_path("score_increments")
        return start_stream(events, self._add_increments, checkpoint_path, config)

    def _add_increments(self, events: DataFrame, batch: Batch) -> None:
        """Append score increments, excluding timestamped events already in the lake snapshot.

        Only the snapshot partitions for those events' days are scanned.
        """
        timestamped_events = events.where(has_event_time())
        snapshot_keys = (
            self.counted.read(self.counted.partitions_in(timestamped_events))
            .select(*EVENT_KEY)
            .distinct()
        )
        new_events = stack(
            null_safe_join(timestamped_events, snapshot_keys, EVENT_KEY, "anti"),
            events.where(~has_event_time()),
        ).persist()
        try:
            for name, sink in self.sinks.items():
                totals = compute_running_totals(
                    new_events, sink.store.layout.entry, "event_weight"
                )
                self.increments[name].append(totals, batch)
        finally:
            new_events.unpersist()
